"""Fitting factor vectors in blocks."""

from __future__ import annotations

import numpy as np
import pytest
from filmrank.operators import collaborative as cf

SCHEMA = "uid int, mid int, score float"


def test_a_fit_needs_every_value(spark):
    ratings = spark.createDataFrame([(1, 2, 3.0), (1, None, 4.0)], SCHEMA)
    with pytest.raises(Exception, match="a rating has no mid"):
        cf.train_als(ratings, rank=2, max_iter=1)
