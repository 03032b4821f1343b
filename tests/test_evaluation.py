"""Neighbours by common raters, quality of lists, and publishing of models."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from filmrank.operators.backtest import list_quality, quality_summary
from filmrank.plans import offline
from filmrank.sources.tables import load


def test_written_lists_hold_the_neighbours(spark, small, tmp_path):
    ranked = offline.co_rating_recs_job(spark, small, str(tmp_path))
    lists = {r.mid: [e.mid for e in r.recs] for r in spark.read.parquet(f"{tmp_path}/movie_recs").collect()}
    found = defaultdict(list)
    for r in ranked.orderBy("mid", "rank").collect():
        found[r.mid].append(r.sim_mid)
    assert lists == found


def test_list_quality_of_a_small_example(spark):
    recs = spark.createDataFrame([(1, 1, 10), (1, 2, 11), (1, 3, 12), (2, 1, 10), (4, 1, 10)], "uid long, rank int, mid long")
    liked = spark.createDataFrame([(1, 11), (1, 99), (2, 11), (3, 10)], "uid long, mid long")
    quality = list_quality(recs, liked)
    found = {r.uid: tuple(r)[1:] for r in quality.collect()}
    gain = (1 / math.log2(3)) / (1 + 1 / math.log2(3))
    assert found == {1: (3, 2, 1, pytest.approx(1 / 3), 0.5, pytest.approx(gain)), 2: (1, 1, 0, 0, 0, 0), 3: (0, 1, 0, 0, 0, 0)}
    assert tuple(quality_summary(quality).first()) == (3, pytest.approx(1 / 3), pytest.approx(1 / 9), pytest.approx(1 / 6), pytest.approx(gain / 3))
