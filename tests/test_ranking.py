"""Ranks from ranges, signature bands and cosines of pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F
from filmrank.operators.ranking import rank_in_ranges
from filmrank.sources.tables import load


@pytest.fixture()
def many_ranges(spark):
    """Keeps small shuffles apart, so that a key spreads over several tasks."""
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(key, "false")
    yield
    spark.conf.set(key, "true")


def test_ranks_of_a_key_over_several_tasks(spark, many_ranges, tmp_path):
    rows = [("hot", i % 7, i) for i in range(900)] + [(None, 1, 1), (None, 2, 2)] + [(f"k{i}", i, i) for i in range(40)]
    random.Random(1).shuffle(rows)
    ranked = rank_in_ranges(spark.createDataFrame(rows, "key string, score int, id int"), "key", [F.desc("score"), F.col("id")])
    found = ranked.select("*", F.spark_partition_id().alias("task")).collect()
    for key in {r[0] for r in rows}:
        wanted = sorted((-s, i) for k, s, i in rows if k == key)
        assert sorted((r["rank"], -r.score, r.id) for r in found if r.key == key) == [(n + 1, *w) for n, w in enumerate(wanted)]
    assert len({r.task for r in found if r.key == "hot"}) > 3
    # rows lie in order of key and rank
    assert [(r.key or "", r["rank"]) for r in found] == sorted((r.key or "", r["rank"]) for r in found)
