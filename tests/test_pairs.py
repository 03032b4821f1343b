"""What products of tables send between tasks, on made-up ids."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from filmrank.operators.blocks import id_product, top_products


def measured(df, operator: str, metric: str) -> int:
    """Sum of a metric over all operators of a kind, after making a query's rows."""
    plan = df._jdf.queryExecution()
    plan.toRdd().count()

    def total(node) -> int:
        kind = node.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return total(node.executedPlan())
        if kind.endswith("QueryStageExec"):
            return total(node.plan())
        own = node.metrics().apply(metric).value() if kind.endswith(operator) else 0
        return own + sum(total(node.children().apply(i)) for i in range(node.children().size()))
    return total(plan.executedPlan())


def shuffled(df) -> int:
    """Bytes that the exchanges of a query write."""
    return measured(df, "ShuffleExchangeExec", "dataSize")


def test_id_products_shuffle_in_proportion_to_the_ids(spark):
    def sent(n: int) -> int:
        pairs = id_product(spark.range(n).toDF("a"), spark.range(n).toDF("b"), "a", "b", block_rows=8)
        assert pairs.count() == n * n
        return shuffled(pairs)
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert sent(3200) < 5 * sent(800)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)


def test_id_products_hold_every_pair(spark):
    left, right = [None, *range(40)], [7, 7, None, *range(100, 130)]
    pairs = id_product(spark.createDataFrame([(i,) for i in left], "a long"), spark.createDataFrame([(i,) for i in right], "b long"), "a", "b", block_rows=5)
    assert sorted(map(repr, pairs.collect())) == sorted(f"Row(a={a}, b={b})" for a in left for b in right)


def test_scored_vectors_shuffle_in_proportion_to_their_number(spark):
    """And the best of each user are the same whatever the size of a block."""
    def products(n: int, block_rows: int):
        vectors = spark.range(n).select("id", F.array(F.sin("id"), F.cos("id")).alias("features"))
        return top_products(vectors.withColumnRenamed("id", "uid"), vectors.withColumnRenamed("id", "mid"), 1, 0.0, block_rows)

    assert shuffled(products(1600, 8)) < 5 * shuffled(products(400, 8))
    best = [{r.uid: round(r.score, 9) for r in products(700, size).groupBy("uid").agg(F.max("score").alias("score")).collect()} for size in (8, 10_000)]
    assert best[0] == best[1] and len(best[0]) == 700
