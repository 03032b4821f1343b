"""Per-key ranking and nesting of ranked rows into ordered lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmrank.schemas import RECS
from filmrank.session import materialize


def rank_within(df: DataFrame, keys: list[str], order: list[Column], k: int | None = None,
                rank_col: str = "rank") -> DataFrame:
    """Number rows 1.. within each key by ``order``; keep ranks ``<= k`` if given.

    With a limit, Spark plans a partial per-key limit before the shuffle
    (``WindowGroupLimit``), so even a key holding a third of all rows sends
    at most ``k`` rows per map task to the ranking task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    return ranked.where(F.col(rank_col) <= k) if k is not None else ranked


def rank_in_ranges(df: DataFrame, key: str, order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Number all rows 1.. within each key by ``order``, and lay them out by key and rank.

    For keys that hold many rows and need all their ranks: rows are dealt out by range,
    so a key spreads over as many tasks as its rows need.  Each task counts its
    own rows, and a rank is the place among them plus the counts of the tasks before.
    """
    by = [F.col(key), *order]
    placed = materialize(df.repartitionByRange(*by).sortWithinPartitions(*by)
                         .select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")))
    counts = placed.groupBy("task", key).agg(F.min("place").alias("first"), F.count("*").alias("rows"))
    before = F.sum("rows").over(Window.partitionBy(key).orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select(F.col("task").alias("in_task"), F.col(key).alias("of_key"), (F.col("first") - F.coalesce(before, F.lit(0))).alias("start"))
    # each key and each further task adds one row; joined by broadcast, since that keeps the layout
    same = (F.col("task") == F.col("in_task")) & F.col(key).eqNullSafe(F.col("of_key"))
    return placed.join(F.broadcast(starts), same).select(*df.columns, (F.col("place") - F.col("start") + 1).alias(rank_col))


def nest_recs(ranked: DataFrame, key: str, item: str = "mid", score: str = "score",
              rank: str = "rank") -> DataFrame:
    """Collect ranked rows into one ordered ``array<struct<mid, score>>`` per key.

    The list of each key is bounded by the ranking that produced it (top-k,
    or the neighbours above a threshold), and the partial aggregate runs
    before the shuffle.
    """
    entries = F.collect_list(F.struct(F.col(rank).alias("r"), F.col(item).cast("bigint").alias("mid"),
                                      F.col(score).cast("double").alias("score")))
    ordered = F.transform(F.array_sort(entries), lambda e: F.struct(e["mid"].alias("mid"),
                                                                    e["score"].alias("score")))
    return ranked.groupBy(key).agg(ordered.cast(RECS).alias("recs"))


def flatten_recs(nested: DataFrame, key: str) -> DataFrame:
    """Ordered lists back to ``(key, rank, mid, score)`` rows."""
    return nested.select(key, F.posexplode("recs").alias("p", "e")).select(
        key, (F.col("p") + 1).cast("int").alias("rank"),
        F.col("e.mid").alias("mid"), F.col("e.score").alias("score"))


def nest_by_score(rows: DataFrame, key: str, item: str = "mid", score: str = "score") -> DataFrame:
    """One list per key of all its rows, best score first, ties by lower item.

    For uncapped lists: a single grouped aggregate (no ranking window), with
    each list sorted on ``(-score, item)`` inside its array.
    """
    entries = F.collect_list(F.struct((-F.col(score)).alias("k"), F.col(item).cast("bigint").alias("mid"),
                                      F.col(score).cast("double").alias("score")))
    ordered = F.transform(F.array_sort(entries), lambda e: F.struct(e["mid"].alias("mid"),
                                                                    e["score"].alias("score")))
    return rows.groupBy(key).agg(ordered.cast(RECS).alias("recs"))
