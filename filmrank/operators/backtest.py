"""How well recommendation lists foretell what their users go on to like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scores above this are likes.
LIKED_ABOVE = 3.0


def liked_movies(events: DataFrame, above: float = LIKED_ABOVE) -> DataFrame:
    """``(uid, mid)``: movies that a user has given at least one score above ``above``."""
    return events.where(F.col("score") > above).select("uid", "mid").distinct()


def _gain(rank: Column) -> Column:
    """What a hit at a rank counts: 1 at the first, less further down."""
    return F.lit(1.0) / F.log2(rank + 1)


def list_quality(recs: DataFrame, liked: DataFrame, k: int = 20) -> DataFrame:
    """Precision, recall and NDCG of each user's list, for all users who liked something.

    ``recs`` has uid, rank (from 1, ``k`` at most) and mid; ``liked`` has each uid and mid once.
    Returns uid, listed, liked, hits, precision (0 without a list), recall and ndcg:
    the gains of the hits' ranks, divided by those of an ideal list of length ``k``.
    """
    wanted = liked.groupBy("uid").agg(F.count("*").alias("liked"))
    marked = recs.select("uid", "rank", "mid").join(liked.withColumn("hit", F.lit(1)), ["uid", "mid"], "left")
    lists = marked.groupBy("uid").agg(F.count("*").alias("listed"), F.count("hit").alias("hits"),
                                      F.sum(F.when(F.col("hit") == 1, _gain(F.col("rank")))).alias("gain"))
    ideal = F.aggregate(F.sequence(F.lit(1), F.least("liked", F.lit(k)).cast("int")), F.lit(0.0), lambda total, rank: total + _gain(rank))
    listed, hits = (F.coalesce(c, F.lit(0)).cast("int") for c in ("listed", "hits"))
    return wanted.join(lists, "uid", "left").select(
        "uid", listed.alias("listed"), "liked", hits.alias("hits"),
        F.when(listed > 0, hits / listed).otherwise(0.0).alias("precision"), (hits / F.col("liked")).alias("recall"),
        (F.coalesce("gain", F.lit(0.0)) / ideal).alias("ndcg"))


def quality_summary(quality: DataFrame) -> DataFrame:
    """One row: the number of users, the share with a hit, and the means over all of them."""
    return quality.agg(F.count("*").alias("users"), F.avg((F.col("hits") > 0).cast("double")).alias("hit_share"),
                       *[F.avg(c).alias(c) for c in ("precision", "recall", "ndcg")])
