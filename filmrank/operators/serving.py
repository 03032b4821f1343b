"""One list per user from several sources, filled up with popular movies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from filmrank.operators.ranking import rank_in_ranges, rank_within
from filmrank.session import materialize

#: Most popular movies that go to every task, at 16 bytes each.  No other movie has so many rows that a shuffle suffers.
TOP = 100_000


def popular_places(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """``(mid, place)``: rated movies of the catalogue from place 1 on, by number of ratings, ties by lower mid."""
    counts = ratings.groupBy("mid").agg(F.count("*").alias("ratings")).join(movies.select("mid"), "mid", "left_semi").withColumn("all", F.lit(1))
    return rank_in_ranges(counts, "all", [F.desc("ratings"), F.col("mid")], "place").select("mid", "place")


def _join_places(rows: DataFrame, places: DataFrame, on: str, top: int) -> DataFrame:
    first, others = places.where(F.col("place") <= top), places.where(F.col("place") > top)
    return rows.join(F.broadcast(first), on).unionByName(rows.join(others, on))


def _fill_up(missing: DataFrame, taken: DataFrame, places: DataFrame, top: int) -> DataFrame:
    """``(uid, number, mid)``: the first ``missing`` popular movies of each user that are not among their ``taken`` ones.

    The taken places of a user leave gaps.  Before the r-th taken place p lie p - r free ones, so
    each gap knows which free places it holds, and none is made that isn't needed.
    """
    # place 0 is taken by every user, so the gap before the first movie is one like the others
    rows = _join_places(taken, places, "mid", top).select("uid", "place", F.lit(None).cast("long").alias("missing"))
    rows = rows.unionByName(missing.select("uid", F.lit(0).cast("long").alias("place"), F.col("missing").cast("long")))
    user = Window.partitionBy("uid").orderBy("place")
    end = places.agg(F.coalesce(F.max("place"), F.lit(0))).first()[0] + 1
    gaps = rows.select("uid", "place", F.max("missing").over(user).alias("missing"), (F.col("place") - F.row_number().over(user) + 1).alias("before"),
                       F.lead("place", 1, end).over(user).alias("next"))
    gaps = gaps.withColumn("take", F.least(F.col("next") - F.col("place") - 1, F.col("missing") - F.col("before"))).where("take > 0")
    free = gaps.select("uid", "place", "before", F.explode(F.sequence(F.lit(1).cast("long"), "take")).alias("i"))
    return _join_places(free.select("uid", (F.col("before") + F.col("i")).alias("number"), (F.col("place") + F.col("i")).alias("place")), places, "place", top)


def serving_lists(users: DataFrame, sources: dict[str, DataFrame], ratings: DataFrame, seen: DataFrame, movies: DataFrame, k: int = 20, top: int = TOP) -> DataFrame:
    """``(uid, rank, mid, source)``: up to ``k`` unseen movies for each user.

    ``sources`` are lists of uid, rank and mid, ``k`` long at most, of which earlier ones come first.
    What they leave open is filled with the movies that have the most ``ratings``, as source
    ``popular``.  ``users`` has each uid once; ``seen`` has uid and mid, and may repeat them.
    Movies that are not in ``movies`` are left out.
    """
    seen = materialize(seen.select("uid", "mid").distinct())
    listed = reduce(DataFrame.unionByName, [df.select("uid", "mid", F.struct(F.lit(i).alias("list"), "rank", F.lit(name).alias("source")).alias("at"))
                                            for i, (name, df) in enumerate(sources.items())])
    listed = (listed.join(users.select("uid"), "uid", "left_semi").join(seen, ["uid", "mid"], "left_anti").join(movies.select("mid"), "mid", "left_semi")
              .groupBy("uid", "mid").agg(F.min("at").alias("at")))
    chosen = materialize(rank_within(listed, ["uid"], [F.col("at")], k).select("uid", "rank", "mid", "at.source"))
    missing = users.join(chosen.groupBy("uid").agg(F.count("*").alias("n")), "uid", "left").select("uid", (k - F.coalesce("n", F.lit(0))).alias("missing")).where("missing > 0")
    missing = materialize(missing)
    taken = seen.unionByName(chosen.select("uid", "mid")).join(missing, "uid", "left_semi")
    popular = _fill_up(missing, taken, popular_places(ratings, movies), top).join(missing, "uid")
    return chosen.withColumn("rank", F.col("rank").cast("int")).unionByName(
        popular.select("uid", (k - F.col("missing") + F.col("number")).cast("int").alias("rank"), "mid", F.lit("popular").alias("source")))
