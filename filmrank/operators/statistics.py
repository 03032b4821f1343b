"""Popularity statistics over stored ratings and the catalogue.

Counts, monthly counts and mean scores per movie are plain grouped
aggregates: Spark combines them map-side, so a movie holding a tenth of
all ratings costs one partial row per map task.  Genre membership is a
case-insensitive substring test against a short, fixed genre list, done per
movie without a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.functions.time import YEAR_MONTH_SQL, year_month
from filmrank.operators.ranking import rank_in_ranges, rank_within

# The genre list ranked by the statistics job.
DEFAULT_GENRES = ("Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama")


def distinct_ids(ratings: DataFrame, col: str) -> DataFrame:
    """Distinct users (``col="uid"``) or distinct movies (``col="mid"``)."""
    return ratings.select(col).distinct()


def rating_triples(ratings: DataFrame) -> DataFrame:
    """The ``(uid, mid, score)`` triples a rating model trains on."""
    return ratings.select("uid", "mid", "score")


def rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of ratings per movie, repeats included."""
    return ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"))


def ratings_by_month(ratings: DataFrame, tz: str = "UTC") -> DataFrame:
    """``(mid, score, yearmonth)`` per rating, the month in ``tz`` (UTC by default)."""
    return ratings.select("mid", "score", year_month("timestamp", tz).alias("yearmonth"))


def monthly_rating_counts(ratings: DataFrame) -> DataFrame:
    """Number of ratings per calendar month and movie, over all months."""
    return (ratings_by_month(ratings).groupBy("yearmonth", "mid")
            .agg(F.count(F.lit(1)).alias("count")))


def monthly_leaderboard(ratings: DataFrame) -> DataFrame:
    """Monthly counts ranked within each month by count desc, then lower mid; laid out in that order.

    The months are few, so their places are joined by broadcast.
    """
    counts = monthly_rating_counts(ratings)
    return rank_in_ranges(counts, "yearmonth", [F.col("count").desc(), F.col("mid")]).select(
        "yearmonth", "mid", "count", F.col("rank").cast("int"))


def average_scores(ratings: DataFrame) -> DataFrame:
    """Mean score per movie; every row counts, repeats included."""
    return ratings.groupBy("mid").agg(F.avg("score").alias("avg"))


def sum_count_by_key(df: DataFrame, key: str, value: str) -> DataFrame:
    """Sum and count per key: the mergeable partial form of the mean."""
    return df.groupBy(key).agg(F.sum(value).alias(f"{value}_sum"), F.count(F.lit(1)).alias("n"))


def score_sum_count(ratings: DataFrame) -> DataFrame:
    """``(mid, score_sum, n)`` per movie."""
    return sum_count_by_key(ratings, "mid", "score")


def movies_with_scores(movies: DataFrame, averages: DataFrame) -> DataFrame:
    """Catalogue movies with their mean score; unrated movies drop out."""
    return movies.select("mid", "name", "genres").join(averages, "mid")


def has_genre(genres, genre) -> F.Column:
    """Case-insensitive substring test of a genres text for one genre."""
    text = F.lower(F.col(genres) if isinstance(genres, str) else genres)
    g = F.lower(F.lit(genre) if isinstance(genre, str) else genre)
    return (F.length(text) > 0) & F.contains(text, g)


def match_genres(movies: DataFrame, genres=DEFAULT_GENRES, label: str = "genre") -> DataFrame:
    """``(genre, movie columns...)`` for every genre of the list its genres text contains.

    Case-insensitive substring match, so ``Drama`` matches ``Melodrama``.
    The genre list is a literal array evaluated per movie, so there is no
    join and nothing to broadcast; a null or empty genres text matches
    nothing.
    """
    listed = F.array(*[F.lit(g) for g in genres])
    hits = F.filter(listed, lambda g: has_genre("genres", g))
    cols = [c for c in movies.columns]
    return movies.select(F.explode(hits).alias(label), *cols)


def genre_matches(movies: DataFrame, genres=DEFAULT_GENRES) -> DataFrame:
    """``(genre, mid)`` pairs of the genre list and the catalogue."""
    return match_genres(movies.select("mid", "genres"), genres).select("genre", "mid")


def genre_top_movies_min_count(movies: DataFrame, ratings: DataFrame, least: int = 100, genres=DEFAULT_GENRES,
                               k: int = 10) -> DataFrame:
    """Best ``k`` movies per genre among those with at least ``least`` ratings, with their count."""
    scores = ratings.groupBy("mid").agg(F.avg("score").alias("score"), F.count("*").alias("count")).where(F.col("count") >= least)
    matched = match_genres(movies.select("mid", "genres").join(scores, "mid"), genres, label="genres_label")
    ranked = rank_within(matched, ["genres_label"], [F.col("score").desc(), F.col("mid")], k)
    return ranked.select(F.col("genres_label").alias("genres"), F.col("rank").cast("int"), "mid", "score", "count")


def genre_top_movies(movies: DataFrame, ratings: DataFrame, genres=DEFAULT_GENRES,
                     k: int = 10) -> DataFrame:
    """Best ``k`` rated catalogue movies per genre by mean score (ties: lower mid)."""
    scored = movies_with_scores(movies, average_scores(ratings))
    matched = match_genres(scored.select("mid", "genres", "avg"), genres, label="genres_label")
    ranked = rank_within(matched, ["genres_label"], [F.col("avg").desc(), F.col("mid")], k)
    return ranked.select(F.col("genres_label").alias("genres"), F.col("rank").cast("int"),
                         "mid", F.col("avg").alias("score"))


def register_sql(spark: SparkSession, ratings: DataFrame) -> None:
    """Expose ``ratings``, ``ratingOfMonth`` and ``changeDate`` to SQL users."""
    ratings.createOrReplaceTempView("ratings")
    spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION changeDate(seconds BIGINT) "
              f"RETURNS STRING RETURN {YEAR_MONTH_SQL}")
    spark.sql("CREATE OR REPLACE TEMPORARY VIEW ratingOfMonth AS "
              "SELECT mid, score, changeDate(timestamp) AS yearmonth FROM ratings")


MONTHLY_COUNTS_QUERY = ("SELECT yearmonth, mid, count(*) AS count "
                        "FROM ratingOfMonth GROUP BY yearmonth, mid")


def monthly_counts_sql(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Monthly counts answered through the registered SQL surface."""
    register_sql(spark, ratings)
    return spark.sql(MONTHLY_COUNTS_QUERY)


def approx_distinct_raters(ratings: DataFrame, log_size: int = 14) -> DataFrame:
    """Approximate number of distinct users per movie.

    Sketches merge map-side, so a movie with a tenth of all ratings costs one
    sketch per map task, and a movie with few ratings costs a few bytes.  With
    ``2 ** 14`` slots the standard error is below 1%, so a deviation of 5% is
    over five standard errors away.
    """
    return ratings.groupBy("mid").agg(F.hll_sketch_estimate(F.hll_sketch_agg("uid", log_size)).alias("approx_raters"))
