"""Popularity statistics over a folder of stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.operators import statistics as st
from filmrank.plans import sql_text
from filmrank.operators.ranking import flatten_recs, nest_recs, rank_within
from filmrank.session import materialize, table_path, work_dir
from filmrank.sources.tables import load, write_table


def _ratings(spark, folder):
    return load(spark, folder, "movie_ratings")


def _movies(spark, folder):
    return load(spark, folder, "movie_catalog")


def distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Every user with at least one stored rating."""
    return st.distinct_ids(_ratings(spark, folder), "uid")


def distinct_rated_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Every movie with at least one stored rating, catalogued or not."""
    return st.distinct_ids(_ratings(spark, folder), "mid")


def rating_triples(spark: SparkSession, folder: str) -> DataFrame:
    """Stored ratings as ``(uid, mid, score)`` training triples."""
    return st.rating_triples(_ratings(spark, folder))


def rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored ratings per movie."""
    return st.rating_counts(_ratings(spark, folder))


def rating_months(spark: SparkSession, folder: str) -> DataFrame:
    """Each stored rating with its UTC calendar month."""
    return st.ratings_by_month(_ratings(spark, folder))


def monthly_rating_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Number of stored ratings per month and movie."""
    return st.monthly_rating_counts(_ratings(spark, folder))


def monthly_leaderboard(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Movies ranked within each month by rating count, written in month and rank order."""
    board = st.monthly_leaderboard(_ratings(spark, folder))
    location = table_path(store or work_dir(spark, "monthly_leaderboard"), "monthly_leaderboard")
    write_table(board, location)
    return spark.read.parquet(location)


def average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean stored score per movie."""
    return st.average_scores(_ratings(spark, folder))


def score_sum_count_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Sum and count of stored scores per movie."""
    return st.score_sum_count(_ratings(spark, folder))


def movies_with_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movies with their mean score; unrated ones drop out."""
    return st.movies_with_scores(_movies(spark, folder), st.average_scores(_ratings(spark, folder)))


def genre_matches(spark: SparkSession, folder: str) -> DataFrame:
    """``(genre, mid)`` for the default genre list by substring match."""
    return st.genre_matches(_movies(spark, folder))


def genre_top_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Best 10 rated movies per genre of the default list."""
    return st.genre_top_movies(_movies(spark, folder), _ratings(spark, folder))


def genre_top_movies_min_count(spark: SparkSession, folder: str) -> DataFrame:
    """Best 10 movies per genre among those with 100 ratings or more, so that a few ratings can't top a genre."""
    return st.genre_top_movies_min_count(_movies(spark, folder), _ratings(spark, folder))


def sql_rating_views(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly counts answered in SQL over the registered views and function."""
    return st.monthly_counts_sql(spark, _ratings(spark, folder))


def catalog_typed_read(spark: SparkSession, folder: str) -> DataFrame:
    """The stored catalogue under its declared schema (fails on drift)."""
    return load(spark, folder, "movie_catalog")


def genre_top_lists(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """The genre top-10 as stored: one ordered ``(mid, score)`` list per genre."""
    top = st.genre_top_movies(_movies(spark, folder), _ratings(spark, folder))
    location = table_path(store or work_dir(spark, "genre_lists"), "genre_top_movies")
    write_table(nest_recs(top, "genres"), location)
    return spark.read.parquet(location)


def statistics_job(spark: SparkSession, folder: str, store: str | None = None,
                   genres=st.DEFAULT_GENRES) -> DataFrame:
    """Write the four popularity tables; return the genre top-10 rows.

    Writes ``rating_counts``, ``monthly_rating_counts``, ``average_scores``
    and ``genre_top_movies`` (one nested ranked list per genre) into
    ``store``, each replacing its previous version.
    """
    store = store or work_dir(spark, "statistics")
    ratings = _ratings(spark, folder)
    movies = _movies(spark, folder)
    averages_location = table_path(store, "average_scores")
    # counts and means per movie come from one scan and one aggregate
    per_movie = materialize(ratings.groupBy("mid").agg(F.count(F.lit(1)).alias("count"),
                                                       F.avg("score").alias("avg")))
    write_table(per_movie.select("mid", "count"), table_path(store, "rating_counts"))
    write_table(per_movie.select("mid", "avg"), averages_location)
    write_table(st.monthly_rating_counts(ratings), table_path(store, "monthly_rating_counts"))
    # the stored averages feed the genre ranking, so ratings are aggregated once
    averages = spark.read.parquet(averages_location)
    scored = st.movies_with_scores(movies, averages)
    matched = st.match_genres(scored.select("mid", "genres", "avg"), genres, label="genre_label")
    ranked = rank_within(matched, ["genre_label"], [F.col("avg").desc(), F.col("mid")], 10)
    top = ranked.select(F.col("genre_label").alias("genres"), F.col("rank").cast("int"), "mid",
                        F.col("avg").alias("score"))
    top_location = table_path(store, "genre_top_movies")
    write_table(nest_recs(top, "genres"), top_location)
    return flatten_recs(spark.read.parquet(top_location), "genres").select(
        "genres", "rank", "mid", "score")


def approx_distinct_raters(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct raters per movie (HyperLogLog++, 1% standard error)."""
    return st.approx_distinct_raters(_ratings(spark, folder))


# Result SQL (DuckDB, views named as the stored tables) stating what the
# queries above return.
DISTINCT_RATERS_SQL = "SELECT DISTINCT uid FROM movie_ratings"
DISTINCT_RATED_MOVIES_SQL = "SELECT DISTINCT mid FROM movie_ratings"
RATING_TRIPLES_SQL = "SELECT uid, mid, score FROM movie_ratings"
RATING_COUNTS_SQL = "SELECT mid, count(*) AS count FROM movie_ratings GROUP BY mid"
RATING_MONTHS_SQL = f'SELECT mid, score, {sql_text.year_month("timestamp")} AS yearmonth FROM movie_ratings'
MONTHLY_RATING_COUNTS_SQL = (f'SELECT {sql_text.year_month("timestamp")} AS yearmonth, mid, count(*) AS count '
                             f'FROM movie_ratings GROUP BY 1, 2')
MONTHLY_LEADERBOARD_SQL = f"""
SELECT yearmonth, mid, count,
       CAST(row_number() OVER (PARTITION BY yearmonth ORDER BY count DESC, mid) AS INT) AS rank
FROM ({MONTHLY_RATING_COUNTS_SQL})"""
SQL_RATING_VIEWS_SQL = MONTHLY_RATING_COUNTS_SQL
AVERAGE_SCORES_SQL = "SELECT mid, avg(score) AS avg FROM movie_ratings GROUP BY mid"
SCORE_SUM_COUNT_BY_MOVIE_SQL = "SELECT mid, sum(score) AS score_sum, count(*) AS n FROM movie_ratings GROUP BY mid"
MOVIES_WITH_SCORES_SQL = f"""
SELECT c.mid, c.name, c.genres, a.avg FROM movie_catalog c JOIN ({AVERAGE_SCORES_SQL}) a ON a.mid = c.mid"""
GENRE_LIST_SQL = ("SELECT * FROM (VALUES ('Action'), ('Adventure'), ('Animation'), ('Comedy'), ('Crime'), "
                  "('Documentary'), ('Drama')) AS g(genre)")
GENRE_MATCHES_SQL = f"""
SELECT g.genre, c.mid FROM movie_catalog c JOIN ({GENRE_LIST_SQL}) g
  ON length(c.genres) > 0 AND contains(lower(c.genres), lower(g.genre))"""
GENRE_TOP_MOVIES_SQL = f"""
SELECT genres, rank, mid, score FROM (
  SELECT g.genre AS genres, m.mid, m.avg AS score,
         CAST(row_number() OVER (PARTITION BY g.genre ORDER BY m.avg DESC, m.mid) AS INT) AS rank
  FROM ({MOVIES_WITH_SCORES_SQL}) m JOIN ({GENRE_LIST_SQL}) g
    ON length(m.genres) > 0 AND contains(lower(m.genres), lower(g.genre))
) WHERE rank <= 10"""
GENRE_TOP_MOVIES_MIN_COUNT_SQL = f"""
SELECT genres, CAST(rank AS INT) AS rank, mid, score, count FROM (
  SELECT g.genre AS genres, m.mid, r.score, r.count, row_number() OVER (PARTITION BY g.genre ORDER BY r.score DESC, m.mid) AS rank
  FROM movie_catalog m JOIN (SELECT mid, avg(score) AS score, count(*) AS count FROM movie_ratings GROUP BY mid HAVING count(*) >= 100) r USING (mid)
  JOIN ({GENRE_LIST_SQL}) g ON contains(lower(m.genres), lower(g.genre))
) WHERE rank <= 10"""
STATISTICS_JOB_SQL = GENRE_TOP_MOVIES_SQL
CATALOG_TYPED_READ_SQL = ("SELECT mid, name, descri, timelong, issue, shoot, language, genres, actors, directors "
                          "FROM movie_catalog")
GENRE_TOP_LISTS_SQL = sql_text.nested(f"({GENRE_TOP_MOVIES_SQL})", "genres")
