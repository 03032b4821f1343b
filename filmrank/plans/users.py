"""Jobs that keep what is stored for each user current: lists to show and model vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.operators import collaborative as cf
from filmrank.operators import realtime as rt
from filmrank.operators.fold_in import fold_in
from filmrank.operators.ranking import nest_recs
from filmrank.operators.serving import serving_lists
from filmrank.plans import sql_text
from filmrank.plans.offline import USER_RECS_SQL
from filmrank.session import materialize, table_path, work_dir
from filmrank.sources.messages import MESSAGE_ID, parse_rating_events
from filmrank.sources.tables import Store, load, write_table


def serving_lists_job(spark: SparkSession, folder: str | Store, store: str | None = None) -> DataFrame:
    """One list of 20 unseen movies for every user: live recommendations, then the model's, then popular movies.

    Writes ``serving_lists`` with an ordered list of mid and source per user, and returns it as
    ``(uid, rank, mid, source)``.
    """
    ratings, movies = load(spark, folder, "movie_ratings"), load(spark, folder, "movie_catalog")
    events = materialize(parse_rating_events(load(spark, folder, "rating_messages")).drop("event_time"))
    factors = cf.rated_users_and_movies(ratings, load(spark, folder, "user_factors"), load(spark, folder, "movie_factors"))
    sources = {"live": rt.realtime_recs(events, ratings, materialize(rt.clean_edges(load(spark, folder, "movie_neighbours")))),
               "model": cf.user_recs(*factors, 20)}
    seen = ratings.select("uid", "mid").unionByName(events.select("uid", "mid"))
    lists = serving_lists(materialize(seen.select("uid").distinct()), sources, ratings, seen, movies)
    ordered = F.array_sort(F.collect_list(F.struct("rank", "mid", "source")))
    location = table_path(store or work_dir(spark, "serving"), "serving_lists")
    write_table(lists.groupBy("uid").agg(F.transform(ordered, lambda e: F.struct(e["mid"].alias("mid"), e["source"].alias("source"))).alias("movies")), location)
    return spark.read.parquet(location).select("uid", F.posexplode("movies").alias("place", "movie")).select(
        "uid", (F.col("place") + 1).alias("rank"), "movie.mid", "movie.source")


def user_refresh_job(spark: SparkSession, folder: str | Store, store: str | None = None) -> DataFrame:
    """Fit new and newly active users to the stored model's movies, and list the 20 best movies of each.

    Refreshed are the users of the rating stream and those with ratings but no vector.  Writes
    ``user_factors`` of all users and ``user_recs`` of the refreshed ones, and returns the
    lists as ``(uid, rank, mid, score)``.
    """
    store = Store(store or work_dir(spark, "user_refresh"))
    ratings, users, movies = (load(spark, folder, name) for name in ("movie_ratings", "user_factors", "movie_factors"))
    messages = load(spark, folder, "rating_messages").dropDuplicates(["topic", *MESSAGE_ID])
    events = materialize(parse_rating_events(messages, dedupe=False).select("uid", "mid", "score"))
    refreshed = events.select("uid").unionByName(ratings.select("uid").join(users, "uid", "left_anti")).distinct()
    history = ratings.select("uid", "mid", "score").unionByName(events).join(refreshed, "uid", "left_semi")
    fitted = materialize(fold_in(history, movies))
    recs = materialize(cf.user_recs(fitted, movies.join(ratings, "mid", "left_semi"), 20))
    store.write(users.join(fitted, "uid", "left_anti").unionByName(fitted), "user_factors")
    write_table(nest_recs(recs, "uid"), store.location("user_recs"))
    return recs


# Result SQL (DuckDB, views named as the stored tables) stating what the
# lists to show hold.
SERVING_LISTS_JOB_SQL = f"""
WITH {sql_text.REALTIME_CTE},
popular AS (SELECT mid, row_number() OVER (ORDER BY count(*) DESC, mid) AS rank FROM movie_ratings GROUP BY mid),
listed AS (
  SELECT uid, mid, 0 AS list, rank FROM ranked_recs UNION ALL SELECT uid, mid, 1, rank FROM ({USER_RECS_SQL})
  UNION ALL SELECT uid, mid, 2, rank FROM (SELECT DISTINCT uid FROM history) CROSS JOIN popular),
firsts AS (
  SELECT uid, mid, min({{'list': list, 'rank': rank}}) AS place FROM listed l
  WHERE mid IN (SELECT mid FROM movie_catalog) AND NOT EXISTS (SELECT 1 FROM history h WHERE h.uid = l.uid AND h.mid = l.mid) GROUP BY uid, mid)
SELECT uid, CAST(rank AS INT) AS rank, mid, ['live', 'model', 'popular'][place.list + 1] AS source
FROM (SELECT *, row_number() OVER (PARTITION BY uid ORDER BY place) AS rank FROM firsts) WHERE rank <= 20"""
