"""Real-time recommendation steps as batch queries over stored tables.

They read the rating messages as a table; the streaming job in
``filmrank.streaming`` runs the same operators per micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.operators import realtime as rt
from filmrank.plans import sql_text
from filmrank.session import materialize
from filmrank.sources.messages import parse_rating_events
from filmrank.sources.tables import load


def _events(spark, folder):
    """Valid rating events, one per message."""
    return parse_rating_events(load(spark, folder, "rating_messages")).drop("event_time")


def _edges(spark, folder):
    """Clean directed edges."""
    return rt.clean_edges(load(spark, folder, "movie_neighbours"))


def _ratings(spark, folder):
    return load(spark, folder, "movie_ratings")


def similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Stored neighbour lists flattened to one row per entry, as stored."""
    return rt.similarity_edges(load(spark, folder, "movie_neighbours"))


def strong_similarity_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Unique stored edges strictly above the 0.7 scoring threshold."""
    return rt.filter_similar(_edges(spark, folder), 0.7)


def latest_user_events(spark: SparkSession, folder: str) -> DataFrame:
    """Each streaming user's newest valid rating event."""
    return rt.latest_events(_events(spark, folder))


def recent_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's 20 newest ratings over stored ratings and rating events."""
    history = rt.rating_history(_ratings(spark, folder), _events(spark, folder))
    return rt.recent_ratings(history, 20)


def event_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The stored neighbours of the movie of each rating event."""
    return rt.event_neighbours(_events(spark, folder), _edges(spark, folder))


def unseen_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of each user's newest streamed movie that they have not rated."""
    events = materialize(_events(spark, folder))
    history = rt.rating_history(_ratings(spark, folder), events)
    return rt.unseen_neighbours(rt.latest_events(events), history, _edges(spark, folder))


def _parts(spark, folder):
    return rt.realtime_parts(materialize(_events(spark, folder)), _ratings(spark, folder), materialize(_edges(spark, folder)))


def top_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 strongest unseen neighbours of each user's newest streamed movie."""
    return _parts(spark, folder)["candidates"]


def candidate_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Each candidate paired with each of the user's 20 newest ratings and their edge weight."""
    return _parts(spark, folder)["evidence"]


def feedback_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per candidate, strongly similar recent ratings above 3 and at or below 3."""
    return rt.feedback_counts(_parts(spark, folder)["evidence"])


def priority_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Priority score of every candidate with strong evidence."""
    return rt.priority_scores(_parts(spark, folder)["evidence"])


def realtime_recs(spark: SparkSession, folder: str) -> DataFrame:
    """Ranked real-time recommendations of every user with a rating event."""
    return rt.realtime_recs(materialize(_events(spark, folder)), _ratings(spark, folder), materialize(_edges(spark, folder)))


def live_average_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Mean score per movie over stored ratings plus each valid rating event once."""
    scores = _ratings(spark, folder).select("mid", "score").unionByName(
        _events(spark, folder).select("mid", "score"))
    return scores.groupBy("mid").agg(F.count(F.lit(1)).alias("n"), F.avg("score").alias("avg"))


# Result SQL (DuckDB, views named as the stored tables) stating what the
# queries above return.
_RT = "WITH " + sql_text.REALTIME_CTE + "\n"
SIMILARITY_EDGES_SQL = """
SELECT mid, CAST(pos AS INT) AS pos, recs[pos].mid AS sim_mid, recs[pos].score AS sim
FROM (SELECT mid, recs, unnest(range(1, len(recs) + 1)) AS pos FROM movie_neighbours WHERE recs IS NOT NULL)"""
STRONG_SIMILARITY_EDGES_SQL = ("WITH " + sql_text.EDGES_CTE +
                               "\nSELECT mid, sim_mid, sim FROM edges WHERE sim > 0.7 AND NOT isnan(sim)")
LATEST_USER_EVENTS_SQL = _RT + 'SELECT uid, mid, score, "timestamp", kafka_partition, kafka_offset FROM latest'
RECENT_RATINGS_SQL = _RT + 'SELECT uid, CAST(rank AS INT) AS rank, mid, score, "timestamp" FROM recent'
EVENT_NEIGHBOURS_SQL = _RT + """SELECT v.kafka_partition, v.kafka_offset, v.uid, v.mid, e.sim_mid, e.sim
FROM events v JOIN edges e ON e.mid = v.mid"""
UNSEEN_NEIGHBOURS_SQL = _RT + "SELECT uid, sim_mid, sim FROM unseen"
TOP_CANDIDATES_SQL = _RT + "SELECT uid, CAST(rank AS INT) AS rank, mid, sim FROM candidates"
CANDIDATE_EVIDENCE_SQL = _RT + """SELECT uid, mid, CAST(recent_rank AS INT) AS recent_rank, rated_mid, score, sim
FROM evidence"""
FEEDBACK_COUNTS_SQL = _RT + """SELECT uid, mid, count_if(score > 3) AS pos, count_if(score <= 3) AS neg
FROM strong GROUP BY uid, mid"""
PRIORITY_SCORES_SQL = _RT + "SELECT uid, mid, score FROM priority"
REALTIME_RECS_SQL = _RT + "SELECT uid, rank, mid, score FROM ranked_recs"
LIVE_AVERAGE_SCORES_SQL = "WITH " + sql_text.MESSAGES_CTE + """
SELECT mid, count(*) AS n, avg(score) AS avg FROM (
  SELECT mid, score FROM movie_ratings UNION ALL SELECT mid, score FROM events) GROUP BY mid"""
