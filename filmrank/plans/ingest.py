"""Ingest of upload drops, tag lists, search documents and stored layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmrank import schemas
from filmrank.plans import sql_text
from filmrank.operators.tags import movie_tags, search_documents as build_documents
from filmrank.session import table_path, work_dir
from filmrank.sources import uploads
from filmrank.sources.lists import read_recent_ratings
from filmrank.sources.messages import malformed_messages as bad_messages, parse_rating_events
from filmrank.sources.tables import (assert_unique, load, read_documents, write_clustered,
                                     write_documents, write_table)

DOCUMENT_SCHEMA = T.StructType(schemas.MOVIES.fields + [T.StructField("tags", T.StringType())])


def _lines(spark, folder):
    return load(spark, folder, "upload_lines")


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed movie rows of uploaded ``movies.csv`` lines."""
    return uploads.parse_movie_lines(_lines(spark, folder))


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating rows of uploaded ``ratings.csv`` lines."""
    return uploads.parse_rating_lines(_lines(spark, folder))


def parse_tag_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tag rows of uploaded ``tags.csv`` lines."""
    return uploads.parse_tag_lines(_lines(spark, folder))


def malformed_lines(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rejected upload lines, written to a quarantine table and returned."""
    location = table_path(store or work_dir(spark, "quarantine"), "quarantined_lines")
    write_table(uploads.malformed_lines(_lines(spark, folder)), location)
    return spark.read.parquet(location)


def parse_rating_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rating events of the stored messages, once per partition and offset."""
    return parse_rating_events(load(spark, folder, "rating_messages"))


def malformed_messages(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Messages that are not rating events, written to a quarantine table and returned."""
    location = table_path(store or work_dir(spark, "quarantine"), "quarantined_messages")
    write_table(bad_messages(load(spark, folder, "rating_messages")), location)
    return spark.read.parquet(location)


def recent_ratings_from_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's first 20 exported recent ratings as typed rows."""
    return read_recent_ratings(load(spark, folder, "recent_lists"), 20)


def movie_tag_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Each tagged movie's distinct tags, sorted and pipe-joined."""
    return movie_tags(load(spark, folder, "user_tags"))


def search_documents(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Export one search document per catalogue movie; return the export."""
    docs = build_documents(load(spark, folder, "movie_catalog"), load(spark, folder, "user_tags"))
    location = table_path(store or work_dir(spark, "search"), "movie_documents")
    write_documents(docs, location, "mid")
    return read_documents(spark, location, DOCUMENT_SCHEMA)


def movie_recs_lookup(spark: SparkSession, folder: str, mid: int | None = None, store: str | None = None) -> DataFrame:
    """The stored list of similar movies of one movie, read from a table laid out by movie.

    The lookup filters on ``mid``, so it skips the files that can't hold it.
    Without a ``mid`` it is for the most rated movie that has a list.
    """
    location = table_path(store or work_dir(spark, "neighbours"), "neighbours_by_movie")
    neighbours = load(spark, folder, "movie_neighbours")
    write_clustered(neighbours, location, ["mid"], num_files=max(8, neighbours.rdd.getNumPartitions()))
    if mid is None:
        listed = neighbours.where(F.size("recs") > 0).select("mid")
        top = (load(spark, folder, "movie_ratings").groupBy("mid").count().join(listed, "mid", "left_semi")
               .orderBy(F.desc("count"), "mid").first())
        mid = top["mid"] if top else None
    return spark.read.schema(neighbours.schema).parquet(location).where(F.col("mid") == F.lit(mid).cast("bigint"))


def ratings_clustered_by_user(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Rewrite stored ratings in files of increasing, disjoint uid ranges."""
    location = table_path(store or work_dir(spark, "clustered"), "ratings_by_user")
    write_clustered(load(spark, folder, "movie_ratings"), location, ["uid"], ["timestamp"])
    return spark.read.parquet(location)


def load_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Ingest an upload drop into typed tables and export its search documents.

    Writes ``movies``, ``ratings``, ``tags`` and ``quarantined_lines`` into
    ``store`` and exports one document per uploaded movie (``movie_documents``),
    each replacing the previous version.  A movie id parsed twice is an
    error.  The drop is the ``upload_lines`` table of ``folder``.
    """
    return load_lines(spark, _lines(spark, folder), store or work_dir(spark, "load"))


def load_files_job(spark: SparkSession, drop: str, store: str | None = None) -> DataFrame:
    """:func:`load_job` for a folder of raw ``movies.csv``/``ratings.csv``/``tags.csv`` files."""
    lines = uploads.read_upload_lines(spark, f"{drop.rstrip('/')}/*.csv")
    return load_lines(spark, lines, store or work_dir(spark, "load"))


def load_lines(spark: SparkSession, upload: DataFrame, store: str) -> DataFrame:
    """The load job over ``(file_name, line_no, line)`` rows of a drop.

    The lines are cached for the four passes over them.
    """
    lines = upload.persist()
    try:
        movies = uploads.parse_movie_lines(lines).drop("file_name", "line_no")
        ratings = uploads.parse_rating_lines(lines).drop("file_name", "line_no")
        tags = uploads.parse_tag_lines(lines).drop("file_name", "line_no")
        assert_unique(movies, "mid", "uploaded movies")
        write_table(movies, table_path(store, "movies"))
        write_table(ratings, table_path(store, "ratings"))
        write_table(tags, table_path(store, "tags"))
        write_table(uploads.malformed_lines(lines), table_path(store, "quarantined_lines"))
    finally:
        lines.unpersist()
    stored_movies = spark.read.parquet(table_path(store, "movies"))
    stored_tags = spark.read.parquet(table_path(store, "tags"))
    docs = build_documents(stored_movies, stored_tags)
    location = table_path(store, "movie_documents")
    write_documents(docs, location, "mid")
    return read_documents(spark, location, DOCUMENT_SCHEMA)


# Result SQL (DuckDB, views named as the stored tables) stating what the
# queries above return.
_KIND = "regexp_extract(file_name, '([^/\\\\]*)$', 1)"
_MOVIE_FIELDS = f"""
SELECT file_name, line_no, line, len(p) AS n, {sql_text.integer(sql_text.field('p', 1))} AS mid,
       {', '.join(f"{sql_text.field('p', i + 2)} AS {c}" for i, c in enumerate(schemas.MOVIE_TEXT_COLUMNS))}
FROM (SELECT *, string_split(line, '^') AS p FROM upload_lines WHERE {_KIND} = 'movies.csv')"""
_RATING_FIELDS = f"""
SELECT file_name, line_no, line, len(p) AS n, {sql_text.integer(sql_text.field('p', 1))} AS uid,
       {sql_text.integer(sql_text.field('p', 2))} AS mid, {sql_text.decimal(sql_text.field('p', 3))} AS score,
       {sql_text.integer(sql_text.field('p', 4))} AS "timestamp"
FROM (SELECT *, string_split(line, ',') AS p FROM upload_lines WHERE {_KIND} = 'ratings.csv')"""
_TAG_FIELDS = f"""
SELECT file_name, line_no, line, len(p) AS n, {sql_text.integer(sql_text.field('p', 1))} AS uid,
       {sql_text.integer(sql_text.field('p', 2))} AS mid, {sql_text.field('p', 3)} AS tag,
       {sql_text.integer(sql_text.field('p', 4))} AS "timestamp"
FROM (SELECT *, string_split(line, ',') AS p FROM upload_lines WHERE {_KIND} = 'tags.csv')"""
_MOVIE_REASON = """CASE WHEN line IS NULL THEN 'null line' WHEN n < 10 THEN 'fewer than 10 fields'
  WHEN mid IS NULL THEN 'mid is not an integer' END"""
_RATING_REASON = """CASE WHEN line IS NULL THEN 'null line' WHEN n < 4 THEN 'fewer than 4 fields'
  WHEN uid IS NULL THEN 'uid is not an integer' WHEN mid IS NULL THEN 'mid is not an integer'
  WHEN score IS NULL THEN 'score is not a decimal number'
  WHEN "timestamp" IS NULL THEN 'timestamp is not an integer' END"""
_TAG_REASON = """CASE WHEN line IS NULL THEN 'null line' WHEN n < 4 THEN 'fewer than 4 fields'
  WHEN uid IS NULL THEN 'uid is not an integer' WHEN mid IS NULL THEN 'mid is not an integer'
  WHEN "timestamp" IS NULL THEN 'timestamp is not an integer' END"""

PARSE_MOVIE_LINES_SQL = (f"SELECT file_name, line_no, mid, {', '.join(schemas.MOVIE_TEXT_COLUMNS)} "
                         f"FROM ({_MOVIE_FIELDS}) WHERE ({_MOVIE_REASON}) IS NULL")
PARSE_RATING_LINES_SQL = (f'SELECT file_name, line_no, uid, mid, score, "timestamp" '
                          f"FROM ({_RATING_FIELDS}) WHERE ({_RATING_REASON}) IS NULL")
PARSE_TAG_LINES_SQL = (f'SELECT file_name, line_no, uid, mid, tag, "timestamp" '
                       f"FROM ({_TAG_FIELDS}) WHERE ({_TAG_REASON}) IS NULL")
MALFORMED_LINES_SQL = f"""
SELECT * FROM (
  SELECT file_name, line_no, line, {_MOVIE_REASON} AS reason FROM ({_MOVIE_FIELDS})
  UNION ALL SELECT file_name, line_no, line, {_RATING_REASON} AS reason FROM ({_RATING_FIELDS})
  UNION ALL SELECT file_name, line_no, line, {_TAG_REASON} AS reason FROM ({_TAG_FIELDS})
) WHERE reason IS NOT NULL
UNION ALL
SELECT file_name, line_no, line, 'unknown file kind' AS reason FROM upload_lines
WHERE {_KIND} NOT IN ('movies.csv', 'ratings.csv', 'tags.csv') OR file_name IS NULL"""

PARSE_RATING_MESSAGES_SQL = f"""
WITH {sql_text.MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, uid, mid, score, "timestamp", to_timestamp("timestamp") AS event_time
FROM events"""
MALFORMED_MESSAGES_SQL = f"""
WITH {sql_text.MESSAGES_CTE}
SELECT kafka_partition, kafka_offset, msg_value, kafka_timestamp FROM msg_fields
WHERE NOT (msg_value IS NOT NULL AND n >= 4 AND uid IS NOT NULL AND mid IS NOT NULL
           AND score IS NOT NULL AND "timestamp" IS NOT NULL)"""

RECENT_RATINGS_FROM_LISTS_SQL = f"""
WITH items AS (
  SELECT CAST(regexp_extract(list_key, '^uid:([0-9]+)$', 1) AS BIGINT) AS uid,
         CAST(pos AS INT) AS pos, items[pos] AS item
  FROM (SELECT list_key, items, unnest(range(1, least(len(items), 20) + 1)) AS pos FROM recent_lists
        WHERE regexp_full_match(list_key, 'uid:[0-9]+') AND items IS NOT NULL)
), parts AS (
  SELECT uid, pos, CASE WHEN strpos(item, ':') > 0 THEN {sql_text.trim("split_part(item, ':', 1)")} END AS m,
         CASE WHEN strpos(item, ':') > 0 THEN {sql_text.trim("substr(item, strpos(item, ':') + 1)")} END AS s
  FROM items
)
SELECT uid, pos, {sql_text.integer('m')} AS mid, {sql_text.decimal('s')} AS score FROM parts
WHERE {sql_text.integer('m')} IS NOT NULL AND {sql_text.decimal('s')} IS NOT NULL"""

MOVIE_TAG_LISTS_SQL = f"""
SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (
  SELECT DISTINCT mid, {sql_text.trim('tag')} AS tag FROM user_tags WHERE tag IS NOT NULL
) WHERE tag <> '' GROUP BY mid"""
SEARCH_DOCUMENTS_SQL = f"""
SELECT c.mid, c.name, c.descri, c.timelong, c.issue, c.shoot, c.language, c.genres, c.actors, c.directors, t.tags
FROM movie_catalog c LEFT JOIN ({MOVIE_TAG_LISTS_SQL}) t ON t.mid = c.mid"""
RATINGS_CLUSTERED_BY_USER_SQL = 'SELECT uid, mid, score, "timestamp" FROM movie_ratings'
LOAD_JOB_SQL = f"""
WITH movies AS ({PARSE_MOVIE_LINES_SQL}),
tags AS ({PARSE_TAG_LINES_SQL}),
lists AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM (SELECT DISTINCT mid, tag FROM tags)
          WHERE tag <> '' GROUP BY mid)
SELECT m.mid, m.name, m.descri, m.timelong, m.issue, m.shoot, m.language, m.genres, m.actors, m.directors, l.tags
FROM movies m LEFT JOIN lists l ON l.mid = m.mid"""
MOVIE_RECS_LOOKUP_SQL = """
SELECT mid, recs FROM movie_neighbours WHERE mid = (
  SELECT r.mid FROM movie_ratings r WHERE r.mid IN (SELECT mid FROM movie_neighbours WHERE len(recs) > 0)
  GROUP BY r.mid ORDER BY count(*) DESC, r.mid LIMIT 1)"""
