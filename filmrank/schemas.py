"""Declared schemas of the stored tables."""

from __future__ import annotations

from pyspark.sql import types as T

RECS = T.ArrayType(T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
]))

MOVIE_TEXT_COLUMNS = ["name", "descri", "timelong", "issue", "shoot", "language",
                      "genres", "actors", "directors"]

MOVIES = T.StructType([T.StructField("mid", T.LongType())]
                      + [T.StructField(c, T.StringType()) for c in MOVIE_TEXT_COLUMNS])

RATINGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

UPLOAD_LINES = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

RATING_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
    T.StructField("kafka_timestamp", T.TimestampType()),
])

RECENT_LISTS = T.StructType([
    T.StructField("list_key", T.StringType()),
    T.StructField("items", T.ArrayType(T.StringType())),
])

USER_FACTORS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

MOVIE_FACTORS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("features", T.ArrayType(T.DoubleType())),
])

MOVIE_NEIGHBOURS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("recs", RECS),
])

USER_RECS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("recs", RECS),
])

# Schemas of the stored input tables, by table name.
TABLES = {
    "movie_catalog": MOVIES,
    "movie_ratings": RATINGS,
    "user_tags": TAGS,
    "upload_lines": UPLOAD_LINES,
    "rating_messages": RATING_MESSAGES,
    "recent_lists": RECENT_LISTS,
    "user_factors": USER_FACTORS,
    "movie_factors": MOVIE_FACTORS,
    "movie_neighbours": MOVIE_NEIGHBOURS,
}
