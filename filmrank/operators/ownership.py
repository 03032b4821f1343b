"""Which user each stored row belongs to."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmrank.functions.text import clean_text, field, integer_value, split_fields
from filmrank.sources.uploads import RATINGS_FILE, TAGS_FILE, base_name

#: The tables that hold rows of users.
USER_TABLES = ("movie_ratings", "user_tags", "user_factors", "recent_lists", "rating_messages", "upload_lines")


def owners(name: str) -> list[Column]:
    """The user ids in a row of table ``name``; null where none can be read.

    Ids are also read from malformed lines and messages, and from keys that other
    jobs ignore.
    """
    if name == "recent_lists":
        return [integer_value(clean_text(F.regexp_extract("list_key", r"(?s)^\s*(?:uid|user):(.*)", 1)))]
    if name == "rating_messages":
        return [integer_value(clean_text("msg_key")), integer_value(field(split_fields("msg_value", "|"), 0))]
    if name == "upload_lines":
        return [F.when(base_name("file_name").isin(RATINGS_FILE, TAGS_FILE), integer_value(field(split_fields("line", ","), 0)))]
    return [F.col("uid")]


def without_users(rows: DataFrame, name: str, users: DataFrame) -> DataFrame:
    """The rows of table ``name`` in which no uid of ``users`` stands, unchanged."""
    listed = users.select(F.col("uid").alias("listed_uid"))
    return reduce(lambda kept, owner: kept.join(listed, owner == F.col("listed_uid"), "left_anti"), owners(name), rows)
