"""User tags: per-movie tag lists and search documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.functions.text import clean_text


def movie_tags(tags: DataFrame) -> DataFrame:
    """``(mid, tags)``: each movie's distinct trimmed tags, sorted and pipe-joined.

    Tags compare case-sensitively by code point; null and blank tags are
    ignored.  Distinct ``(mid, tag)`` pairs are found first by a grouped
    aggregate (combined map-side), so repeated taggings of a hot movie
    shrink before the list is built; sorting is binary, i.e. by code point.
    """
    cleaned = tags.select("mid", clean_text(F.col("tag")).alias("tag")).where(
        F.col("tag").isNotNull() & (F.length("tag") > 0))
    distinct = cleaned.distinct()
    return distinct.groupBy("mid").agg(
        F.concat_ws("|", F.array_sort(F.collect_list("tag"))).alias("tags"))


def movies_with_tags(movies: DataFrame, tag_lists: DataFrame) -> DataFrame:
    """Every movie with its tag list, null when it has none."""
    return movies.join(tag_lists, "mid", "left")


def search_documents(movies: DataFrame, tags: DataFrame) -> DataFrame:
    """One search document per movie: its columns plus its tag list.

    Tags of movies outside ``movies`` are dropped before the lists are
    built (a semi-join on the movie ids).
    """
    known = tags.join(movies.select("mid"), "mid", "left_semi")
    return movies_with_tags(movies, movie_tags(known))
