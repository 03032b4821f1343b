"""Ingest of raw upload lines: catalogue, rating and tag files.

An upload drop is a set of text files already split into lines, as
``(file_name, line_no, line)`` rows.  A file's kind is its base name.
Each kind has a positional format with no quoting: movies use ``^`` and 10
fields, ratings and tags use ``,`` and 4 fields.  Extra fields are ignored;
lines that fail their rule are quarantined with a reason, so every line ends
up in exactly one typed table or in the quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmrank.functions.text import decimal_value, field, integer_value, split_fields
from filmrank.schemas import MOVIE_TEXT_COLUMNS

MOVIES_FILE = "movies.csv"
RATINGS_FILE = "ratings.csv"
TAGS_FILE = "tags.csv"


def base_name(file_name) -> Column:
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.regexp_extract(c, r"([^/\\]*)$", 1)


def _of_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.where(base_name("file_name") == kind)


def _movie_fields(lines: DataFrame) -> DataFrame:
    parts = split_fields(F.col("line"), "^")
    return lines.select(
        "file_name", "line_no", "line",
        F.size(parts).alias("_n"),
        field(parts, 0).alias("_mid"),
        *[field(parts, i + 1).alias(c) for i, c in enumerate(MOVIE_TEXT_COLUMNS)],
    ).withColumn("mid", integer_value(F.col("_mid")))


def _movie_reason() -> Column:
    return (F.when(F.col("line").isNull(), "null line")
             .when(F.col("_n") < 10, "fewer than 10 fields")
             .when(F.col("mid").isNull(), "mid is not an integer"))


def _rating_fields(lines: DataFrame) -> DataFrame:
    parts = split_fields(F.col("line"), ",")
    return lines.select(
        "file_name", "line_no", "line", F.size(parts).alias("_n"),
        integer_value(field(parts, 0)).alias("uid"),
        integer_value(field(parts, 1)).alias("mid"),
        decimal_value(field(parts, 2)).alias("score"),
        integer_value(field(parts, 3)).alias("timestamp"),
    )


def _rating_reason() -> Column:
    return (F.when(F.col("line").isNull(), "null line")
             .when(F.col("_n") < 4, "fewer than 4 fields")
             .when(F.col("uid").isNull(), "uid is not an integer")
             .when(F.col("mid").isNull(), "mid is not an integer")
             .when(F.col("score").isNull(), "score is not a decimal number")
             .when(F.col("timestamp").isNull(), "timestamp is not an integer"))


def _tag_fields(lines: DataFrame) -> DataFrame:
    parts = split_fields(F.col("line"), ",")
    return lines.select(
        "file_name", "line_no", "line", F.size(parts).alias("_n"),
        integer_value(field(parts, 0)).alias("uid"),
        integer_value(field(parts, 1)).alias("mid"),
        field(parts, 2).alias("tag"),
        integer_value(field(parts, 3)).alias("timestamp"),
    )


def _tag_reason() -> Column:
    return (F.when(F.col("line").isNull(), "null line")
             .when(F.col("_n") < 4, "fewer than 4 fields")
             .when(F.col("uid").isNull(), "uid is not an integer")
             .when(F.col("mid").isNull(), "mid is not an integer")
             .when(F.col("timestamp").isNull(), "timestamp is not an integer"))


def parse_movie_lines(lines: DataFrame) -> DataFrame:
    """Typed movie rows of the accepted lines of ``movies.csv`` files."""
    parsed = _movie_fields(_of_kind(lines, MOVIES_FILE))
    return parsed.where(_movie_reason().isNull()).select(
        "file_name", "line_no", "mid", *MOVIE_TEXT_COLUMNS)


def parse_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed rating rows of the accepted lines of ``ratings.csv`` files."""
    parsed = _rating_fields(_of_kind(lines, RATINGS_FILE))
    return parsed.where(_rating_reason().isNull()).select(
        "file_name", "line_no", "uid", "mid", "score", "timestamp")


def parse_tag_lines(lines: DataFrame) -> DataFrame:
    """Typed tag rows of the accepted lines of ``tags.csv`` files."""
    parsed = _tag_fields(_of_kind(lines, TAGS_FILE))
    return parsed.where(_tag_reason().isNull()).select(
        "file_name", "line_no", "uid", "mid", "tag", "timestamp")


def _line_reason(kind: Column, line: Column) -> Column:
    """Why a line fails its file kind's rule; null when it is accepted."""
    caret = split_fields(line, "^")
    comma = split_fields(line, ",")
    movie = (F.when(F.size(caret) < 10, "fewer than 10 fields")
              .when(integer_value(field(caret, 0)).isNull(), "mid is not an integer"))
    common = (F.when(F.size(comma) < 4, "fewer than 4 fields")
               .when(integer_value(field(comma, 0)).isNull(), "uid is not an integer")
               .when(integer_value(field(comma, 1)).isNull(), "mid is not an integer"))
    rating = F.coalesce(common, F.when(decimal_value(field(comma, 2)).isNull(), "score is not a decimal number"),
                        F.when(integer_value(field(comma, 3)).isNull(), "timestamp is not an integer"))
    tag = F.coalesce(common, F.when(integer_value(field(comma, 3)).isNull(), "timestamp is not an integer"))
    return (F.when(kind == MOVIES_FILE, F.when(line.isNull(), "null line").otherwise(movie))
             .when(kind == RATINGS_FILE, F.when(line.isNull(), "null line").otherwise(rating))
             .when(kind == TAGS_FILE, F.when(line.isNull(), "null line").otherwise(tag))
             .otherwise("unknown file kind"))


def malformed_lines(lines: DataFrame) -> DataFrame:
    """Every line its file's rule rejects, with a reason, for quarantine.

    Lines of files of any other kind are listed too.  One pass over the
    lines: each line is checked under its own file kind's rule only.
    """
    kind = F.coalesce(base_name("file_name"), F.lit(""))
    return (lines.select("file_name", "line_no", "line", _line_reason(kind, F.col("line")).alias("reason"))
            .where(F.col("reason").isNotNull()))


class MalformedInputError(ValueError):
    """An input line broke its format under ``on_error="fail"``."""


def read_upload_lines(spark, path: str) -> DataFrame:
    """Raw text files as ``(file_name, line_no, line)`` rows, ``line_no`` from 1.

    Line numbers come from each line's position in its input split plus the
    line counts of the file's earlier splits (a table with one row per
    split, joined back), so numbering needs no per-file sort and no file is
    read by a single task.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("file_name"), F.col("value").alias("line"),
        F.spark_partition_id().alias("_split"), F.monotonically_increasing_id().alias("_pos"))
    splits = raw.groupBy("file_name", "_split").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("file_name", "_split", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return raw.join(offsets, ["file_name", "_split"]).select(
        "file_name", (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).alias("line_no"), "line")


def _with_kind(lines: DataFrame, kind: str) -> DataFrame:
    return lines.select("line_no", "line", F.concat(F.lit("input/"), F.lit(kind)).alias("file_name"))


def _checked(parsed: DataFrame, rejected: DataFrame, on_error: str) -> DataFrame:
    if on_error == "fail":
        bad = rejected.limit(1).collect()
        if bad:
            raise MalformedInputError(f"line {bad[0]['line_no']}: {bad[0]['reason']}: {bad[0]['line']!r}")
    elif on_error != "drop":
        raise ValueError("on_error must be 'fail' or 'drop'")
    return parsed.drop("file_name", "line_no")


def read_movies(spark, path: str, on_error: str = "fail") -> DataFrame:
    """Typed movies from caret-separated catalogue files (no header)."""
    lines = _with_kind(read_upload_lines(spark, path), MOVIES_FILE)
    return _checked(parse_movie_lines(lines), malformed_lines(lines), on_error)


def read_ratings(spark, path: str, on_error: str = "fail", header: bool = False) -> DataFrame:
    """Typed ratings from ``uid,mid,score,timestamp`` files."""
    lines = _with_kind(read_upload_lines(spark, path), RATINGS_FILE)
    if header:
        lines = lines.where(F.col("line_no") > 1)
    return _checked(parse_rating_lines(lines), malformed_lines(lines), on_error)


def read_tags(spark, path: str, on_error: str = "fail", header: bool = False) -> DataFrame:
    """Typed tags from ``uid,mid,tag,timestamp`` files."""
    lines = _with_kind(read_upload_lines(spark, path), TAGS_FILE)
    if header:
        lines = lines.where(F.col("line_no") > 1)
    return _checked(parse_tag_lines(lines), malformed_lines(lines), on_error)
