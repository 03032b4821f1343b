"""Jobs over whole stores of tables: moving one to another format, and merging new uploads into one."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmrank import schemas
from filmrank.operators.ownership import USER_TABLES, without_users
from filmrank.operators.profile import profile_tables
from filmrank.operators.tags import movie_tags
from filmrank.plans import ingest, sql_text
from filmrank.session import table_path, work_dir
from filmrank.sources import uploads
from filmrank.sources.tables import Store, load, read_documents, write_documents
from filmrank.streaming.tables import read_partitioned


class CopyError(RuntimeError):
    """A copied table doesn't hold what its source does."""


def store_copy_job(spark: SparkSession, folder: str | Store, store: Store | None = None) -> DataFrame:
    """Copy all tables to a store of another format (ORC by default), and profile the copy.

    Each table is written, replacing an earlier copy, and read back under its declared
    schema.  Returns a row for each table and column, see
    :func:`filmrank.operators.profile.profile_table`.  Raises :class:`CopyError` if the
    source has another profile.
    """
    store = store or Store(work_dir(spark, "copy"), "orc")
    source = {name: load(spark, folder, name) for name in schemas.TABLES}
    for name, df in source.items():
        store.write(df, name)
    copied = profile_tables({name: store.read(spark, name) for name in schemas.TABLES}).collect()
    wanted = profile_tables(source)
    changed = sorted({f"{r['table_name']}.{r['column_name']}" for r in set(copied) ^ set(wanted.collect())})
    if changed:
        raise CopyError(f"{store.folder}: changed in {', '.join(changed)}")
    return spark.createDataFrame(copied, wanted.schema)


#: Partition of a table's rows that were there before the first upload.
BEFORE = "stored"
UPLOADED_MOVIES = T.StructType([*schemas.UPLOAD_LINES.fields[:2], *schemas.MOVIES.fields])
POPULAR_DOCUMENTS = T.StructType([*ingest.DOCUMENT_SCHEMA.fields, T.StructField("count", T.LongType()), T.StructField("avg", T.DoubleType())])


def _take_over(df: DataFrame, store: Store, name: str) -> None:
    """Write a table's rows from before the first upload, once for each store."""
    spark, done = df.sparkSession, table_path(store.folder, f"taken_over/{name}")
    # the mark comes last, so a run that failed half way starts anew
    if read_partitioned(spark, done, "name string").first() is None:
        df.write.mode("overwrite").format(store.format).options(**store.write_options).save(f"{store.location(name)}/upload={BEFORE}")
        spark.createDataFrame([(name,)], "name string").write.mode("overwrite").parquet(done)


def _add_files(df: DataFrame, store: Store, name: str) -> None:
    """Add rows that have a file_name, in place of what the same files gave before."""
    (df.withColumn("upload", F.concat(F.lit("file:"), "file_name")).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("upload").format(store.format).options(**store.write_options).save(store.location(name)))


def merge_uploads(spark: SparkSession, lines: DataFrame, folder: str | Store, store: Store) -> DataFrame:
    """Merge uploaded lines into the catalogue, ratings and tags of ``store``; return a document for each movie.

    A new store first takes over the tables of ``folder``.  ``movie_ratings`` and
    ``user_tags`` are partitioned by uploaded file, and a file that is loaded again
    replaces its own partition.  So the work grows with the upload, not with the
    store, and a run that failed can be repeated.  ``movie_catalog`` is
    written whole: of all uploaded lines of a movie, the one with the highest file name
    and line number replaces the stored row.  Rejected lines go to ``quarantined_lines``.

    Documents hold the movie's fields, its tags, the count of its ratings and their mean.
    """
    lines = lines.dropDuplicates(["file_name", "line_no"]).persist()
    try:
        _take_over(load(spark, folder, "movie_ratings"), store, "movie_ratings")
        _take_over(load(spark, folder, "user_tags"), store, "user_tags")
        _take_over(load(spark, folder, "movie_catalog").select(F.lit("").alias("file_name"), F.lit(0).cast("bigint").alias("line_no"), "*"), store, "movie_versions")
        _add_files(uploads.parse_rating_lines(lines), store, "movie_ratings")
        _add_files(uploads.parse_tag_lines(lines), store, "user_tags")
        _add_files(uploads.parse_movie_lines(lines), store, "movie_versions")
        _add_files(uploads.malformed_lines(lines), store, "quarantined_lines")
    finally:
        lines.unpersist()
    versions = store.read(spark, "movie_versions", UPLOADED_MOVIES)
    newest = F.max_by(F.struct(*schemas.MOVIE_TEXT_COLUMNS), F.struct("file_name", "line_no")).alias("newest")
    store.write(versions.groupBy("mid").agg(newest).select("mid", "newest.*"), "movie_catalog")

    movies, ratings, tags = (store.read(spark, name) for name in ("movie_catalog", "movie_ratings", "user_tags"))
    popularity = ratings.groupBy("mid").agg(F.count("*").alias("count"), F.avg("score").alias("avg"))
    documents = movies.join(movie_tags(tags), "mid", "left").join(popularity, "mid", "left").withColumn("count", F.coalesce("count", F.lit(0)))
    location = table_path(store.folder, "movie_documents")
    write_documents(documents, location, "mid")
    return read_documents(spark, location, POPULAR_DOCUMENTS)


def store_update_job(spark: SparkSession, folder: str | Store, store: str | Store | None = None) -> DataFrame:
    """Merge the ``upload_lines`` of a folder into its catalogue, ratings and tags; see :func:`merge_uploads`.

    The updated tables are in ``store``, where all jobs can read them.
    """
    return merge_uploads(spark, load(spark, folder, "upload_lines"), folder, Store.of(store or work_dir(spark, "update")))


def remove_users(spark: SparkSession, users: DataFrame, folder: str | Store, store: str | Store | None = None) -> DataFrame:
    """Write the tables of ``folder`` to ``store`` without the rows of ``users`` (uid), and count what went.

    Returns ``(table_name, removed, kept)`` for each table that holds rows of users, see
    :func:`filmrank.operators.ownership.owners`.  Each write replaces the table that was there.

    ``store`` may be ``folder`` itself.  A table is then first written to the work folder without
    those rows, so a run that dies while it replaces the table loses nothing.  Lists and
    indexes that were made from the tables are replaced when their jobs run next.
    """
    source, store = Store.of(folder), Store.of(store or work_dir(spark, "removal"))
    staged, counts = Store(work_dir(spark, "kept")), []
    users = users.select("uid").distinct().persist()
    for name in USER_TABLES:
        before = source.read(spark, name).count()  # also checks the declared columns
        # all columns, so that tables which uploads were merged into keep their partitions
        kept = without_users(spark.read.format(source.format).options(**source.read_options).load(source.location(name)), name, users)
        if store.location(name) == source.location(name):
            staged.write(kept, name)
            kept = spark.read.schema(kept.schema).parquet(staged.location(name))
        writer = kept.write.mode("overwrite").format(store.format).options(**store.write_options)
        (writer.partitionBy("upload") if "upload" in kept.columns else writer).save(store.location(name))
        after = store.read(spark, name).count()
        counts.append((name, before - after, after))
    users.unpersist()
    return spark.createDataFrame(counts, "table_name string, removed bigint, kept bigint")


# Result SQL (DuckDB, views named as the stored tables) stating what the
# jobs above return.
def _profile_sql(table: str, column: T.StructField) -> str:
    items = f"coalesce(sum(len({column.name})), 0)" if isinstance(column.dataType, T.ArrayType) else "NULL"
    return (f"SELECT '{table}' AS table_name, '{column.name}' AS column_name, count(*) AS row_count, count(*) - count(\"{column.name}\") AS null_count, "
            f"count(DISTINCT \"{column.name}\") AS distinct_count, CAST({items} AS BIGINT) AS item_count FROM {table}")


STORE_COPY_JOB_SQL = "\nUNION ALL ".join(_profile_sql(table, column) for table, schema in schemas.TABLES.items() for column in schema.fields)
_FIELDS = ", ".join(schemas.MOVIE_TEXT_COLUMNS)
STORE_UPDATE_JOB_SQL = f"""
WITH uploaded AS (SELECT DISTINCT * FROM ({ingest.PARSE_MOVIE_LINES_SQL})),
versions AS (SELECT '' AS file_name, 0 AS line_no, mid, {_FIELDS} FROM movie_catalog
             UNION ALL SELECT file_name, line_no, mid, {_FIELDS} FROM uploaded),
movies AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY mid ORDER BY file_name DESC, line_no DESC) AS n FROM versions) WHERE n = 1),
ratings AS (SELECT mid, score FROM movie_ratings
            UNION ALL SELECT mid, score FROM (SELECT DISTINCT * FROM ({ingest.PARSE_RATING_LINES_SQL}))),
tags AS (SELECT mid, {sql_text.trim('tag')} AS tag FROM user_tags UNION SELECT mid, tag FROM ({ingest.PARSE_TAG_LINES_SQL})),
lists AS (SELECT mid, string_agg(tag, '|' ORDER BY tag) AS tags FROM tags WHERE tag <> '' GROUP BY mid),
popularity AS (SELECT mid, count(*) AS count, avg(score) AS avg FROM ratings GROUP BY mid)
SELECT m.mid, {', '.join(f'm.{c}' for c in schemas.MOVIE_TEXT_COLUMNS)}, l.tags, coalesce(p.count, 0) AS count, p.avg
FROM movies m LEFT JOIN lists l ON l.mid = m.mid LEFT JOIN popularity p ON p.mid = m.mid"""
