"""Content-based recommendations from catalogue genres."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmrank.operators import content as ct
from filmrank.operators.similarity import neighbour_lists
from filmrank.session import table_path, work_dir
from filmrank.sources.tables import load, write_clustered, write_table


def _movies(spark, folder):
    return load(spark, folder, "movie_catalog")


def genre_text(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue genres with pipes turned into spaces."""
    return ct.genre_text(_movies(spark, folder))


def tokenize_genres(spark: SparkSession, folder: str) -> DataFrame:
    """One row per lower-cased genre token of each catalogue movie."""
    return ct.tokenize(_movies(spark, folder))


def genre_term_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Genre token counts per movie and hash bucket (50 buckets)."""
    return ct.term_frequencies(_movies(spark, folder), 50)


def genre_idf(spark: SparkSession, folder: str) -> DataFrame:
    """Inverse document frequency of each of the 50 buckets."""
    return ct.genre_idf(_movies(spark, folder), 50)


def content_features(spark: SparkSession, folder: str) -> DataFrame:
    """The 50-weight TF-IDF genre vector of every catalogue movie."""
    return ct.content_features(_movies(spark, folder), 50)


def content_similarities(spark: SparkSession, folder: str) -> DataFrame:
    """Catalogue movie pairs whose TF-IDF cosine is above 0.6."""
    return ct.content_similarities(_movies(spark, folder), 0.6, 50)


def content_neighbour_lists(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Each catalogue movie's content neighbours above 0.6 as one ordered list.

    The table the content job stores for lookup by mid: neighbours best
    first (cosine desc, then lower mid), uncapped; movies without a
    neighbour have no list.
    """
    lists = neighbour_lists(ct.content_similarities(_movies(spark, folder), 0.6, 50))
    location = table_path(store or work_dir(spark, "content_lists"), "content_movie_recs")
    write_clustered(lists, location, ["mid"], computed=True)
    return spark.read.parquet(location)


def content_recs_job(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Write content features and content neighbour lists; return the flat edges.

    ``content_features`` holds one 50-weight vector per movie and
    ``content_movie_recs`` each movie's neighbours above 0.6, best first,
    uncapped; each write replaces the previous table.
    """
    store = store or work_dir(spark, "content")
    features_location = table_path(store, "content_features")
    write_table(ct.content_features(_movies(spark, folder), 50), features_location)
    features = spark.read.parquet(features_location)
    edges_location = table_path(store, "content_edges")
    write_table(ct.similar_by_vector(features, 0.6), edges_location)
    edges = spark.read.parquet(edges_location)
    write_clustered(neighbour_lists(edges), table_path(store, "content_movie_recs"), ["mid"], computed=True)
    return edges.select("mid", "sim_mid", "sim")


# Result SQL (DuckDB, views named as the stored tables) stating what the
# queries above return.  Bucket hashing has no DuckDB counterpart, so the
# TF-IDF queries are checked against a direct computation instead.
GENRE_TEXT_SQL = "SELECT mid, name, replace(genres, '|', ' ') AS genres FROM movie_catalog"
_SEP = "[ \\t\\n\\r\\x0B\\f]"
TOKENIZE_GENRES_SQL = f"""
WITH t AS (SELECT mid, lower(replace(genres, '|', ' ')) AS txt FROM movie_catalog WHERE genres IS NOT NULL),
toks AS (
  SELECT mid, CASE WHEN txt = '' THEN ['']
                   WHEN regexp_replace(txt, '{_SEP}+$', '') = '' THEN []::VARCHAR[]
                   ELSE regexp_split_to_array(regexp_replace(txt, '{_SEP}+$', ''), '{_SEP}') END AS a
  FROM t)
SELECT mid, CAST(pos AS INT) AS pos, a[pos] AS token
FROM (SELECT mid, a, unnest(range(1, len(a) + 1)) AS pos FROM toks)"""
