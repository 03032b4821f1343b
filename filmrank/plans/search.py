"""Search of the movie documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from filmrank.operators import search
from filmrank.operators.tags import search_documents
from filmrank.plans import sql_text
from filmrank.plans.ingest import SEARCH_DOCUMENTS_SQL
from filmrank.schemas import MOVIE_TEXT_COLUMNS
from filmrank.session import table_path, work_dir
from filmrank.sources.tables import Store, load, write_clustered


def catalogue_search_job(spark: SparkSession, folder: str | Store, store: str | None = None) -> DataFrame:
    """The ten best movie documents for every phrase that users have given as a tag.

    Writes ``word_index``, laid out by word, which later searches can pass to
    :func:`filmrank.operators.search.best_matches`.
    """
    tags = load(spark, folder, "user_tags")
    location = table_path(store or work_dir(spark, "search"), "word_index")
    write_clustered(search.word_index(search_documents(load(spark, folder, "movie_catalog"), tags)), location, ["word"], ["mid"], computed=True)
    return search.best_matches(spark.read.parquet(location), search.search_phrases(tags))


# Result SQL (DuckDB, views named as the stored tables) stating what the
# search returns.
_TEXT = ", ".join((*MOVIE_TEXT_COLUMNS, "tags"))
CATALOGUE_SEARCH_JOB_SQL = rf"""
WITH cut AS (SELECT mid, regexp_extract_all(lower(concat_ws(chr(10), {_TEXT})), '[\p{{L}}\p{{M}}\p{{N}}]+') AS words FROM ({SEARCH_DOCUMENTS_SQL})),
size AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM cut),
counts AS (SELECT word, mid, len, count(*) AS tf FROM (SELECT mid, len(words) AS len, unnest(words) AS word FROM cut) GROUP BY ALL),
weights AS (
  SELECT word, mid, ln(1 + (n - df + 0.5) / (df + 0.5)) * (2.2 * tf) / (tf + 1.2 * (0.25 + 0.75 * len / mean)) AS weight
  FROM (SELECT *, count(*) OVER (PARTITION BY word) AS df FROM counts) CROSS JOIN size),
phrases AS (SELECT DISTINCT lower({sql_text.trim('tag')}) AS phrase FROM user_tags),
asked AS (SELECT DISTINCT phrase, unnest(regexp_extract_all(phrase, '[\p{{L}}\p{{M}}\p{{N}}]+')) AS word FROM phrases),
scores AS (SELECT phrase, mid, sum(weight ORDER BY word) AS score FROM asked JOIN weights USING (word) GROUP BY phrase, mid)
SELECT phrase, CAST(rank AS INT) AS rank, mid, score
FROM (SELECT *, row_number() OVER (PARTITION BY phrase ORDER BY score DESC, mid) AS rank FROM scores) WHERE rank <= 10"""
