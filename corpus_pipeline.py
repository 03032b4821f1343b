"""From raw documents to a training mix.

Each stage takes what the one before kept, and the folder with the tables it
needs besides.  Between stages the documents are written as Parquet and read
again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.llm import decontamination, mixing, near_dedup, repeats, secrets, toxicity
from filmrank.llm.tables import Scratch, read

#: Score from which a document is toxic.
TOXIC = 0.3
#: Percent of their shingles that near-equal texts have in common.
SIMILAR = 80


#: The columns that stages use; n_chars may be missing.
USED = ("doc_id", "text", "source", "n_chars")


def carries_columns(stage):
    """A stage that returns the columns it is given: those it doesn't use have other names inside, so none can clash."""
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        inside = [c if c in USED else f"carried_column_{i}" for i, c in enumerate(docs.columns)]
        return stage(spark, docs.toDF(*inside), sf_dir).select(inside).toDF(*docs.columns)
    return run


@carries_columns
def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score below TOXIC by the nearest labelled examples."""
    model = toxicity.learn(toxicity.sample_labels(docs, read(spark, sf_dir, "labels")))
    return toxicity.score_toxicity(docs, model).where(F.col("toxicity") < TOXIC).select(docs.columns)


@carries_columns
def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts, the one with the smallest id; a repeated row stays once."""
    scratch = Scratch(spark, "near-duplicates")
    found = scratch.keep(near_dedup.near_duplicates(docs, SIMILAR), "found")
    copies = scratch.keep(found.where(~F.col("doc").eqNullSafe(F.col("component"))).select("doc", "text_hash"), "copies")
    repeated = scratch.keep(found.where(F.col("doc").eqNullSafe(F.col("component"))).groupBy("doc", "text_hash").count().where("count > 1"), "repeated")

    def same(rows: DataFrame):
        return docs.doc_id.eqNullSafe(rows.doc) & (repeats.text_hash(docs.text) == rows.text_hash)

    once = docs.join(copies, same(copies), "left_anti").join(repeated, same(repeated), "left_anti")
    return once.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


@carries_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.find_benchmark(docs, read(spark, sf_dir, "benchmark")).where("n_hit = 0").select(docs.columns)


@carries_columns
def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials that are probably live masked."""
    found = secrets.with_secrets(docs, secrets.find_secrets(docs))
    masked = found.withColumn("text", secrets.mask_live(F.col("text"), F.col("secrets")))
    if "n_chars" in docs.columns:
        masked = masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))
    return masked.select(docs.columns)


@carries_columns
def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources in their target shares: a row for each copy of a document."""
    return mixing.repeat_documents(mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    scratch, docs = Scratch(spark, "pipeline"), read(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if i:
            scratch.drop(STAGES[i - 1][0])
    return docs
