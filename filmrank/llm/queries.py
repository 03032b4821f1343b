"""Named queries: each applies one operator to a whole table of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from filmrank.llm import decontamination, fingerprints, mixing, near_dedup, phrases, secrets, substrings, toxicity, urls
from filmrank.llm.tables import read


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated strings of 200 bytes."""
    kept = substrings.remove_repeated_strings(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without repeated sequences of 35 words."""
    kept = phrases.remove_repeated_phrases(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix takes that weighs the sources 5, 2, 1 in turn."""
    mixed = mixing.mix_sources(read(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), (F.col("mix_size") * F.col("mix_copies")).alias("taken"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document, as kind:start:end; n_live counts those that few owners hold."""
    docs = read(spark, folder, "documents").select("doc_id", "text", "source")
    kinds = [kind for kind, *_ in (*secrets.PATTERNS, secrets.BARE)]
    number = len(secrets.PATTERNS)
    name = F.array(*map(F.lit, kinds))
    told = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", F.get(name, x["kind"]), x["start"], x["end"])), ",")
    count = lambda test: F.size(F.filter("secrets", test)).cast("long")
    of_kind = lambda kind: count(lambda x: x["kind"] == kind)
    return secrets.with_secrets(docs, secrets.find_secrets(docs)).select(
        "doc_id", *[of_kind(k).alias(f"n_{kinds[k]}") for k in range(number)],
        F.sha2(told(F.filter("secrets", lambda x: x["kind"] < number)), 256).alias("base_sha256"),
        told(F.col("secrets")).alias("spans"), count(lambda x: x["live"]).alias("n_live"))


#: Hosts and paths whose pages are wanted or not.
URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages' addresses to allow: by rule, and where none fits by what the rules say of like paths."""
    return urls.filter_urls(read(spark, folder, "pages"), URL_RULES)


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them does."""
    found = decontamination.find_benchmark(read(spark, folder, "documents"), read(spark, folder, "benchmark"), carry=["doc_id"])
    items = F.array_sort(F.array_distinct("matches.item"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint, and how near it stays to a half-edited text and to the next document."""
    return fingerprints.fingerprint_edits(read(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity, learned from three quarters of the labels; the others are held out."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = toxicity.learn(toxicity.sample_labels(docs, labels.where(~held_out)))
    scored = toxicity.score_toxicity(docs, model, carry=["doc_id"])
    return scored.select("doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.3).cast("int").alias("predicted"),
                         F.col("toxicity_evidence").alias("evidence"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-equal texts each document is in, and the one of each that is kept."""
    found = near_dedup.near_duplicates(read(spark, folder, "documents"))
    return found.select(F.col("doc").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), F.col("doc").eqNullSafe(F.col("component")).alias("kept"))
