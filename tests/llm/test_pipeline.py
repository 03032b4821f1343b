"""The corpus pipeline on the smallest stored tables."""

from __future__ import annotations

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    result = corpus_pipeline.run(spark, small)
    assert result.columns == docs.columns
    kept = result.select("doc_id").distinct().count()
    assert 0.5 * docs.count() < kept < docs.count()


def test_one_near_duplicate_stays(spark, small):
    words = [f"w{i}" for i in range(60)]
    text, near = " ".join(words), " ".join([*words[:56], "x", *words[57:]])  # 0.84 of all shingles in common
    rows = [(2, text), (2, text), (1, near), (3, text), (4, "other words"), (4, "other words"), (5, None), (6, None), (6, None), (None, near)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, small)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in kept.collect() if r.text) == [(1, near), (4, "other words")]
    assert sorted(r.doc_id for r in kept.collect() if r.text is None) == [5, 6]


CLASHING = "toxicity string, matches int, n_words int, secrets string, whole int, below int, mix_source string, mix_copies int, spans int, hit string"


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_any_columns_and_rows(spark, small, name, stage):
    """Nulls in every column, repeated rows, a very long text, an empty table, and columns named like those that stages add."""
    said = "plain words about nothing in particular that no one minds"
    extra = ("t", 1, 2, "s", 3, 4, "m", 5, 6, "h")
    rows = [(1, said, "a", *extra), (1, said, "a", *extra), (2, None, None, *[None] * 10), (None, None, None, *[None] * 10), (None, f"{said} again and again", "b", *extra),
            (3, "", "b", *extra), (4, " ".join(f"long{i}" for i in range(200_000)), None, *extra)]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, source string, {CLASHING}")
    result = stage(spark, docs, small)
    assert result.columns == docs.columns
    found = {tuple(r) for r in result.collect()}
    assert found <= set(rows) and (name == "mixing" or found == set(rows))
    assert stage(spark, docs.where("false"), small).count() == 0
