"""Search of documents, on made-up ones."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import pytest

from filmrank.operators import search
from filmrank.plans.search import catalogue_search_job
from tests.conftest import rows_of
from tests.test_pairs import measured


def scores_of_all(documents: dict, phrase: str) -> list:
    """Every document with a score above 0, best first."""
    mean = sum(map(len, documents.values())) / len(documents)
    found = defaultdict(float)
    for word in set(phrase.split()):
        df = sum(word in words for words in documents.values())
        for mid, words in documents.items():
            tf = words.count(word)
            if tf:
                found[mid] += math.log(1 + (len(documents) - df + 0.5) / (df + 0.5)) * 2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(words) / mean))
    return sorted(((round(score, 9), -mid) for mid, score in found.items()), reverse=True)


@pytest.mark.parametrize("k", [1, 3, 10])
def test_matches_equal_scores_of_all_documents(spark, k):
    """Words from very frequent to rare, so that most rows of frequent ones are left out."""
    draw = random.Random(k)
    word = lambda: f"w{min(int(draw.paretovariate(0.6)), 80)}"
    documents = {i: [word() for _ in range(draw.randint(1, 40))] for i in range(300)} | {900: [], 901: []}
    phrases = {" ".join(word() for _ in range(draw.randint(1, 6))) for _ in range(80)} | {"absent", "w1", "absent w1 w2"}
    rows = spark.createDataFrame([(i, " ".join(w) or None) for i, w in documents.items()], "mid long, text string")
    found = defaultdict(list)
    result = search.best_matches(search.word_index(rows), spark.createDataFrame([(p,) for p in phrases], "phrase string"), k)
    for r in sorted(result.collect()):
        found[r.phrase].append((r.rank, round(r.score, 9), -r.mid))
    assert found == {p: [(i + 1, *m) for i, m in enumerate(scores_of_all(documents, p)[:k])] for p in phrases - {"absent"}}


def test_documents_that_share_a_frequent_word_are_not_joined(spark):
    """Equal documents, so that none can be left out by what its words weigh."""
    documents = spark.range(3000).selectExpr("id AS mid", "'a film about time' AS text")
    phrases = spark.range(60).selectExpr("concat('about time ', id) AS phrase")
    found = search.best_matches(search.word_index(documents), phrases)
    assert measured(found, "JoinExec", "numOutputRows") < 3000 * 60
    assert {(r.rank, r.mid) for r in found.collect()} == {(i + 1, i) for i in range(10)} and found.count() == 600


def test_words_of_any_script(spark):
    rows = spark.createDataFrame([(1, "L'Été -- ÉTÉ_2", "नमस्ते|x"), (2, None, ""), (3, "one", "two")], "mid long, name string, tags string")
    found = Counter((r.word, r.mid, r.tf) for r in search.word_index(rows).collect())
    assert found == Counter([("l", 1, 1), ("été", 1, 2), ("2", 1, 1), ("नमस्ते", 1, 1), ("x", 1, 1), ("one", 3, 1), ("two", 3, 1)])
    tags = spark.createDataFrame([(" Two ",), ("two",), (None,), ("  ",), ("?!",)], "tag string")
    phrases = search.search_phrases(tags)
    assert sorted(r.phrase for r in phrases.collect()) == ["?!", "two"]
    assert [(r.phrase, r.mid) for r in search.best_matches(search.word_index(rows), phrases).collect()] == [("two", 3)]


def test_empty_tables(spark):
    none, phrases = spark.createDataFrame([], "mid long, name string"), spark.createDataFrame([("a",)], "phrase string")
    assert search.best_matches(search.word_index(none), phrases).count() == 0


def test_the_written_index_answers_later_searches(spark, small, tmp_path):
    for _ in range(2):  # a rerun replaces the index
        first = catalogue_search_job(spark, small, str(tmp_path))
    index = spark.read.parquet(f"{tmp_path}/word_index")
    assert index.count() == index.select("word", "mid").distinct().count()
    assert rows_of(search.best_matches(index, first.select("phrase").distinct())) == rows_of(first)
