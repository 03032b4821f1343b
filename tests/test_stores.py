"""Copies of stores in other formats, and uploads merged into a store.

Uploaded lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from filmrank import schemas
from filmrank.operators.profile import profile_table
from filmrank.plans import statistics, stores
from filmrank.sources.tables import SchemaDriftError, Store, load
from tests.conftest import rows_of


def test_a_lossy_format_is_an_error(spark, small, tmp_path):
    with pytest.raises(SchemaDriftError):
        stores.store_copy_job(spark, small, Store(str(tmp_path), "json"))


def test_changed_values_are_an_error(spark, small, tmp_path, monkeypatch):
    read = Store.read

    def losing(self, spark, name):
        rows = read(self, spark, name)
        return rows.limit(50) if (self.format, name) == ("orc", "user_tags") else rows

    monkeypatch.setattr(Store, "read", losing)
    with pytest.raises(stores.CopyError, match="user_tags"):
        stores.store_copy_job(spark, small, Store(str(tmp_path), "orc"))


def test_profile_tells_null_empty_and_order_apart(spark):
    rows = [(None, None), ("", []), ("", [1, 2]), ("a", [2, 1]), ("A", [None]), ("a ", [1, 2])]
    found = profile_table(spark.createDataFrame(rows, "text string, items array<int>"), "t").collect()
    assert [tuple(r) for r in found] == [("t", "text", 6, 1, 4, None), ("t", "items", 6, 1, 4, 7)]
    empty = profile_table(spark.createDataFrame([], "text string, items array<int>"), "t").collect()
    assert [tuple(r)[2:] for r in empty] == [(0, 0, 0, None), (0, 0, 0, 0)]


MOVIE = "%d^%s^d^1 minutes^2026^2026^English^Drama^a|b^c"


def documents(found):
    return {r.mid: (r.name, r.tags, r["count"], r.avg) for r in found.collect()}


def test_uploads_are_merged_once(spark, small, tmp_path):
    store = Store(str(tmp_path))
    mid = load(spark, small, "movie_catalog").agg(F.min("mid")).first()[0]
    before = documents(stores.merge_uploads(spark, spark.createDataFrame([], schemas.UPLOAD_LINES), small, store))
    first = [("a/movies.csv", 1, MOVIE % (mid, "older")), ("a/movies.csv", 2, MOVIE % (mid, "newer")), ("a/movies.csv", 3, "broken"),
             ("a/ratings.csv", 1, "uid,mid,score,timestamp"), ("a/ratings.csv", 2, f"1,{mid},5.0,10"), ("a/ratings.csv", 2, f"1,{mid},5.0,10"),
             ("a/tags.csv", 2, f"1,{mid},  brand new ,10"), ("a/movies.csv", 4, MOVIE % (-5, "unknown before")), ("a/ratings.csv", 3, "1,-6,5.0,10")]
    lines = spark.createDataFrame(first, schemas.UPLOAD_LINES)
    once = documents(stores.merge_uploads(spark, lines, small, store))
    name, tags, count, avg = once[mid]
    assert name == "newer" and "brand new" in tags.split("|") and count == before[mid][2] + 1
    assert avg == pytest.approx(((before[mid][3] or 0) * before[mid][2] + 5) / count)
    assert once[-5] == ("unknown before", None, 0, None) and -6 not in once
    assert {m: d for m, d in once.items() if m not in (mid, -5)} == {m: d for m, d in before.items() if m != mid}

    tables = {t: rows_of(load(spark, store, t)) for t in ("movie_catalog", "movie_ratings", "user_tags")}
    assert documents(stores.merge_uploads(spark, lines, small, store)) == once
    assert {t: rows_of(load(spark, store, t)) for t in tables} == tables
    assert sum(tables["movie_ratings"].values()) == load(spark, small, "movie_ratings").count() + 2
    rejected = spark.read.parquet(store.location("quarantined_lines")).select("file_name", "line_no").collect()
    assert sorted(map(tuple, rejected)) == [("a/movies.csv", 3), ("a/ratings.csv", 1)]

    later = spark.createDataFrame([("b/movies.csv", 1, MOVIE % (mid, "newest")), ("b/ratings.csv", 1, f"2,{mid},1.0,11")], schemas.UPLOAD_LINES)
    again = documents(stores.merge_uploads(spark, later, small, store))
    assert again[mid][0] == "newest" and again[mid][2] == count + 1 and again[-5] == once[-5]
    assert rows_of(statistics.rating_counts(spark, store)) == rows_of(load(spark, store, "movie_ratings").groupBy("mid").count())
