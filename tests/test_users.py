"""Lists to show, refitted user vectors and removal of users, on made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from filmrank import schemas
from filmrank.operators.fold_in import fold_in
from filmrank.operators.serving import serving_lists
from filmrank.plans import stores, users
from filmrank.sources.tables import Store, load
from tests.conftest import rows_of


@pytest.mark.parametrize("top", [5, 1000])
def test_lists_are_filled_with_popular_movies(spark, top):
    draw = random.Random(3)
    ratings = [(u, min(int(draw.paretovariate(0.5)), 60)) for u in range(40) for _ in range(draw.choice([1, 5, 60]))]
    ratings += [(50, m) for m in range(1, 61)] + [(51, 1000)]  # one has seen everything, one only what the catalogue lacks
    movies = [m for m in range(1, 70) if m % 9]
    live, model = ([(u, r + 1, m) for u in range(0, 60, step) for r, m in enumerate(draw.sample(range(1, 75), 6))] for step in (3, 2))
    counts = Counter(m for _, m in ratings)
    popular = sorted(counts, key=lambda m: (-counts[m], m))
    seen, wanted = defaultdict(set), {}
    for u, m in ratings:
        seen[u].add(m)
    for u in seen:
        lists = [("live", [m for v, _, m in live if v == u]), ("model", [m for v, _, m in model if v == u]), ("popular", popular)]
        first = {}
        for source, mids in lists:
            for m in mids:
                if m in movies and m not in seen[u]:
                    first.setdefault(m, source)
        wanted[u] = list(first.items())[:8]
    pairs = spark.createDataFrame(ratings, "uid long, mid long")
    recs = {name: spark.createDataFrame(rows, "uid long, rank int, mid long") for name, rows in (("live", live), ("model", model))}
    found = defaultdict(list)
    for r in sorted(serving_lists(pairs.select("uid").distinct(), recs, pairs, pairs, spark.createDataFrame([(m,) for m in movies], "mid long"), 8, top).collect()):
        assert r.rank == len(found[r.uid]) + 1
        found[r.uid].append((r.mid, r.source))
    assert found == {u: rows for u, rows in wanted.items() if rows}


@pytest.mark.parametrize("part_movies", [7, 20_000])
def test_vectors_fit_the_ratings(spark, part_movies):
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(60, 5))
    history = [(u, int(m), float(draw.integers(1, 6))) for u in range(12) for m in draw.integers(0, 70, 1 + 5 * u)] + [(99, 65, 3.0)]
    movies = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], schemas.MOVIE_FACTORS)
    found = {r.uid: r.features for r in fold_in(spark.createDataFrame(history, "uid long, mid long, score double"), movies, 0.1, part_movies).collect()}
    known = defaultdict(list)
    for u, m, s in history:
        if m < len(vectors):
            known[u].append((m, s))
    assert found.keys() == known.keys()
    for u, rows in known.items():
        # least squares over the ratings and, for the penalty, one more row for each dimension
        a = np.vstack([vectors[[m for m, _ in rows]], np.sqrt(0.1 * len(rows)) * np.eye(5)])
        assert found[u] == pytest.approx(np.linalg.lstsq(a, np.append([s for _, s in rows], np.zeros(5)), rcond=None)[0].tolist())


def test_other_users_keep_their_vectors(spark, small, tmp_path):
    for _ in range(2):  # a rerun replaces both tables
        recs = users.user_refresh_job(spark, small, str(tmp_path))
    before = {r.uid: r.features for r in load(spark, small, "user_factors").collect()}
    rows = load(spark, str(tmp_path), "user_factors").collect()
    after, refreshed = {r.uid: r.features for r in rows}, {r.uid for r in recs.select("uid").distinct().collect()}
    assert len(rows) == len(after) and before.keys() | refreshed == after.keys()
    assert refreshed and all(after[u] == v for u, v in before.items() if u not in refreshed)
    assert {r.uid for r in spark.read.parquet(f"{tmp_path}/user_recs.parquet").collect()} == refreshed


def test_removed_users_are_gone_from_all_tables(spark, odd, tmp_path):
    store = Store(str(tmp_path), "orc")
    stores.store_copy_job(spark, odd, store)
    extra = [("x", 0, 10 ** 9, " 7 ", "broken", None), ("x", 0, 10 ** 9 + 1, None, "+7 | x", None), ("x", 0, 10 ** 9 + 2, None, "77|1|1|1", None)]
    messages = spark.createDataFrame(extra, schemas.RATING_MESSAGES)
    messages.write.mode("append").orc(store.location("rating_messages"))
    before = {name: rows_of(load(spark, store, name)) for name in schemas.TABLES}
    gone = spark.createDataFrame([(7,), (7,), (8,), (None,)], "uid long")
    counts = {r.table_name: (r.removed, r.kept) for r in stores.remove_users(spark, gone, store, store).collect()}
    after = {name: rows_of(load(spark, store, name)) for name in schemas.TABLES}
    for name, (removed, kept) in counts.items():
        assert sum(after[name].values()) == kept and sum(before[name].values()) == removed + kept and not after[name] - before[name]
    assert all(after[name] == before[name] for name in schemas.TABLES if name not in counts)
    assert load(spark, store, "movie_ratings").where("uid in (7, 8)").count() == 0 < counts["movie_ratings"][0]
    assert [r.msg_value for r in load(spark, store, "rating_messages").where("topic = 'x'").collect()] == ["77|1|1|1"]
    assert not any(r.removed for r in stores.remove_users(spark, gone, store, store).collect())


def test_uploads_can_be_merged_after_a_removal(spark, small, tmp_path):
    store = Store(str(tmp_path))
    lines = spark.createDataFrame([("a/ratings.csv", 1, "7,1,5.0,10"), ("a/ratings.csv", 2, "-3,1,5.0,10")], schemas.UPLOAD_LINES)
    stores.merge_uploads(spark, lines, small, store)
    for name in ("user_factors", "recent_lists", "rating_messages", "upload_lines"):
        store.write(load(spark, small, name), name)
    stores.remove_users(spark, spark.createDataFrame([(-3,)], "uid long"), store, store)
    assert load(spark, store, "movie_ratings").where("uid = -3").count() == 0
    rest = load(spark, store, "movie_ratings").count()
    stores.merge_uploads(spark, lines.where("line_no = 1"), small, store)
    assert load(spark, store, "movie_ratings").count() == rest
