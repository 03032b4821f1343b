"""Properties of the queries without exact SQL: brute force, bounds, round trips."""

from __future__ import annotations

import glob
import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from filmrank import schemas
from filmrank.operators import collaborative as cf
from filmrank.operators import content as ct
from filmrank.plans import content, ingest, offline, realtime, statistics
from filmrank.sources.tables import SchemaDriftError, load, read_table, write_documents


@pytest.fixture(scope="module")
def medium(data_root):
    return os.path.join(data_root, "sf0.01")


def murmur3_bucket(term: str, n: int = 50, seed: int = 42) -> int:
    """Signed 32-bit Murmur3 of UTF-8 bytes, trailing bytes mixed one by one."""
    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        return (k * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= mix_k(k)
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        return (h * 5 + 0xE6546B64) & 0xFFFFFFFF

    data = term.encode("utf-8")
    h = seed
    full = len(data) - len(data) % 4
    for i in range(0, full, 4):
        h = mix_h(h, int.from_bytes(data[i:i + 4], "little"))
    for b in data[full:]:
        h = mix_h(h, (b - 256 if b > 127 else b) & 0xFFFFFFFF)
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    signed = h - (1 << 32) if h >= (1 << 31) else h
    return signed % n


def tokens_of(genres: str) -> list[str]:
    import re
    text = genres.lower().replace("|", " ")
    if text == "":
        return [""]
    parts = re.split(r"[ \t\n\r\x0b\f]", text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_murmur_buckets_of_known_words():
    assert [murmur3_bucket(w) for w in ("action", "drama", "comedy", "old", "red")] == [40, 27, 49, 22, 41]


def test_tfidf_matches_direct_computation(spark, odd):
    catalog = pq.read_table(os.path.join(odd, "movie_catalog.parquet"), columns=["mid", "genres"]).to_pylist()
    n = len(catalog)
    tf = {}
    for row in catalog:
        counts = {}
        for t in tokens_of(row["genres"]):
            b = murmur3_bucket(t)
            counts[b] = counts.get(b, 0) + 1
        tf[row["mid"]] = counts
    df = [sum(1 for c in tf.values() if b in c) for b in range(50)]
    idf = [math.log((n + 1) / (d + 1)) for d in df]
    got_tf = {(r.mid, r.bucket): r.tf for r in content.genre_term_frequencies(spark, odd).collect()}
    assert got_tf == {(m, b): float(c) for m, cs in tf.items() for b, c in cs.items()}
    got_idf = {r.bucket: (r.df, r.idf) for r in content.genre_idf(spark, odd).collect()}
    assert {b: got_idf[b][0] for b in range(50)} == {b: df[b] for b in range(50)}
    assert all(abs(got_idf[b][1] - idf[b]) < 1e-12 for b in range(50))
    features = {r.mid: r.features for r in content.content_features(spark, odd).collect()}
    for mid, counts in tf.items():
        expected = [counts.get(b, 0) * idf[b] for b in range(50)]
        assert np.allclose(features[mid], expected, rtol=0, atol=1e-12)


def test_content_similarities_match_brute_force(spark, small):
    features = {r.mid: np.array(r.features) for r in content.content_features(spark, small).collect()}
    mids = sorted(features)
    expected = set()
    for a in mids:
        for b in mids:
            na, nb = np.linalg.norm(features[a]), np.linalg.norm(features[b])
            if a != b and na > 0 and nb > 0 and features[a] @ features[b] / (na * nb) > 0.6 + 1e-9:
                expected.add((a, b))
    got = {(r.mid, r.sim_mid) for r in content.content_similarities(spark, small).collect()}
    borderline = got ^ expected
    for a, b in borderline:
        c = features[a] @ features[b] / (np.linalg.norm(features[a]) * np.linalg.norm(features[b]))
        assert abs(c - 0.6) < 1e-9
    assert len(got) > 0


def test_vector_pair_expansion_splits_hot_vectors(spark):
    rows = [(i, [1.0, 0.0]) for i in range(40)] + [(100 + i, [1.0, 0.1]) for i in range(5)] + [(200, [0.0, 1.0])]
    features = spark.createDataFrame(rows, schemas.MOVIE_FACTORS)
    got = {(r.mid, r.sim_mid) for r in ct.similar_by_vector(features, 0.6, chunk_rows=7).collect()}
    ids = [r[0] for r in rows if r[0] != 200]
    assert got == {(a, b) for a in ids for b in ids if a != b}


def test_split_is_disjoint_complete_and_reproducible(spark, medium):
    first = offline.split_ratings(spark, medium)
    ratings = load(spark, medium, "movie_ratings")
    assert first.count() == ratings.count()
    assert first.drop("split").exceptAll(ratings).count() == 0
    share = first.where(F.col("split") == "test").count() / first.count()
    assert abs(share - 0.2) <= 0.01
    again = offline.split_ratings(spark, medium)
    assert first.exceptAll(again).count() == 0


def test_approx_distinct_raters_within_bound(spark, medium):
    approx = statistics.approx_distinct_raters(spark, medium)
    exact = load(spark, medium, "movie_ratings").groupBy("mid").agg(F.countDistinct("uid").alias("exact"))
    rows = approx.join(exact, "mid", "full").collect()
    assert all(r.approx_raters is not None and r.exact is not None for r in rows)
    assert all(abs(r.approx_raters - r.exact) <= max(0.05 * r.exact, 2) for r in rows)


def test_approx_item_similarities_recall_and_exactness(spark, medium):
    exact = {(r.mid, r.sim_mid): r.sim for r in offline.item_similarities(spark, medium).collect()}
    approx = offline.approx_item_similarities(spark, medium).collect()
    pairs = [(r.mid, r.sim_mid) for r in approx]
    assert len(pairs) == len(set(pairs))
    assert all(p in exact and abs(exact[p] - r.sim) < 1e-9 for p, r in zip(pairs, approx))
    assert len(pairs) >= 0.9 * len(exact)


def test_user_recs_top_k_matches_brute_force(spark, small):
    users = {r.uid: np.array(r.features) for r in load(spark, small, "user_factors").collect()}
    movies = {r.mid: np.array(r.features) for r in load(spark, small, "movie_factors").collect()}
    ratings = load(spark, small, "movie_ratings")
    rated_u = {r.uid for r in ratings.select("uid").distinct().collect()}
    rated_m = {r.mid for r in ratings.select("mid").distinct().collect()}
    expected = {}
    for u in rated_u & set(users):
        scores = sorted(((-(users[u] @ movies[m]), m) for m in rated_m & set(movies)
                         if users[u] @ movies[m] > 0))[:20]
        for rank, (s, m) in enumerate(scores, 1):
            expected[(u, rank)] = m
    got = {(r.uid, r.rank): r.mid for r in cf.user_recs(
        load(spark, small, "user_factors").join(ratings.select("uid").distinct(), "uid", "left_semi"),
        load(spark, small, "movie_factors").join(ratings.select("mid").distinct(), "mid", "left_semi"),
        20, block_rows=16).collect()}
    assert got == expected


def test_planted_low_rank_ratings_are_recovered(spark):
    rng = np.random.default_rng(42)
    u = rng.uniform(0.2, 1.3, (200, 3))
    m = rng.uniform(0.2, 1.3, (100, 3))
    mask = rng.random((200, 100)) < 0.3
    rows = [(int(i), int(j), float(u[i] @ m[j])) for i, j in zip(*np.nonzero(mask))]
    ratings = spark.createDataFrame(rows, "uid bigint, mid bigint, score double")
    result = cf.recovery_check(ratings, rank=3, max_iter=10, reg=0.01).first()
    assert result.rmse < 0.15 and result.rmse < 0.25 * result.baseline_rmse
    assert abs(result.n_train / len(rows) - 0.8) < 0.03


def test_train_als_shapes_and_fit(spark, small):
    factors = offline.train_als(spark, small)
    rows = factors.collect()
    ratings = load(spark, small, "movie_ratings")
    assert {r.id for r in rows if r.side == "user"} == {r.uid for r in ratings.select("uid").distinct().collect()}
    assert {r.id for r in rows if r.side == "movie"} == {r.mid for r in ratings.select("mid").distinct().collect()}
    assert all(len(r.features) == 50 and all(math.isfinite(x) for x in r.features) for r in rows)
    users = factors.where("side = 'user'").select(F.col("id").alias("uid"), "features")
    movies = factors.where("side = 'movie'").select(F.col("id").alias("mid"), "features")
    fit = cf.rmse(cf.join_predictions(ratings, users, movies)).first().rmse
    spread = ratings.agg(F.stddev_pop("score")).first()[0]
    assert fit < spread


def test_clustered_layout(spark, small, tmp_path):
    location = str(tmp_path / "clustered")
    expected_rows = load(spark, small, "movie_ratings").count()
    assert ingest.ratings_clustered_by_user(spark, small, store=location).count() == expected_rows
    # a rerun replaces the table rather than appending to it
    result = ingest.ratings_clustered_by_user(spark, small, store=location)
    files = sorted(glob.glob(os.path.join(location, "ratings_by_user", "part-*.parquet")))
    previous_max = None
    total = 0
    for f in files:
        t = pq.read_table(f).to_pandas()
        if t.empty:
            continue
        total += len(t)
        keys = list(zip(t["uid"], t["timestamp"]))
        assert keys == sorted(keys)
        if previous_max is not None:
            assert t["uid"].min() >= previous_max
        previous_max = t["uid"].max()
    assert total == result.count() == expected_rows


def test_schema_drift_fails(spark, tmp_path):
    location = str(tmp_path / "catalog")
    spark.createDataFrame([(1, "x")], "mid string, name string").write.parquet(location)
    with pytest.raises(SchemaDriftError):
        read_table(spark, location, schemas.MOVIES)


def test_document_export_rejects_repeated_ids(spark, tmp_path):
    docs = spark.createDataFrame([(1, "a"), (1, "b")], "mid bigint, name string")
    with pytest.raises(ValueError):
        write_documents(docs, str(tmp_path / "docs"))


def test_top_k_plans_limit_before_the_shuffle(spark, small):
    plan = realtime.recent_ratings(spark, small)._jdf.queryExecution().executedPlan().toString()
    plan_text = realtime.realtime_recs(spark, small)._jdf.queryExecution().toString()
    assert "WindowGroupLimit" in plan_text or "WindowGroupLimit" in plan
    for query in (statistics.genre_top_movies, realtime.realtime_recs, content.content_features):
        text = query(spark, small)._jdf.queryExecution().toString()
        assert "BatchEvalPython" not in text


def test_content_neighbour_lists_nest_the_pairs(spark, small, tmp_path):
    pairs = {}
    for r in content.content_similarities(spark, small).collect():
        pairs.setdefault(r.mid, []).append((-r.sim, r.sim_mid))
    expected = {m: [c for _, c in sorted(v)] for m, v in pairs.items()}
    lists = content.content_neighbour_lists(spark, small, store=str(tmp_path))
    assert {r.mid: [e.mid for e in r.recs] for r in lists.collect()} == expected
