"""Values and written tables of the model jobs."""

from __future__ import annotations

import numpy as np
import pytest

from filmrank.operators.collaborative import best_params
from filmrank.plans import content, offline


def test_best_trial_has_the_lowest_error_then_rank_then_reg(spark):
    trials = [(50, 0.01, 0.9, 7), (20, 0.1, 0.8, 7), (20, 0.01, 0.8, 7), (100, 0.001, None, 0)]
    found = best_params(spark.createDataFrame(trials, "rank int, reg double, rmse double, n_test bigint")).collect()
    assert len(found) == 4
    assert [(r.rank, r.reg) for r in found if r.best] == [(20, 0.01)]


def test_tuning_job_marks_the_best_of_its_grid(spark, small):
    found = offline.als_tuning_job(spark, small, ranks=(2, 4), regs=(0.1,), max_iter=2).collect()
    assert sorted((r.rank, r.reg) for r in found) == [(2, 0.1), (4, 0.1)]
    assert all(r.n_test > 0 and 0 < r.rmse < 3 for r in found)
    assert [r.rmse for r in found if r.best] == [min(r.rmse for r in found)]


def test_offline_job_writes_lists_of_its_factors_and_replaces_them(spark, small, tmp_path):
    store = str(tmp_path)
    for _ in range(2):
        rows = offline.offline_recs_job(spark, small, store).collect()

    def stored(name):
        return spark.read.parquet(f"{store}/{name}").collect()
    users = {r.uid: np.array(r.features) for r in stored("user_factors")}
    movies = {r.mid: np.array(r.features) for r in stored("movie_factors")}
    lists = {r.uid: r.recs for r in stored("user_recs")}
    assert len(stored("user_recs")) == len(lists) and sum(map(len, lists.values())) == len(rows)
    mids = list(movies)
    matrix = np.array([movies[m] for m in mids])
    for uid, recs in lists.items():
        best = np.sort(matrix @ users[uid])[::-1][:20]
        assert [e.score for e in recs] == pytest.approx(list(best[best > 0]), abs=1e-6)
    unit = matrix / np.linalg.norm(matrix, axis=1)[:, None]
    neighbours = {r.mid: {e.mid: e.score for e in r.recs} for r in stored("movie_recs")}
    for mid, row in zip(mids, unit @ unit.T):
        clear = {m: c for m, c in zip(mids, row) if m != mid and abs(c - 0.6) > 1e-6}
        got = neighbours.get(mid, {})
        assert {m for m, c in clear.items() if c > 0.6} == {m for m in got if m in clear}
        assert all(got[m] == pytest.approx(clear[m]) for m in got if m in clear)


def test_content_job_gives_the_same_lists_again(spark, small, tmp_path):
    first, again = ({tuple(map(str, r)) for r in content.content_recs_job(spark, small, str(tmp_path)).collect()} for _ in range(2))
    assert first and first == again
