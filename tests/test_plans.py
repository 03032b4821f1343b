"""Physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import pytest

from filmrank.plans import content, offline, realtime, statistics
from filmrank.sources.tables import load


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [offline.user_recs, offline.item_similarities, offline.movie_pairs,
                                   offline.user_movie_pairs, content.content_similarities])
def test_all_pairs_work_has_no_cross_join(spark, small, query):
    plan = executed_plan(query(spark, small))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


@pytest.mark.parametrize("query", [statistics.genre_top_movies, realtime.recent_ratings, realtime.top_candidates])
def test_top_k_is_limited_before_the_shuffle(spark, small, query):
    plan = query(spark, small)._jdf.queryExecution().executedPlan().toString()
    text = plan + query(spark, small)._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_scans_read_only_needed_columns(spark, small):
    plan = statistics.rating_counts(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<mid:bigint>" in plan
