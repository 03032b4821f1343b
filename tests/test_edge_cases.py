"""Inputs at the edges of what the parsers, layouts and streaming stores accept."""

from __future__ import annotations

import datetime
import glob

import pyarrow.parquet as pq
import pytest

from filmrank.operators.collaborative import als_blocks
from filmrank.plans import ingest
from filmrank.sources.lists import read_recent_ratings
from filmrank.sources.messages import parse_rating_events
from filmrank.sources.tables import write_clustered
from filmrank.streaming import per_event


def test_list_key_ends_after_its_digits(spark):
    lists = spark.createDataFrame([("uid:5\n", ["1:2"]), ("uid:6", ["1:2"])], "list_key string, items array<string>")
    assert [r.uid for r in read_recent_ratings(lists).collect()] == [6]


def test_message_second_beyond_any_timestamp(spark):
    rows = [("t", 0, i, None, f"1|2|3|{second}", datetime.datetime(2026, 6, 1)) for i, second in enumerate((9223372036854775807, 0))]
    schema = "topic string, kafka_partition int, kafka_offset long, msg_key string, msg_value string, kafka_timestamp timestamp"
    found = {r.kafka_offset: r for r in parse_rating_events(spark.createDataFrame(rows, schema)).collect()}
    assert found[0].timestamp == 9223372036854775807 and found[0].event_time is None
    assert found[1].event_time is not None


def test_clustered_files_share_no_key_but_a_large_one(spark, tmp_path):
    rows = [(1, t) for t in range(4000)] + [(u, t) for u in range(2, 300) for t in range(10)]
    for _ in range(2):  # a rerun replaces the table
        write_clustered(spark.createDataFrame(rows, "uid long, timestamp long"), f"{tmp_path}/t", ["uid"], ["timestamp"], num_files=6)
    files = [pq.read_table(f).to_pydict() for f in sorted(glob.glob(f"{tmp_path}/t/*.parquet"))]
    assert sum(len(f["uid"]) for f in files) == len(rows) and len(files) > 3
    for before, after in zip(files, files[1:]):
        assert before["uid"][-1] < after["uid"][0] or before["uid"][-1] == after["uid"][0] == 1
    assert all(list(zip(f["uid"], f["timestamp"])) == sorted(zip(f["uid"], f["timestamp"])) for f in files)


def test_lookup_reads_only_files_that_may_hold_the_movie(spark, small):
    found = ingest.movie_recs_lookup(spark, small)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(mid), EqualTo(mid," in plan
    assert found.count() == 1
    ranges = []
    for file in found.inputFiles():
        mids = pq.read_table(file.removeprefix("file://"), columns=["mid"])["mid"].to_pylist()
        ranges.append((min(mids), max(mids)))
    ranges.sort()
    assert len(ranges) > 1 and all(a[1] < b[0] for a, b in zip(ranges, ranges[1:]))
    assert ingest.movie_recs_lookup(spark, small, -1).count() == 0


def test_rated_again_in_one_batch_stays_rated(spark):
    at = [datetime.datetime(2026, 6, 1, 0, 0, i) for i in range(3)]
    events = spark.createDataFrame([(0, i, 1, mid, 4.0, 100 + i, at[i]) for i, mid in enumerate((20, 10, 20))],
                                   "kafka_partition int, kafka_offset long, uid long, mid long, score double, timestamp long, arrival timestamp")
    none = events.where("false")
    edges = spark.createDataFrame([(10, 20, 0.9), (20, 10, 0.9), (10, 30, 0.9), (30, 10, 0.9)], "mid long, sim_mid long, sim double")
    lists = per_event.score_events(events, none.drop("arrival"), none.select("uid", "mid", "score", "timestamp"), none.select("uid", "mid"), edges)
    assert [r.mid for r in {r.kafka_offset: r.recs for r in lists.collect()}[1]] == [30]


def test_long_runs_of_events_are_walked_in_chunks(spark):
    at = datetime.datetime(2026, 6, 1)
    # arrival order differs from the order of the ratings' own times
    events = spark.createDataFrame(
        [(0, i, 1 + i % 4 // 3, i * 7 % 12, 1.0 + i % 5, i * 5 % 17, at + datetime.timedelta(seconds=i)) for i in range(40)],
        "kafka_partition int, kafka_offset long, uid long, mid long, score double, timestamp long, arrival timestamp")
    none = events.where("false")
    edges = spark.createDataFrame([(a, b, 0.71 + (a * b % 20) / 100) for a in range(30) for b in range(30) if a != b],
                                  "mid long, sim_mid long, sim double")
    stored = spark.createDataFrame([(1, 25, 2.0, 9), (2, 26, 5.0, 3)], "uid long, mid long, score double, timestamp long")

    def lists(walk_events):
        found = per_event.score_events(events, none.drop("arrival"), stored, stored.select("uid", "mid"), edges, k=4, walk_events=walk_events)
        return {r.kafka_offset: [(e.mid, round(e.score, 9)) for e in r.recs] for r in found.collect()}
    whole = lists(1000)
    assert len(whole) == 40 and all(whole.values())
    assert lists(3) == whole


def test_fit_blocks_follow_rows_and_cores():
    assert als_blocks(1000, 8) == 10
    assert als_blocks(10_000_000, 64) == 128
    assert als_blocks(10_000_000_000, 64) == 2000
