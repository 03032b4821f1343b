"""Per-event real-time lists: each consumed event rescores its user's list.

Where the main streaming job keeps one current list per user, this job
records a list for *every* valid event, as the event is consumed: for an
event of user ``u`` on movie ``m``, the history is u's stored ratings plus
u's events consumed so far (earlier micro-batches, then earlier arrivals in
the same micro-batch by ``(kafka_timestamp, kafka_partition,
kafka_offset)``), including the event itself.

Per micro-batch:

* new events are recorded once in the history (redeliveries are skipped);
* each affected user's 20 newest ratings before this batch come from one
  per-user top-k over stored ratings and earlier events;
* each user's events of this batch are cut into chunks of bounded size and
  walked in arrival order, updating a 20-entry recent list, so each event's
  recent ratings cost ``O(20)``; a chunk starts from the 20 newest ratings of
  each chunk before it, so chunks of one user run side by side, and the number
  of groups they are walked in follows the number of events;
* candidates are the 20 strongest neighbours of ``m`` that u has not rated
  before the event: stored and earlier-batch ratings are removed by an
  anti-join, ratings earlier in this batch by an equi-join on
  ``(uid, movie)`` with an arrival condition -- never by pairing events;
* scoring is the same evidence, mean and log-boost rule as the user lists.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from filmrank.operators import realtime as rt
from filmrank.operators.ranking import nest_by_score, rank_within
from filmrank.streaming import recs as sr
from filmrank.streaming.tables import read_partitioned

# The walk below runs in Python workers; ship it with the task.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EVENT_RECS_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("recs", sr.RECS),
    T.StructField("batch_id", T.LongType()),
])

RECENT_SCHEMA = T.StructType([
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("kafka_offset", T.LongType()),
    T.StructField("uid", T.LongType()),
    T.StructField("rank", T.IntegerType()),
    T.StructField("rated_mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


WALK_EVENTS = 2000


def _recent_walk(k: int):
    """Walk each user's events in arrival order, emitting each event's k newest ratings.

    A group holds some chunks of users' events; each chunk is walked on its
    own, so a group's work is linear in its rows.
    """
    def walk(key: tuple, table: pa.Table) -> pa.Table:
        # recency key: newer first; events before stored rows at equal time,
        # events by partition then offset descending, stored rows by mid, score
        def entry(row):
            return ((-row["timestamp"], row["src"], -(row["kafka_partition"] or 0), -(row["kafka_offset"] or 0),
                     row["mid"], row["score"]), row["mid"], row["score"])
        chunks = {}
        for row in table.to_pylist():
            chunks.setdefault((row["uid"], row["chunk"]), ([], []))[0 if row["is_new"] else 1].append(row)
        out = {"kafka_partition": [], "kafka_offset": [], "uid": [], "rank": [], "rated_mid": [], "score": []}
        for new_rows, base_rows in chunks.values():
            recent = sorted(entry(r) for r in base_rows)[:k]
            for ev in sorted(new_rows, key=lambda r: (r["arrival"], r["kafka_partition"], r["kafka_offset"])):
                recent = sorted(recent + [entry(ev)])[:k]
                for rank, (_, mid, score) in enumerate(recent, 1):
                    out["kafka_partition"].append(ev["kafka_partition"])
                    out["kafka_offset"].append(ev["kafka_offset"])
                    out["uid"].append(ev["uid"])
                    out["rank"].append(rank)
                    out["rated_mid"].append(mid)
                    out["score"].append(score)
        return pa.table({
            "kafka_partition": pa.array(out["kafka_partition"], pa.int32()),
            "kafka_offset": pa.array(out["kafka_offset"], pa.int64()),
            "uid": pa.array(out["uid"], pa.int64()),
            "rank": pa.array(out["rank"], pa.int32()),
            "rated_mid": pa.array(out["rated_mid"], pa.int64()),
            "score": pa.array(np.asarray(out["score"], dtype=np.float64), pa.float64()),
        })
    return walk


def score_events(batch_events: DataFrame, earlier_events: DataFrame, stored_recent: DataFrame,
                 stored_seen: DataFrame, edges: DataFrame, k: int = rt.RECENT_K, n: int = rt.CANDIDATES_N,
                 threshold: float = rt.SCORING_THRESHOLD, walk_events: int = WALK_EVENTS) -> DataFrame:
    """Each event's list, scored with the history consumed up to that event.

    ``batch_events`` are this micro-batch's new events with an ``arrival``
    column; ``earlier_events`` are the events consumed before it;
    ``stored_recent`` holds at least each user's ``k`` newest stored
    ratings and ``stored_seen`` their stored ``(uid, mid)`` pairs.
    ``walk_events`` is the most events of a user that one task walks in a row.
    Returns ``(kafka_partition, kafka_offset, uid, recs)``, one row per event.
    """
    users = batch_events.select("uid").distinct()
    earlier = earlier_events.join(users, "uid", "left_semi")
    before = rt.rating_history(stored_recent.join(users, "uid", "left_semi"), earlier)
    base = rt.recent_ratings_rows(before, k)
    arrival = Window.partitionBy("uid").orderBy("arrival", "kafka_partition", "kafka_offset")
    events = batch_events.withColumn("src", F.lit(0)).withColumn(
        "chunk", F.floor((F.row_number().over(arrival) - 1) / walk_events))
    chunks = events.select("uid", "chunk").distinct()
    rated = ["uid", "chunk", "mid", "score", "timestamp", "src", "kafka_partition", "kafka_offset"]
    newest = rank_within(events.select(*rated), ["uid", "chunk"], rt.recency_order(), k).withColumnRenamed("chunk", "before")
    carried = newest.join(chunks, "uid").where(F.col("before") < F.col("chunk"))
    start = base.join(chunks, "uid").select(*rated).unionByName(carried.select(*rated))
    walk_input = start.select("*", F.lit(None).cast("timestamp").alias("arrival"), F.lit(False).alias("is_new")).unionByName(
        events.select(*rated, "arrival", F.lit(True).alias("is_new")))
    groups = 1 + batch_events.count() // walk_events
    group = F.pmod(F.xxhash64("uid", "chunk"), F.lit(groups)).alias("walk_group")
    recent = walk_input.groupBy(group).applyInArrow(_recent_walk(k), RECENT_SCHEMA)

    ev = batch_events.select("kafka_partition", "kafka_offset", "uid", "mid", "arrival")
    neighbours = ev.join(edges.select("mid", "sim_mid", "sim"), "mid")
    seen_before = (stored_seen.join(users, "uid", "left_semi").select("uid", "mid")
                   .unionByName(earlier.select("uid", "mid")).select("uid", F.col("mid").alias("sim_mid")))
    unseen = neighbours.join(seen_before, ["uid", "sim_mid"], "left_anti")
    # a movie counts as rated from the user's first event on it in this batch
    first = batch_events.groupBy("uid", F.col("mid").alias("sim_mid")).agg(
        F.min(F.struct("arrival", "kafka_partition", "kafka_offset")).alias("first"))
    unseen = unseen.join(first, ["uid", "sim_mid"], "left").where(
        F.col("first").isNull() | (F.col("first") > F.struct("arrival", "kafka_partition", "kafka_offset"))).drop("first")
    candidates = rank_within(unseen, ["kafka_partition", "kafka_offset"],
                             [F.col("sim").desc(), F.col("sim_mid")], n)

    weights = rt.filter_similar(edges, threshold).select(
        F.col("mid").alias("sim_mid"), F.col("sim_mid").alias("rated_mid"), F.col("sim").alias("w"))
    evidence = (candidates.select("kafka_partition", "kafka_offset", "uid", "sim_mid")
                .join(recent, ["kafka_partition", "kafka_offset", "uid"])
                .join(weights, ["sim_mid", "rated_mid"]))
    scores = evidence.groupBy("kafka_partition", "kafka_offset", "uid", "sim_mid").agg(
        F.avg(F.col("w") * F.col("score")).alias("base"),
        F.count_if(F.col("score") > rt.POSITIVE_ABOVE).alias("pos"),
        F.count_if(F.col("score") <= rt.POSITIVE_ABOVE).alias("neg"))
    scored = scores.select("kafka_partition", "kafka_offset", "uid", "sim_mid",
                           (F.col("base") + rt.log_count("pos") - rt.log_count("neg")).alias("score"))
    lists = nest_by_score(scored.withColumn("event", F.struct("kafka_partition", "kafka_offset", "uid")),
                          "event", item="sim_mid", score="score")
    empty = F.array().cast(sr.RECS)
    return (ev.select("kafka_partition", "kafka_offset", "uid")
            .join(lists.select("event.kafka_partition", "event.kafka_offset", "event.uid", "recs"),
                  ["kafka_partition", "kafka_offset", "uid"], "left")
            .select("kafka_partition", "kafka_offset", "uid", F.coalesce("recs", empty).alias("recs")))


def start_per_event_job(stream: DataFrame, store: sr.StreamStore, ratings: DataFrame,
                        neighbour_lists: DataFrame, available_now: bool = False,
                        k: int = rt.RECENT_K, n: int = rt.CANDIDATES_N) -> StreamingQuery:
    """Record a rescored list for every consumed event (``event_recs`` table)."""
    edges = sr.prepare_edges(neighbour_lists, store)
    stored_recent, stored_seen = sr.prepare_stored_ratings(ratings, store, k)

    def handler(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new_events = sr.record_history(batch, batch_id, store)
        # delivery time of each new event, for the order within this batch
        delivered = batch.select(*sr.MESSAGE_ID, F.col("kafka_timestamp").alias("arrival")).groupBy(
            *sr.MESSAGE_ID).agg(F.min("arrival").alias("arrival"))
        current = new_events.drop("batch_id").join(delivered, sr.MESSAGE_ID).persist()
        try:
            earlier = sr.read_history(spark, store).where(F.col("batch_id") < batch_id).drop("batch_id")
            users = current.select("uid").distinct()
            lists = score_events(current, earlier, sr.stored_for_users(stored_recent, users),
                                 sr.stored_for_users(stored_seen, users),
                                 sr.edges_for_movies(edges, current.select("mid")), k, n)
            lists.write.mode("overwrite").parquet(f"{store.folder}/event_recs/batch_id={batch_id}")
        finally:
            current.unpersist()
    return sr.start_batches(stream, handler, store.checkpoint, available_now, lambda spark, upto: sr.compact_history(spark, store, upto))


def read_event_recs(spark, store: sr.StreamStore) -> DataFrame:
    """Every consumed event's list."""
    return read_partitioned(spark, f"{store.folder}/event_recs", EVENT_RECS_SCHEMA).drop("batch_id")
