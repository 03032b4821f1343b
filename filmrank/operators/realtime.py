"""Real-time recommendation scoring for users who just rated a movie.

For a user ``u`` whose newest rating event is for movie ``m``:

* ``R``: u's ``k`` newest ratings over the history (stored ratings plus
  rating events), as ``(r, s)``;
* ``C``: the ``n`` strongest neighbours of ``m`` that ``u`` has not rated;
* ``E(c)``: the ``(r, s)`` of ``R`` whose edge ``c -> r`` weighs above the
  scoring threshold (0.7);
* ``score(c) = mean(w * s over E(c)) + log10(max(pos, 1)) - log10(max(neg, 1))``,
  with ``pos`` counting ``s > 3`` and ``neg`` counting ``s <= 3``.

All of it is one DataFrame plan: per-user top-k windows (partially limited
before the shuffle), equi-joins on ``uid`` and on ``(c, r)``, and grouped
aggregates.  The batch jobs and the streaming job call the same functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.operators.ranking import rank_within

SCORING_THRESHOLD = 0.7
RECENT_K = 20
CANDIDATES_N = 20
POSITIVE_ABOVE = 3.0


def similarity_edges(neighbour_lists: DataFrame) -> DataFrame:
    """Stored neighbour lists flattened to ``(mid, pos, sim_mid, sim)`` as stored."""
    return (neighbour_lists.select("mid", F.posexplode("recs").alias("p", "e"))
            .select("mid", (F.col("p") + 1).cast("int").alias("pos"),
                    F.col("e.mid").alias("sim_mid"), F.col("e.score").alias("sim")))


def clean_edges(neighbour_lists: DataFrame) -> DataFrame:
    """Unique directed edges ``(mid, sim_mid, sim)``: self entries dropped,
    the highest weight kept per pair (a grouped max, combined map-side)."""
    flat = neighbour_lists.select("mid", F.explode("recs").alias("e")).select(
        "mid", F.col("e.mid").alias("sim_mid"), F.col("e.score").alias("sim"))
    flat = flat.where(F.col("sim_mid").isNotNull() & (F.col("sim_mid") != F.col("mid")))
    return flat.groupBy("mid", "sim_mid").agg(F.max("sim").alias("sim"))


def filter_similar(edges: DataFrame, threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """Edges strictly above the threshold; NaN weights never pass."""
    return edges.where((F.col("sim") > F.lit(threshold)) & ~F.isnan("sim"))


def strong_edges(neighbour_lists: DataFrame, threshold: float = SCORING_THRESHOLD) -> DataFrame:
    return filter_similar(clean_edges(neighbour_lists), threshold)


def rating_history(ratings: DataFrame, events: DataFrame) -> DataFrame:
    """Stored ratings plus rating events, with the columns that order recency.

    ``src`` is 0 for events and 1 for stored rows, so at equal timestamps
    events count as newer; events then order by partition and offset.
    """
    stored = ratings.select("uid", "mid", "score", "timestamp", F.lit(1).alias("src"),
                            F.lit(None).cast("int").alias("kafka_partition"),
                            F.lit(None).cast("bigint").alias("kafka_offset"))
    streamed = events.select("uid", "mid", "score", "timestamp", F.lit(0).alias("src"),
                             "kafka_partition", "kafka_offset")
    return stored.unionByName(streamed)


def recency_order() -> list[F.Column]:
    """Newest first; at equal timestamps events before stored rows, events by
    partition and offset descending, stored rows by mid, then score."""
    return [F.col("timestamp").desc(), F.col("src"), F.col("kafka_partition").desc(),
            F.col("kafka_offset").desc(), F.col("mid"), F.col("score")]


def recent_ratings(history: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each user's ``k`` newest history rows: ``(uid, rank, mid, score, timestamp)``."""
    ranked = rank_within(history, ["uid"], recency_order(), k)
    return ranked.select("uid", F.col("rank").cast("int"), "mid", "score", "timestamp")


def recent_ratings_rows(history: DataFrame, k: int = RECENT_K) -> DataFrame:
    """Each user's ``k`` newest history rows with all their ordering columns."""
    return rank_within(history, ["uid"], recency_order(), k).drop("rank")


def latest_events(events: DataFrame) -> DataFrame:
    """Each user's newest event by ``(timestamp, kafka_partition, kafka_offset)``.

    A grouped ``max`` over a struct: combined map-side, so a user with a
    third of all events costs one partial row per map task.
    """
    newest = F.max(F.struct("timestamp", "kafka_partition", "kafka_offset", "mid", "score"))
    return events.groupBy("uid").agg(newest.alias("e")).select(
        "uid", "e.mid", "e.score", "e.timestamp", "e.kafka_partition", "e.kafka_offset")


def event_neighbours(events: DataFrame, edges: DataFrame) -> DataFrame:
    """The edges owned by the movie of each event."""
    return events.select("kafka_partition", "kafka_offset", "uid", "mid").join(
        edges.select("mid", "sim_mid", "sim"), "mid").select(
        "kafka_partition", "kafka_offset", "uid", "mid", "sim_mid", "sim")


def exclude_seen(candidates: DataFrame, history: DataFrame, item: str = "sim_mid") -> DataFrame:
    """Drop candidates the user has rated anywhere in the history."""
    seen = history.select("uid", F.col("mid").alias(item))
    return candidates.join(seen, ["uid", item], "left_anti")


def unseen_neighbours(latest: DataFrame, history: DataFrame, edges: DataFrame) -> DataFrame:
    """``(uid, sim_mid, sim)``: neighbours of each user's newest movie not yet rated."""
    neighbours = latest.select("uid", "mid").join(edges, "mid").select("uid", "sim_mid", "sim")
    users = latest.select("uid")
    own_history = history.join(users, "uid", "left_semi")
    return exclude_seen(neighbours, own_history)


def top_candidates(latest: DataFrame, history: DataFrame, edges: DataFrame,
                   n: int = CANDIDATES_N) -> DataFrame:
    """The ``n`` strongest unseen neighbours: ``(uid, rank, mid, sim)``."""
    unseen = unseen_neighbours(latest, history, edges)
    ranked = rank_within(unseen, ["uid"], [F.col("sim").desc(), F.col("sim_mid")], n)
    return ranked.select("uid", F.col("rank").cast("int"), F.col("sim_mid").alias("mid"), "sim")


def candidate_evidence(candidates: DataFrame, recent: DataFrame, edges: DataFrame) -> DataFrame:
    """Each candidate paired with each recent rating and the edge weight
    candidate -> rated movie (0.0 when there is none).

    Both sides are bounded per user (``n`` candidates, ``k`` ratings), so the
    join on ``uid`` yields at most ``n * k`` rows per user.
    """
    pairs = candidates.select("uid", "mid").join(
        recent.select("uid", F.col("rank").alias("recent_rank"), F.col("mid").alias("rated_mid"), "score"),
        "uid")
    weights = edges.select("mid", F.col("sim_mid").alias("rated_mid"), F.col("sim").alias("w"))
    return pairs.join(weights, ["mid", "rated_mid"], "left").select(
        "uid", "mid", F.col("recent_rank").cast("int"), "rated_mid", "score",
        F.coalesce(F.col("w"), F.lit(0.0)).alias("sim"))


def _strong(evidence: DataFrame, threshold: float) -> DataFrame:
    return evidence.where((F.col("sim") > F.lit(threshold)) & ~F.isnan("sim"))


def feedback_counts(evidence: DataFrame, threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """Per candidate, strongly similar recent ratings above 3 and at or below 3."""
    return _strong(evidence, threshold).groupBy("uid", "mid").agg(
        F.count_if(F.col("score") > POSITIVE_ABOVE).alias("pos"),
        F.count_if(F.col("score") <= POSITIVE_ABOVE).alias("neg"))


def log_count(n) -> F.Column:
    """Base-10 log of a count, with counts below 1 taken as 1."""
    c = F.col(n) if isinstance(n, str) else n
    return F.log10(F.greatest(c, F.lit(1)).cast("double"))


def priority_scores(evidence: DataFrame, threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """``(uid, mid, score)`` for every candidate with strong evidence."""
    agg = _strong(evidence, threshold).groupBy("uid", "mid").agg(
        F.avg(F.col("sim") * F.col("score")).alias("base"),
        F.count_if(F.col("score") > POSITIVE_ABOVE).alias("pos"),
        F.count_if(F.col("score") <= POSITIVE_ABOVE).alias("neg"))
    return agg.select("uid", "mid", (F.col("base") + log_count("pos") - log_count("neg")).alias("score"))


def rank_recs(scores: DataFrame, k: int | None = None) -> DataFrame:
    """``(uid, rank, mid, score)``: score desc, then lower mid."""
    ranked = rank_within(scores, ["uid"], [F.col("score").desc(), F.col("mid")], k)
    return ranked.select("uid", F.col("rank").cast("int"), "mid", "score")


def realtime_recs(events: DataFrame, ratings: DataFrame, edges: DataFrame,
                  k: int = RECENT_K, n: int = CANDIDATES_N,
                  threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """Ranked real-time recommendations of every user with an event.

    ``events`` are deduplicated rating events, ``ratings`` the stored
    ratings and ``edges`` clean directed edges.  The stored ratings are
    restricted to the users with events (a semi-join) before any ranking.
    """
    users = events.select("uid").distinct()
    stored = ratings.join(users, "uid", "left_semi")
    return score_users(events, stored, stored.select("uid", "mid"), edges, k, n, threshold)


def score_users(events: DataFrame, stored_recent: DataFrame, stored_seen: DataFrame, edges: DataFrame,
                k: int = RECENT_K, n: int = CANDIDATES_N,
                threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """Real-time recommendations from the parts of the stored history they need.

    ``stored_recent`` must hold at least each user's ``k`` newest stored
    ratings (``uid, mid, score, timestamp``); ``stored_seen`` every stored
    ``(uid, mid)`` of the users.  Neither has to cover other users.
    """
    latest = latest_events(events)
    recent = recent_ratings(rating_history(stored_recent, events), k)
    seen = stored_seen.select("uid", "mid").unionByName(events.select("uid", "mid"))
    return score_latest(latest, recent, seen, edges, n, threshold)


def score_latest(latest: DataFrame, recent: DataFrame, seen: DataFrame, edges: DataFrame,
                 n: int = CANDIDATES_N, threshold: float = SCORING_THRESHOLD) -> DataFrame:
    """Recommendations from each user's newest event, recent ratings and rated movies."""
    candidates = top_candidates(latest, seen, edges, n)
    evidence = candidate_evidence(candidates, recent, filter_similar(edges, threshold))
    return rank_recs(priority_scores(evidence, threshold))


def realtime_parts(events: DataFrame, ratings: DataFrame, edges: DataFrame,
                   k: int = RECENT_K, n: int = CANDIDATES_N) -> dict[str, DataFrame]:
    """The intermediate tables of :func:`realtime_recs`, by name."""
    latest = latest_events(events)
    users = latest.select("uid")
    history = rating_history(ratings.join(users, "uid", "left_semi"), events)
    recent = recent_ratings(history, k)
    candidates = top_candidates(latest, history, edges, n)
    evidence = candidate_evidence(candidates, recent, edges)
    return {"latest": latest, "history": history, "recent": recent,
            "candidates": candidates, "evidence": evidence}
