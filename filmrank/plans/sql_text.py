"""Building blocks of the result SQL that states what each query returns.

The result SQL is plain DuckDB SQL over views named as the stored
tables.  These helpers spell the shared parsing rules once: Unicode
trimming, integer and decimal literals, the validity of a rating message,
the clean edge table and the per-user history.
"""

from __future__ import annotations

from filmrank.functions.text import WHITE_SPACE


def trim(x: str) -> str:
    """Unicode white space trimmed from both ends."""
    return f"regexp_replace({x}, '^{WHITE_SPACE}+|{WHITE_SPACE}+$', '', 'g')"


def integer(x: str) -> str:
    """A trimmed text as bigint when it is an integer literal that fits."""
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+') THEN TRY_CAST({x} AS BIGINT) END)"


def decimal(x: str) -> str:
    """A trimmed text as a finite double when it is a decimal literal."""
    return (f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+([.][0-9]+)?') "
            f"AND isfinite(TRY_CAST({x} AS DOUBLE)) THEN TRY_CAST({x} AS DOUBLE) END)")


def field(parts: str, i: int) -> str:
    """Trimmed field ``i`` (1-based) of a split list."""
    return trim(f"{parts}[{i}]")


def year_month(seconds: str) -> str:
    return f"strftime(make_timestamp(CAST({seconds} AS BIGINT) * 1000000), '%Y%m')"


MESSAGES_CTE = f"""
msg AS (
  SELECT DISTINCT kafka_partition, kafka_offset, msg_value, kafka_timestamp FROM rating_messages
),
msg_fields AS (
  SELECT kafka_partition, kafka_offset, msg_value, kafka_timestamp, len(p) AS n,
         {integer(field('p', 1))} AS uid, {integer(field('p', 2))} AS mid,
         {decimal(field('p', 3))} AS score, {integer(field('p', 4))} AS "timestamp"
  FROM (SELECT *, string_split(msg_value, '|') AS p FROM msg)
),
events AS (
  SELECT kafka_partition, kafka_offset, uid, mid, score, "timestamp" FROM msg_fields
  WHERE msg_value IS NOT NULL AND n >= 4 AND uid IS NOT NULL AND mid IS NOT NULL
    AND score IS NOT NULL AND "timestamp" IS NOT NULL
)"""

EDGES_CTE = """
edges AS (
  SELECT mid, sim_mid, max(sim) AS sim FROM (
    SELECT mid, e.mid AS sim_mid, e.score AS sim FROM (SELECT mid, unnest(recs) AS e FROM movie_neighbours)
  ) WHERE sim_mid IS NOT NULL AND sim_mid <> mid GROUP BY mid, sim_mid
)"""

REALTIME_CTE = MESSAGES_CTE + "," + EDGES_CTE + """,
latest AS (
  SELECT uid, mid, score, "timestamp", kafka_partition, kafka_offset FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, kafka_partition DESC,
                                 kafka_offset DESC) AS rn FROM events) WHERE rn = 1
),
history AS (
  SELECT uid, mid, score, "timestamp", 1 AS src, NULL::INT AS kafka_partition, NULL::BIGINT AS kafka_offset
  FROM movie_ratings
  UNION ALL
  SELECT uid, mid, score, "timestamp", 0 AS src, kafka_partition, kafka_offset FROM events
),
recent AS (
  SELECT uid, rank, mid, score, "timestamp" FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY "timestamp" DESC, src, kafka_partition DESC,
                                 kafka_offset DESC, mid, score) AS rank FROM history) WHERE rank <= 20
),
unseen AS (
  SELECT l.uid, e.sim_mid, e.sim FROM latest l JOIN edges e ON e.mid = l.mid
  WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.uid = l.uid AND h.mid = e.sim_mid)
),
candidates AS (
  SELECT uid, rank, sim_mid AS mid, sim FROM (
    SELECT *, row_number() OVER (PARTITION BY uid ORDER BY sim DESC, sim_mid) AS rank FROM unseen)
  WHERE rank <= 20
),
evidence AS (
  SELECT c.uid, c.mid, r.rank AS recent_rank, r.mid AS rated_mid, r.score, coalesce(e.sim, 0.0) AS sim
  FROM candidates c JOIN recent r ON r.uid = c.uid
  LEFT JOIN edges e ON e.mid = c.mid AND e.sim_mid = r.mid
),
strong AS (SELECT * FROM evidence WHERE sim > 0.7 AND NOT isnan(sim)),
priority AS (
  SELECT uid, mid, avg(sim * score) + log10(greatest(count_if(score > 3), 1))
                   - log10(greatest(count_if(score <= 3), 1)) AS score
  FROM strong GROUP BY uid, mid
),
ranked_recs AS (
  SELECT uid, CAST(row_number() OVER (PARTITION BY uid ORDER BY score DESC, mid) AS INT) AS rank, mid, score
  FROM priority
)"""

RECS_TYPE = "STRUCT(mid BIGINT, score DOUBLE)[]"


def nested(ranked: str, key: str) -> str:
    """Ranked ``(key, rank, mid, score)`` rows as one ordered list per key."""
    return (f"SELECT {key}, list(struct_pack(mid := CAST(mid AS BIGINT), score := CAST(score AS DOUBLE)) "
            f"ORDER BY rank) AS recs FROM {ranked} GROUP BY {key}")
