"""Exported per-user recent-rating lists.

Each list is keyed ``uid:<uid>`` and holds ``mid:score`` items, newest
first.  Reading them yields each user's first ``k`` items as typed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.functions.text import clean_text, decimal_value, integer_value

KEY_PATTERN = r"^uid:([0-9]+)\z"


def read_recent_ratings(lists: DataFrame, k: int = 20) -> DataFrame:
    """Each user's first ``k`` list items as ``(uid, pos, mid, score)``.

    Only keys that are exactly ``uid:`` and digits count.  An item splits at
    its first ``:``; an item whose parts are not an integer and a decimal is
    dropped and the others keep their positions.
    """
    keyed = lists.where(F.col("list_key").rlike(KEY_PATTERN) & F.col("items").isNotNull()).select(
        F.regexp_extract("list_key", KEY_PATTERN, 1).try_cast("bigint").alias("uid"),
        F.slice("items", 1, k).alias("items"))
    items = keyed.select("uid", F.posexplode("items").alias("p", "item"))
    colon = F.instr(F.col("item"), ":")
    parsed = items.select(
        "uid", (F.col("p") + 1).cast("int").alias("pos"),
        F.when(colon > 0, integer_value(clean_text(F.substring_index(F.col("item"), ":", 1)))).alias("mid"),
        F.when(colon > 0, decimal_value(clean_text(F.expr("substr(item, instr(item, ':') + 1)")))).alias("score"))
    return parsed.where(F.col("uid").isNotNull() & F.col("mid").isNotNull() & F.col("score").isNotNull())
