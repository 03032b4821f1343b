"""The tree of all common beginnings of conversations.

A node is a distinct sequence of first turns, and the conversations that start
with it are its members.  SQL's ``ROLLUP`` over columns that hold a conversation's
turns by position aggregates all its beginnings together.  A conversation with more
turns than columns goes on in a further row of columns, whose key is the node
that the row before ends at.

Turns are compared by 128-bit hashes of position, role and text.  A node's id is the
exclusive or of its turns' hashes, so the id of its parent, or of the node before a
row of columns, needs no look-up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from filmrank.llm.tables import Scratch

#: Turns a row of columns holds.
WIDTH = 8
#: One part in this many of all nodes makes a node's children too many for one task.
HOT = 1000
#: A word is a longest run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

_PARTS = ("high", "low", "words")


def turn_rows(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """Rows of ``width`` turns in columns t1, t2, ..., each with the id of the node it continues.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  A
    conversation's turns are ordered by ``turn``, null first, and turns of one number
    by their content's hash.  A null role or text is an empty one; rows without a
    conv_id take no part.  ``conversations`` may name further conv_ids, which have no turns.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "one", "two")
    place = F.row_number().over(order) - 1
    numbered = (turns.where("conv_id is not null")
                .select("conv_id", "turn", F.xxhash64(role, text).alias("one"), F.xxhash64(text, role, F.lit(1)).alias("two"),
                        F.regexp_count(text, F.lit(WORD)).cast("long").alias("words"))
                .withColumn("place", place)
                .select("conv_id", "place", F.xxhash64("place", "one", "two").alias("high"), F.xxhash64("two", "one", "place").alias("low"), "words"))
    if conversations is not None:
        named = conversations.where("conv_id is not null").select("conv_id").distinct()
        numbered = numbered.unionByName(named, allowMissingColumns=True)

    def part(i: int, name: str) -> Column:
        return F.max(F.when(F.col("place") % width == i, F.col(name))).alias(f"{name}{i}")

    row = F.coalesce(F.floor(F.col("place") / width), F.lit(0)).alias("row")
    wide = (numbered.groupBy("conv_id", row)
            .agg(*[part(i, name) for i in range(width) for name in _PARTS], F.count("place").alias("held"),
                 *[F.expr(f"bit_xor({name})").alias(f"all_{name}") for name in _PARTS[:2]]))
    before = Window.partitionBy("conv_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    start = F.struct((F.col("row") * width).alias("depth"),
                     *[F.coalesce(F.expr(f"bit_xor(all_{name})").over(before), F.lit(0).cast("long")).alias(name) for name in _PARTS[:2]])
    columns = [F.when(F.col(f"high{i}").isNotNull(), F.struct(*[F.col(f"{name}{i}").alias(name) for name in _PARTS])).alias(f"t{i + 1}")
               for i in range(width)]
    return wide.select("conv_id", start.alias("start"), *columns, F.sum("held").over(Window.partitionBy("conv_id")).alias("n_turns"))


def _columns(rows: DataFrame) -> list[str]:
    return [c for c in rows.columns if c.startswith("t") and c[1:].isdigit()]


def _node(columns: list[str]) -> Column:
    """Id of the node that a row's start and the turns in its columns lead to."""
    def whole(name):
        found = F.col(f"start.{name}")
        for c in columns:
            found = found.bitwiseXOR(F.coalesce(F.col(f"{c}.{name}"), F.lit(0).cast("long")))
        return found.alias(name)
    return F.struct(*map(whole, _PARTS[:2]))


def _rollup(rows: DataFrame, aggregates: str) -> DataFrame:
    """Aggregates over the members of every node, with the node's id, depth and last turn."""
    columns = _columns(rows)
    listed = ", ".join(columns)
    found = rows.sparkSession.sql(
        f"SELECT start, {listed}, {len(columns)} - bit_count(grouping_id()) AS level, {aggregates} "
        f"FROM {{rows}} GROUP BY start, ROLLUP({listed})", rows=rows)
    last = F.get(F.array(*columns), F.col("level") - 1)
    # a row's start is a node of the row before; shorter conversations have no turn on the lower levels
    return (found.withColumn("last", last).where("last is not null or level = 0 and start.depth = 0")
            .select(_node(columns).alias("node"), (F.col("start.depth") + F.col("level")).alias("depth"), "last",
                    *found.columns[len(columns) + 2:]))


def conversation_ends(rows: DataFrame) -> DataFrame:
    """conv_id and the node that its last turn leads to."""
    last = (F.col("n_turns") - F.col("start.depth") <= len(_columns(rows))) & ((F.col("n_turns") > F.col("start.depth")) | (F.col("start.depth") == 0))
    return rows.where(last).select("conv_id", _node(_columns(rows)).alias("node"))


def trie_nodes(rows: DataFrame) -> DataFrame:
    """Every node of the tree over the conversations of :func:`turn_rows`.

    Returns node (its id), depth (its number of turns), conv_id (its smallest
    member), parent_conv_id (its parent's smallest member), n_convs, n_children,
    n_leaves (nodes without children in its subtree) and saved_tokens: the words
    that need no second copy if each node's last turn is kept once, over its
    subtree.  Without conversations there are no nodes.
    """
    scratch = Scratch(rows.sparkSession, "trie")
    members = _rollup(rows, "count(*) AS n_convs, min(conv_id) AS conv_id, max(n_turns) AS longest")
    parent = F.struct(*[F.col(f"node.{name}").bitwiseXOR(F.col(f"last.{name}")).alias(name) for name in _PARTS[:2]])
    nodes = scratch.keep(members.select(
        "node", F.when(F.col("depth") > 0, parent).alias("parent"), "depth", "conv_id", "n_convs", (F.col("longest") == F.col("depth")).alias("leaf"),
        ((F.col("n_convs") - 1) * F.coalesce("last.words", F.lit(0))).alias("saved")), "nodes")

    # A conversation is the smallest member of its nodes from some depth on.  So the sum over a
    # subtree is that of its members' own nodes, but for those the smallest member has further up.
    own = nodes.groupBy("conv_id").agg(F.sum("saved").alias("saved"), F.max(F.col("leaf").cast("long")).alias("leaves"))
    below = _rollup(rows.join(own, "conv_id", "left"), "sum(saved) AS all_saved, sum(leaves) AS n_leaves").select("node", "all_saved", "n_leaves")
    further_up = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    whole = scratch.keep(
        nodes.withColumn("above", F.coalesce(F.sum("saved").over(further_up), F.lit(0))).join(below, "node").join(children, "node", "left")
        .select("node", "parent", "depth", "conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"),
                F.coalesce("n_leaves", F.lit(0)).alias("n_leaves"), (F.coalesce("all_saved", F.lit(0)) - F.col("above")).alias("saved_tokens")), "whole")

    # fewer than HOT nodes can have more than one in HOT of all nodes as children
    named = whole.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.col("n_children") * HOT > whole.count()
    hot = F.broadcast(named.where(crowded).select("parent", F.col("parent_conv_id").alias("hot_conv_id")))
    first = whole.join(hot, "parent", "left")
    rest = first.where("hot_conv_id is null").drop("hot_conv_id").join(named.where(~crowded).drop("n_children"), "parent", "left")
    found = rest.unionByName(first.where("hot_conv_id is not null").withColumnRenamed("hot_conv_id", "parent_conv_id"))
    return found.select("node", "depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
