"""Blocked all-pairs work over dense vectors.

All-pairs problems (item similarity, scoring every user against every
movie) are split into blocks of at most ``block_rows`` vectors.  Every
vector is replicated once per partner block, tagged with the ``(left
block, right block)`` key it takes part in, and Spark shuffles the vectors
by that key.  Each group then holds two bounded blocks, which one Arrow
batch carries into NumPy (list columns are read as one flat buffer) for a matrix product; the kernel applies the
threshold or a local top-k before emitting, so pairs that do not qualify
never leave the task.  Shuffled volume is ``n * d * blocks``, and every
group has the same bounded size, so no key can be hot.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from filmrank.schemas import RECS
from filmrank.session import materialize

# Kernels of this module run in Python workers; ship their code with the
# task so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DEFAULT_BLOCK_ROWS = 2048
#: Blocks of each side of a product of ids at most.
SPREAD = 16
#: Vectors of one side that a task scores against the other side, and users it scores at once.
GROUP_ROWS, USERS_AT_ONCE = 32_768, 512
#: Vectors that a task may hold to make whole lists of similar ones, and lists it makes at once.
LISTED_ROWS, LISTS_AT_ONCE = 500_000, 32


def block_count(n: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    return max(1, math.ceil(n / block_rows))


def group_count(n: int, block_rows: int = DEFAULT_BLOCK_ROWS) -> int:
    """Groups that ``n`` vectors are dealt to when each goes to every group of the other side.

    Few enough that what is shuffled grows with the number of vectors until a
    group would exceed ``GROUP_ROWS``; products are still made block by block.
    """
    return max(min(SPREAD, block_count(n, block_rows)), block_count(n, GROUP_ROWS))


def _block_of(id_col: str, blocks: int):
    return F.pmod(F.xxhash64(F.col(id_col)), F.lit(blocks)).cast("int")


def _matrix(table: pa.Table, col: str, dtype=np.float64) -> np.ndarray:
    """A list column of equally long lists as a 2-D array, without per-row work."""
    arr = table.column(col).combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, 0), dtype=dtype)
    flat = arr.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False)
    return flat.reshape(len(arr), -1)


def _bytes(table: pa.Table, col: str) -> np.ndarray:
    """A binary column of equally long values as a 2-D uint8 array (one buffer view)."""
    arr = table.column(col).combine_chunks()
    if len(arr) == 0:
        return np.zeros((0, 0), dtype=np.uint8)
    width = len(arr[0].as_py())
    fixed = arr.cast(pa.binary(width))
    data = np.frombuffer(fixed.buffers()[1], dtype=np.uint8)
    start = fixed.offset * width
    return data[start:start + len(fixed) * width].reshape(len(fixed), width)


def _ids(table: pa.Table, col: str) -> np.ndarray:
    return table.column(col).to_numpy().astype(np.int64, copy=False)


SIMILARITY_SCHEMA = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("sim_mid", T.LongType()),
    T.StructField("sim", T.DoubleType()),
])


def _pairs_table(src: np.ndarray, dst: np.ndarray, sim: np.ndarray) -> pa.Table:
    return pa.table({"mid": pa.array(src, pa.int64()), "sim_mid": pa.array(dst, pa.int64()),
                     "sim": pa.array(sim, pa.float64())})


def _similarity_kernel(threshold: float, skip: int = 0, match: str | None = None,
                       signature: str | None = None):
    def kernel(key: tuple, table: pa.Table) -> pa.Table:
        left_block, right_block = key[skip].as_py(), key[skip + 1].as_py()
        blk = table.column("blk").to_numpy()
        if left_block == right_block:
            a = b = table
        else:
            a = table.filter(pa.array(blk == left_block))
            b = table.filter(pa.array(blk == right_block))
        if a.num_rows == 0 or b.num_rows == 0:
            return _pairs_table(np.zeros(0), np.zeros(0), np.zeros(0))
        sims = _matrix(a, "unit") @ _matrix(b, "unit").T
        hits = sims > threshold
        if match is not None:
            hits &= a.column(match).to_numpy()[:, None] == b.column(match).to_numpy()[None, :]
        rows, cols = np.nonzero(hits)
        if signature is not None and rows.size:
            # keep a pair only in the first band where the signatures agree
            one, other = (_bytes(x, signature).view(np.uint16) for x in (a, b))
            first = np.argmax(one[rows] == other[cols], axis=1)
            keep = first == key[0].as_py()
            rows, cols = rows[keep], cols[keep]
        s = sims[rows, cols]
        src, dst = _ids(a, "id")[rows], _ids(b, "id")[cols]
        if left_block == right_block:
            keep = src != dst
            return _pairs_table(src[keep], dst[keep], s[keep])
        return _pairs_table(np.concatenate([src, dst]), np.concatenate([dst, src]), np.concatenate([s, s]))
    return kernel


def unit_vectors(vectors: DataFrame, id_col: str = "mid", vec_col: str = "features",
                 keep: list[str] | None = None) -> DataFrame:
    """``(id, unit)``: vectors scaled to unit length; all-zero vectors dropped."""
    norm = F.sqrt(F.aggregate(F.col(vec_col), F.lit(0.0).cast("double"), lambda acc, x: acc + x * x))
    extra = list(keep or [])
    return vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).alias("v"),
                          norm.alias("norm"), *extra).where(F.col("norm") > 0).select(
        "id", F.transform("v", lambda x: x / F.col("norm")).alias("unit"), *extra)


def cosine_pairs(vectors: DataFrame, threshold: float, id_col: str = "mid",
                 vec_col: str = "features", block_rows: int = DEFAULT_BLOCK_ROWS,
                 n: int | None = None, group_cols: list[str] | None = None,
                 match_col: str | None = None, signature_col: str | None = None,
                 normalized: bool = False) -> DataFrame:
    """Ordered pairs of distinct ids whose cosine is strictly above ``threshold``.

    Exact: every pair is compared, in double precision, once per unordered
    block pair; both directions are emitted.  Vectors of zero length have no
    cosine and pair with nothing.  ``n`` (the number of vectors) sizes the
    blocks; it is counted when not given.

    With ``group_cols``, only vectors of the same group are compared (as for
    candidate buckets); each group is blocked by its own size, so a hot
    group is split into bounded block pairs like the whole table would be.
    Pairs found in several groups are emitted once per group.  With
    ``match_col``, a pair also needs equal values in that column, which lets
    many small candidate buckets share one bounded group.  With
    ``signature_col`` (two bytes per band bucket, the band being the first
    group column), a pair is kept only in the first band where the two
    signatures agree, so each pair comes out once.  ``normalized`` says the
    vectors already have unit length (zero vectors removed).
    """
    carried = [c for c in (match_col, signature_col) if c]
    extra = list(group_cols or []) + carried
    if normalized:
        units = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.col(vec_col).alias("unit"), *extra)
    else:
        units = unit_vectors(vectors.select(id_col, vec_col, *extra), id_col, vec_col, keep=extra)
    if group_cols:
        sizes = units.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n")).select(
            *group_cols, F.greatest(F.lit(1), F.ceil(F.col("_n") / block_rows)).cast("int").alias("_b"))
        tagged = units.join(sizes, group_cols)
        blocks = F.col("_b")
    else:
        count = n if n is not None else units.count()
        tagged = units.withColumn("_b", F.lit(block_count(count, block_rows)))
        blocks = F.col("_b")
    tagged = tagged.withColumn("blk", F.pmod(F.xxhash64("id"), blocks).cast("int"))
    partner = F.explode(F.sequence(F.lit(0), blocks - 1)).alias("other")
    keys = list(group_cols or [])
    replicated = tagged.select("id", "unit", "blk", *keys, *carried, partner).select(
        "id", "unit", "blk", *keys, *carried,
        F.least("blk", "other").alias("lb"), F.greatest("blk", "other").alias("rb"))
    return replicated.groupBy(*keys, "lb", "rb").applyInArrow(
        _similarity_kernel(threshold, len(keys), match_col, signature_col), SIMILARITY_SCHEMA)


def _lists_kernel(threshold: float):
    def kernel(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches)
        order = np.argsort(_ids(table, "id"), kind="stable")
        ids, vectors = _ids(table, "id")[order], _matrix(table, "unit")[order]
        own = np.flatnonzero(table.column("own").to_numpy()[order])
        mids, starts = np.unique(ids[own], return_index=True)  # rows of one id make one list
        ends = np.append(starts[1:], len(own))
        for i in range(0, len(mids), LISTS_AT_ONCE):
            some = slice(i, i + LISTS_AT_ONCE)
            sims = vectors[own[starts[i]:ends[some][-1]]] @ vectors.T
            found = []
            for mid, start, end in zip(mids[some], starts[some] - starts[i], ends[some] - starts[i]):
                rows, near = np.nonzero((sims[start:end] > threshold) & (ids != mid))
                if len(near):
                    score = sims[start + rows, near]
                    best = np.lexsort((near, -score)) if end - start > 1 else np.argsort(-score, kind="stable")
                    found.append((mid, ids[near[best]], score[best]))
            if found:
                listed, others, scores = zip(*found)
                entries = pa.StructArray.from_arrays([np.concatenate(others), np.concatenate(scores)], ["mid", "score"])
                offsets = np.cumsum([0, *map(len, others)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(listed, pa.int64()), pa.ListArray.from_arrays(offsets, entries)], ["mid", "recs"])
    return kernel


def cosine_lists(vectors: DataFrame, threshold: float, id_col: str = "mid", vec_col: str = "features",
                 block_rows: int = DEFAULT_BLOCK_ROWS) -> DataFrame:
    """``(mid, recs)``: for each id the others whose cosine is above ``threshold``, best first, ties by lower id.

    A task has a range of ids and all vectors, so a list is whole where it is
    made and no pair is shuffled.  Partitions hold increasing ranges of ids, in
    order.  All vectors must fit a task, see ``LISTED_ROWS``.
    """
    units = unit_vectors(vectors, id_col, vec_col)
    blocks = block_count(vectors.count(), block_rows)
    placed = materialize(units.repartitionByRange(blocks, "id").withColumn("block", F.spark_partition_id()))
    dealt = placed.select("id", "unit", "block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("to")).select(
        "id", "unit", "to", (F.col("block") == F.col("to")).alias("own"))
    return dealt.repartitionByRange(blocks, "to").groupBy("to").applyInArrow(
        _lists_kernel(threshold), T.StructType([T.StructField("mid", T.LongType()), T.StructField("recs", RECS)]))


TOPK_SCHEMA = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
])


def _topk_kernel(k: int, min_score: float):
    def kernel(key: tuple, table: pa.Table) -> pa.Table:
        side = table.column("side").to_numpy()
        users = table.filter(pa.array(side == 0))
        items = table.filter(pa.array(side == 1))
        out_u, out_m, out_s = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0)]
        if users.num_rows and items.num_rows:
            mid = _ids(items, "id")
            order = np.argsort(mid, kind="stable")
            m, mid = _matrix(items, "v")[order], mid[order]
            uid = _ids(users, "id")
            u = _matrix(users, "v")
            for i in range(len(u)):
                if i % USERS_AT_ONCE == 0:
                    scores = u[i:i + USERS_AT_ONCE] @ m.T
                row = scores[i % USERS_AT_ONCE]
                idx = np.nonzero(row > min_score)[0]
                if idx.size > k:
                    kth = np.partition(row[idx], idx.size - k)[idx.size - k]
                    idx = idx[row[idx] >= kth]
                if idx.size > k:
                    # ties at the boundary: lower mid first (items are sorted by mid)
                    idx = idx[np.lexsort((idx, -row[idx]))][:k]
                out_u.append(np.full(idx.size, uid[i], dtype=np.int64))
                out_m.append(mid[idx])
                out_s.append(row[idx])
        return pa.table({"uid": pa.array(np.concatenate(out_u), pa.int64()),
                         "mid": pa.array(np.concatenate(out_m), pa.int64()),
                         "score": pa.array(np.concatenate(out_s), pa.float64())})
    return kernel


def top_products(users: DataFrame, items: DataFrame, k: int, min_score: float = 0.0,
                 block_rows: int = DEFAULT_BLOCK_ROWS, n_users: int | None = None,
                 n_items: int | None = None) -> DataFrame:
    """Per user, the local top-``k`` items by dot product above ``min_score``.

    ``users`` is ``(uid, features)`` and ``items`` is ``(mid, features)``.
    Returns up to ``k`` rows per user and item block; the caller ranks them
    into a global top-``k`` (at most ``k * item groups`` rows per user).
    """
    nu = n_users if n_users is not None else users.count()
    ni = n_items if n_items is not None else items.count()
    ub, ib = group_count(nu, block_rows), group_count(ni, block_rows)
    u = users.select(F.col("uid").cast("bigint").alias("id"), F.col("features").alias("v"),
                     F.lit(0).alias("side"), _block_of("uid", ub).alias("ub"),
                     F.explode(F.sequence(F.lit(0), F.lit(ib - 1))).alias("ib"))
    m = items.select(F.col("mid").cast("bigint").alias("id"), F.col("features").alias("v"),
                     F.lit(1).alias("side"),
                     F.explode(F.sequence(F.lit(0), F.lit(ub - 1))).alias("ub"),
                     _block_of("mid", ib).alias("ib"))
    return u.unionByName(m).groupBy("ub", "ib").applyInArrow(_topk_kernel(k, min_score), TOPK_SCHEMA)


def id_product(left: DataFrame, right: DataFrame, left_col: str, right_col: str,
               block_rows: int = DEFAULT_BLOCK_ROWS, n_left: int | None = None,
               n_right: int | None = None) -> DataFrame:
    """Every ``(left id, right id)`` combination, as a blocked equi-join.

    Each id is replicated once per partner block and the join runs on the
    ``(left block, right block)`` key, so the quadratic output is spread
    evenly over tasks instead of a single nested loop.  There are at most
    ``SPREAD`` blocks a side: what is shuffled grows with the number of ids,
    and a task holds the ids of one block and makes its pairs one by one.
    """
    nl = n_left if n_left is not None else left.count()
    nr = n_right if n_right is not None else right.count()
    lb, rb = min(SPREAD, block_count(nl, block_rows)), min(SPREAD, block_count(nr, block_rows))
    lt = left.select(F.col(left_col), _block_of(left_col, lb).alias("lb"),
                     F.explode(F.sequence(F.lit(0), F.lit(rb - 1))).alias("rb"))
    rt = right.select(F.col(right_col), F.explode(F.sequence(F.lit(0), F.lit(lb - 1))).alias("lb"),
                      _block_of(right_col, rb).alias("rb"))
    # by number, so that the few bytes of many pairs don't end up in few tasks
    return lt.repartition(lb * rb, "lb", "rb").join(rt.repartition(lb * rb, "lb", "rb"), ["lb", "rb"]).select(left_col, right_col)
