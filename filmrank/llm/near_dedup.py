"""Near-duplicate documents by min-max hashing.

Each permutation gives a signature two values, its least and its greatest hash,
so half the permutations do.  Signatures are cut into bands, and texts that agree
in a band are candidates.  Links are then confirmed on the full shingle sets.

Texts with equal sets are one node from the start.  Candidates are gathered by
connected component, so each set is moved once and not once per pair, and within
a group only as many sets are compared as it takes to connect it.

In a large corpus chance matches chain most texts into one component.  Sets of
such a component are gathered by band value instead, so a set is moved once for
each of its bands at most.  A band value that very many sets have is dealt out
in parts that share a few pivots, by which the like sets of all parts connect.
Only those left outside are then compared with every part.
"""

from __future__ import annotations

import functools
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmrank.llm import text
from filmrank.llm.components import components
from filmrank.llm.repeats import keyed_texts, same_text, whole_groups
from filmrank.llm.tables import Scratch

SHINGLE = 5
#: Values of a band, and how often a pair of the least similarity may agree in no band.
ROWS, MISSED = 6, 1e-6
#: Nodes that one task compares, and how many of a split group's nodes are expected in all of its parts.
PART, PIVOTS = 4000, 16


def bands_for(percent: int) -> int:
    """Bands it takes to find pairs that have ``percent`` of their shingles in common: 30 for 85, 46 for 80."""
    alike = (percent / 100) ** ROWS
    return math.ceil(math.log(MISSED) / math.log1p(-alike)) if alike < 1 else 1


@functools.cache
def permutations(bands: int) -> tuple[np.ndarray, np.ndarray]:
    """What shingle hashes are combined with, by exclusive or and then as a factor, for each permutation."""
    random = np.random.default_rng(20240607)
    xor, times = (random.integers(0, 1 << 63, bands * ROWS // 2, np.int64).astype(np.uint64) for _ in range(2))
    return xor, times * np.uint64(2) + np.uint64(1)


def shingles(data: np.ndarray, offsets: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of texts laid end to end, each text's without repeats and sorted, and their offsets.

    A text of fewer words is one shingle, one without words has none.
    """
    data = text.LOWER[data]
    start, end, bounds = text.words(data, offsets, text.SPACES)
    codes = text.word_codes(data, start, end)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(bounds))
    first = np.arange(len(codes))
    last = np.minimum(first + size, bounds[doc + 1])
    real = (last - first == size) | (first == bounds[doc])
    hashes, doc = text.SpanHashes(codes)(first[real], last[real]) + (last - first)[real].astype(np.uint64), doc[real]
    parts = [np.unique(x) for x in np.split(hashes, np.searchsorted(doc, np.arange(1, len(offsets) - 1)))]
    return np.concatenate(parts), np.concatenate([[0], np.cumsum([len(x) for x in parts])]).astype(np.int64)


def band_keys(hashes: np.ndarray, offsets: np.ndarray, bands: int) -> np.ndarray:
    """A key per band for texts that have shingles."""
    signature = np.empty((len(offsets) - 1, bands * ROWS), np.uint64)
    for i, (xor, times) in enumerate(zip(*permutations(bands))):
        permuted = (hashes ^ xor) * times
        signature[:, 2 * i] = np.minimum.reduceat(permuted, offsets[:-1])
        signature[:, 2 * i + 1] = np.maximum.reduceat(permuted, offsets[:-1])
    keys = np.full((len(signature), bands), 1, np.uint64) * np.arange(bands, dtype=np.uint64)
    for row in range(ROWS):
        keys = text.mix(keys * np.uint64(0x9E3779B97F4A7C15) + signature[:, row::ROWS])
    return keys


def _sign(bands: int):
    def run(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("text"))
            for i, j in text.blocks(offsets, 2 * text.PIECE):
                hashes, bounds = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                size = np.diff(bounds)
                some = np.flatnonzero(size)
                node = np.zeros(j - i, np.uint64)
                keys = np.zeros((0, bands), np.uint64)
                if len(some):
                    starts = bounds[some]
                    node[some] = text.mix(np.add.reduceat(text.mix(hashes), starts) + size[some].astype(np.uint64))
                    keys = band_keys(hashes, np.append(starts, len(hashes)), bands)
                lists = np.concatenate([[0], np.cumsum((size > 0) * bands)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(i, j - i), batch.column("text_hash").slice(i, j - i), pa.array(size, pa.int64()),
                     pa.array(node.view(np.int64), mask=size == 0), pa.ListArray.from_arrays(lists, pa.array(keys.ravel().view(np.int64)))],
                    ["doc", "text_hash", "n_shingles", "node", "bands"])
    return run


def _sets(batches):
    for batch in batches:
        data, offsets = text.texts(batch.column("text"))
        for i, j in text.blocks(offsets, 2 * text.PIECE):
            hashes, bounds = shingles(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("node").slice(i, j - i), batch.column("groups").slice(i, j - i), pa.array(sets, pa.binary())],
                                             ["node", "groups", "shingles"])


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Number of the connected part each set is in, by links of at least ``percent`` similarity.

    First each set not yet placed gathers the sets like it.  Links between the
    parts are then sought from all sets but those of the largest part.
    """
    n = len(sets)
    size = np.array([len(s) for s in sets])
    flat, owner = np.concatenate(sets), np.repeat(np.arange(n), size)
    order = np.argsort(flat, kind="stable")
    number = np.empty(len(flat), np.int64)
    number[order] = np.cumsum(np.append(False, flat[order][1:] != flat[order][:-1]))
    holders = owner[order]
    lists = np.searchsorted(number[order], np.arange(number.max() + 2))
    bounds = np.concatenate([[0], np.cumsum(size)])

    def linked(i: int) -> np.ndarray:
        own = number[bounds[i]:bounds[i + 1]]
        length = lists[own + 1] - lists[own]
        place = np.repeat(lists[own] - (np.cumsum(length) - length), length) + np.arange(length.sum())
        common = np.bincount(holders[place], minlength=n)
        return np.flatnonzero(100 * common >= percent * (size + size[i] - common))

    part, asked = np.full(n, -1), np.zeros(n, bool)

    def join(i: int) -> None:
        near, asked[i] = linked(i), True
        known = np.unique(part[near])
        label = known[known >= 0].min(initial=i)
        part[np.isin(part, known[known >= 0])] = label
        part[near] = label

    for i in range(n):
        if part[i] < 0:
            join(i)
    largest = np.bincount(part).argmax()
    for i in np.flatnonzero((part != largest) & ~asked):
        join(i)
    return part


def _confirm(percent: int):
    def run(batches):
        for table in whole_groups(batches, "group", 1000):
            group, node = table.column("group").to_numpy(), table.column("node").to_numpy()
            data, offsets = text.texts(table.column("shingles"))
            hashes, bounds = np.ascontiguousarray(data).view(np.uint64), offsets // 8
            cuts = np.concatenate([[0], np.flatnonzero(group[1:] != group[:-1]) + 1, [len(group)]])
            a, b = [], []
            for i, j in zip(cuts, cuts[1:]):
                part = similar_groups([hashes[bounds[k]:bounds[k + 1]] for k in range(i, j)], percent)
                _, first, which = np.unique(part, return_index=True, return_inverse=True)
                a.append(node[i:j])
                b.append(node[i:j][first[which]])
            a, b = np.concatenate(a), np.concatenate(b)
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])
    return run


def _part(parts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), parts)


def _numbers(parts: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), parts - 1)


def first_parts() -> Column:
    """Groups of a node that has a band value with ``n`` nodes: its part of them, or all parts if it is a pivot."""
    parts = F.ceil(F.col("n") / PART)
    pivot = F.pmod(F.xxhash64("node", F.lit("pivot")), F.col("n")) < PIVOTS
    return F.transform(F.when(pivot, _numbers(parts)).otherwise(F.array(_part(parts))), lambda k: F.xxhash64("band", k))


def left_outside(crowds: DataFrame, linked: DataFrame) -> DataFrame:
    """node and group for what is still to be compared in split groups.

    Most nodes of a group are connected by now.  The others meet every part of the
    group, in as many tasks as it has parts, and so every node that they may be like.
    """
    placed = crowds.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    most = (placed.groupBy("band", "component").agg(F.count("*").alias("held"))
            .groupBy("band").agg(F.max_by("component", F.struct("held", "component")).alias("main"), (F.sum("held") - F.max("held")).alias("outside")).where("outside > 0"))
    parts, shares = F.ceil(F.col("n") / PART), F.ceil(F.col("outside") / PART)
    own = F.transform(_numbers(shares), lambda share: F.xxhash64("band", share, _part(parts)))
    every = F.transform(_numbers(parts), lambda k: F.xxhash64("band", _part(shares), k))
    groups = F.when(F.col("component") != F.col("main"), F.array_union(own, every)).otherwise(own)
    return placed.join(most, "band").select("node", F.explode(groups).alias("group"))


def near_duplicates(docs: DataFrame, percent: int = 85, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Groups of documents that are linked by near-equal texts.

    Two texts are linked if the sets of their 5-word shingles, A-Z in lower case,
    have at least ``percent`` of their union in common.  Returns doc, text_hash,
    n_shingles and component, the smallest id that is reachable over links.

    Null texts and those without words are linked with nothing.  Null ids are
    larger than others.  Rows that repeat an id and text are one document.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "near-dedup")
    keyed = keyed_texts(docs, id_col, text_col)
    kind = keyed.schema["doc"].dataType.simpleString()
    signed = scratch.keep(keyed.mapInArrow(_sign(bands_for(percent)), f"doc {kind}, text_hash long, n_shingles long, node long, bands array<long>"), "signed")

    nodes = signed.where("node is not null").groupBy("node").agg(F.min_by(F.struct("doc", "text_hash", "bands"), "text_hash").alias("one"))
    banded = scratch.keep(nodes.select("node", F.explode("one.bands").alias("band")), "banded")
    buckets = (banded.groupBy("band").agg(F.min("node").alias("least"), F.max("node").alias("most"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("members"))
               .where("least != most").groupBy("least", "n", "members").agg(F.min("band").alias("band")))
    members = scratch.keep(banded.join(buckets, "band").select("node", "band", "least", "n"), "members")
    scratch.drop("banded")
    candidates = components(members.select(F.col("node").alias("a"), F.col("least").alias("b")))

    def compare(grouped: DataFrame, name: str) -> DataFrame:
        """Links that connect the like sets of each group, from rows of node and group."""
        chosen = grouped.groupBy("node").agg(F.collect_set("group").alias("groups")).join(nodes.select("node", "one.doc", "one.text_hash"), "node")
        sets = keyed.join(chosen, same_text(keyed, chosen)).select("node", "groups", "text")
        return scratch.keep(sets.mapInArrow(_sets, "node long, groups array<long>, shingles binary")
                            .select("node", F.explode("groups").alias("group"), "shingles")
                            .repartition("group").sortWithinPartitions("group").mapInArrow(_confirm(percent), "a long, b long"), name)

    sized = candidates.join(candidates.groupBy("component").agg(F.count("*").alias("size")), "component")
    chained = scratch.keep(sized.where(F.col("size") > PART).select("node"), "chained")
    by_band = members.join(chained, "node").select("node", F.explode(first_parts()).alias("group"))
    links = compare(sized.where(F.col("size") <= PART).select("node", F.xxhash64("component").alias("group")).unionByName(by_band), "links")
    linked = components(links)
    crowds = scratch.keep(members.where(F.col("n") > PART), "crowds")
    if not crowds.isEmpty():
        linked = components(links.unionByName(compare(left_outside(crowds, linked), "late_links")))

    placed = signed.drop("bands").join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = placed.where("node is not null").groupBy("component").agg(F.min("doc").alias("least"))
    return placed.join(least, "component", "left").select("doc", "text_hash", "n_shingles", F.when(F.col("node").isNull(), F.col("doc")).otherwise(F.col("least")).alias("component"))
