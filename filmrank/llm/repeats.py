"""Finding passages that stand more than once in a corpus, without comparing every pair of texts.

The common part of the byte-wise and the word-wise substring dedup.  Both ask
which windows of ``window`` units (bytes or words) start in more than one place.

1. Every window names its *anchor*: of the phrases of ``phrase`` units in it, the
   one with the least hash.  Equal windows name the same anchor at the same
   distance, so only texts round equal anchors need comparing.  One position in
   some dozens is an anchor.
2. Anchors that stand once are dropped by a partially aggregated count.  Where
   the whole surroundings of an anchor occur again, everything in them is
   repeated and needs no text.
3. What is left are the edges of repeated passages.  Their surroundings are cut
   from the texts and dealt out by anchor; the caller's ``compare`` finds the
   repeated windows in them.  An anchor with very many different surroundings
   gives a hash of each window that names it instead, and a partially aggregated
   count of those tells which are repeated.  The most frequent of these windows are
   looked up by every task, so a passage in very many texts is not gathered anywhere.

Spark spreads every step by hash, and no step gathers the rows of one anchor
except for those surroundings, of which an anchor has ``CROWDED`` at most.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from filmrank.llm import text
from filmrank.llm.tables import Scratch, join_counted

#: Different surroundings of one anchor above which its windows are counted one by one.
CROWDED = 2000
#: One part in this many of all windows of crowded anchors makes a window one that every task knows.
FREQUENT = 100_000
#: Surroundings compared at once in a task.
AT_ONCE = 20_000


@dataclass(frozen=True)
class Units:
    """How texts are cut into units, and how long windows and phrases are."""

    window: int
    phrase: int
    #: bytes of texts, offsets -> (codes of all units, each text's offsets among them)
    codes: Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]

    @property
    def reach(self) -> int:
        """Units of a window that may stand on one side of its anchor."""
        return self.window - self.phrase


#: Bits of a phrase's hash that make room for its position when the least is sought.
PLACE = np.uint64((1 << 20) - 1)


def anchors(codes: np.ndarray, bounds: np.ndarray, units: Units) -> tuple[np.ndarray, ...]:
    """Position, hash and hash of the surroundings of every anchor of texts laid end to end."""
    found = []
    for a in range(0, max(0, len(codes) - units.window + 1), text.PIECE // 2):
        b = min(a + text.PIECE // 2, len(codes) - units.window + 1)
        low, high = max(0, a - units.window), min(len(codes), b + 2 * units.window)
        spans = text.SpanHashes(codes[low:high])
        grams = spans.grams(units.phrase)[a - low:b - low + units.reach]
        least = text.sliding_min(grams & ~PLACE | np.arange(len(grams), dtype=np.uint64), units.reach + 1)
        least = least[np.concatenate([[True], least[1:] != least[:-1]])]
        at = (least & PLACE).astype(np.int64)
        hashes, at = grams[at], at + a
        doc = np.searchsorted(bounds, at, "right") - 1
        start, end = bounds[doc], bounds[doc + 1]
        whole = (at + units.phrase <= end) & (end - start >= units.window)
        at, hashes, start, end = at[whole], hashes[whole], start[whole], end[whole]
        left, right = np.maximum(start, at - units.reach), np.minimum(end, at + units.window)
        around = spans(left - low, right - low) + (at - left).astype(np.uint64)
        found.append((at, hashes, around))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, hashes, around = map(np.concatenate, zip(*found))
    _, first = np.unique(at, return_index=True)  # pieces overlap
    return at[first], hashes[first], around[first]


def _anchor_batches(units: Units):
    def scan(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("text"))
            for i, j in text.blocks(offsets):
                codes, bounds = units.codes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                at, hashes, around = anchors(codes, bounds, units)
                doc = np.searchsorted(bounds, at, "right") - 1
                rows = batch.select(["doc", "text_hash"]).slice(i, j - i).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc"), rows.column("text_hash"), pa.array((at - bounds[doc]).astype(np.int32)),
                     pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64))],
                    ["doc", "text_hash", "at", "anchor", "around"])
    return scan


def named_windows(codes: np.ndarray, at: np.ndarray, left: np.ndarray, right: np.ndarray, units: Units):
    """Number of the anchor, start and hash of every window that names one of the anchors ``at``.

    ``left`` and ``right`` bound the anchors' surroundings.  A window names one
    anchor only, so it comes once.
    """
    width, steps = units.reach + units.window, np.arange(units.reach + 1)
    at_once = max(1, text.PIECE // width)
    for i in range(0, len(at), at_once):
        own, low, high = (x[i:i + at_once, None] for x in (at, left, right))
        cells = np.clip(own - units.reach + np.arange(width), 0, len(codes) - 1)
        spans = text.SpanHashes(codes[cells].ravel())
        grams = spans.grams(units.phrase) & ~PLACE
        middle = np.arange(len(own))[:, None] * width + units.reach
        # an anchor is less than all phrases before it in the window, and no greater than those after it
        before = (own - steps >= low) & ((grams[middle - steps] > grams[middle]) | (steps == 0))
        after = (own + steps + units.phrase <= high) & (grams[middle + steps] >= grams[middle])
        names = np.logical_and.accumulate(before, axis=1) & np.logical_and.accumulate(after, axis=1)[:, ::-1]
        row, back = np.nonzero(names)
        start = middle[row, 0] - back
        yield row + i, own[row, 0] - back, spans(start, start + units.window)


def _surroundings(units: Units):
    """Cut the surroundings of marked anchors out of the texts, or hash the windows of crowded ones.

    A window's row has its hash as the group and no codes.
    """
    def cut(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("text"))
            marks = batch.column("marks")
            first = marks.offsets.to_numpy()
            marked = marks.flatten()
            at_all, anchor_all, crowded_all = (marked.field(k).to_numpy(zero_copy_only=False) for k in range(3))
            for i, j in text.blocks(offsets):
                codes, bounds = units.codes(data[offsets[i]:offsets[j]], offsets[i:j + 1] - offsets[i])
                part = slice(first[i] - first[0], first[j] - first[0])
                doc = np.repeat(np.arange(j - i), np.diff(first[i:j + 1]))
                at, anchor, crowded = at_all[part] + bounds[doc], anchor_all[part], crowded_all[part].astype(bool)
                left, right = np.maximum(bounds[doc], at - units.reach), np.minimum(bounds[doc + 1], at + units.window)
                keys = batch.select(["doc", "text_hash"]).slice(i, j - i)

                def rows(row, group, start, left, pieces):
                    own = keys.take(pa.array(doc[row]))
                    return pa.RecordBatch.from_arrays(
                        [own.column("doc"), own.column("text_hash"), pa.array(group, pa.int64()),
                         pa.array((start - bounds[doc[row]]).astype(np.int32)), pa.array(left, pa.int32()), pa.array(pieces, pa.binary())],
                        ["doc", "text_hash", "group", "start", "left", "codes"])

                few, busy = np.flatnonzero(~crowded), np.flatnonzero(crowded)
                yield rows(few, anchor[few], left[few], (at - left)[few].astype(np.int32), [codes[x:y].tobytes() for x, y in zip(left[few], right[few])])
                for row, start, window in named_windows(codes, at[busy], left[busy], right[busy], units):
                    yield rows(busy[row], window.view(np.int64), start, np.zeros(len(row), np.int32), [None] * len(row))
    return cut


def whole_groups(batches, key: str, at_once: int):
    """Tables of about ``at_once`` rows that split no group; the rows come sorted by ``key``."""
    held, n = [], 0
    for batch in batches:
        held.append(batch)
        n += batch.num_rows
        if n >= at_once:
            table = pa.Table.from_batches(held).combine_chunks()
            keys = table.column(key).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            held, n = table.slice(cut).to_batches(), n - cut
    if n:
        yield pa.Table.from_batches(held).combine_chunks()


def different_places(batches):
    """Batches without rows of the same place as the one before: repeated rows of the corpus must not match themselves."""
    last = None
    for batch in batches:
        place = batch.column("place").to_numpy()
        if len(place):
            yield batch.filter(pa.array(np.append(place[0] != last, place[1:] != place[:-1])))
            last = place[-1]


def _compare(units: Units, compare):
    """Spans covered by windows that ``compare`` finds repeated."""
    def run(batches):
        for table in whole_groups(different_places(batches), "group", AT_ONCE):
            row, first, last = compare(table, units)
            start = table.column("start").to_numpy()[row]
            yield from (table.select(["doc", "text_hash"]).take(pa.array(row))
                        .append_column("start", pa.array((start + first).astype(np.int32)))
                        .append_column("end", pa.array((start + last + units.window).astype(np.int32))).to_batches())
    return run


def _frequent_spans(known: np.ndarray, window: int):
    """Spans covered by windows with one of the sorted hashes ``known``; neighbouring windows give one span."""
    def look_up(batches):
        for batch in batches:
            hashes = batch.column("window").to_numpy()
            held = batch.filter(pa.array(known[np.searchsorted(known, hashes).clip(max=len(known) - 1)] == hashes))
            if not held.num_rows:
                continue
            start, text_hash, doc = held.column("start").to_numpy(), held.column("text_hash").to_numpy(), held.column("doc")
            other = pa.compute.fill_null(pa.compute.not_equal(doc[1:], doc[:-1]), True).to_numpy(zero_copy_only=False)
            # an anchor's windows come one after the other, each a unit further back
            first = np.flatnonzero(np.concatenate([[True], (np.diff(start) != -1) | (np.diff(text_hash) != 0) | other]))
            last = np.append(first[1:], len(start)) - 1
            rows = held.select(["doc", "text_hash"]).take(pa.array(first))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(start[last], pa.int32()), pa.array((start[first] + window).astype(np.int32))],
                                             ["doc", "text_hash", "start", "end"])
    return look_up


def _repeated_windows(windows: DataFrame, scratch: Scratch, units: Units, schema: str) -> DataFrame:
    """Spans covered by windows (doc, text_hash, start, window, place) whose hash stands in several places."""
    shared = scratch.keep(windows.groupBy("window").agg(F.count("*").alias("n"), F.min("place").alias("least"), F.max("place").alias("most"))
                          .where("least != most").select("window", "n"), "shared")
    often = F.col("n") * FREQUENT > windows.count()
    known = np.array(sorted(r.window for r in shared.where(often).select("window").collect()), np.int64)  # fewer than FREQUENT
    rare = windows.join(shared.where(~often), "window", "left_semi").select("doc", "text_hash", "start", (F.col("start") + units.window).alias("end"))
    return rare.unionByName(windows.select("doc", "text_hash", "start", "window").mapInArrow(_frequent_spans(known, units.window), schema)) if len(known) else rare


def repeated_spans(docs: DataFrame, units: Units, compare) -> DataFrame:
    """Spans of every text that are covered by repeated windows.

    ``docs`` has the columns doc, text_hash and text, see :func:`keyed_texts`.
    ``compare`` takes a table of surroundings (doc, text_hash, start, left,
    codes) and returns rows of it with the first and last window, counted from
    the surroundings' start, of each run of repeated windows.

    Returns doc, text_hash and spans, an array of (start, end) in units, which
    may overlap or reach past the text; texts without repeats have no row.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "repeats")
    key = f"doc {docs.schema['doc'].dataType.simpleString()}, text_hash long"
    found = scratch.keep(docs.mapInArrow(_anchor_batches(units), f"{key}, at int, anchor long, around long"), "anchors")

    seen = (found.groupBy("anchor").agg(F.count("*").alias("n"), F.min("around").alias("least"), F.max("around").alias("most"))
            .where("n > 1").select("anchor", "n", (F.col("least") != F.col("most")).alias("differ")))
    seen, total = scratch.keep(seen, "seen"), found.count()
    repeated = scratch.keep(join_counted(found, seen, ["anchor"], "n", total).drop("n"), "repeated")
    scratch.drop("anchors")

    # an anchor and its surroundings, with one place that stands for all
    kinds = scratch.keep(repeated.where("differ").groupBy("anchor", "around")
                         .agg(F.count("*").alias("n"), F.min(F.struct("doc", "text_hash", "at")).alias("one")), "kinds")
    crowds = kinds.groupBy("anchor").agg(F.count("*").alias("kinds")).withColumn("crowded", F.col("kinds") > CROWDED)
    edges = (join_counted(kinds, crowds, ["anchor"], "kinds", kinds.count())
             .select("one.doc", "one.text_hash", F.struct(F.col("one.at").alias("at"), "anchor", "crowded").alias("mark"))
             .groupBy("doc", "text_hash").agg(F.collect_list("mark").alias("marks")))
    around = scratch.keep(docs.join(edges, same_text(docs, edges)).select(docs.doc, docs.text_hash, docs.text, edges.marks)
                          .mapInArrow(_surroundings(units), f"{key}, group long, start int, left int, codes binary"), "around")
    place = F.xxhash64("doc", "text_hash", F.col("start") + F.col("left")).alias("place")
    compared = (around.where("codes is not null").select("*", place).repartition("group").sortWithinPartitions("group", "place")
                .mapInArrow(_compare(units, compare), f"{key}, start int, end int"))
    windows = around.where("codes is null").select("doc", "text_hash", "start", F.col("group").alias("window"), place)
    counted = _repeated_windows(windows, scratch, units, f"{key}, start int, end int")

    several = kinds.where("n > 1").select("anchor", "around", "n")
    copied = repeated.where("not differ").select("doc", "text_hash", "at").unionByName(
        join_counted(repeated.where("differ"), several, ["anchor", "around"], "n", total).select("doc", "text_hash", "at"))
    covered = copied.select("doc", "text_hash", (F.col("at") - units.reach).alias("start"), (F.col("at") + units.window).alias("end"))
    return (covered.unionByName(compared).unionByName(counted).groupBy("doc", "text_hash")
            .agg(F.collect_list(F.struct("start", "end")).alias("spans")))


def keyed_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc, text_hash and text: the id alone may be null or stand for several texts."""
    return docs.select(F.col(id_col).alias("doc"), text_hash(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text"))


def text_hash(column: Column) -> Column:
    return F.xxhash64(F.coalesce(column, F.lit("")))


def same_text(a: DataFrame, b: DataFrame):
    return a.doc.eqNullSafe(b.doc) & (a.text_hash == b.text_hash)
