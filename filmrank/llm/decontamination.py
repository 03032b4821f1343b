"""Documents that hold passages of a benchmark.

Each task is a shard of the training texts.  It builds a suffix array of its
words and looks every benchmark suffix up in it by binary search; what lies
between the two bounds are all places of the verbatim match.  Only positions
whose first words begin some benchmark suffix enter the array: no other can
match.  Matches longer than a window are told by the runs of their windows.

Spark cuts the benchmark into a table of windows.  They go to the tasks in blocks
of bounded size, and what one block finds is written before the next is sent.
Texts are never shuffled.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.llm import text
from filmrank.llm.tables import Scratch

#: Words of a passage that count as contamination; shorter items count as a whole.
WINDOW = 10
#: Windows that are broadcast at once.
BLOCK = 400_000


def _cut(window: int):
    """Windows of items as the hashes of their words, 0 behind a short one."""
    def run(batches):
        for batch in batches:
            data, offsets = text.texts(batch.column("text"))
            for i, j in text.blocks(offsets):
                own = text.LOWER[data[offsets[i]:offsets[j]]]
                start, end, bounds = text.words(own, offsets[i:j + 1] - offsets[i], text.PUNCTUATION)
                codes = np.append(text.word_codes(own, start, end), np.zeros(window, np.uint64))
                item = np.repeat(np.arange(j - i), np.diff(bounds))
                first = np.arange(len(item))
                first = first[(first + window <= bounds[item + 1]) | (first == bounds[item])]
                for a in range(0, len(first), text.PIECE):
                    part = first[a:a + text.PIECE]
                    place = part[:, None] + np.arange(window)
                    keys = np.where(place < bounds[item[part] + 1][:, None], codes[place], np.uint64(0))
                    ends = np.arange(len(part) + 1, dtype=np.int32) * np.int32(8 * window)
                    yield pa.RecordBatch.from_arrays([batch.column("item").take(pa.array(item[part] + i)),
                                                      pa.Array.from_buffers(pa.binary(), len(part), [None, pa.py_buffer(ends), pa.py_buffer(keys)])], ["item", "words"])
    return run


class Suffixes:
    """A block of the benchmark's windows as sortable keys, each with the item that holds it."""

    def __init__(self, items: list[str], codes: np.ndarray):
        self.items, self.window = items, codes.shape[1]
        self.vocabulary = np.unique(codes[codes != 0])
        #: numbers of each window's words, 0 behind a short one
        self.keys = np.where(codes != 0, np.searchsorted(self.vocabulary, codes) + 1, 0).astype(np.uint32)
        self.size = (codes != 0).sum(axis=1)
        self.pairs = np.unique(self.keys[:, 0].astype(np.uint64) << np.uint64(32) | self.keys[:, min(1, self.window - 1)])
        self.singles = np.unique(self.keys[self.size == 1, 0])

    def find(self, codes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First words of all matches in texts laid end to end, and the windows matched."""
        if not self.items:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        place = np.minimum(np.searchsorted(self.vocabulary, codes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[place] == codes, place + 1, 0).astype(np.uint32)
        symbols = np.append(symbols, np.zeros(self.window, np.uint32))
        pairs = symbols[:-1].astype(np.uint64) << np.uint64(32) | symbols[1:]
        start = np.flatnonzero(symbols[:-1])
        start = start[np.isin(pairs[start], self.pairs) | np.isin(symbols[start], self.singles)]
        end = bounds[np.searchsorted(bounds, start, "right")]
        place = start[:, None] + np.arange(self.window)
        suffixes = _sortable(np.where(place < end[:, None], symbols[place], 0))
        order = np.argsort(suffixes)
        array = suffixes[order]
        low = np.searchsorted(array, _sortable(self.keys))
        # the least suffix that doesn't begin with the window's words
        after = self.keys.copy()
        after[np.arange(len(after)), self.size - 1] += 1
        high = np.searchsorted(array, _sortable(after))
        count = high - low
        window = np.repeat(np.arange(len(low)), count)
        return start[order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count - low, count)]], window


def _sortable(codes: np.ndarray) -> np.ndarray:
    """Rows of codes as byte strings that sort as the rows do and have no zero byte but at their end."""
    digits = np.stack([codes // 254 ** 3, codes // 254 ** 2 % 254, codes // 254 % 254, codes % 254], axis=-1).astype(np.uint8) + 1
    digits[codes == 0] = 0
    return np.ascontiguousarray(digits).reshape(len(codes), -1).view(f"S{4 * codes.shape[1]}").ravel() if len(codes) else np.zeros(0, f"S{4 * codes.shape[1]}")


def _mark(broadcast, kept: list[str]):
    """Add one block's matches to those found so far."""
    def run(batches):
        known = broadcast.value
        for batch in batches:
            data, offsets = text.texts(batch.column("bench_text"))
            out = []
            before = batch.column("matches").to_pylist()
            for i, j in text.blocks(offsets):
                own = text.LOWER[data[offsets[i]:offsets[j]]]
                start, end, bounds = text.words(own, offsets[i:j + 1] - offsets[i], text.PUNCTUATION)
                at, window = known.find(text.word_codes(own, start, end), bounds)
                doc = np.searchsorted(bounds, at, "right") - 1
                found = [[(m["start"], m["words"], m["item"]) for m in row] for row in before[i:j]]
                for d, first, w in zip(doc, at - bounds[doc], window):
                    found[d].append((int(first), int(known.size[w]), known.items[w]))
                for row, n in zip(found, np.diff(bounds)):
                    first, size = np.array([m[:2] for m in row], np.int64).reshape(-1, 2).T
                    hit = int(text.union_mask(int(n), first, first + size).sum()) if row else 0
                    out.append({"n_words": int(n), "n_hit": hit, "matches": [dict(zip(("start", "words", "item"), m)) for m in row]})
            new = pa.array(out, pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("matches", MATCHES)]))
            yield pa.RecordBatch.from_arrays([*[batch.column(k) for k in kept], *new.flatten()], [*kept, "n_words", "n_hit", "matches"])
    return run


MATCHES = pa.list_(pa.struct([("start", pa.int32()), ("words", pa.int32()), ("item", pa.string())]))
FOUND = "n_words long, n_hit long, matches array<struct<start:int,words:int,item:string>>"


def find_benchmark(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, carry: list[str] | None = None,
                   text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text", block: int = BLOCK) -> DataFrame:
    """Passages of benchmark items in each document.

    Words are runs of letters and digits, A-Z in lower case.  A match is
    ``window`` consecutive words of an item, or all words of a shorter item.
    Returns the columns ``carry`` of ``docs`` (by default all), n_words, n_hit
    (words inside any match) and matches, an array of (start, words, item) with
    places counted in words.  Null texts have no words and match nothing; a null
    item id is an empty name; items that repeat an id count as one.
    """
    carry = docs.columns if carry is None else carry
    found = docs.select(*carry, F.col(text_col).alias("bench_text"), F.expr("array()").cast("array<struct<start:int,words:int,item:string>>").alias("matches"))
    spark = docs.sparkSession
    scratch = Scratch(spark, "benchmark")
    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(item_text_col).alias("text"))
    windows = scratch.keep(items.mapInArrow(_cut(window), "item string, words binary").distinct(), "windows")
    blocks = max(1, math.ceil(windows.count() / block))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in found.select(*carry).schema)
    for k in range(blocks):
        own = windows.where(F.pmod(F.xxhash64("item", "words"), F.lit(blocks)) == k).toArrow()
        codes = text.texts(own.column("words"))[0].view(np.uint64).reshape(-1, window)
        known = spark.sparkContext.broadcast(Suffixes(own.column("item").to_pylist(), codes))
        if k == blocks - 1:
            return found.mapInArrow(_mark(known, carry), f"{schema}, {FOUND}")
        found = scratch.keep(found.mapInArrow(_mark(known, [*carry, "bench_text"]), f"{schema}, bench_text string, {FOUND}"), f"block{k}")
        known.unpersist()
        if k:
            scratch.drop(f"block{k - 1}")
