"""Removal of byte strings that stand more than once in a corpus.

Repeats are found in a multi-string Burrows-Wheeler transform that is built
column by column: each round inserts one symbol of every document passage and
updates the passages' order and the lengths of their common parts.  The passages
come aligned at a phrase that equal strings share (:mod:`filmrank.llm.repeats`),
so only symbols of one column are ever compared, and a round reads and writes
its arrays once, in sequence.  The files between the rounds of an external
construction are here Spark's sorted shuffle files, from which a task takes some
thousand passages at a time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmrank.llm import repeats, text

#: Bytes two places must have in common, and the bytes of the phrases that align them.
WINDOW, PHRASE = 200, 50
#: Symbol of positions before or after a text.
OUTSIDE = 256


def column_order(columns: np.ndarray, inside: np.ndarray):
    """Insert symbols column by column; yield the passages' order and common lengths after each.

    ``columns`` has a row per column and ``inside`` tells which symbols exist.
    After a column, passages are sorted by what precedes it, read backwards, and
    ``common[i]`` says how many of those symbols passages i - 1 and i share.
    """
    n = columns.shape[1]
    order, common = np.arange(n), np.zeros(n, np.int32)
    for symbols, real in zip(columns, inside):
        symbols = symbols[order]
        place = np.argsort(symbols, kind="stable")
        same = symbols[place[1:]] == symbols[place[:-1]]
        # neighbours with one symbol now share one more than the least common length between them
        pairs = np.empty(2 * (n - 1), np.int64)
        pairs[::2], pairs[1::2] = np.where(same, place[:-1] + 1, 0), np.where(same, place[1:] + 1, 1)
        least = np.minimum.reduceat(np.append(common, 0), pairs)[::2] if n > 1 else common[1:]
        common = np.concatenate([[0], np.where(same, least + 1, 0)]).astype(np.int32)
        order = order[place]
        outside = ~real[order]
        common[outside] = 0
        common[1:][outside[:-1]] = 0
        yield order, common


def compare(table: pa.Table, units: repeats.Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows in passages aligned at their anchors."""
    data, offsets = text.texts(table.column("codes"))
    size, shift = np.diff(offsets), units.reach - table.column("left").to_numpy()
    width = units.reach + units.window
    cell = np.arange(width)[:, None] - shift
    inside = (cell >= 0) & (cell < size)
    # no byte has the symbol outside a text, so it never sorts between equal passages
    columns = np.where(inside, data[np.where(inside, offsets[:-1] + cell, 0)].astype(np.int16), OUTSIDE)
    repeated = np.zeros((len(table), units.reach + 1), bool)
    for k, (order, common) in enumerate(column_order(columns, inside)):
        if k >= units.window - 1:
            long = common >= units.window
            long[:-1] |= long[1:]
            repeated[order[long], k - units.window + 1] = True
    flat = np.zeros((len(table), units.reach + 2), bool)
    flat[:, :-1] = repeated
    first, last = text.runs(flat.ravel())
    row = first // flat.shape[1]
    return row, first % flat.shape[1] - shift[row], last - 1 - row * flat.shape[1] - shift[row]


def _bytes(data, offsets):
    return data, offsets


def _keep(batches):
    for batch in batches:
        data, offsets = text.texts(batch.column("text"))
        spans = batch.column("spans")
        first, flat = spans.offsets.to_numpy(), spans.flatten()
        start, end = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(2))
        out = []
        for i in range(batch.num_rows):
            own = data[offsets[i]:offsets[i + 1]]
            part = slice(first[i] - first[0], first[i + 1] - first[0])
            gone = text.union_mask(len(own), start[part], end[part])
            out.append((len(own), int(gone.sum()), len(text.runs(gone)[0]), own[~gone].tobytes()))
        n, removed, runs, kept = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
            ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_strings(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Each document without the bytes covered by repeated strings of ``window`` bytes.

    ``docs`` has doc_id and text.  Texts count as UTF-8; a string is repeated if
    it starts in any other place of the corpus, the same text included.  All
    copies go, and what is repeated is judged on the input.  Null texts are
    empty, repeated rows count as documents of their own, and other columns are
    ignored.  Returns doc_id, n_bytes, n_removed, n_spans (runs removed) and kept
    (the remaining bytes, which may start or end inside a character).
    """
    keyed = repeats.keyed_texts(docs)
    units = repeats.Units(window, phrase, _bytes)
    spans = repeats.repeated_spans(keyed, units, compare)
    return (keyed.join(spans, repeats.same_text(keyed, spans), "left").select(keyed.doc, keyed.text, spans.spans)
            .mapInArrow(_keep, f"doc_id {keyed.schema['doc'].dataType.simpleString()}, n_bytes long, n_removed long, n_spans long, kept binary"))
