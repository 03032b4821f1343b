"""Removal of word sequences that stand more than once in a corpus.

Repeats are the deep internal nodes of suffix trees: the suffixes below a node
share as many words as the node is deep.  Suffixes are split by their prefixes
into groups that fit in memory, with longer prefixes where many suffixes share a
short one, and every group's subtree is built by itself as a sorted list with
the common lengths of neighbours.  Only suffixes in passages round repeated
phrases are built in (:mod:`filmrank.llm.repeats`): no other can reach a deep node.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from filmrank.llm import repeats, text

#: Words two places must have in common, and the words of the phrases that choose passages.
WINDOW, PHRASE = 35, 9
#: Suffixes of one subtree.
IN_MEMORY = 50_000


def prefix_groups(symbols: np.ndarray, suffixes: np.ndarray, depth: int, limit: int = IN_MEMORY):
    """Split suffixes into groups of about ``limit``, so that none shares its group's prefixes with another group.

    A group that is too large is split by the next symbol; small neighbours go together.
    """
    waiting = [(suffixes, 0)]
    while waiting:
        group, length = waiting.pop()
        if len(group) <= limit or length == depth:
            yield group
            continue
        group = group[np.argsort(symbols[group + length], kind="stable")]
        following = symbols[group + length]
        ends = np.append(np.flatnonzero(following[1:] != following[:-1]) + 1, len(group))
        start = 0
        while start < len(group):
            end = int(ends[max(np.searchsorted(ends, start + limit, "right") - 1, np.searchsorted(ends, start, "right"))])
            one = following[start] == following[end - 1]
            waiting.append((group[start:end], length + int(one)))
            start = end


def leaves_below(symbols: np.ndarray, suffixes: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes below an internal node that is at least ``depth`` symbols deep."""
    prefixes = np.ascontiguousarray(symbols[suffixes[:, None] + np.arange(depth)].astype(">u4"))
    keys = prefixes.view(f"V{4 * depth}").ravel()
    order = np.argsort(keys)
    prefixes = prefixes[order]
    differs = prefixes[1:] != prefixes[:-1]
    common = np.where(differs.any(axis=1), differs.argmax(axis=1), depth)
    deep = np.zeros(len(suffixes) + 1, bool)
    deep[1:-1] = common >= depth
    return suffixes[order[deep[:-1] | deep[1:]]]


def compare(table: pa.Table, units: repeats.Units) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of repeated windows in passages of word codes."""
    data, offsets = text.texts(table.column("codes"))
    symbols = np.unique(np.ascontiguousarray(data).view(np.uint64), return_inverse=True)[1]
    first = offsets[:-1] // 8
    windows = np.diff(offsets) // 8 - units.window + 1
    row = np.repeat(np.arange(len(table)), windows)
    step = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
    # passages overlap; each place of a text is one suffix
    names = [table.column(c).combine_chunks().dictionary_encode("encode").indices.to_numpy().astype(np.int64) for c in ("doc", "text_hash")]
    doc = np.unique(names[0] << 32 | names[1], return_inverse=True)[1]
    _, one = np.unique(doc[row] << 32 | (table.column("start").to_numpy()[row] + step), return_index=True)
    place = np.sort(one)
    suffixes = (first[row] + step)[place]
    deep = [leaves_below(symbols, group, units.window) for group in prefix_groups(symbols, suffixes, units.window)]
    repeated = np.zeros(len(symbols) + 1, bool)
    repeated[np.concatenate(deep)] = True
    # the last window of a passage is followed by places that start none, so runs end there
    start, end = text.runs(repeated)
    row = np.searchsorted(first, start, "right") - 1
    return row, start - first[row], end - 1 - first[row]


def _words(data, offsets):
    start, end, bounds = text.words(data, offsets, text.SPACES)
    return text.word_codes(data, start, end), bounds


def _keep(batches):
    for batch in batches:
        data, offsets = text.texts(batch.column("text"))
        spans = batch.column("spans")
        first, flat = spans.offsets.to_numpy(), spans.flatten()
        from_word, to_word = (flat.field(k).to_numpy(zero_copy_only=False) for k in range(2))
        out = []
        for i in range(batch.num_rows):
            own = data[offsets[i]:offsets[i + 1]]
            start, end, _ = text.words(own, np.array([0, len(own)]), text.SPACES)
            part = slice(first[i] - first[0], first[i + 1] - first[0])
            gone = text.union_mask(len(start), from_word[part], to_word[part])
            # a kept word comes with one space after it
            padded = np.append(own, np.uint8(0x20))
            padded[end] = 0x20
            kept = padded[text.union_mask(len(padded), start[~gone], end[~gone] + 1)].tobytes()[:-1]
            out.append((len(start), int(gone.sum()), kept))
        n, removed, kept = zip(*out)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeated_phrases(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE) -> DataFrame:
    """Each document without the words covered by repeated sequences of ``window`` words.

    ``docs`` has doc_id and text.  Words are what white space separates,
    unchanged.  A sequence is repeated if it starts in any other place of the
    corpus, the same text included.  All copies go, and what is repeated is
    judged on the input.  Null texts have no words, repeated rows count as
    documents of their own, and other columns are ignored.  Returns doc_id,
    n_words, n_removed and kept (the remaining words, joined by one space).
    """
    keyed = repeats.keyed_texts(docs)
    units = repeats.Units(window, phrase, _words)
    spans = repeats.repeated_spans(keyed, units, compare)
    return (keyed.join(spans, repeats.same_text(keyed, spans), "left").select(keyed.doc, keyed.text, spans.spans)
            .mapInArrow(_keep, f"doc_id {keyed.schema['doc'].dataType.simpleString()}, n_words long, n_removed long, kept string"))
