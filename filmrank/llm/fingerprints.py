"""Document fingerprints from prefix polynomial hashes.

For each text one array of prefix hashes is built.  It gives the hash of any span
in constant time, so spans are compared without their bytes, and the longest
common extension of two places is found by binary search.  A fingerprint keeps,
for each of SLOTS classes of span hashes, the least one; texts that share spans
agree in as many slots.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmrank.llm import text
from filmrank.llm.tables import Scratch

#: The hashes are taken modulo this Mersenne prime, for two bases.
PRIME = np.uint64((1 << 31) - 1)
BASES = (1_000_003, 48_271)
#: Bytes of the spans that a fingerprint is made of, and its number of 16-bit slots.
SPAN, SLOTS = 16, 64
EMPTY = np.uint64(0xFFFF)


def _reduce(x: np.ndarray) -> np.ndarray:
    """Modulo PRIME, for x below 2**62."""
    x = (x & PRIME) + (x >> np.uint64(31))
    x = (x & PRIME) + (x >> np.uint64(31))
    return np.where(x == PRIME, np.uint64(0), x)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(1, np.uint64)
    while len(out) < n:
        out = np.concatenate([out, _reduce(out * np.uint64(pow(base, len(out), int(PRIME))))])
    return out[:n]


class PrefixHashes:
    """Modular prefix arrays of one text."""

    _tables: list[tuple[np.ndarray, np.ndarray]] = []

    def __init__(self, data: np.ndarray):
        n = len(data)
        if not self._tables or len(self._tables[0][0]) <= n:
            size = max(1 << 16, 2 * n)
            PrefixHashes._tables = [(_powers(b, size), _powers(pow(b, -1, int(PRIME)), size)) for b in BASES]
        self.size = n
        codes = data.astype(np.uint64) + np.uint64(1)
        self.sums = []
        for up, _ in self._tables:
            sums = np.zeros(n + 1, np.uint64)
            np.cumsum(codes * up[:n] % PRIME, out=sums[1:])
            self.sums.append(sums % PRIME)

    def spans(self, start, end):
        """Hashes of the bytes from each start to its end."""
        one, two = (_reduce((s[end] + PRIME - s[start]) * down[start]) for s, (_, down) in zip(self.sums, self._tables))
        return one << np.uint64(31) | two

    def span(self, start: int, end: int) -> tuple[int, ...]:
        """Hashes of one span, by each base."""
        return tuple((int(s[end]) - int(s[start])) * int(down[start]) % int(PRIME) for s, (_, down) in zip(self.sums, self._tables))

    def common_extension(self, at: int, other: PrefixHashes, there: int) -> int:
        """Bytes that this text from ``at`` and the other from ``there`` have in common."""
        low, high = 0, min(self.size - at, other.size - there)
        while low < high:
            half = (low + high + 1) // 2
            if self.span(at, at + half) == other.span(there, there + half):
                low = half
            else:
                high = half - 1
        return low

    def fingerprint(self) -> np.ndarray:
        """The least hash of each slot, EMPTY for a slot without spans; a shorter text is one span."""
        out = np.full(SLOTS, (1 << 64) - 1, np.uint64)
        if self.size:
            start = np.arange(max(1, self.size - SPAN + 1))
            hashes = text.mix(self.spans(start, np.minimum(start + SPAN, self.size)) * np.uint64(0x9E3779B97F4A7C15))
            np.minimum.at(out, (hashes & np.uint64(SLOTS - 1)).astype(np.int64), hashes)
        low = out >> np.uint64(6) & EMPTY
        return np.where(out == np.uint64((1 << 64) - 1), EMPTY, np.minimum(low, EMPTY - np.uint64(1))).astype(np.uint16)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of the spans of both texts that they have in common, from their fingerprints; 1 for equal ones."""
    used = (a != EMPTY) | (b != EMPTY)
    if not used.any():
        return 1.0
    same = ((a == b) & used).sum() / used.sum()
    return float(2 * same / (1 + same))


class _Document:
    def __init__(self, doc, content: str | None):
        self.doc, self.text = doc, content or ""
        self.hashes = PrefixHashes(np.frombuffer(self.text.encode(), np.uint8))
        self.print = self.hashes.fingerprint()

    def row(self, following: _Document) -> dict:
        half = len(self.text) // 2
        edited = _Document(None, self.text[:len(self.text) - half] + following.text[:half])
        return {"doc_id": self.doc, "n_chars": len(self.text), "edited_sha256": hashlib.sha256(edited.text.encode()).hexdigest(),
                "fingerprint": self.print.astype(">u2").tobytes().hex(), "edited_fingerprint": edited.print.astype(">u2").tobytes().hex(),
                "near_edited": likeness(self.print, edited.print), "near_next": likeness(self.print, following.print),
                "n_common": self.hashes.common_extension(0, edited.hashes, 0)}


RESULT = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double, n_common long")


def _rows(rows: list[dict], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema)


def _walk(schema: pa.Schema):
    """Each document of a sorted partition with the one after it; the first and last texts go on as they are."""
    def run(batches):
        part, before, first = TaskContext.get().partitionId(), None, None
        for batch in batches:
            out = []
            for doc, content in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                now = _Document(doc, content)
                if before is None:
                    first = now
                else:
                    out.append(before.row(now))
                before = now
            yield _rows(out, schema)
        if before is not None:
            yield _rows([{"part": part, "first_id": first.doc, "first": first.text, "doc_id": before.doc, "last": before.text}], schema)
    return run


def _join_ends(schema: pa.Schema):
    """The last document of each partition with the first of the next; after the last partition comes the first."""
    def run(batches):
        ends = [row for batch in batches for row in batch.to_pylist()]
        for now, following in zip(ends, ends[1:] + ends[:1]):
            yield _rows([_Document(now["doc_id"], now["last"]).row(_Document(following["first_id"], following["first"]))], schema)
    return run


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each document and an edited form of it, and compare them.

    ``docs`` has doc_id and text.  In the edited form the last half of the
    characters gives way to the first as many of the next document by doc_id;
    after the last comes the first.  Null ids come first and documents with one
    id are ordered by text.  Null texts are empty.  A document alone follows
    itself.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited form and to the next
    document, 0 to 1), and n_common, the bytes with which text and edited form
    both begin.
    """
    spark = docs.sparkSession
    id_field = docs.select("doc_id").schema[0]
    kind = id_field.dataType.simpleString()
    arrow = pa.schema([("doc_id", _arrow_type(kind)), ("n_chars", pa.int64()), *[(c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")],
                       ("near_edited", pa.float64()), ("near_next", pa.float64()), ("n_common", pa.int64())])
    ends = pa.schema([*arrow, ("part", pa.int32()), ("first_id", _arrow_type(kind)), ("first", pa.string()), ("last", pa.string())])
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    walked = (docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
              .mapInArrow(_walk(ends), f"doc_id {kind}, {RESULT}, part int, first_id {kind}, first string, last string"))
    walked = Scratch(spark, "fingerprints").keep(walked, "walked")
    # one row for each partition
    joined = walked.where("part is not null").coalesce(1).sortWithinPartitions("part").mapInArrow(_join_ends(arrow), f"doc_id {kind}, {RESULT}")
    return walked.where("part is null").select(joined.columns).unionByName(joined)


def _arrow_type(kind: str) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}[kind]
