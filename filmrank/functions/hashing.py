"""Hashing of terms into a fixed number of feature buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def term_bucket(term, num_buckets: int = 50) -> Column:
    """Bucket of a term: signed 32-bit Murmur3 (seed 42) of its UTF-8 bytes, mod n.

    Spark's ``hash`` is that function, including the treatment of the bytes
    after the last full 4-byte block, so buckets agree with the classic
    hashing term-frequency transformer; ``pmod`` keeps them in ``[0, n)``.
    """
    c = F.col(term) if isinstance(term, str) else term
    return F.pmod(F.hash(c), F.lit(num_buckets)).cast("int")
