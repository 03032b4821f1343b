"""Parsing of delimited text fields into typed columns.

The rules are shared by the file ingest, the message stream and the
recent-rating lists: fields are split on a single-character separator with
no quoting, trailing empty fields count, every field is trimmed of Unicode
white space, integers are plain decimal literals that fit 64 bits and
scores are finite decimal numbers.  Everything stays a JVM expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space as trimmed by the parsers: the ASCII controls TAB, LF,
# VT, FF, CR, the separators FS, GS, RS, US, SPACE, NEL, NO-BREAK SPACE,
# OGHAM SPACE MARK, the spaces U+2000 to U+200A, LINE and PARAGRAPH
# SEPARATOR, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and
# IDEOGRAPHIC SPACE.  Written so that Java and RE2 regexes read it alike.
WHITE_SPACE = (r"[\x{9}-\x{D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
               r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]")

INTEGER_LITERAL = r"^[+-]?[0-9]+$"
DECIMAL_LITERAL = r"^[+-]?[0-9]+(\.[0-9]+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c) -> Column:
    """Trim leading and trailing Unicode white space; null stays null."""
    return F.regexp_replace(_col(c), f"^{WHITE_SPACE}+|{WHITE_SPACE}+$", "")


def split_fields(c, separator: str) -> Column:
    """Split on a literal one-character separator, keeping trailing empties."""
    return F.split(_col(c), "\\" + separator if not separator.isalnum() else separator, -1)


def field(fields: Column, index: int) -> Column:
    """Field ``index`` (0-based) of a split array, trimmed; null when absent."""
    return clean_text(F.get(fields, index))


def integer_value(text: Column) -> Column:
    """A trimmed text as bigint when it is an integer literal that fits, else null."""
    return F.when(text.rlike(INTEGER_LITERAL), _try_cast(text, "bigint"))


def decimal_value(text: Column) -> Column:
    """A trimmed text as a finite double when it is a decimal literal, else null."""
    value = _try_cast(text, "double")
    return F.when(text.rlike(DECIMAL_LITERAL) & (F.abs(value) < F.lit(float("inf"))), value)


def _try_cast(c: Column, type_name: str) -> Column:
    return c.try_cast(type_name)


def typed_fields(c, separator: str, schema) -> list[Column]:
    """Split a text on ``separator`` and type its leading fields by ``schema``.

    ``schema`` is a ``StructType``: integral fields must be integer
    literals, fractional ones decimal literals, strings are trimmed; a
    field that fails its rule, or is absent, is null.
    """
    from pyspark.sql import types as T
    parts = split_fields(c, separator)
    out = []
    for i, f in enumerate(schema.fields):
        text = field(parts, i)
        if isinstance(f.dataType, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
            value = integer_value(text).cast(f.dataType)
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            value = decimal_value(text).cast(f.dataType)
        else:
            value = text
        out.append(value.alias(f.name))
    return out
