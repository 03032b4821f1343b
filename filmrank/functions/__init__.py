"""Column expressions shared by the operators."""

from filmrank.functions.text import (
    clean_text, decimal_value, field, integer_value, split_fields, typed_fields,
)
from filmrank.functions.time import year_month
from filmrank.functions.hashing import term_bucket

__all__ = [
    "clean_text", "decimal_value", "field", "integer_value", "split_fields", "typed_fields",
    "year_month", "term_bucket",
]
