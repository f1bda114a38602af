"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from meshwork.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    field,
    split_fields,
    strict_double,
    strict_long,
    trim_blanks,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "field",
    "split_fields",
    "strict_double",
    "strict_long",
    "trim_blanks",
]
