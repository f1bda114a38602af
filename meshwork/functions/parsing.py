"""Strict text-to-number parsing as built-in column expressions.

Landed text files carry every kind of damage: empty fields, words, full-width
digits, byte-order marks, values beyond 64 bits, ``1e400``.  The rules here accept
exactly:

* an integer: optional ``+``/``-`` then ASCII digits, within the signed 64-bit range;
* a decimal: optional sign, digits with an optional fraction (or a bare fraction),
  an optional exponent, and a finite value.

Fields are trimmed of spaces, tabs and carriage returns first.  Anything else
becomes null, so callers decide whether null means "reject the line", "fail the
job" or "keep as missing".
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign followed by ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"
# Optional sign, digits with optional fraction or a bare fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]+)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

BLANKS = " \t\r"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_blanks(c: Column | str, blanks: str = BLANKS) -> Column:
    """Remove the given blank characters from both ends."""
    return F.trim(_col(c), F.lit(blanks))


def strict_long(c: Column | str, blanks: str = BLANKS) -> Column:
    """BIGINT value of a trimmed integer field, or null when it is not one."""
    t = trim_blanks(c, blanks)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def strict_double(c: Column | str, blanks: str = BLANKS) -> Column:
    """DOUBLE value of a trimmed finite decimal field, or null when it is not one."""
    t = trim_blanks(c, blanks)
    v = t.try_cast("double")
    return F.when(t.rlike(DECIMAL_PATTERN) & (F.abs(v) < F.lit(float("inf"))), v)


def split_fields(line: Column | str, sep: str = ",") -> Column:
    """Split a line on a literal one-character separator, keeping empty fields."""
    pattern = "\\t" if sep == "\t" else "\\" + sep if sep in ".|()[]{}^$*+?\\" else sep
    return F.split(_col(line), pattern, -1)


def field(fields: Column, index: int) -> Column:
    """The 0-based field, or null when the line has fewer fields."""
    return F.get(fields, index)
