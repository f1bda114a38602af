"""Combine single-row aggregates into one report row without a join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_row(*parts: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Merge one-row frames with disjoint columns into a single row.

    The parts are stacked with ``unionByName`` (missing columns become null) and
    one global aggregate keeps each column's only non-null value.  This avoids a
    Cartesian join of the parts.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    cols = columns or stacked.columns
    return stacked.agg(*[F.max(c).alias(c) for c in cols])
