"""Data-quality views of the follow table: redeliveries, re-follows, lateness.

All measures come from one chain of aggregations: rows are first grouped by all
five columns (exact repeats collapse, with nulls equal), then by pair, then
globally.  No join is needed and each step shuffles partial aggregates only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FOLLOW_COLUMNS = ["src", "dst", "followed_at", "arrived_at", "client"]


def distinct_rows(follows: DataFrame) -> DataFrame:
    """One row per distinct follow row with its multiplicity ``n``."""
    return follows.groupBy(*FOLLOW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def repeated_pairs(follows: DataFrame) -> DataFrame:
    """(src, dst) pairs with two or more rows; how many rows and distinct rows."""
    return (
        distinct_rows(follows)
        .groupBy("src", "dst")
        .agg(F.sum("n").cast("bigint").alias("row_count"), F.count(F.lit(1)).alias("distinct_rows"))
        .where(F.col("row_count") >= 2)
    )


def quality_report(follows: DataFrame, late_after: str = "1 hour") -> DataFrame:
    d = distinct_rows(follows)
    late = (F.col("arrived_at") > F.col("followed_at") + F.expr(f"INTERVAL {late_after}")).cast("int")
    early = (F.col("arrived_at") < F.col("followed_at")).cast("int")
    per_pair = d.groupBy("src", "dst").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(F.col("src") == F.col("dst"), F.col("n")).otherwise(0)).alias("self_follows"),
        F.sum(F.when(F.col("followed_at").isNull(), F.col("n")).otherwise(0)).alias("null_followed_at"),
        F.sum(F.coalesce(late, F.lit(0)) * F.col("n")).alias("late_rows"),
        F.sum(F.coalesce(early, F.lit(0)) * F.col("n")).alias("early_rows"),
    )
    return per_pair.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("distinct_rows"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.lit(1)).alias("distinct_pairs"),
        F.coalesce(F.sum("self_follows"), F.lit(0)).cast("bigint").alias("self_follows"),
        F.coalesce(F.sum("null_followed_at"), F.lit(0)).cast("bigint").alias("null_followed_at"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_rows"),
        F.coalesce(F.sum("early_rows"), F.lit(0)).cast("bigint").alias("early_rows"),
    )
