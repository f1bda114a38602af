"""Approximate statistics of the follow table with mergeable sketches.

* distinct followers per account: a theta sketch per account built with
  partial aggregation (sketches from each map task are unioned after the
  shuffle), so a popular account costs one sketch per task, never its whole
  follower list;
* follower-count percentiles: Spark's Greenwald-Khanna ``percentile_approx``;
* heavy hitters: per-account counts with map-side combining, kept when their
  share reaches the threshold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.operators.degrees import in_degrees

# log2 of the hashes a sketch keeps: sets of up to 2^14 values are counted one by
# one, larger ones with about 0.8% relative standard error.
DISTINCT_LG_K = 14


def approx_distinct_per_key(df: DataFrame, key: str, value: str, lg_k: int = DISTINCT_LG_K,
                            key_name: str = "id", out: str = "distinct") -> DataFrame:
    sketch = F.theta_sketch_agg(F.col(value), lg_k)
    return df.groupBy(F.col(key).alias(key_name)).agg(
        F.round(F.theta_sketch_estimate(sketch)).cast("bigint").alias(out)
    )


def approx_quantiles(values: DataFrame, column: str, quantiles: list[float], accuracy: int = 100_000) -> DataFrame:
    """One row per quantile with an approximate value of ``column`` at that rank.

    ``accuracy`` bounds the rank error by ``n / accuracy``.
    """
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    approx = F.percentile_approx(column, qs, accuracy)
    return values.agg(F.arrays_zip(qs.alias("quantile"), approx.alias("value")).alias("z")).select(
        F.inline("z")
    )


def heavy_targets(edges: DataFrame, min_share: float) -> DataFrame:
    """Targets whose share of all rows is at least ``min_share``, with their counts.

    The row total is one number taken to the driver; the threshold then filters
    the per-account counts as a literal.
    """
    total = edges.count()
    counts = in_degrees(edges)
    return counts.where(F.col("followers") >= F.lit(min_share * total)).select("id", "followers")
