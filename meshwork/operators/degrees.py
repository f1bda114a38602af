"""Vertex degrees and degree distributions of an edge table ``(src, dst)``.

Every count is a ``groupBy`` with partial aggregation: each map task reduces its
rows to one row per key before the shuffle, so a key that holds a large share
of all edges (a popular account) costs one row per task, not one per edge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _one() -> Column:
    return F.count(F.lit(1))


def out_degrees(edges: DataFrame, src: str = "src", name: str = "degree") -> DataFrame:
    """Rows per source value; a null source is one group of its own."""
    return edges.groupBy(F.col(src).alias("id")).agg(_one().alias(name))


def in_degrees(edges: DataFrame, dst: str = "dst", name: str = "followers") -> DataFrame:
    """Rows per target value (followers per account)."""
    return edges.groupBy(F.col(dst).alias("id")).agg(_one().alias(name))


def nonnull_out_degrees(edges: DataFrame) -> DataFrame:
    """Per source (null source included as one group), its rows with a non-null target."""
    return edges.groupBy("src").agg(F.count("dst").alias("degree"))


def degree_histogram(degrees: DataFrame, degree: str = "degree", key: str = "id",
                     out_degree: str = "degree", out_count: str = "num_nodes",
                     count_null_key: bool = True) -> DataFrame:
    """How many keys have each degree, in ascending degree.

    With ``count_null_key`` off, a null key still opens its degree's row but is
    not counted in it, so a row can hold 0.
    """
    counted = _one() if count_null_key else F.count(key)
    return (
        degrees.groupBy(F.col(degree).alias(out_degree))
        .agg(counted.alias(out_count))
        .orderBy(out_degree)
    )


def reverse_edges(edges: DataFrame) -> DataFrame:
    """Swap source and target; every other column passes through."""
    rest = [c for c in edges.columns if c not in ("src", "dst")]
    return edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), *rest)


def degree_profile(edges: DataFrame) -> DataFrame:
    """Out- and in-degree side by side for every id seen on either side.

    Both sides are stacked and summed in one aggregation, so there is one
    shuffle and no join.
    """
    stacked = edges.select(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")).unionByName(
        edges.select(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    )
    return stacked.groupBy("id").agg(
        F.sum("o").cast("bigint").alias("out_degree"), F.sum("i").cast("bigint").alias("in_degree")
    )


def top_targets(edges: DataFrame, k: int = 100) -> DataFrame:
    """The k ids with the most incoming rows, ties to the smaller id, ranked 1..k.

    ``limit`` after the sort runs as a per-partition top-k followed by a merge of
    k rows per partition; only those k rows are then numbered.
    """
    top = in_degrees(edges).orderBy(F.col("followers").desc(), F.col("id").asc()).limit(k)
    # The window sees at most k rows (after the limit).
    w = Window.orderBy(F.col("followers").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"), "id", "followers")


def reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """Unordered pairs {a, b}, a != b, with an edge in each direction.

    Each edge is keyed by its unordered pair and flags its direction; one
    aggregation keeps pairs that saw both directions, without a self-join.
    """
    e = edges.where(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    b = F.greatest("src", "dst")
    return (
        e.groupBy(a.alias("account_a"), b.alias("account_b"))
        .agg(
            F.max((F.col("src") < F.col("dst")).cast("int")).alias("_fwd"),
            F.max((F.col("src") > F.col("dst")).cast("int")).alias("_bwd"),
        )
        .where((F.col("_fwd") == 1) & (F.col("_bwd") == 1))
        .select("account_a", "account_b")
    )


def to_adjacency(edges: DataFrame) -> DataFrame:
    """One row per source with the ascending list of its targets, repeats kept."""
    return edges.groupBy(F.col("src").alias("id")).agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
