"""The link graph in adjacency form: ``adjacency(pos, id, neighbors)``.

``pos`` orders the lines as in the source file.  A *declared* vertex has a line
of its own; an *undeclared* vertex only appears inside neighbour lists.  A
vertex may be declared on several lines; its out-edges are the entries of all
of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.operators.combine import one_row



def empty_ids():
    """An empty BIGINT array literal."""
    return F.array().cast("array<bigint>")


def to_edges(adjacency: DataFrame) -> DataFrame:
    """One row per list entry: (pos, idx, src, dst); repeats and self-loops kept."""
    return adjacency.select("pos", "id", F.posexplode("neighbors").alias("idx", "dst")).select(
        "pos", F.col("idx").cast("int").alias("idx"), F.col("id").alias("src"), "dst"
    )


def declared(adjacency: DataFrame) -> DataFrame:
    """Distinct declared vertex ids."""
    return adjacency.select("id").distinct()


def require_non_negative(adjacency: DataFrame) -> DataFrame:
    """Fail the job on a negative vertex id (they would collide with label -1), and drop null entries."""
    bad = (F.col("id") < 0) | F.exists("neighbors", lambda x: x < 0)
    return adjacency.where(
        F.when(bad, F.raise_error(F.lit("negative vertex id in adjacency"))).otherwise(F.lit(True))
    ).withColumn("neighbors", F.filter("neighbors", lambda x: x.isNotNull()))


def undeclared_targets(adjacency: DataFrame) -> DataFrame:
    """Ids that occur in lists but never as a line's id, with how often they occur.

    Entries are counted per target with partial aggregation before the
    anti-join, so a hub target costs one row per map task.
    """
    links = adjacency.select(F.explode("neighbors").alias("id")).groupBy("id").agg(
        F.count(F.lit(1)).alias("in_links")
    )
    return links.join(declared(adjacency), "id", "left_anti")


def first_lines(adjacency: DataFrame, n: int) -> DataFrame:
    """The n lines with the smallest pos (a top-n, not a sort of the whole table)."""
    return adjacency.select("pos", "id").orderBy("pos").limit(n)


def text_lines(adjacency: DataFrame) -> DataFrame:
    """(pos, 'id,n1,n2,...') with plain decimal ids and no spaces."""
    parts = F.concat(F.array(F.col("id").cast("string")), F.transform("neighbors", lambda x: x.cast("string")))
    return adjacency.select("pos", F.array_join(parts, ",").alias("line"))


def quality_report(adjacency: DataFrame) -> DataFrame:
    """One row: repeated declarations, empty lists, self-loops, repeats, undeclared ids."""
    size = F.size("neighbors")
    per_line = adjacency.agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum((size == 0).cast("long")).alias("empty_lists"),
        F.sum(size.cast("long")).alias("entries"),
        F.sum(F.size(F.filter("neighbors", lambda x: x == F.col("id"))).cast("long")).alias("self_loops"),
        F.sum((size - F.size(F.array_distinct("neighbors"))).cast("long")).alias("repeated_entries"),
        F.max(size.cast("long")).alias("max_list"),
    )
    per_id = adjacency.groupBy("id").agg(F.count(F.lit(1)).alias("lines")).agg(
        F.count(F.lit(1)).alias("vertices"),
        F.sum((F.col("lines") >= 2).cast("long")).alias("ids_on_several_lines"),
    )
    undeclared = (
        adjacency.select(F.explode("neighbors").alias("id"))
        .distinct()
        .join(declared(adjacency), "id", "left_anti")
        .agg(F.count(F.lit(1)).alias("undeclared_ids"))
    )
    cols = ["line_count", "vertices", "ids_on_several_lines", "empty_lists", "entries", "self_loops",
            "repeated_entries", "undeclared_ids", "max_list"]
    out = one_row(per_line, per_id, undeclared, columns=cols)
    return out.select(*[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols])


def label_lines(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach each line's source label before its list is exploded.

    Joining at line level keeps a long list in one row through the shuffle; the
    explode that follows runs map-side.
    """
    return adjacency.select("id", "neighbors").join(labels.select("id", F.col("cluster").alias("src_cluster")), "id")


def edge_cut(adjacency: DataFrame, labels: DataFrame) -> DataFrame:
    """Entries per (source cluster, target cluster), targets restricted to labelled vertices.

    Entries are pre-aggregated per (source cluster, target) before the target
    lookup, so a hub target arrives at the join as a handful of rows.
    """
    per_target = (
        label_lines(adjacency, labels)
        .select("src_cluster", F.explode("neighbors").alias("id"))
        .groupBy("src_cluster", "id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_target.join(labels.select("id", F.col("cluster").alias("dst_cluster")), "id")
        .groupBy("src_cluster", "dst_cluster")
        .agg(F.sum("n").cast("bigint").alias("edges"))
    )


