"""Connected components of a link table, without gathering a component anywhere.

Each task first replaces its own links by one star per group.  Then two steps alternate
until nothing changes: every node hands its larger neighbours, then its smaller ones, to
the smallest node it knows.  Every round is written to the shared work folder, so a lost
executor costs one round at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.session import work_dir


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of one task as links to the smallest node of each group."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        top = node
        while (up := parent.get(top, top)) != top:
            top = up
        while parent.get(node, node) != top:
            parent[node], node = top, parent[node]
        return top

    for batch in batches:
        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
            parent.setdefault(min(a, b), min(a, b))
    found = [(node, top) for node in parent if (top := root(node)) != node]
    yield pa.RecordBatch.from_arrays(
        [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], ["a", "b"]
    )


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every linked node; a component is named by its smallest node.

    ``links`` has two integer columns.  Repeated links, links both ways and links of a node to
    itself change nothing; links with a null are left out.
    """
    spark = links.sparkSession
    folder = work_dir(spark, "components")
    links = links.toDF("a", "b").selectExpr("bigint(a)", "bigint(b)").where("a <> b")
    links, seen, turn = links.mapInArrow(_stars, "a bigint, b bigint"), None, 0
    while True:
        links.distinct().write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b") % 2**40)).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        seen, turn = state, turn + 1
        # Every link points from the larger node to the smaller.
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        links = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = links.groupBy("a").agg(F.min("b").alias("least"))
        links = links.join(least, "a").select(
            F.explode(F.array(F.struct("a", F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b"))))
            .alias("link")
        ).select("link.*").where("a <> b")
