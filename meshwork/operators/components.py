"""Connected groups of a graph, found by linking neighbours to the smallest member they know.

Most graphs have one group far larger than all others.  It is found first, by following links from the vertex
that has most, and taken out.  Where that takes too many steps, as along chains, it stays with the rest.

For the rest, two steps alternate.  Each vertex first hands its larger neighbours to the smallest vertex it
knows, then its smaller ones.  Links thus turn into one star per group, in a number of
rounds that grows with the logarithm of the graph's size.  Every round is saved, so a lost
executor costs one round at most.

The centre of a large group has as many links as the group has members.  Its rows are never
sent to one task: what is looked up for such a vertex is broadcast instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meshwork.operators.reach import reached, saved
from meshwork.operators.skew import Resting, lookup_join
from meshwork.session import work_dir

# Steps from the vertex with most links within which the largest group is expected.
LARGEST_STEPS = 15


def _saved(links: DataFrame, path: str) -> tuple[DataFrame, tuple]:
    """Distinct links on disk, and a mark that changes when they do: their number and a sum of hashes."""
    seen = Observation()
    distinct = links.distinct().observe(
        seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(F.xxhash64("a", "b") % 2**30), F.lit(0)).alias("mark")
    )
    distinct.write.parquet(path)
    return links.sparkSession.read.parquet(path), (seen.get["rows"], seen.get["mark"])


def _with_least(links: DataFrame, rows: int) -> DataFrame:
    """Links with ``least``, the smallest vertex that their first one is linked to."""
    least = links.groupBy("a").agg(F.min("b").alias("least"), F.count(F.lit(1)).alias("n"))
    return lookup_join(links, least, "a", rows)


def components(links: DataFrame) -> DataFrame:
    """``id, component`` for every vertex of ``links``; a component is named by its smallest vertex.

    ``links`` has two integer columns; direction and repeats don't matter, a vertex linked to itself only is
    a component of its own, and links with a null are left out.
    """
    folder, turn = work_dir(links.sparkSession, "components"), 0
    links = links.toDF("a", "b").where("a is not null and b is not null")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    pairs = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    pairs, rows = saved(pairs.distinct(), f"{folder}/links")
    ways = [(Resting(pairs, "a", rows), "b"), (Resting(pairs, "b", rows), "a")]
    first = pairs.groupBy(F.col("b").alias("id")).agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "id").limit(1)
    large, whole = reached(ways, first.select("id"), f"{folder}/large", LARGEST_STEPS)
    large = large if whole else large.limit(0)
    least = large.agg(F.min("id")).first()[0]
    # Both ends of a link are in the group, or neither is.
    stars, mark = _saved(ways[0][0].lookup(ids.join(large, "id", "left_anti").toDF("a")).select("a", "b"), f"{folder}/0")
    for links, _ in ways:
        links.release()
    while True:
        both = stars.union(stars.select("b", "a"))
        handed = _with_least(both, 2 * mark[0]).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        larger, (rows, _) = _saved(handed, f"{folder}/{turn}-larger")
        ends = F.explode(F.array("a", "b")).alias("a")
        handed = _with_least(larger, rows).select(ends, F.col("least").alias("b")).where("a <> b")
        turn += 1
        stars, new = _saved(handed, f"{folder}/{turn}")
        if new == mark:
            break
        mark = new
    groups = stars.toDF("id", "component").union(large.select("id", F.lit(least).cast("bigint")))
    return ids.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))


def with_sizes(groups: DataFrame) -> DataFrame:
    """Adds ``size``, the number of rows of each component."""
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return lookup_join(groups, sizes.withColumn("n", F.col("size")), "component", groups.count())
