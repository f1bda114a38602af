"""Core numbers: how densely linked the part of a graph is that a vertex belongs to.

Each vertex starts with its number of links.  Round after round it takes the largest ``h`` such that
``h`` of its neighbours have a value of ``h`` or more.  Values only fall, and those that no longer
change are the core numbers.

A neighbour needs no mention as long as its value is no lower than the vertex's own was at some time
before: it counts in full.  So only lower values are sent, and all others follow from the number of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from meshwork.operators.skew import Resting
from meshwork.operators.triangles import distinct_links
from meshwork.session import work_dir


def core_numbers(adjacency: DataFrame) -> DataFrame:
    """``id, links, core`` for every vertex of ``adjacency(id, neighbors)``, whatever the direction of its links.

    ``core`` is the largest ``k`` such that the vertex belongs to a set whose members are each linked to at
    least ``k`` others of the set.  Every round is saved.  Links stay in place by the neighbour's id, each with
    a bound on the value of its own vertex.  Bounds are renewed after 4, 16, 64 ... rounds.
    """
    spark, folder = adjacency.sparkSession, work_dir(adjacency.sparkSession, "cores")
    links = distinct_links(adjacency)
    links.union(links.select("b", "a")).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    degrees = links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("links"))
    ids = adjacency.select("id").union(adjacency.select(F.explode("neighbors"))).where("id IS NOT NULL").distinct()
    state = ids.join(degrees, "id", "left").fillna(0, ["links"]).select("id", "links", F.col("links").alias("core"), F.col("links").alias("bound"))
    rows, turn, renew, before, resting = links.count(), 0, 0, None, None
    by_value = Window.partitionBy("id").orderBy("core")
    while True:
        seen = Observation()
        state.observe(seen, F.sum("core").alias("sum")).write.parquet(f"{folder}/{turn}")
        state = spark.read.parquet(f"{folder}/{turn}")
        if seen.get["sum"] == before:
            if resting:
                resting.release()
            return state.select("id", "links", "core")
        if turn == renew:
            if resting:
                resting.release()
            state, renew = state.withColumn("bound", F.col("core")), max(4, 4 * turn)
            resting = Resting(links.join(state.select(F.col("id").alias("a"), "bound"), "a"), "b", rows)
        before, turn = seen.get["sum"], turn + 1
        told = resting.lookup(state.where("links > 0").select(F.col("id").alias("b"), "core")).where("core < bound")
        told = told.groupBy(F.col("a").alias("id"), "core").agg(F.count(F.lit(1)).alias("n"))
        # At each value told, all other neighbours have as much or more but those ``below``.
        told = told.select("id", "n", F.struct("core", (F.sum("n").over(by_value) - F.col("n")).alias("below")).alias("at"))
        told = told.groupBy("id").agg(F.sum("n").alias("n"), F.collect_list("at").alias("told"))
        reached = F.array_max(F.transform("told", lambda x: F.least(x["core"], F.col("links") - x["below"])))
        reached = F.greatest(reached, F.least("bound", F.col("links") - F.coalesce("n", F.lit(0))))
        state = state.join(told, "id", "left").select("id", "links", F.least("core", reached).alias("core"), "bound")
