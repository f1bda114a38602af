"""Importance of vertices: where a surfer is who follows links at random.

With chance ``follow`` the surfer takes one of the links of the page, else goes to any page;
from a page without links, always to any page.  Up to a common factor the importance is the sum
``1 + T(1) + T(T(1)) + ...``, where ``T`` sends ``follow`` times a vertex's value along its links.

Each round sends on what arrived in the last one, but only from vertices where more than a small
share of the allowed error arrived.  The rest stays.  As every vertex adds 1 to the sum itself, no
value is off by more than its own part of the largest rest, so the error is known and not guessed.
Once the amounts shrink evenly, one round sends what all later ones would have sent at that rate.
It leaves amounts below zero where that was too much, and later rounds put them right.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meshwork.session import work_dir


def _spread(graph: DataFrame, ids: DataFrame, follow: float, least: float) -> DataFrame:
    """``id, value, rest``: the sum for each vertex, and what it received but didn't send on.

    Amounts up to ``least`` aren't sent.
    """
    spark, folder = graph.sparkSession, work_dir(graph.sparkSession, "importance")
    large = F.abs("part") > least
    parts, turn, ahead, last, rate = ids.select("id", F.lit(1.0).alias("part")), 0, None, None, None
    while True:
        seen = Observation()
        parts.observe(seen, F.sum(F.when(large, F.abs("part"))).alias("sum")).write.parquet(f"{folder}/turn={turn}")
        if not (amount := seen.get["sum"]):
            break
        before, rate = rate, amount / last if last else None
        last, factor = amount, 1.0
        sending = spark.read.parquet(f"{folder}/turn={turn}").where(large)
        if ahead is None and before and abs(rate - before) < 0.02 and rate < follow:
            factor = 1 / (1 - rate)
            ahead = turn, factor
        parts = graph.join(sending, "id").select(
            F.explode("neighbors").alias("id"), (factor * follow * F.col("part") / F.col("degree")).alias("part")
        )
        if factor > 1:
            parts = parts.union(sending.select("id", (1 - factor) * F.col("part")))
        parts, turn = parts.groupBy("id").agg(F.sum("part").alias("part")), turn + 1
    sent = F.when(F.col("turn") == ahead[0], ahead[1]).otherwise(1.0) if ahead else F.lit(1.0)
    sums = spark.read.parquet(folder).groupBy("id").agg(
        F.sum(F.when(large, sent).otherwise(1.0) * F.col("part")).alias("value"),
        F.sum(F.when(large, 0.0).otherwise(F.col("part"))).alias("rest"),
    )
    sums.write.parquet(f"{folder}-sums")
    return spark.read.parquet(f"{folder}-sums")


def importance(adjacency: DataFrame, follow: float = 0.85, error: float = 1e-3) -> DataFrame:
    """``id, importance`` for every vertex of ``adjacency(id, neighbors)``, each within ``error`` times its value.

    The values add up to 1.  A vertex may have several lines; repeated entries count each time and
    null entries not at all.  Vertices without a line of their own have no links.
    """
    spark = adjacency.sparkSession
    lines = adjacency.select("id", F.filter("neighbors", lambda x: x.isNotNull()).alias("neighbors"))
    degrees = lines.groupBy("id").agg(F.sum(F.size("neighbors")).alias("degree"))
    # The graph stays where it is; each round moves one number per vertex to it.
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    graph = lines.where(F.size("neighbors") > 0).join(degrees, "id").repartition(partitions, "id").persist(StorageLevel.DISK_ONLY)
    ids = lines.select("id").union(lines.select(F.explode("neighbors"))).distinct()
    # Half the error is for the common factor.
    least, most = 0.05 * error, 0.45 * error
    while True:
        values = _spread(graph, ids, follow, least)
        total, rest = values.agg(F.sum("value"), F.max(F.abs("rest"))).first()
        if (rest or 0.0) <= most:
            break
        least /= 4
    graph.unpersist()
    return values.select("id", (F.col("value") / (total or 1.0)).alias("importance"))
