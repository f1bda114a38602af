"""Groups of vertices that all reach each other along directed links, and what hangs on to the largest one.

Most graphs have one group far larger than all others.  It is found first: it holds all that a busy vertex
reaches and that reaches it.  No other group has members on both sides of such a divide, so only links within
one side are left, usually few.

From these, links that can't be part of a cycle are trimmed from the ends.  Then every vertex learns the
smallest vertex that reaches it.  Vertices that reach each other learn the same one, so links between
vertices that learned different ones can go.  Whatever reaches the learned vertex back along the links that
stay is in its group.  Groups found are taken out, and the rest goes through the same steps again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meshwork.operators.components import with_sizes
from meshwork.operators.reach import reached, saved
from meshwork.operators.skew import Resting, lookup_join
from meshwork.session import work_dir


def _turned(links: DataFrame) -> DataFrame:
    return links.select(F.col("b").alias("a"), F.col("a").alias("b"))


def _trimmed(links: DataFrame, rows: int, folder: str) -> tuple[DataFrame, int]:
    """Links without those from a vertex that none leads to, or to one that none leaves, round by round.

    It ends when a round takes less than a hundredth; the other steps deal with what is left.
    """
    turn, before = 0, None
    while rows and (before is None or before - rows > before // 100):
        reached, leaving = _turned(links).select("a").distinct(), _turned(links).select("b").distinct()
        kept = links.join(reached, "a", "left_semi").join(leaving, "b", "left_semi").select("a", "b")
        before, (links, rows), turn = rows, saved(kept, f"{folder}/{turn}"), turn + 1
    return links, rows


def spread(links: DataFrame, rows: int, labels: DataFrame, folder: str) -> DataFrame:
    """``id, label``: the smallest label among the vertices of ``labels(id, label)`` that reach a vertex.

    ``rows`` is the number of links.  Only vertices whose label changed in the last round send it on.
    """
    named = links.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("n")).join(labels, "id", "full")
    state, turn = named.fillna(0, ["n"]).withColumn("new", F.col("label").isNotNull()), 0
    while True:
        seen = Observation()
        state.observe(seen, F.max("new").alias("new")).write.parquet(f"{folder}/{turn}")
        state = state.sparkSession.read.schema(state.schema).parquet(f"{folder}/{turn}")
        if not seen.get["new"]:
            return state.where("label IS NOT NULL").select("id", "label")
        senders = state.where("new AND n > 0").select(F.col("id").alias("a"), "label", "n")
        told = lookup_join(links, senders, "a", rows).groupBy(F.col("b").alias("id")).agg(F.min("label").alias("told"))
        state = state.join(told, "id", "full").select(
            "id", F.coalesce("n", F.lit(0)).alias("n"), F.least("label", "told").alias("label"),
            F.expr("told IS NOT NULL AND (label IS NULL OR told < label)").alias("new"),
        )
        turn += 1


def _with_label(links: DataFrame, rows: int, end: str, labels: DataFrame) -> DataFrame:
    often = links.groupBy(end).agg(F.count(F.lit(1)).alias("n"))
    return lookup_join(links, labels.toDF(end, f"{end}_label").join(often, end), end, rows)


def _busiest(links: DataFrame) -> DataFrame:
    """``id`` of the vertex with the largest product of links to and from it; no row if none has both."""
    count = lambda end, name: links.groupBy(F.col(end).alias("id")).agg(F.count(F.lit(1)).cast("double").alias(name))
    both = count("a", "leaving").join(count("b", "coming"), "id")
    return both.orderBy(F.desc(F.col("leaving") * F.col("coming")), "id").limit(1).select("id")


def _small_groups(rest: DataFrame, left: int, folder: str) -> DataFrame:
    """``id, label`` for the vertices of all groups of two or more among ``rest``, ``left`` links."""
    groups, turn = rest.sparkSession.createDataFrame([], "id BIGINT, label BIGINT"), 0
    rest, left = _trimmed(rest, left, f"{folder}/0/trimmed")
    while left:
        ends = rest.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        least = spread(rest, left, ends.withColumn("label", F.col("id")), f"{folder}/{turn}/forwards")
        both = _with_label(_with_label(rest, left, "a", least), left, "b", least)
        same, left = saved(both.where("a_label = b_label").select("a", "b"), f"{folder}/{turn}/same")
        group = spread(_turned(same), left, least.where("id = label"), f"{folder}/{turn}/backwards")
        groups, done = groups.union(group), group.select("id")
        rest = same.join(done.toDF("a"), "a", "left_anti").join(done.toDF("b"), "b", "left_anti").select("a", "b")
        turn += 1
        rest, left = saved(rest, f"{folder}/{turn}/rest")
        rest, left = _trimmed(rest, left, f"{folder}/{turn}/trimmed")
    return groups


def strong_components(links: DataFrame) -> DataFrame:
    """``id, component, size, side`` for every vertex of ``links``, two integer columns (from, to).

    A component is named by its smallest vertex.  ``side`` tells how a vertex relates to the largest component
    (of equally large ones, that of the smallest vertex): ``core`` if it belongs to it, ``in`` if it reaches
    it, ``out`` if it is reached, else ``other``.  Links with a null are left out.
    """
    spark, folder = links.sparkSession, work_dir(links.sparkSession, "strong-components")
    links = links.toDF("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    ids = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links, rows = saved(links.where("a <> b").distinct(), f"{folder}/links")
    onwards, backwards = Resting(links, "a", rows), Resting(links, "b", rows)

    def sides(start: DataFrame, name: str) -> DataFrame:
        """``id, after, before``: whether ``start`` reaches a vertex, and whether the vertex reaches it."""
        after = reached([(onwards, "b")], start, f"{folder}/{name}/out")[0].select("id", F.lit(True).alias("after"))
        before = reached([(backwards, "a")], start, f"{folder}/{name}/in")[0].select("id", F.lit(True).alias("before"))
        both = ids.join(after, "id", "left").join(before, "id", "left").fillna(False, ["after", "before"])
        return saved(both, f"{folder}/{name}/sides")[0]

    side = sides(_busiest(links), "busiest")
    first = side.where("after AND before").agg(F.min("id")).first()[0]
    others = side.where("NOT (after AND before)").select("id", F.expr("struct(after, before)").alias("place"))
    rest = onwards.lookup(others.toDF("a", "a_place")).join(others.toDF("b", "b_place"), "b")
    rest = saved(rest.where("a_place = b_place").select("a", "b"), f"{folder}/rest")
    groups = _small_groups(*rest, f"{folder}/groups")

    label = F.when(F.col("after") & F.col("before"), F.lit(first)).otherwise(F.coalesce("label", "id"))
    named = side.join(groups, "id", "left").select("id", label.cast("bigint").alias("component"), "after", "before")
    named = with_sizes(saved(named, f"{folder}/named")[0])
    largest = named.orderBy(F.desc("size"), "component").select("component").first()
    if largest and largest[0] != first:
        core = named.where(F.col("component") == largest[0]).select("id")
        named = named.drop("after", "before").join(sides(core, "largest"), "id")
    onwards.release()
    backwards.release()
    side = F.expr("CASE WHEN before AND after THEN 'core' WHEN before THEN 'in' WHEN after THEN 'out' ELSE 'other' END")
    return named.select("id", "component", "size", side.alias("side"))
