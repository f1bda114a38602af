"""Seeded graph partitioning by label spreading along out-edges.

Rule shared by every variant: a vertex takes the id of its nearest seed
(fewest out-edges from any seed) if that is within ``max_hops``; among several
seeds at that distance the tie rule picks the smallest or the largest seed id;
otherwise the vertex stays unassigned (-1).  Labels never change once given.

The job spreads from the frontier only.  Round r holds exactly the vertices
first reached at distance r, with the neighbour list of each of their lines
attached, so sending labels is a map-side ``explode``; offers are reduced per target with partial
aggregation (a hub that is offered labels from everywhere costs one row per
map task), and an anti-join against earlier rounds keeps only new vertices.
Each round is written as a table (``RoundStore``): that cuts the lineage, and a
stopped run resumes from the last complete round.  Spreading stops early when
a round reaches no new vertex.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import adjacency as adj
from meshwork.sources.rounds import RoundStore

UNASSIGNED = -1
# Largest number of offers (list entries of a frontier) joined by broadcast;
# about 16 bytes each.
BROADCAST_OFFERS = 1_000_000
STATE_SCHEMA = "id BIGINT, neighbors ARRAY<BIGINT>, cluster BIGINT, depth INT"


@dataclass(frozen=True)
class Variant:
    """How seeds are picked, ties broken, and undeclared targets reported."""

    seeds: int
    max_hops: int
    tie: str  # "min" or "max"
    undeclared: str  # "reached": keep if reached; "drop": never; "zero": always, label 0
    drop_seed_zero: bool = False


BFS = Variant(seeds=10, max_hops=8, tie="min", undeclared="reached", drop_seed_zero=True)
MAX_LABEL = Variant(seeds=5, max_hops=6, tie="max", undeclared="drop")
FIRST_LABEL = Variant(seeds=5, max_hops=6, tie="min", undeclared="zero")


def seed_ids(adjacency: DataFrame, n: int, drop_zero: bool = False) -> DataFrame:
    """Distinct ids on the n lines with the smallest pos (at most n rows)."""
    s = adj.first_lines(adjacency, n).select("id").distinct()
    return s.where(F.col("id") != 0) if drop_zero else s


def initial_labels(adjacency: DataFrame, seeds: DataFrame) -> DataFrame:
    """Seeds carry their own id, every other declared vertex -1."""
    s = F.broadcast(seeds.select("id", F.col("id").alias("seed")))  # at most n rows
    return adj.declared(adjacency).join(s, "id", "left").select(
        "id", F.coalesce("seed", F.lit(UNASSIGNED)).cast("bigint").alias("cluster")
    )


def _pick(tie: str):
    return F.min if tie == "min" else F.max


def propagate_once(adjacency: DataFrame, seeds: DataFrame, tie: str = "max") -> DataFrame:
    """One round: keep a start label, else take the winning offered label, else -1."""
    start = initial_labels(adjacency, seeds)
    senders = adjacency.join(F.broadcast(seeds.select("id")), "id", "left_semi")
    offers = (
        senders.select(F.explode("neighbors").alias("id"), F.col("id").alias("label"))
        .groupBy("id")
        .agg(_pick(tie)("label").alias("offered"))
    )
    return start.join(offers, "id", "left").select(
        "id",
        F.when(F.col("cluster") != UNASSIGNED, F.col("cluster"))
        .otherwise(F.coalesce("offered", F.lit(UNASSIGNED)))
        .cast("bigint")
        .alias("cluster"),
    )


def _attach_lines(candidates: DataFrame, graph: DataFrame, depth: int) -> DataFrame:
    """Newly labelled vertices with the neighbour list of each of their lines.

    A vertex declared on several lines gets one state row per line; an undeclared
    vertex has one line with an empty list in ``graph``.
    """
    return candidates.join(graph, "id").select(
        "id", "neighbors", F.col("cluster").cast("bigint").alias("cluster"), F.lit(depth).cast("int").alias("depth")
    )


def _entries() -> Column:
    """List entries in a round: an exact upper bound on the next round's offers."""
    return F.coalesce(F.sum(F.size("neighbors").cast("long")), F.lit(0))


def _new_vertices(offers: DataFrame, seen: DataFrame) -> DataFrame:
    """Offered vertices that no earlier round labelled.

    The anti-join condition also reads the aggregated label, which keeps the
    optimizer from moving the anti-join below the aggregation: offers stay
    partially aggregated per target before they are shuffled.
    """
    cond = (offers["id"] == seen["seen_id"]) & offers["cluster"].isNotNull()
    return offers.join(seen, cond, "left_anti")


def spread(spark: SparkSession, graph: DataFrame, seeds: DataFrame, max_hops: int, tie: str,
           store: RoundStore, broadcast_offers: int = BROADCAST_OFFERS) -> DataFrame:
    """Labelled vertices (id, cluster, depth) within ``max_hops`` of the seeds.

    ``graph`` holds the adjacency lines ``(id, neighbors)``.  Rounds already
    complete in ``store`` are reused, so calling this again after a stop resumes.
    When a round's offers are few (at most ``broadcast_offers``, counted as list
    entries while the previous round was written), its new vertices are
    broadcast into the join with the graph, so the graph is scanned in place
    instead of shuffled.
    """
    pick = _pick(tie)
    last = store.last_complete()
    if last is None:
        start = seeds.select("id", F.col("id").alias("cluster"))
        if start.count() <= broadcast_offers:
            start = F.broadcast(start)
        stats = store.save_observed(0, _attach_lines(start, graph, 0), entries=_entries())
        last = 0
    else:
        stats = store.load(last, STATE_SCHEMA).agg(F.count(F.lit(1)).alias("rows"), _entries().alias("entries")).first()
    r = last
    while r < max_hops and stats["rows"] > 0:
        small = stats["entries"] <= broadcast_offers
        frontier = store.load(r, STATE_SCHEMA)
        offers = (
            frontier.select(F.explode("neighbors").alias("id"), "cluster")
            .groupBy("id")
            .agg(pick("cluster").alias("cluster"))
        )
        seen = store.load_all(r, STATE_SCHEMA).select(F.col("id").alias("seen_id"))
        new = _new_vertices(offers, seen)
        stats = store.save_observed(r + 1, _attach_lines(F.broadcast(new) if small else new, graph, r + 1),
                                    entries=_entries())
        r += 1
    # A vertex on several lines has one state row per line, all with one label.
    return store.load_all(r, STATE_SCHEMA).select("id", "cluster", "depth").distinct()


def prepare_graph(adjacency: DataFrame) -> DataFrame:
    """The checked adjacency lines plus one empty line per undeclared target, so
    every id a label can reach has a line; cached for the rounds (recomputed
    from the table if an executor holding them is lost).  The cache is partitioned by
    id, so a large round moves its new vertices to the lists, never the lists."""
    checked = adj.require_non_negative(adjacency)
    undeclared = adj.undeclared_targets(checked).select("id", adj.empty_ids().alias("neighbors"))
    # A fixed number of partitions: adaptive execution would merge them, and later joins could not rely on them.
    partitions = int(adjacency.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return checked.select("id", "neighbors").unionByName(undeclared).repartition(partitions, "id").persist(StorageLevel.MEMORY_AND_DISK)


def assign(spark: SparkSession, adjacency: DataFrame, variant: Variant, state_dir: str,
           seeds: DataFrame | None = None, broadcast_offers: int = BROADCAST_OFFERS) -> DataFrame:
    """Per-vertex (id, cluster, depth) for one variant; depth is null when unassigned."""
    graph = prepare_graph(adjacency)
    if seeds is None:
        seeds = seed_ids(adjacency, variant.seeds, variant.drop_seed_zero)
    try:
        labelled = spread(spark, graph, seeds, variant.max_hops, variant.tie, RoundStore(spark, state_dir),
                          broadcast_offers)
    finally:
        graph.unpersist()
    declared = adj.declared(adj.require_non_negative(adjacency))
    if variant.undeclared == "reached":
        out = declared.join(labelled, "id", "full")
    else:
        out = declared.join(labelled, "id", "left")
    out = out.select(
        "id",
        F.coalesce("cluster", F.lit(UNASSIGNED)).cast("bigint").alias("cluster"),
        F.col("depth").cast("int").alias("depth"),
    )
    if variant.undeclared == "zero":
        zero = adj.undeclared_targets(adj.require_non_negative(adjacency)).select(
            "id", F.lit(0).cast("bigint").alias("cluster"), F.lit(None).cast("int").alias("depth")
        )
        out = out.unionByName(zero)
    return out


def cluster_sizes(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))


def depth_profile(assignments: DataFrame) -> DataFrame:
    return assignments.groupBy("cluster", "depth").agg(F.count(F.lit(1)).alias("vertices"))


def round_profile(adjacency: DataFrame, assignments: DataFrame, max_hops: int) -> DataFrame:
    """Per round, the vertices newly labelled and the list entries along which they send next.

    Every round up to ``max_hops`` has a row; nothing follows the last one, so it sends nothing.
    """
    size = F.coalesce(F.size(F.array_compact("neighbors")), F.lit(0)).cast("bigint")
    entries = adjacency.groupBy("id").agg(F.sum(size).alias("entries"))
    found = assignments.where("depth IS NOT NULL").join(entries, "id", "left").groupBy("depth").agg(
        F.count(F.lit(1)).alias("vertices"), F.sum("entries").alias("entries")
    )
    rounds = adjacency.sparkSession.range(max_hops + 1).select(F.col("id").cast("int").alias("depth"))
    return rounds.join(F.broadcast(found), "depth", "left").select(  # one row per round
        F.col("depth").alias("round"),
        F.coalesce("vertices", F.lit(0)).cast("bigint").alias("vertices"),
        F.when(F.col("depth") < max_hops, F.coalesce("entries", F.lit(0))).otherwise(0).cast("bigint").alias("entries"),
    )
