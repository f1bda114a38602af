"""Physical-plan checks: pruned scans, no Python in the hot path, no Cartesian joins."""

from pyspark.sql import functions as F
from meshwork.plans import follows_jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_degree_scan_reads_one_column(spark, sf001):
    plan = _plan(follows_jobs.out_degrees(spark, sf001))
    assert "ReadSchema: struct<src:bigint>" in plan


def test_small_frontier_scans_the_graph_in_place(spark):
    """A round with few offers joins them by broadcast: the cached graph is
    scanned where it is instead of being shuffled by id."""
    from pyspark.sql import functions as F

    from meshwork.operators import partition as part

    adjacency = spark.createDataFrame([(i, i, [i + 1, i + 2]) for i in range(50)],
                                      "pos BIGINT, id BIGINT, neighbors ARRAY<BIGINT>")
    graph = part.prepare_graph(adjacency)
    new = spark.createDataFrame([(3, 0), (4, 0)], "id BIGINT, cluster BIGINT")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = _plan(part._attach_lines(new, graph, 1))
        in_place = _plan(part._attach_lines(F.broadcast(new), graph, 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        graph.unpersist()
    # The round's own join is the first join in the plan; joins below the
    # in-memory scan belong to the graph's one-time preparation.
    assert _first_join(shuffled).startswith("SortMergeJoin")
    assert _first_join(in_place).startswith("BroadcastHashJoin")


def _first_join(plan: str) -> str:
    return next(line.strip(" +-:") for line in plan.splitlines() if "Join" in line)


def test_counts_aggregate_partially_before_the_shuffle(spark, sf001):
    """A hot account costs one row per map task: every count is combined map-side."""
    for df in (follows_jobs.in_degrees(spark, sf001), follows_jobs.reciprocal_follows(spark, sf001),
               follows_jobs.edge_quality_report(spark, sf001)):
        plan = _plan(df)
        exchange = plan.index("Exchange hashpartitioning")
        assert "HashAggregate" in plan[exchange:] and "partial_" in plan[exchange:], plan


def test_large_round_moves_no_neighbour_lists(spark, sf001):
    """A round too large to broadcast shuffles its new vertices; the cached graph lies by id already."""
    from pyspark.sql import functions as F

    from meshwork.operators import partition as part

    graph = part.prepare_graph(spark.read.parquet(f"{sf001}/adjacency.parquet"))
    graph.count()  # the first round fills the cache
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = _plan(part._attach_lines(spark.range(10**6).withColumn("cluster", F.lit(1)), graph, 1))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        graph.unpersist()
    # What stands below the in-memory scan is the graph's one-time preparation.
    assert _first_join(plan).startswith("SortMergeJoin")
    assert plan[: plan.index("InMemoryTableScan")].count("Exchange") == 1, plan
