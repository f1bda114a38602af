import pytest
from pyspark.sql import functions as F

from meshwork.operators import degrees as deg
from meshwork.operators import follow_quality as fq
from meshwork.plans import follows_jobs
from meshwork.sources import landed
from tests.fixtures import EDGE_LINES_DIRTY, EDGES_CLEAN
from tests.fixtures import landed as landed_lines


def _hist(df, a, b):
    return {r[a]: r[b] for r in df.collect()}


def test_histograms_on_clean_edges(spark):
    e = spark.createDataFrame(EDGES_CLEAN, "src BIGINT, dst BIGINT")
    assert _hist(deg.degree_histogram(deg.out_degrees(e)), "degree", "num_nodes") == {1: 3, 3: 1}
    fol = deg.degree_histogram(deg.in_degrees(e), degree="followers")
    assert _hist(fol, "degree", "num_nodes") == {1: 1, 2: 1, 3: 1}
    nonnull = deg.degree_histogram(deg.nonnull_out_degrees(e), key="src", count_null_key=False)
    assert _hist(nonnull, "degree", "num_nodes") == {1: 3, 3: 1}


def test_histograms_on_dirty_lines(spark):
    parsed = landed.parse_edges(landed_lines(spark, "edges", EDGE_LINES_DIRTY))
    nonnull = deg.degree_histogram(deg.nonnull_out_degrees(parsed), key="src", count_null_key=False)
    assert _hist(nonnull, "degree", "num_nodes") == {0: 2, 1: 1, 2: 1, 3: 0}
    every_row = deg.degree_histogram(deg.out_degrees(parsed.select("src", "dst")))
    assert _hist(every_row, "degree", "num_nodes") == {1: 3, 3: 2}


def test_histogram_law_and_reverse_symmetry(spark, sf0001):
    e = spark.read.parquet(f"{sf0001}/follows.parquet").select("src", "dst")
    n = e.count()
    hist = deg.degree_histogram(deg.out_degrees(e))
    assert hist.select(F.sum(F.col("degree") * F.col("num_nodes"))).first()[0] == n
    back = deg.degree_histogram(deg.out_degrees(deg.reverse_edges(e)))
    fol = deg.degree_histogram(deg.in_degrees(e), degree="followers")
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, fol.collect()))


def test_follower_histogram_fails_on_missing_id(spark):
    e = spark.createDataFrame([(1, 2), (None, 3)], "src BIGINT, dst BIGINT")
    with pytest.raises(Exception, match="without both ids"):
        deg.in_degrees(follows_jobs.require_ids(e)).collect()


def test_profile_reciprocal_and_top(spark):
    e = spark.createDataFrame([(1, 2), (2, 1), (2, 1), (3, 3), (1, 3), (4, 1)], "src BIGINT, dst BIGINT")
    prof = {r["id"]: (r["out_degree"], r["in_degree"]) for r in deg.degree_profile(e).collect()}
    assert prof == {1: (2, 3), 2: (2, 1), 3: (1, 2), 4: (1, 0)}
    assert [tuple(r) for r in deg.reciprocal_pairs(e).collect()] == [(1, 2)]
    top = [tuple(r) for r in deg.top_targets(e, 2).collect()]
    assert top == [(1, 1, 3), (2, 3, 2)]


def test_quality_report_and_repeats(spark):
    rows = [
        (1, 2, "2026-03-01 00:00:00", "2026-03-01 00:00:05", "web"),
        (1, 2, "2026-03-01 00:00:00", "2026-03-01 00:00:05", "web"),  # redelivery
        (1, 2, "2026-03-02 00:00:00", "2026-03-02 03:00:00", "web"),  # re-follow, late
        (3, 3, None, "2026-03-02 00:00:00", None),  # self-follow, no event time
        (3, 3, None, "2026-03-02 00:00:00", None),  # its redelivery (nulls equal)
        (4, 5, "2026-03-02 00:01:00", "2026-03-02 00:00:00", "api"),  # early
    ]
    df = spark.createDataFrame(rows, "src BIGINT, dst BIGINT, followed_at STRING, arrived_at STRING, client STRING").select(
        "src", "dst", F.col("followed_at").cast("timestamp"), F.col("arrived_at").cast("timestamp"), "client"
    )
    r = fq.quality_report(df).first().asDict()
    assert r == {"row_count": 6, "distinct_rows": 4, "distinct_pairs": 3, "self_follows": 2,
                 "null_followed_at": 2, "late_rows": 1, "early_rows": 1}
    rep = {(x["src"], x["dst"]): (x["row_count"], x["distinct_rows"]) for x in fq.repeated_pairs(df).collect()}
    assert rep == {(1, 2): (3, 2), (3, 3): (2, 1)}


def test_adjacency_form(spark):
    e = spark.createDataFrame([(1, 5), (1, 2), (1, 5), (2, 1)], "src BIGINT, dst BIGINT")
    assert {r["id"]: r["neighbors"] for r in deg.to_adjacency(e).collect()} == {1: [2, 5, 5], 2: [1]}
