from pyspark.sql import functions as F
from meshwork.functions.parsing import strict_double, strict_long
from meshwork.sources import landed
from tests.fixtures import landed as landed_lines


def _one(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "s STRING")
    return [r[0] for r in df.select(expr(F.col("s"))).collect()]


def test_strict_long_accepts_only_plain_integers(spark):
    # Damaged values (byte-order mark, full-width digits, overflow) are made up for the test.
    values = ["12", " +5\t", "-0", "007\r", "12.5", "1e3", "x12", "", None, "﻿7",
              "１２", "9223372036854775807", "9223372036854775808", "-9223372036854775808"]
    got = _one(spark, values, strict_long)
    assert got == [12, 5, 0, 7, None, None, None, None, None, None, None,
                   9223372036854775807, None, -9223372036854775808]


def test_strict_double_accepts_finite_decimals(spark):
    values = ["1.5", " -2 ", ".5", "1e3", "2.5E-1", "-0", "NaN", "inf", "1e400", "5.", "abc", "", "1,5"]
    got = _one(spark, values, strict_double)
    assert got[:6] == [1.5, -2.0, 0.5, 1000.0, 0.25, -0.0]
    assert str(got[5]) == "-0.0"
    assert got[6:] == [None] * 7


def test_edge_lines_lenient_and_strict(spark):
    lines = ["1,2", "1,", "2,x", ",5", "3,4,9", "4", "", " 5 , 6 \r", "7;8", "9,99999999999999999999"]
    parsed = landed.parse_edges(landed_lines(spark, "edges", lines)).orderBy("line_no").collect()
    assert [(r["src"], r["dst"]) for r in parsed] == [
        (1, 2), (1, None), (2, None), (None, 5), (3, 4), (4, None), (None, None), (5, 6), (None, None), (9, None)
    ]
    good = [r["line_no"] for r in parsed if r["reason"] is None]
    assert good == [1, 5, 8]
    reasons = {r["line_no"]: r["reason"] for r in parsed}
    assert reasons[7] == "empty line"
    assert reasons[6] == "fewer than two fields"
    assert reasons[9] == "fewer than two fields"


def test_adjacency_lines(spark):
    lines = ["1,2,3", "4", "5,6,,", "7,,8", "", "n/a", " 9 , 10", "11,2,2,11"]
    parsed = landed.parse_adjacency(landed_lines(spark, "adjacency", lines)).orderBy("line_no").collect()
    ok = {r["line_no"]: (r["id"], r["neighbors"]) for r in parsed if r["reason"] is None}
    assert ok == {1: (1, [2, 3]), 2: (4, []), 3: (5, [6]), 7: (9, [10]), 8: (11, [2, 2, 11])}


def test_points_centroids_and_matrix_lines(spark):
    pts = landed.parse_points(landed_lines(spark, "points", ["1.5,2", "NaN,1.0", "46.24", " 68.98 , 65.08 ", "1e400,1"]))
    assert [(r["x"], r["y"]) for r in landed.accepted(pts, "line_no", "x", "y").orderBy("line_no").collect()] == [
        (1.5, 2.0), (68.98, 65.08)
    ]
    cents = landed.parse_points(landed_lines(spark, "centroids", ["0,1", "", "10,1"]), landed.CENTROIDS)
    assert landed.rejected(cents).count() == 1
    good, bad = landed.read_centroid_lines(
        landed_lines(spark, "centroids", ["0,1", "", "10,1"]).unionByName(
            landed_lines(spark, "centroids", ["5,5"], path="centroids/a.csv"))
    )
    assert sorted(tuple(r) for r in good.collect()) == [(0, 5.0, 5.0), (1, 0.0, 1.0), (2, 10.0, 1.0)]
    assert bad.count() == 1
    mat = landed.parse_matrices(
        landed_lines(spark, "matrix_m", ["0,1,2.5", "1,2", "12.5,1,1", "1,1,-0", "2,2,1e400"])
    )
    assert [(r["i"], r["j"], r["v"]) for r in landed.accepted(mat, "line_no", "i", "j", "v").orderBy("line_no").collect()] == [
        (0, 1, 2.5), (1, 1, -0.0)
    ]


def test_saved_degrees_split_on_tabs_only(spark):
    df = landed.parse_degrees(landed_lines(spark, "degrees", ["1\t5", "2 5", "3\t-4\r", "4\t", "5\t6\t7"]))
    ok = [(r["id"], r["degree"]) for r in landed.accepted(df, "line_no", "id", "degree").orderBy("line_no").collect()]
    assert ok == [(1, 5), (3, -4), (5, 6)]


def test_validate_matches_each_reader(spark):
    frames = [
        landed_lines(spark, "edges", ["1,2", "x,1", ""]),
        landed_lines(spark, "adjacency", ["1,2,", "1,,2"]),
        landed_lines(spark, "points", ["1,2", "1"]),
        landed_lines(spark, "degrees", ["1\t2", "1 2"]),
        landed_lines(spark, "other", ["anything"]),
    ]
    lines = frames[0]
    for f in frames[1:]:
        lines = lines.unionByName(f)
    bad = {(r["path"].split("/")[0], r["line_no"]): r["reason"] for r in landed.validate(lines).collect()}
    assert set(bad) == {("edges", 2), ("edges", 3), ("adjacency", 2), ("points", 2), ("degrees", 2), ("other", 1)}
    assert bad[("other", 1)] == "unknown data set"
    counts = {r["dataset"]: r["rejected"] for r in landed.reject_counts(landed.validate(lines)).collect()}
    assert counts == {"edges": 2, "adjacency": 1, "points": 1, "degrees": 1, "other": 1}
