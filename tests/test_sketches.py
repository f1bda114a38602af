from pyspark.sql import functions as F

from meshwork.operators import sketches


def test_distinct_estimates_exact_for_small_sets(spark):
    rows = [(k, s) for k in range(1, 121) for s in range(k)] + [(5, 0), (5, 0)]
    df = spark.createDataFrame(rows, "dst BIGINT, src BIGINT")
    est = {r["id"]: r["distinct"] for r in sketches.approx_distinct_per_key(df, "dst", "src").collect()}
    assert all(est[k] == k for k in range(1, 101))
    assert all(abs(est[k] - k) <= 0.03 * k for k in range(101, 121))


def test_every_one_of_many_small_sets_is_exact(spark):
    df = spark.range(500_000).selectExpr("id % 5000 AS dst", "id AS src")
    assert sketches.approx_distinct_per_key(df, "dst", "src").where("distinct <> 100").count() == 0


def test_distinct_estimate_error_for_large_set(spark):
    df = spark.range(0, 50_000).select(F.lit(1).alias("dst"), F.col("id").alias("src"))
    est = sketches.approx_distinct_per_key(df, "dst", "src").first()["distinct"]
    assert abs(est - 50_000) <= 0.03 * 50_000


def test_quantiles_within_rank_error(spark):
    df = spark.range(1, 10_001).select(F.col("id").alias("v"))
    q = {r["quantile"]: r["value"] for r in sketches.approx_quantiles(df, "v", [0.5, 0.9, 0.999]).collect()}
    assert abs(q[0.5] - 5000) <= 10 and abs(q[0.9] - 9000) <= 10 and abs(q[0.999] - 9990) <= 10


def test_heavy_targets(spark):
    rows = [(i, 13) for i in range(300)] + [(i, 1000 + i) for i in range(700)] + [(1, 7)] * 3
    df = spark.createDataFrame(rows, "src BIGINT, dst BIGINT")
    got = {r["id"]: r["followers"] for r in sketches.heavy_targets(df, 0.002).collect()}
    assert got == {13: 300, 7: 3}
