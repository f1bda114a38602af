"""Triangles of the link graph: how closely a vertex's neighbours are linked to each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_links(adjacency: DataFrame) -> DataFrame:
    """Each pair of different linked vertices once, smaller id first, whatever the direction."""
    entries = adjacency.select("id", F.explode("neighbors").alias("other")).where("id <> other")
    return entries.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()


def vertex_triangles(adjacency: DataFrame, folder: str) -> DataFrame:
    """``id, links, triangles, closeness`` of every vertex; work tables go to ``folder``.

    Each link points from its end with fewer links to the one with more.  So even a hub has
    few outgoing links, at most about the square root of twice their total, and only pairs of
    those are looked up as the third side.
    """
    spark = adjacency.sparkSession
    distinct_links(adjacency).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    end = lambda c: degrees.select(F.col("id").alias(c), F.struct("links", "id").alias(f"{c}_end"))
    ends = links.join(end("a"), "a").join(end("b"), "b")
    ends.select(F.least("a_end", "b_end").alias("low"), F.greatest("a_end", "b_end").alias("high")).select(
        F.col("low.id").alias("low"), "high"
    ).write.parquet(f"{folder}/directed")
    directed = spark.read.parquet(f"{folder}/directed")
    pairs = directed.withColumnRenamed("high", "mid").join(directed, "low").where("mid < high").select(
        "low", F.col("mid.id").alias("mid"), F.col("high.id").alias("high")
    )
    third = directed.select(F.col("low").alias("mid"), F.col("high.id").alias("high"))
    corners = pairs.join(third, ["mid", "high"]).select(F.explode(F.array("low", "mid", "high")).alias("id"))
    triangles = corners.groupBy("id").agg(F.count(F.lit(1)).alias("triangles"))
    vertices = adjacency.select("id").union(adjacency.select(F.explode("neighbors"))).where("id IS NOT NULL").distinct()
    count = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return vertices.join(degrees, "id", "left").join(triangles, "id", "left").select(
        "id", count("links"), count("triangles")
    ).withColumn("closeness", F.expr("CASE WHEN links >= 2 THEN triangles / (links * (links - 1) / 2) END"))
