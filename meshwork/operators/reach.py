"""Which vertices can be reached along links, however many steps away."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from meshwork.operators.skew import Resting


def saved(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """``df`` on disk, and its number of rows."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), seen.get["rows"]


def reached(ways: list[tuple[Resting, str]], start: DataFrame, folder: str,
            rounds: int | None = None) -> tuple[DataFrame, bool]:
    """``id``: the vertices of ``start(id)`` and all that links lead to from there, and whether the search ended.

    ``ways`` are links with the column they lead to; they are followed from their key to that column.
    Each round goes one step, saves only the vertices that it found, and only these look for more.
    After ``rounds`` of them the search stops, finished or not.
    """
    spark, turn = start.sparkSession, 0
    newest, rows = saved(start, f"{folder}/0")
    found = newest
    while rows and turn != rounds:
        ends = [links.lookup(newest.toDF(links.key)).select(F.col(to).alias("id")) for links, to in ways]
        told = reduce(DataFrame.union, ends).distinct()
        turn += 1
        newest, rows = saved(told.join(found, "id", "left_anti"), f"{folder}/{turn}")
        found = spark.read.schema(start.schema).parquet(*(f"{folder}/{t}" for t in range(turn + 1)))
    return found, not rows
