"""Output tables for micro-batch jobs.

``BatchLog`` takes rows that count once each: one write-once folder per batch id, skipped when
Spark replays the batch after a restart.

Results that replace earlier ones need no such care.  Each batch appends its rows to a plain Parquet
table, stamped with the batch's number, and a reader keeps the newest.  A replayed batch writes the
same rows again, which changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meshwork.sources.rounds import RoundStore


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self.spark = spark
        self.store = RoundStore(spark, root, prefix="batch", width=12)
        self.schema = schema

    def append(self, batch_id: int, df: DataFrame) -> None:
        if self.store.complete_attempt(batch_id) is None:
            self.store.save(batch_id, df)

    def read(self) -> DataFrame:
        paths = [self.store.complete_attempt(n) for n in self.store.numbers()]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """An empty table of batch results, unless there is one already."""
    spark.createDataFrame([], f"{schema}, batch BIGINT").write.mode("ignore").parquet(path)


def append_batch(df: DataFrame, batch_id: int, path: str) -> None:
    df.withColumn("batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(path)


def newest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of every key."""
    table = spark.read.parquet(path)
    values = [c for c in table.columns if c not in (*keys, "batch")]
    newest = table.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("newest"))
    return newest.select(*keys, "newest.*")


def newest_batch(spark: SparkSession, path: str) -> DataFrame:
    """All rows of the newest batch."""
    table = spark.read.parquet(path)
    last = table.agg(F.max("batch")).first()[0]
    return table.where(F.col("batch") == F.lit(last)).drop("batch").distinct()
