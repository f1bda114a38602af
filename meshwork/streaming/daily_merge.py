"""Keep a saved per-account follower-count table current, one day at a time.

Follow rows are batched by the UTC date of ``arrived_at``.  The table is plain Parquet, partitioned by
day, and holds what each day added to each account; a reader adds the days up.  So a merge costs what
its days cost, however large the table is.

Merging a day again changes nothing: of the counts that one account has for one day, the largest is
taken.  A day that was written in part when a run was lost becomes whole the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SCHEMA = "id BIGINT, followers BIGINT, last_batch DATE"
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: str):
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(ts)) / F.lit(MICROS_PER_DAY)).cast("int"))


def merge_days(follows: DataFrame, table_dir: str) -> None:
    """Merge every day found in ``follows`` into the table; a row without ``arrived_at`` stops the job."""
    counts = follows.groupBy(F.col("dst").alias("id"), utc_date("arrived_at").alias("last_batch")).agg(
        F.count(F.lit(1)).alias("followers")
    )
    no_day = F.raise_error(F.lit("follow rows without arrived_at cannot be merged into a day")).cast("date")
    counts = counts.withColumn("last_batch", F.coalesce("last_batch", no_day))
    # Rebalancing gives a small day one file and a large one several.
    counts.hint("rebalance", "last_batch").write.mode("append").partitionBy("last_batch").parquet(table_dir)


def saved_counts(spark: SparkSession, table_dir: str) -> DataFrame:
    """``id, followers, last_batch``: all follows of each account and the last day that brought one."""
    days = spark.read.schema(TABLE_SCHEMA).parquet(table_dir).repartition("id")  # serves both groupings
    once = days.groupBy("id", "last_batch").agg(F.max("followers").alias("followers"))
    return once.groupBy("id").agg(F.sum("followers").alias("followers"), F.max("last_batch").alias("last_batch"))
