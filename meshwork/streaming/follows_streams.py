"""Streaming jobs over arriving follow rows.

The source is a folder receiving Parquet files of follow rows
``(src, dst, followed_at, arrived_at, client)``, normally in arrival order.
Every ``start_*`` function starts a query and returns it; ``read_*`` returns the
current contents of its output.  ``trigger_once`` processes what is available
(in batches of ``max_files`` files) and stops; otherwise the query keeps running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meshwork.streaming.tables import BatchLog, append_batch, create_table, newest_batch, newest_rows

FOLLOWS_SCHEMA = "src BIGINT, dst BIGINT, followed_at TIMESTAMP, arrived_at TIMESTAMP, client STRING"
FOLLOW_COLUMNS = ["src", "dst", "followed_at", "arrived_at", "client"]
COUNTS_SCHEMA = "id BIGINT, followers BIGINT"
HISTOGRAM_SCHEMA = "followers BIGINT, accounts BIGINT"
HOURLY_SCHEMA = "window_start TIMESTAMP, window_end TIMESTAMP, dst BIGINT, follows BIGINT"
PAIRS_SCHEMA = ("src BIGINT, dst BIGINT, first_followed_at TIMESTAMP, last_followed_at TIMESTAMP, "
                "last_arrived_at TIMESTAMP, events BIGINT")


def follow_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(FOLLOWS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(source).select(*FOLLOW_COLUMNS)


def _start(df_writer, checkpoint: str, trigger_once: bool) -> StreamingQuery:
    w = df_writer.option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if trigger_once else w.trigger(processingTime="10 seconds")
    return w.start()


def _persisted(fn):
    """Run a foreachBatch body on a cached batch so several writes share one computation."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return run


# -- running follower counts ---------------------------------------------------

def running_counts(stream: DataFrame) -> DataFrame:
    return stream.groupBy(F.col("dst").alias("id")).agg(F.count(F.lit(1)).alias("followers"))


def start_follower_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                          max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Counts live in the checkpointed state store; each micro-batch appends the new
    totals of the accounts it changed to the counts table."""
    create_table(spark, f"{out}/counts", COUNTS_SCHEMA)
    writer = running_counts(follow_stream(spark, source, max_files)).writeStream.outputMode("update")
    return _start(writer.foreachBatch(lambda b, i: append_batch(b, i, f"{out}/counts")), checkpoint, trigger_once)


def read_follower_counts(spark: SparkSession, out: str) -> DataFrame:
    return newest_rows(spark, f"{out}/counts", ["id"])


# -- follower-count histogram --------------------------------------------------

def start_follower_histogram(spark: SparkSession, source: str, out: str, checkpoint: str,
                             max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """After every micro-batch a new histogram, computed from the current counts table,
    takes the place of the last one."""
    create_table(spark, f"{out}/counts", COUNTS_SCHEMA)
    create_table(spark, f"{out}/histogram", HISTOGRAM_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_batch(batch, batch_id, f"{out}/counts")
        accounts = read_follower_counts(spark, out).groupBy("followers").agg(F.count(F.lit(1)).alias("accounts"))
        append_batch(accounts, batch_id, f"{out}/histogram")

    writer = running_counts(follow_stream(spark, source, max_files)).writeStream.outputMode("update").foreachBatch(sink)
    return _start(writer, checkpoint, trigger_once)


def read_follower_histogram(spark: SparkSession, out: str) -> DataFrame:
    return newest_batch(spark, f"{out}/histogram")


# -- redelivery removal --------------------------------------------------------

def start_dedup(spark: SparkSession, source: str, out: str, checkpoint: str,
                max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append each distinct follow row once to a Parquet table.

    Seen rows are kept in the state store (all five columns, nulls equal); the
    file sink commits each batch exactly once through its own log.
    """
    distinct = follow_stream(spark, source, max_files).dropDuplicates(FOLLOW_COLUMNS)
    writer = distinct.writeStream.outputMode("append").format("parquet").option("path", out)
    return _start(writer, checkpoint, trigger_once)


def read_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(FOLLOWS_SCHEMA).parquet(out)


# -- hourly follows with late-row cut-off --------------------------------------

def _hourly_logs(spark: SparkSession, out: str) -> tuple[BatchLog, BatchLog, BatchLog]:
    return (BatchLog(spark, f"{out}/counts", HOURLY_SCHEMA + ", batch BIGINT"),
            BatchLog(spark, f"{out}/arrivals", "arrived_at TIMESTAMP"),
            BatchLog(spark, f"{out}/closed", HOURLY_SCHEMA))


def _whole_windows(counts: DataFrame) -> DataFrame:
    return counts.groupBy("window_start", "window_end", "dst").agg(F.sum("follows").alias("follows"))


def start_hourly_follows(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, trigger_once: bool = True,
                         allowed_lateness_hours: int = 2) -> StreamingQuery:
    """Follows per account per event-time hour; rows arriving more than the
    allowed lateness after their hour ends go to a side table instead.

    The lateness rule is decided per row, so neither batch boundaries nor a
    client's fast clock exclude another row.  Each micro-batch saves its own
    counts.  A window is published once, when a row has arrived that is too late
    for it; :func:`finish_hourly_follows` publishes those still open when the
    input ends.  If files arrive out of order, a row that still counts in a
    published window adds to it.
    """
    counts, arrivals, closed = _hourly_logs(spark, out)
    late = BatchLog(spark, f"{out}/late", FOLLOWS_SCHEMA)
    # Hours of UTC, also where the session's time zone is half an hour off.
    micros = F.unix_micros("followed_at")
    start = F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))
    lateness = F.expr(f"INTERVAL {allowed_lateness_hours} HOURS")
    end = start + F.expr("INTERVAL 1 HOUR")
    counted = F.coalesce(F.col("arrived_at") <= end + lateness, F.lit(False))

    def sink(batch: DataFrame, batch_id: int) -> None:
        before = arrivals.read().agg(F.max("arrived_at")).first()[0]
        late.append(batch_id, batch.where(~counted))
        own = batch.where(counted).groupBy(start.alias("window_start"), end.alias("window_end"), "dst")
        counts.append(batch_id, own.agg(F.count(F.lit(1)).alias("follows")).withColumn("batch", F.lit(batch_id).cast("bigint")))
        now = batch.agg(F.max("arrived_at")).first()[0]
        now = max((t for t in (before, now) if t is not None), default=None)
        closes = F.col("window_end") + lateness
        due = (closes < F.lit(now)) & (F.lit(before is None) | (closes >= F.lit(before)) | (F.col("batch") == batch_id))
        closed.append(batch_id, _whole_windows(counts.read().where(due)))
        # Saved last: a batch that is run again finds the same time before it.
        arrivals.append(batch_id, batch.agg(F.max("arrived_at").alias("arrived_at")))

    writer = follow_stream(spark, source, max_files).writeStream.foreachBatch(_persisted(sink))
    return _start(writer, checkpoint, trigger_once)


def finish_hourly_follows(spark: SparkSession, out: str, allowed_lateness_hours: int = 2) -> None:
    """Publish the windows still open; call it once the input has ended for good."""
    counts, arrivals, _ = _hourly_logs(spark, out)
    last = arrivals.read().agg(F.max("arrived_at")).first()[0]
    closes = F.col("window_end") + F.expr(f"INTERVAL {allowed_lateness_hours} HOURS")
    still_open = counts.read().where(closes >= F.lit(last))
    BatchLog(spark, f"{out}/last", HOURLY_SCHEMA).append(0, _whole_windows(still_open))


def read_hourly_follows(spark: SparkSession, out: str) -> DataFrame:
    """Published windows, one row per hour and account."""
    closed, last = _hourly_logs(spark, out)[2], BatchLog(spark, f"{out}/last", HOURLY_SCHEMA)
    return _whole_windows(closed.read().unionByName(last.read()))


def read_late_follows(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/late", FOLLOWS_SCHEMA).read()


# -- per-pair state upsert -----------------------------------------------------

def start_pair_upsert(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """One row per (src, dst): first and last event time, last arrival, events."""
    pairs = follow_stream(spark, source, max_files).groupBy("src", "dst").agg(
        F.min("followed_at").alias("first_followed_at"),
        F.max("followed_at").alias("last_followed_at"),
        F.max("arrived_at").alias("last_arrived_at"),
        F.count(F.lit(1)).alias("events"),
    )
    create_table(spark, f"{out}/pairs", PAIRS_SCHEMA)
    writer = pairs.writeStream.outputMode("update").foreachBatch(lambda b, i: append_batch(b, i, f"{out}/pairs"))
    return _start(writer, checkpoint, trigger_once)


def read_pairs(spark: SparkSession, out: str) -> DataFrame:
    return newest_rows(spark, f"{out}/pairs", ["src", "dst"])
