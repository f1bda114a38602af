"""Assign arriving points to the nearest of a fixed set of centres.

Points with a missing coordinate go to a quarantine table.  The centres are
read once when the query starts (their count is bounded, see
:mod:`meshwork.operators.kmeans`) and inlined into the assignment expression,
so the query is stateless and map-only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meshwork.operators import kmeans as km
from meshwork.streaming.follows_streams import _persisted, _start
from meshwork.streaming.tables import BatchLog

POINTS_SCHEMA = "point_id BIGINT, x DOUBLE, y DOUBLE, seen_at TIMESTAMP"
ASSIGNED_SCHEMA = "point_id BIGINT, seen_at TIMESTAMP, cid BIGINT, distance DOUBLE"


def start_point_assignment(spark: SparkSession, source: str, centroids: DataFrame, out: str, checkpoint: str,
                           max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append each arriving point's nearest centroid and distance to the output
    table; points with a missing coordinate go to the quarantine table."""
    centres = km.collect_centres(centroids)
    reader = spark.readStream.schema(POINTS_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(source).select("point_id", "x", "y", "seen_at")
    assigned = BatchLog(spark, f"{out}/assigned", ASSIGNED_SCHEMA)
    quarantine = BatchLog(spark, f"{out}/quarantine", POINTS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        good = km.usable(batch)
        assigned.append(batch_id, km.assign(good, centres).select("point_id", "seen_at", "cid", "distance"))
        quarantine.append(batch_id, batch.where(F.col("x").isNull() | F.col("y").isNull()))

    return _start(stream.writeStream.foreachBatch(_persisted(sink)), checkpoint, trigger_once)


def read_assignments(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/assigned", ASSIGNED_SCHEMA).read()


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/quarantine", POINTS_SCHEMA).read()
