"""Validate landed edge files as they arrive.

The source folder receives Parquet files of landed lines ``(path, line_no,
line)``.  Good lines (two 64-bit integers in the first two fields) are appended
to the edge table, the others to a quarantine table with their cause.  The
checkpoint records which files were processed, so each file is handled once
across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from meshwork.sources import landed
from meshwork.streaming.follows_streams import _persisted, _start
from meshwork.streaming.tables import BatchLog

LINES_SCHEMA = "path STRING, line_no BIGINT, line STRING"
EDGES_SCHEMA = "path STRING, line_no BIGINT, src BIGINT, dst BIGINT"
REJECTS_SCHEMA = "path STRING, line_no BIGINT, line STRING, reason STRING"


def start_edge_line_validation(spark: SparkSession, source: str, out: str, checkpoint: str,
                               max_files: int | None = None, trigger_once: bool = True) -> StreamingQuery:
    """Append each arriving batch's valid edge lines to the edge table and the
    rest, with their cause, to the quarantine table."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    stream = reader.parquet(source).select("path", "line_no", "line")
    edges = BatchLog(spark, f"{out}/edges", EDGES_SCHEMA)
    quarantine = BatchLog(spark, f"{out}/quarantine", REJECTS_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = landed.parse_edges(batch).persist()
        try:
            edges.append(batch_id, landed.accepted(parsed, "path", "line_no", "src", "dst"))
            quarantine.append(batch_id, landed.rejected(parsed))
        finally:
            parsed.unpersist()

    return _start(stream.writeStream.foreachBatch(_persisted(sink)), checkpoint, trigger_once)


def read_edges(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/edges", EDGES_SCHEMA).read()


def read_rejects(spark: SparkSession, out: str) -> DataFrame:
    return BatchLog(spark, f"{out}/quarantine", REJECTS_SCHEMA).read()
