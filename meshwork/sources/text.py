"""Delimited text output and input: tab-separated tables and ordered text lines.

Writes go through Spark's file commit protocol, so a failed job leaves no
committed output and a reader only sees complete folders.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from meshwork.operators.skew import broadcast_if_small


def write_tsv(df: DataFrame, path: str) -> str:
    """Write rows as ``a<TAB>b...`` lines without a header into a new folder."""
    df.write.mode("errorifexists").option("sep", "\t").option("header", "false").csv(path)
    return path


def read_tsv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a tab-separated folder with a declared schema; malformed lines fail the read."""
    return (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def write_ordered_lines(lines: DataFrame, path: str, *order: Column | str, single_file: bool = False,
                        compression: str = "none") -> str:
    """Write the ``line`` column as text, globally ordered by ``order``.

    The sort range-partitions the rows, so part files taken in name order give
    the lines in order.  ``single_file`` sorts them in one task instead; use it
    only for outputs whose size is bounded (reports).  ``compression`` is a codec that
    Spark's text reader knows, such as ``gzip``.
    """
    if single_file:
        ordered = lines.repartition(1)
        ordered = ordered.sortWithinPartitions(*order) if order else ordered
    else:
        ordered = lines.orderBy(*order) if order else lines
    ordered.select("line").write.mode("errorifexists").text(path, compression=compression)
    return path


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text folder back as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


#: Rows with the first line of a part of a file, about 100 bytes each, that may be broadcast.
_MOST_PARTS = 1_000_000


def _place_in_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the lines of each part of a file, in the order in which they are read."""
    last, count = None, 0
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([
            batch.column("path").dictionary_encode().indices.to_numpy(), batch.column("start").to_numpy()
        ])
        first = (batch.column("path")[0].as_py(), int(keys[0, 1]))
        begins = np.flatnonzero(np.append(True, (keys[1:] != keys[:-1]).any(1)))
        place = np.arange(1, len(keys) + 1) - np.repeat(begins, np.diff(np.append(begins, len(keys))))
        if first == last:
            place[: begins[1] if len(begins) > 1 else None] += count
        last, count = (batch.column("path")[-1].as_py(), int(keys[-1, 1])), int(place[-1])
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(place)], [*batch.schema.names, "place"])


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the text files in a folder and its subfolders: ``path, line_no, line``.

    ``path`` is the file's path inside the folder, ``line_no`` counts from 1.  Lines end at LF, CR or CR LF;
    empty ones count, and no line follows the last break.  A byte-order mark at a file's start
    is dropped.  Files are UTF-8; those whose names start with ``_`` or ``.`` are skipped.

    Tasks read large files in parts.  A part's lines are numbered as they are read, and its first number comes
    from a count of the lines in the parts before it, so the numbers don't depend on how files are divided.
    """
    part = [F.col(f"_metadata.{c}").alias(a) for c, a in (
        ("file_path", "path"), ("file_block_start", "start"), ("file_block_length", "size")
    )]
    lines = spark.read.option("recursiveFileLookup", "true").text(folder).select(*part, F.col("value").alias("line"))
    keys = ["path", "start", "size"]
    counts = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    before = F.sum("n").over(Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1))
    firsts, _ = broadcast_if_small(counts.select(*keys, F.coalesce(before, F.lit(0)).alias("before")), _MOST_PARTS)
    placed = lines.mapInArrow(_place_in_part, "path string, start bigint, size bigint, line string, place bigint")
    # Both reads must divide the files alike; a changed file or cluster in between must not pass unseen.
    changed = F.raise_error(F.lit("files were divided differently while their lines were counted"))
    number = F.coalesce("before", changed.cast("bigint")) + F.col("place")
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    root = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(root).toString()
    # Paths come as URLs, with one slash or three where no host is named.
    path = F.url_decode(F.replace(F.regexp_replace("path", "^([a-z0-9]+):///", "$1:/"), F.lit("+"), F.lit("%2B")))
    line = F.when((number == 1) & F.col("line").startswith("\ufeff"), F.expr("substring(line, 2)")).otherwise(F.col("line"))
    return placed.join(firsts, keys, "left").select(
        F.substring(path, len(root) + 2, 2**30).alias("path"), number.alias("line_no"), line.alias("line")
    )


#: Column types from narrow to wide, each with the form its texts have.
_NUMBER_TYPES = (
    ("int", r"^[+-]?[0-9]+$"),
    ("bigint", r"^[+-]?[0-9]+$"),
    ("decimal(38,0)", r"^[+-]?[0-9]+$"),
    ("double", r"^([+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?|NaN|-?Infinity)$"),
)


def read_edges_csv(spark: SparkSession, path: str, infer: bool = True) -> DataFrame:
    """Read ``source,destination`` lines with column types inferred from all values.

    The columns are named ``src`` and ``dst``; a missing or empty field is null and further
    fields are ignored, whatever the first line looks like.  Each column takes the narrowest
    number type that fits all its values, else it is text.  With ``infer`` off both are text.
    """
    df = spark.read.schema("src string, dst string").option("header", "false").option("sep", ",").csv(path)
    if not infer:
        return df
    # Nulls fit every type; a column without values stays text.
    fit = lambda c, kind, form: F.when(c.isNotNull(), c.rlike(form) & c.try_cast(kind).isNotNull())
    fits = df.agg(*(
        F.coalesce(F.bool_and(fit(F.col(c), kind, form)), F.lit(False)).alias(f"{c} {kind}")
        for c in df.columns for kind, form in _NUMBER_TYPES
    )).first()
    kinds = {c: next((k for k, _ in _NUMBER_TYPES if fits[f"{c} {k}"]), "string") for c in df.columns}
    return df.select(*(F.col(c).cast(kind).alias(c) for c, kind in kinds.items()))
