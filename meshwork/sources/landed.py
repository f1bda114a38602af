"""Parsers for landed text lines.

Landed files arrive as a table of ``(path, line_no, line)``; the first folder of
``path`` names the data set.  Each parser returns one row per input line with the
parsed values and a ``reason`` column that is null for accepted lines and a short
cause otherwise.  ``accepted`` and ``rejected`` split such a frame; rejected lines
go to a quarantine table instead of failing the job, except in the strict jobs
that must stop on the first bad line (see :func:`fail_on_rejects`).

Formats:

========== =========================== =====================================
data set   line                        rule
========== =========================== =====================================
edges      ``source,destination``      two integers, later fields ignored
adjacency  ``id,n1,n2,...``            all integers after dropping trailing commas
points     ``x,y``                     two finite decimals, later fields ignored
centroids  ``x,y``                     as points; cid is the line's order
matrix_m/n ``row,col,value``           two integers then a finite decimal
degrees    ``id<TAB>count``            two integers split on tabs only
========== =========================== =====================================
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.functions.parsing import field, split_fields, strict_double, strict_long, trim_blanks
from meshwork.operators.indexing import dense_index

EDGES = "edges"
ADJACENCY = "adjacency"
POINTS = "points"
CENTROIDS = "centroids"
MATRIX_M = "matrix_m"
MATRIX_N = "matrix_n"
DEGREES = "degrees"
KNOWN_DATASETS = (EDGES, ADJACENCY, POINTS, CENTROIDS, MATRIX_M, MATRIX_N, DEGREES)

NOT_INTEGER = "field {} is not a 64-bit integer"
NOT_DECIMAL = "field {} is not a finite decimal"


def dataset_of(path: Column | str = "path") -> Column:
    """The first folder of a landed path."""
    p = F.col(path) if isinstance(path, str) else path
    return F.substring_index(p, "/", 1)


def lines_of(landed: DataFrame, *datasets: str) -> DataFrame:
    """Landed lines of the given data sets (a filter on the path prefix)."""
    cond = None
    for d in datasets:
        c = F.col("path").startswith(d + "/")
        cond = c if cond is None else cond | c
    return landed.where(cond)


def _is_blank(line: Column) -> Column:
    return trim_blanks(line) == ""


def _reason(*checks: tuple[Column, str]) -> Column:
    out = None
    for cond, text in checks:
        out = F.when(cond, F.lit(text)) if out is None else out.when(cond, F.lit(text))
    return out


# Each ``*_reason`` returns the cause of rejection as a column expression over
# ``line``, so the same rules serve the readers and the all-data-set validation.


def edge_columns(line: Column) -> tuple[Column, Column, Column]:
    f = split_fields(line, ",")
    src, dst = strict_long(field(f, 0)), strict_long(field(f, 1))
    reason = _reason(
        (_is_blank(line), "empty line"),
        (F.size(f) < 2, "fewer than two fields"),
        (src.isNull(), NOT_INTEGER.format(1)),
        (dst.isNull(), NOT_INTEGER.format(2)),
    )
    return src, dst, reason


def adjacency_columns(line: Column) -> tuple[Column, Column, Column]:
    stripped = F.regexp_replace(line, r",+\z", "")
    values = F.transform(split_fields(stripped, ","), lambda x: strict_long(x))
    vid = F.get(values, 0)
    neighbors = F.slice(values, 2, F.greatest(F.size(values) - 1, F.lit(0)))
    reason = _reason(
        (_is_blank(stripped), "empty line"),
        (F.exists(values, lambda x: x.isNull()), "a field is not a 64-bit integer"),
    )
    return vid, neighbors, reason


def xy_columns(line: Column) -> tuple[Column, Column, Column]:
    f = split_fields(line, ",")
    x, y = strict_double(field(f, 0)), strict_double(field(f, 1))
    reason = _reason(
        (_is_blank(line), "empty line"),
        (F.size(f) < 2, "fewer than two fields"),
        (x.isNull(), NOT_DECIMAL.format(1)),
        (y.isNull(), NOT_DECIMAL.format(2)),
    )
    return x, y, reason


def matrix_columns(line: Column) -> tuple[Column, Column, Column, Column]:
    f = split_fields(line, ",")
    i, j, v = strict_long(field(f, 0)), strict_long(field(f, 1)), strict_double(field(f, 2))
    reason = _reason(
        (_is_blank(line), "empty line"),
        (F.size(f) < 3, "fewer than three fields"),
        (i.isNull(), NOT_INTEGER.format(1)),
        (j.isNull(), NOT_INTEGER.format(2)),
        (v.isNull(), NOT_DECIMAL.format(3)),
    )
    return i, j, v, reason


def degree_columns(line: Column) -> tuple[Column, Column, Column]:
    f = split_fields(line, "\t")
    vid, count = strict_long(field(f, 0), " \r"), strict_long(field(f, 1), " \r")
    reason = _reason(
        (trim_blanks(line, " \r") == "", "empty line"),
        (F.size(f) < 2, "fewer than two tab-separated fields"),
        (vid.isNull(), NOT_INTEGER.format(1)),
        (count.isNull(), NOT_INTEGER.format(2)),
    )
    return vid, count, reason


def _keep(landed: DataFrame) -> list[Column]:
    return [F.col("path"), F.col("line_no"), F.col("line")]


def parse_edges(landed: DataFrame) -> DataFrame:
    """Edge lines -> path, line_no, line, src, dst, reason (nulls where a field is bad)."""
    src, dst, reason = edge_columns(F.col("line"))
    return lines_of(landed, EDGES).select(*_keep(landed), src.alias("src"), dst.alias("dst"), reason.alias("reason"))


def parse_adjacency(landed: DataFrame) -> DataFrame:
    vid, neighbors, reason = adjacency_columns(F.col("line"))
    return lines_of(landed, ADJACENCY).select(
        *_keep(landed), vid.alias("id"), neighbors.alias("neighbors"), reason.alias("reason")
    )


def parse_graph(landed: DataFrame) -> DataFrame:
    """Adjacency lines for partitioning, where negative ids are bad too: -1 stands for no label."""
    negative = (F.col("id") < 0) | F.exists("neighbors", lambda x: x < 0)
    reason = F.coalesce("reason", F.when(negative, F.lit("a vertex id is negative")))
    return parse_adjacency(landed).withColumn("reason", reason)


def parse_points(landed: DataFrame, dataset: str = POINTS) -> DataFrame:
    x, y, reason = xy_columns(F.col("line"))
    return lines_of(landed, dataset).select(*_keep(landed), x.alias("x"), y.alias("y"), reason.alias("reason"))


def parse_matrices(landed: DataFrame) -> DataFrame:
    i, j, v, reason = matrix_columns(F.col("line"))
    matrix = F.when(F.col("path").startswith(MATRIX_M + "/"), F.lit("m")).otherwise(F.lit("n"))
    return lines_of(landed, MATRIX_M, MATRIX_N).select(
        matrix.alias("matrix"), *_keep(landed), i.alias("i"), j.alias("j"), v.alias("v"), reason.alias("reason")
    )


def parse_degrees(landed: DataFrame) -> DataFrame:
    vid, count, reason = degree_columns(F.col("line"))
    return lines_of(landed, DEGREES).select(
        *_keep(landed), vid.alias("id"), count.alias("degree"), reason.alias("reason")
    )


def accepted(parsed: DataFrame, *columns: str) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*columns)


def rejected(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select("path", "line_no", "line", "reason")


def fail_on_rejects(parsed: DataFrame, what: str) -> DataFrame:
    """Keep every row, but make the job fail at the first line with a reason.

    The check is a filter, so it cannot be pruned away when later steps read
    only some of the parsed columns.
    """
    msg = F.concat(
        F.lit(f"bad {what} line "), F.col("path"), F.lit(":"), F.col("line_no").cast("string"),
        F.lit(": "), F.col("reason"),
    )
    return parsed.where(F.when(F.col("reason").isNull(), F.lit(True)).otherwise(F.raise_error(msg)))


def read_centroid_lines(landed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted centroid lines numbered 0.. by (path, line_no), and the rejects."""
    parsed = parse_points(landed, CENTROIDS)
    good = dense_index(accepted(parsed, "path", "line_no", "x", "y"), [F.col("path"), F.col("line_no")], "cid")
    return good.select("cid", "x", "y"), rejected(parsed)


def validate(landed: DataFrame) -> DataFrame:
    """Every landed line its data set's reader would reject, with the cause."""
    line = F.col("line")
    ds = dataset_of("path")
    reason = (
        F.when(ds == EDGES, edge_columns(line)[2])
        .when(ds == ADJACENCY, adjacency_columns(line)[2])
        .when(ds.isin(POINTS, CENTROIDS), xy_columns(line)[2])
        .when(ds.isin(MATRIX_M, MATRIX_N), matrix_columns(line)[3])
        .when(ds == DEGREES, degree_columns(line)[2])
        .otherwise(F.lit("unknown data set"))
    )
    return (
        landed.select("path", "line_no", ds.alias("dataset"), reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def reject_counts(rejects: DataFrame) -> DataFrame:
    return rejects.groupBy("dataset").agg(F.count(F.lit(1)).alias("rejected"))
