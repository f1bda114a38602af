"""Saved round state for iterative jobs.

Each round is written to its own folder as Parquet.  Spark's commit protocol
writes ``_SUCCESS`` only when every task of the write has committed, so a folder
without it is a half-written round: it is never read, and the next attempt
writes to a new folder beside it instead of over it.  A stopped job restarts
from the last round whose folder is complete.

Layout::

    <root>/round=00003/attempt-<id>/part-*.parquet, _SUCCESS
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def _file_system(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path in it."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _file_system(spark, path)
    return bool(fs.exists(p))


class RoundStore:
    """Write-once folders of per-round state under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = "round", width: int = 5):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self.width = width

    def _round_dir(self, r: int) -> str:
        return f"{self.root}/{self.prefix}={r:0{self.width}d}"

    def numbers(self) -> list[int]:
        """Numbers of all rounds (or versions) that have a complete folder."""
        out = []
        for name in _list_dirs(self.spark, self.root):
            if name.startswith(self.prefix + "="):
                n = int(name.split("=", 1)[1])
                if self.complete_attempt(n) is not None:
                    out.append(n)
        return sorted(out)

    def complete_attempt(self, r: int) -> str | None:
        base = self._round_dir(r)
        for name in _list_dirs(self.spark, base):
            if name.startswith("attempt-") and _exists(self.spark, f"{base}/{name}/_SUCCESS"):
                return f"{base}/{name}"
        return None

    def last_complete(self) -> int | None:
        """The highest round r such that rounds 0..r are all complete."""
        r = 0
        last = None
        while self.complete_attempt(r) is not None:
            last = r
            r += 1
        return last

    def save(self, r: int, df: DataFrame) -> int:
        """Write round r and return its row count, measured during the write itself."""
        return int(self.save_observed(r, df)["rows"])

    def save_observed(self, r: int, df: DataFrame, **measures: Column) -> dict:
        """Write round r; return ``rows`` and the named aggregate ``measures``,
        all computed during the write itself."""
        path = f"{self._round_dir(r)}/attempt-{uuid.uuid4().hex[:12]}"
        obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        extra = [c.alias(name) for name, c in measures.items()]
        df.observe(obs, F.count(F.lit(1)).alias("rows"), *extra).write.mode("errorifexists").parquet(path)
        return dict(obs.get)

    def load(self, r: int, schema: StructType | str | None = None) -> DataFrame:
        path = self.complete_attempt(r)
        if path is None:
            raise FileNotFoundError(f"round {r} has no complete folder under {self.root}")
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(path)

    def load_all(self, upto: int, schema: StructType | str | None = None) -> DataFrame:
        """Rounds 0..upto read as one relation (a single scan over their folders)."""
        paths = []
        for r in range(upto + 1):
            p = self.complete_attempt(r)
            if p is None:
                raise FileNotFoundError(f"round {r} has no complete folder under {self.root}")
            paths.append(p)
        reader = self.spark.read.schema(schema) if schema is not None else self.spark.read
        return reader.parquet(*paths)
