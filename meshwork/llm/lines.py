"""Line dedup: text that the corpus has seen before leaves its document.

Texts are cut into units: lines, or lines and sentences.  Units are compared by a digest of
their normalised text (lower case, single spaces, no space at the ends).  The whole corpus
groups by digest, counting within tasks first, so a unit found everywhere is one row per
task.  The earliest occurrence, by document id and then place, stays; the others go.  Their
places in the original text come with the result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.llm.text import slices
from meshwork.session import work_dir

#: What stands between two units.
LINES = r"\n"
PARAGRAPHS = r"\n\n"
SENTENCES = r"\n|(?<=[.!?…])[ \t]+|(?<=[。！？])(?=.)"


def _units(docs: DataFrame, between: str) -> DataFrame:
    """Every unit that isn't blank: ``doc_id``, its number, place and words in the text, and its digest."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = re.compile(between).finditer
        for batch in slices(batches, "text", 2 << 20):
            rows, places, digests = [], [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                start = number = 0
                for end, behind in [*(x.span() for x in find(text or "")), (len(text or ""),) * 2]:
                    words = (text or "")[start:end].lower().split()
                    if words:
                        rows.append(row)
                        places.append((number, start, end - start, behind, len(words)))
                        digests.append(xxhash.xxh3_128_digest(" ".join(words).encode()))
                        number += 1
                    start = behind
            columns = [*zip(*places)] or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), *(pa.array(c, pa.int64()) for c in columns),
                 pa.array(digests, pa.binary())],
                ["doc_id", "number", "start", "length", "behind", "words", "digest"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(
        split, f"doc_id {kind}, number bigint, start bigint, length bigint, behind bigint, words bigint, digest binary"
    )


def _later(units: DataFrame) -> DataFrame:
    """Units that an earlier one equals.  Very frequent ones are told by broadcast, so no task gathers all copies."""
    spark, folder = units.sparkSession, work_dir(units.sparkSession, "units")
    units.write.parquet(f"{folder}/all")
    units = spark.read.parquet(f"{folder}/all")
    first = F.min(F.struct("doc_id", "start")).alias("first")
    units.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), first).where("n > 1").write.parquet(f"{folder}/repeated")
    repeated = spark.read.parquet(f"{folder}/repeated")
    # At most one row for each shuffle partition holds more than a partition's share.
    share = units.count() // int(spark.conf.get("spark.sql.shuffle.partitions")) // 4
    often = F.broadcast(repeated.where(F.col("n") > max(share, 1000)))
    found = units.join(often, "digest").unionByName(
        units.join(often.select("digest"), "digest", "left_anti").join(repeated, "digest")
    )
    return found.where(F.struct("doc_id", "start") > F.col("first"))


def _runs(gone: list[dict], least_words: int) -> list[dict]:
    """The units that stand in unbroken runs of at least so many words."""
    kept: list[dict] = []
    run: list[dict] = []
    for unit in [*gone, None]:
        if run and (unit is None or unit["number"] > run[-1]["number"] + 1):
            if sum(x["words"] for x in run) >= least_words:
                kept += run
            run = []
        run.append(unit)
    return kept


def dedup_lines(docs: DataFrame, between: str = LINES, least_words: int = 0) -> DataFrame:
    """One row per document: ``doc_id, text, removed``.

    ``between`` is a pattern for what separates units.  ``removed`` lists the ``(start, length)``
    of removed units in characters of the input text, in order; what separates a removed unit
    from the next goes with it.  With ``least_words``, repeated units only go where an
    unbroken run of them has so many words: that takes passages that were copied, and leaves
    single lines that many texts have by nature.  Blank units stay and don't break a run.

    A null text has no units and stays null.  Rows that share a ``doc_id`` count as one
    document: a repeated row's lines stay in both or go from both.  Other columns are not read.
    """
    docs = docs.select("doc_id", "text")
    unit = F.struct("number", "start", "length", "behind", "words")
    removed = _later(_units(docs, between)).groupBy("doc_id").agg(F.array_sort(F.collect_set(unit)).alias("removed"))
    joined = docs.join(removed, "doc_id", "left")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            out, places = [], []
            for text, gone in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
                gone = _runs(gone or [], least_words)
                if gone and text is not None:
                    kept, at = [], 0
                    for x in gone:
                        kept.append(text[at : x["start"]])
                        at = x["behind"]
                    text = "".join([*kept, text[at:]])
                out.append(text)
                places.append([{"start": x["start"], "length": x["length"]} for x in gone])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(out, batch.schema.field("text").type),
                 pa.array(places, pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())])))],
                ["doc_id", "text", "removed"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return joined.mapInArrow(cut, f"doc_id {kind}, text string, removed array<struct<start: bigint, length: bigint>>")
