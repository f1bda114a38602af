"""Sequence packing: tokenized documents fill fixed-length training sequences.

Only lengths matter for where a piece goes, and there are at most as many lengths as a
sequence has places.  So the plan is made from one count per length, whatever the number of
documents: a pattern of lengths is filled best fit first, its smallest piece gives way to
two others where they fit the larger gap more tightly, and the pattern repeats for as long
as the counts allow.  Pieces then take their places by their rank within their length.

Token ids are written once, next to the rank within task and length, and never shuffled
unless the table of task offsets outgrows a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meshwork.llm.text import slices
from meshwork.llm.vocabulary import PartMemory, space_parts
from meshwork.session import work_dir

LENGTH = 4096
#: Appended to every document.
END_ID = 1
#: Rows of task offsets (24 bytes each) that may be broadcast; more of them take a plain join.
BROADCAST_OFFSETS = 2_000_000


def _best_two(free: np.ndarray, room: int, more_than: int) -> tuple[int, int] | None:
    """Two free lengths that fill ``room`` best and beat ``more_than`` together."""
    lengths = np.flatnonzero(free)
    if not len(lengths):
        return None
    place = np.searchsorted(lengths, room - lengths, side="right") - 1
    partner = np.where(place >= 0, lengths[place], 0)
    # A length that meets itself needs two pieces; else the next shorter one steps in.
    alone = (partner == lengths) & (free[lengths] < 2)
    partner = np.where(alone, np.where(place > 0, lengths[np.maximum(place - 1, 0)], 0), partner)
    total = np.where(partner > 0, lengths + partner, 0)
    best = int(np.argmax(total))
    return (int(lengths[best]), int(partner[best])) if total[best] > more_than else None


def plan(counts: np.ndarray) -> np.ndarray:
    """Where pieces go, from ``counts[length]``: rows of ``length, rank, each, sequence, offset``.

    From the row's ``rank`` on, sequences from ``sequence`` on take ``each`` pieces of this
    length, laid from ``offset`` on.
    """
    free, size = counts.copy(), len(counts) - 1
    rank, sequence, rows = np.zeros_like(counts), 0, []
    longest = size
    while True:
        while longest and not free[longest]:
            longest -= 1
        if not longest:
            break
        pattern: dict[int, int] = {}
        room = size
        fits = longest
        while fits:
            n = min(room // fits, int(free[fits]))
            pattern[fits] = n
            free[fits] -= n
            room -= n * fits
            below = np.flatnonzero(free[1 : min(fits, room + 1)]) if room else []
            fits = int(below[-1]) + 1 if len(below) else 0
        smallest = min(pattern)
        if room and len(pattern) + pattern[smallest] > 2:
            two = _best_two(free[: room + smallest + 1], room + smallest, smallest)
            if two:
                pattern[smallest] -= 1
                free[smallest] += 1
                for length in two:
                    pattern[length] = pattern.get(length, 0) + 1
                    free[length] -= 1
                pattern = {k: n for k, n in pattern.items() if n}
        times = 1 + min(int(free[k]) // n for k, n in pattern.items())
        offset = 0
        for length, n in pattern.items():
            rows.append((length, int(rank[length]), n, sequence, offset))
            rank[length] += n * times
            free[length] -= n * (times - 1)
            offset += n * length
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def tokenize(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """Pieces of at most ``length`` tokens: ``doc_id, piece, start, length, ids, task, rank``.

    ``ids`` holds little-endian unsigned 32-bit token ids, the document's last one being
    ``end_id``.  ``rank`` counts the pieces of one length within the task.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        from meshwork.llm.encoding import part_encoder

        parts = PartMemory(part_encoder(Tokenizer.from_str(shared.value)))
        task, ranks = TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        end = np.array([end_id], "<u4").tobytes()
        for batch in slices(batches, "text", 2 << 20):
            out: list[list] = [[] for _ in range(6)]
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = b"".join([*map(parts.__getitem__, space_parts(text)), end])
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    own = ids[at : at + 4 * length]
                    n = len(own) // 4
                    for column, value in zip(out, (row, piece, at // 4, n, own, ranks[n])):
                        column.append(value)
                    ranks[n] += 1
            row, piece, start, n, ids, rank = out
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()),
                 pa.array(start, pa.int64()), pa.array(n, pa.int64()), pa.array(ids, pa.binary()),
                 pa.array([task] * len(row), pa.int32()), pa.array(rank, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids", "task", "rank"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        encode, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, task int, rank bigint"
    )


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, end_id: int = END_ID) -> DataFrame:
    """One row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.

    Documents longer than ``length`` tokens are cut into pieces of ``length``, the last one
    shorter; all others stay whole.  Every sequence is filled from offset 0 without gaps.  A
    null or blank text is its end token alone; repeated rows are packed each; other columns
    are not read.  ``tokenizer`` is a tokenizer's JSON, of fixed size, and is broadcast.
    """
    spark = docs.sparkSession
    folder = f"{work_dir(spark, 'pieces')}/pieces"
    tokenize(docs, tokenizer, length, end_id).write.parquet(folder)
    pieces = spark.read.parquet(folder)
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = np.zeros(length + 1, np.int64)
    offsets = 0
    for row in per_task.groupBy("length").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("tasks")).collect():
        counts[row["length"]] = row["n"]
        offsets += row["tasks"]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = per_task.select("task", "length", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    pieces = pieces.join(F.broadcast(bases) if offsets <= BROADCAST_OFFSETS else bases, ["task", "length"])
    # At most a few rows per length.
    shared = spark.sparkContext.broadcast(plan(counts))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = shared.value
        keys = rows[:, 0] << 40 | rows[:, 1]
        for batch in batches:
            size, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            row = rows[np.searchsorted(keys, size << 40 | rank, side="right") - 1]
            turn, slot = np.divmod(rank - row[:, 1], row[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(row[:, 3] + turn), pa.array(row[:, 4] + slot * size)],
                ["doc_id", "piece", "start", "length", "ids", "sequence_id", "offset"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return pieces.select(
        "doc_id", "piece", "start", "length", "ids", (F.col("rank") + F.col("base")).alias("rank")
    ).mapInArrow(
        place, f"doc_id {kind}, piece int, start bigint, length bigint, ids binary, sequence_id bigint, offset bigint"
    )
