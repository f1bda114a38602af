"""SimHash near-dedup: fingerprints that differ in few bits are linked into groups.

The search follows the general pigeonhole principle.  The 64 bits fall into parts, with
correlated bits together.  Two fingerprints within ``distance`` bits must agree, in at least
one part, up to that part's threshold, if the thresholds (-1: part not used) add up to
``distance - parts + 1``.  Each fingerprint gets thresholds of its own by dynamic
programming over the candidates that each part would bring, known from one count per part
and value.  It then looks up every value within its thresholds, and the pairs found are
verified on all 64 bits.

Groups of copies make some values very frequent.  Their fingerprints never meet as pairs:
they are dealt into blocks, every two blocks meet in one task, and that task returns one
link per fingerprint at most.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meshwork.llm.components import components
from meshwork.llm.text import LOWER, slices, texts
from meshwork.session import work_dir

SHINGLE = 3
DISTANCE = 3
SEED = 42
PARTS = 4
#: Fingerprints that share a value and are still compared pair by pair in a join.
JOINED = 64
#: Fingerprints in one block of a more frequent value.
BLOCK = 10_000

_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(words: list[bytes], shingle: int = SHINGLE) -> int:
    """Majority of the shingles' hashes, bit by bit; 0 without words."""
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    rows = zip(*(words[k:] for k in range(shingle))) if len(words) >= shingle else [words]
    digests = b"".join(map(xxhash.xxh64_digest, map(b" ".join, rows), repeat(SEED)))
    places = np.frombuffer(digests, np.uint8).reshape(n, 8) + np.arange(0, 2048, 256)
    ones = np.bincount(places.ravel(), minlength=2048).reshape(8, 256) @ _BITS
    return int.from_bytes(np.packbits(2 * ones.ravel() > n).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id, bits`` of every document, the fingerprint as a signed 64-bit number."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [fingerprint(t.translate(LOWER).split(), shingle) for t in texts(batch.column("text"))]
            bits = pa.array(np.array(found, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), bits], ["doc_id", "bits"])

    return docs.select("doc_id", "text").mapInArrow(work, f"doc_id {_kind(docs)}, bits bigint")


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _agreement(prints: DataFrame) -> np.ndarray:
    """How often each two bits agree, less how often they differ, over all fingerprints."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((64, 64))
        for batch in batches:
            bits = batch.column("bits").to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8)
            signs = np.unpackbits(bits, axis=1, bitorder="little").astype(np.float32) * 2 - 1
            total += signs.T @ signs
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], ["sums"])

    rows = prints.select("bits").mapInArrow(work, "sums array<double>").select(F.posexplode("sums"))
    sums = np.zeros(4096)
    for row in rows.groupBy("pos").agg(F.sum("col").alias("sum")).collect():
        sums[row["pos"]] = row["sum"]
    return sums.reshape(64, 64)


def group_bits(agreement: np.ndarray, parts: int = PARTS) -> list[list[int]]:
    """Parts of equal size; each starts at the first free bit and takes those that go with it most."""
    free, groups = list(range(64)), []
    for k in range(parts):
        first = free[0]
        size = len(free) // (parts - k)
        near = sorted(free, key=lambda b: (b != first, -abs(agreement[first, b]), b))[:size]
        groups.append(sorted(near))
        free = [b for b in free if b not in near]
    return groups


def _values(prints: np.ndarray, groups: list[list[int]]) -> np.ndarray:
    """Each fingerprint's value in each part."""
    out = np.zeros((len(groups), len(prints)), np.int64)
    for part, bits in enumerate(groups):
        for place, bit in enumerate(bits):
            out[part] |= (prints >> np.uint64(bit) & np.uint64(1)).astype(np.int64) << place
    return out


def _ball(width: int, radius: int) -> np.ndarray:
    """Masks that flip up to ``radius`` of ``width`` bits, fewest flips first."""
    return np.array([sum(1 << b for b in c) for r in range(radius + 1) for c in combinations(range(width), r)])


def allocate(costs: np.ndarray) -> np.ndarray:
    """Thresholds of least total cost: ``costs[part, t + 1, query]`` for threshold t, -1 to distance.

    A part takes one unit for each step above -1, and ``distance + 1`` units are dealt out.
    """
    parts, units, n = costs.shape
    best = np.full((units, n), np.inf)
    best[0] = 0
    taken = np.zeros((parts, units, n), np.int8)
    for part in range(parts):
        sums = np.stack([
            np.stack([best[total - own] + costs[part, own] if own <= total else np.full(n, np.inf) for own in range(units)])
            for total in range(units)
        ])
        taken[part] = sums.argmin(1)
        best = sums.min(1)
    out, left = np.zeros((parts, n), np.int64), np.full(n, units - 1)
    for part in reversed(range(parts)):
        out[part] = taken[part, left, np.arange(n)]
        left = left - out[part]
    return out - 1


def _group_links(table: pa.Table, distance: int) -> pa.Table:
    """One link to an earlier found fingerprint for each that is near one, in a block pair."""
    prints = table.column("bits").to_numpy().view(np.uint64)
    nodes = table.column("node").to_numpy()
    left, a, b = np.arange(len(prints)), [], []
    while len(left):
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            own = queue.pop()
            near = np.bitwise_count(prints[left] ^ prints[own]) <= distance
            if near.any():
                found, left = left[near], left[~near]
                queue.extend(found)
                a.append(nodes[found])
                b.append(np.full(len(found), nodes[own]))
    pair = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (a, b)]
    return pa.table({"a": pair[0], "b": pair[1]})


def near_links(prints: DataFrame, distance: int = DISTANCE, parts: int = PARTS) -> DataFrame:
    """Links ``a, b`` that connect all fingerprints within ``distance`` bits.

    ``prints`` has distinct ``bits`` and an integer ``node`` for each.  Not every near pair is
    returned, but a chain of near pairs always leads from one of its ends to the other.
    """
    context = prints.sparkSession.sparkContext
    groups = group_bits(_agreement(prints), parts)
    width = max(map(len, groups))

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = _values(batch.column("bits").to_numpy().view(np.uint64), groups)
            keys = (values + (np.arange(parts) << width)[:, None]).ravel()
            yield pa.RecordBatch.from_arrays([pa.array(keys)], ["key"])

    # One count per part and value: 2**width each, whatever the number of documents.
    counts = np.zeros(parts << width, np.int64)
    for row in prints.select("bits").mapInArrow(keyed, "key bigint").groupBy("key").count().toLocalIterator():
        counts[row["key"]] = row["count"]
    shared = context.broadcast(counts.astype(np.int32 if counts.max() < 2**31 else np.int64))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows to look up (probe) and to be found (not probe), by part and value."""
        counts = shared.value
        ball = _ball(width, distance)
        sizes = [len(_ball(width, r)) for r in range(distance + 1)]
        for big in batches:
            for start in range(0, big.num_rows, 4096):
                batch = big.slice(start, 4096)
                prints, nodes = batch.column("bits").to_numpy().view(np.uint64), batch.column("node").to_numpy()
                keys = _values(prints, groups) + (np.arange(parts) << width)[:, None]
                costs = np.zeros((parts, distance + 2, len(prints)))
                for part in range(parts):
                    near = np.zeros(len(prints))
                    for r, (low, high) in enumerate(zip([0, *sizes], sizes)):
                        # A wider threshold pays for the values it looks up, even when they are empty.
                        near = near + counts[keys[part] ^ ball[low:high, None]].sum(0) + (high - low)
                        costs[part, r + 1] = near
                limits = allocate(costs)
                found = [(keys[part], np.arange(len(prints)), False) for part in range(parts)]
                for part in range(parts):
                    for r in range(distance + 1):
                        own = np.flatnonzero(limits[part] == r)
                        if len(own):
                            values = keys[part][own][:, None] ^ ball[None, : sizes[r]]
                            found.append((values.ravel(), np.repeat(own, sizes[r]), True))
                for values, rows, probe in found:
                    if probe:
                        # Empty values, and those under which it is alone itself, bring nothing.
                        alone = keys[values >> width, rows] == values
                        useful = counts[values] > alone
                        values, rows = values[useful], rows[useful]
                    blocks = np.where(counts[values] > JOINED, -(-counts[values] // BLOCK), 0)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(values), pa.array(prints[rows].view(np.int64)), pa.array(nodes[rows]),
                         pa.array(np.full(len(rows), probe)), pa.array(blocks.astype(np.int32))],
                        ["key", "bits", "node", "probe", "blocks"],
                    )

    folder = work_dir(prints.sparkSession, "lookups")
    prints.select("bits", F.col("node").cast("bigint").alias("node")).mapInArrow(
        look_up, "key bigint, bits bigint, node bigint, probe boolean, blocks int"
    ).write.parquet(folder)
    rows = prints.sparkSession.read.parquet(folder)
    few, many = rows.where("blocks = 0"), rows.where("blocks > 0")
    there = few.where("not probe").select("key", F.col("bits").alias("other"), F.col("node").alias("b"))
    pairs = few.where("probe").join(there, "key").where(
        (F.col("node") != F.col("b")) & (F.bit_count(F.col("bits").bitwiseXOR(F.col("other"))) <= distance)
    ).select(F.col("node").alias("a"), "b")
    # A member of block k meets every block: the pairs (k, j) and (j, k) are one group.
    own = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int")
    dealt = many.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "bits", "node")
    grouped = dealt.distinct().groupBy("key", "i", "j").applyInArrow(
        lambda table: _group_links(table, distance), "a bigint, b bigint"
    )
    return pairs.union(grouped)


def near_copies(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """One row per document: ``doc_id, fingerprint, component_id``.

    ``fingerprint`` is written as 16 hexadecimal digits.  ``component_id`` is the smallest
    ``doc_id`` reachable over fingerprints that differ in at most ``distance`` bits.  Texts with
    fewer words than ``shingle`` are one shingle; null and wordless ones have fingerprint zero,
    linked like any other.  Repeated rows share a component.  ``doc_id`` must be an integer; a
    row without one gets its component all the same.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "fingerprints")
    fingerprints(docs, shingle).write.parquet(folder)
    prints = spark.read.parquet(folder)
    nodes = prints.groupBy("bits").agg(F.min("doc_id").alias("node"))
    found = components(near_links(nodes.where("node is not null"), distance))
    nodes = nodes.join(found, "node", "left").select("bits", F.coalesce("component", "node").alias("component_id"))
    return prints.join(nodes, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component_id").cast(_kind(docs)).alias("component_id"),
    )
