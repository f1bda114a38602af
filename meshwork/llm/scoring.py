"""Text scores by logistic mixing of hashed context models, learned from the corpus.

A text is its lower-cased words, each with a space behind it, and an end mark.  Every byte is
a few yes-or-no steps down a Huffman tree of the corpus's bytes, so common letters take fewer
steps.  For each step, tables count how often it went which way behind the last few bytes, or
behind the word so far; a context and a step share a hashed slot.  The tables count all
training texts.

The counts' log odds are mixed by weights.  A second set of weights opens where the longest
context is known.  Both start equal for every document and learn online from what they have
read of it, so a score depends on its own text and the tables alone, and its steps' losses add
up to the bits that a compressor with this model would need.

Beside the score stands a plain word model's (see :func:`score_texts`).
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.text import LOWER, slices, texts
from meshwork.session import work_dir

#: Bytes before a step that each table looks at; one more table looks at the word so far.
ORDERS = (2, 4, 6)
TABLES = len(ORDERS) + 1
#: Slots of a table, as a power of two; a larger corpus deserves more.
SLOT_BITS = 22
#: At most so many words have counts that every task knows; the rest are looked up by a join.
HEAD_WORDS = 200_000
#: Steps between two updates of a document's weights, and the size of an update.
STEPS, RATE = 512, 2.0
#: Weights of a table at first, and what is added where the longest context is known.
FIRST_WEIGHTS = 0.35, 0.0
#: Added to both counts of a slot.
PRIOR = 0.4
#: Slots in one row of the counts on their way between tasks.
CHUNK = 1 << 14
#: Text worked on at once: enough that its documents learn side by side, step by step.
BATCH_BYTES = 1 << 19
END = 10
_LEAD = bytes([END]) * max(ORDERS)


class ByteCode:
    """Huffman tree over bytes: the nodes passed and the turns taken for each of them."""

    def __init__(self, counts: np.ndarray):
        order = count()
        heap = [(int(n) + 1, next(order), (byte,)) for byte, n in enumerate(counts)]
        heapq.heapify(heap)
        paths: list[list[tuple[int, int]]] = [[] for _ in range(256)]
        for node in range(255):
            (a, _, left), (b, _, right) = heapq.heappop(heap), heapq.heappop(heap)
            for turn, side in enumerate((left, right)):
                for byte in side:
                    paths[byte].append((node, turn))
            heapq.heappush(heap, (a + b, next(order), left + right))
        self.sizes = np.array([len(p) for p in paths])
        self.starts = np.cumsum(self.sizes) - self.sizes
        steps = [step for path in paths for step in reversed(path)]
        self.nodes = np.array([n for n, _ in steps], np.uint32)
        self.turns = np.array([t for _, t in steps], np.uint8)


def words_of(text: bytes) -> list[bytes]:
    return text.translate(LOWER).split()


def _words_so_far(data: np.ndarray, closed: np.ndarray) -> np.ndarray:
    """At each place, a hash of the bytes since the last space or end mark before it."""
    odd = 0x9E3779B97F4A7C15
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * np.cumprod(np.full(len(data), odd, np.uint64)), out=sums[1:])
    starts = np.append(0, np.flatnonzero(closed[:-1]) + 1)
    sizes = np.diff(np.append(starts, len(data)))
    # The inverse power takes the word's own place out of its sum.
    shift = np.cumprod(np.full(len(data), pow(odd, -1, 1 << 64), np.uint64))[starts]
    return (((sums[:-1] - np.repeat(sums[starts], sizes)) * np.repeat(shift, sizes)) >> np.uint64(32)).astype(np.uint32)


class Steps:
    """All steps of some texts: the way taken and each table's slot, text after text."""

    def __init__(self, code: ByteCode, texts: list[bytes]):
        lead = len(_LEAD)
        data = np.frombuffer(b"".join(x for t in texts for x in (_LEAD, t)), np.uint8)
        sizes = np.array([len(t) for t in texts], np.int64)
        real = np.ones(len(data), bool)
        begins = np.cumsum(sizes + lead) - sizes - lead
        real[(begins[:, None] + np.arange(lead)).ravel()] = False
        own = data[real]
        lengths = code.sizes[own]
        ends = np.cumsum(lengths)
        inside = np.repeat((code.starts[own] - ends + lengths).astype(np.int32), lengths)
        inside += np.arange(len(inside), dtype=np.int32)
        self.turns = code.turns[inside]
        nodes = code.nodes[inside] * np.uint32(0x9E3779B1)
        self.slots = []
        seen = np.zeros(len(data), np.uint32)
        contexts = []
        for back in range(1, max(ORDERS) + 1):
            # One more byte of the past, mixed into a hash of the nearer ones.
            seen[back:] = (seen[back:] ^ data[:-back]) * np.uint32(0x85EBCA6B) + np.uint32(back)
            if back in ORDERS:
                contexts.append(seen[real])
        contexts.append(_words_so_far(data, (data == 32) | (data == END))[real])
        for context in contexts:
            mixed = np.repeat(context, lengths)
            mixed ^= nodes
            mixed *= np.uint32(0xC2B2AE35)
            mixed >>= np.uint32(32 - SLOT_BITS)
            self.slots.append(mixed)
        self.bounds = np.concatenate(([0], ends[np.cumsum(sizes) - 1])) if len(texts) else np.zeros(1, np.int64)


def _canonical(text: bytes) -> bytes:
    return b" ".join([*words_of(text), bytes([END])])


def _packed(counts: np.ndarray, kind: str) -> tuple[pa.Array, pa.Array]:
    """The slots of a chunk that have counts, and their counts, as one row each."""
    slots = np.flatnonzero(counts.any(0))
    return (
        pa.array([slots.astype("<u2").tobytes()], pa.binary()),
        pa.array([np.ascontiguousarray(counts[:, slots]).astype(kind).tobytes()], pa.binary()),
    )


def count_steps(docs: DataFrame, code: ByteCode) -> np.ndarray:
    """Log odds of every slot of every table, in 16ths, from all steps of ``docs``."""
    size = TABLES << SLOT_BITS

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((TABLES, 2 << SLOT_BITS), np.int32)
        for batch in slices(batches, "text", BATCH_BYTES):
            steps = Steps(code, [_canonical(t) for t in texts(batch.column("text"))])
            for table, slots in enumerate(steps.slots):
                keys = np.sort(slots | steps.turns.astype(np.uint32) << np.uint32(SLOT_BITS))
                first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
                counts[table, keys[first]] += np.diff(np.append(first, len(keys))).astype(np.int32)
        task = TaskContext.get().partitionId()
        for start in range(0, size, CHUNK):
            # Chunks are read from the table itself: a copy in their order would be as large again.
            table, first = divmod(start, 1 << SLOT_BITS)
            part = counts[table].reshape(2, -1)[:, first : first + CHUNK]
            if part.any():
                yield pa.RecordBatch.from_arrays(
                    [pa.array([start // CHUNK]), pa.array([task // 64]), *_packed(part, "<i4")],
                    ["chunk", "part", "slots", "counts"],
                )

    def total(table: pa.Table, kind: str) -> np.ndarray:
        sums = np.zeros((2, CHUNK), np.int64)
        for slots, counts in zip(table.column("slots"), table.column("counts")):
            sums[:, np.frombuffer(slots.as_py(), "<u2")] += np.frombuffer(counts.as_py(), kind).reshape(2, -1)
        return sums

    def add(table: pa.Table) -> pa.Table:
        slots, counts = _packed(total(table, "<i4"), "<i8")
        return pa.table({
            "chunk": table.column("chunk")[:1], "part": table.column("part")[:1], "slots": slots, "counts": counts,
        })

    def log_odds(table: pa.Table) -> pa.Table:
        zeros, ones = total(table, "<i8") + PRIOR
        odds = np.clip(np.round(16 * np.log(ones / zeros)), -127, 127).astype(np.int8)
        return pa.table({"chunk": table.column("chunk")[:1], "odds": pa.array([odds.tobytes()], pa.binary())})

    schema = "chunk bigint, part bigint, slots binary, counts binary"
    rows = docs.select("text").mapInArrow(work, schema)
    # In two steps, so that no task gathers the tables of all others.
    rows = rows.groupBy("chunk", "part").applyInArrow(add, schema)
    rows = rows.groupBy("chunk").applyInArrow(log_odds, "chunk bigint, odds binary")
    odds = np.zeros(size, np.int8)
    for row in rows.toLocalIterator():
        odds[row["chunk"] * CHUNK :][:CHUNK] = np.frombuffer(row["odds"], np.int8)
    return odds.reshape(TABLES, -1)


def losses(steps: Steps, odds: np.ndarray) -> np.ndarray:
    """Bits of each text, with weights that learn along it."""
    sizes = np.diff(steps.bounds)
    n, k = len(sizes), len(odds)
    # Each text fills whole blocks; what pads its last one has no input and no way taken.
    blocks = -(-sizes // STEPS)
    firsts = np.cumsum(blocks) - blocks
    gaps = np.repeat((firsts * STEPS - steps.bounds[:-1]).astype(np.int32), sizes)
    place = gaps + np.arange(len(gaps), dtype=np.int32)
    inputs = np.zeros((int(blocks.sum()) * STEPS, k), np.float32)
    for table, slots in enumerate(steps.slots):
        inputs[place, table] = odds[table][slots]
    inputs *= np.float32(1 / 16)
    signs = np.zeros(len(inputs), np.float32)
    signs[place] = steps.turns.astype(np.float32) * 2 - 1
    inputs, signs = inputs.reshape(-1, STEPS, k), signs.reshape(-1, STEPS)
    known = (inputs[:, :, k - 2] != 0).astype(np.float32)
    margins = np.zeros_like(signs)
    weights = np.zeros((n, k, 2), np.float32)
    weights[:, :, 0], weights[:, :, 1] = FIRST_WEIGHTS
    order = np.argsort(-blocks, kind="stable")
    for turn in range(int(blocks.max(initial=0))):
        order = order[: int(np.searchsorted(-blocks[order], -turn, side="left"))]
        rows = firsts[order] + turn
        own, open_ = inputs[rows], known[rows]
        both = own @ weights[order]
        margin = (both[:, :, 0] + both[:, :, 1] * open_) * signs[rows]
        margins[rows] = margin
        error = signs[rows] / (1 + np.exp(np.minimum(margin, 80)))
        change = np.stack((error, error * open_), 1) @ own
        weights[order] += RATE / (STEPS * (1 + turn) ** 0.5) * change.transpose(0, 2, 1)
    bits = np.log1p(np.exp(-np.abs(margins))) - np.minimum(margins, 0)
    bits *= signs != 0
    totals = np.concatenate(([0], np.cumsum(bits.sum(1, dtype=np.float64))))
    return (totals[firsts + blocks] - totals[firsts]) / np.log(2)


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over all texts, end marks included; words are bytes, lower-cased."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()

        def rows() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays(
                [pa.array([*counts], pa.binary()), pa.array([*counts.values()], pa.int64())], ["word", "n"]
            )
            counts.clear()
            return batch

        for batch in slices(batches, "text"):
            for text in texts(batch.column("text")):
                counts.update(words_of(text))
            counts[bytes([END])] += batch.num_rows
            if len(counts) > 500_000:
                yield rows()
        yield rows()

    return docs.select("text").mapInArrow(work, "word binary, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _byte_counts(words: DataFrame) -> np.ndarray:
    """How often each byte occurs in the words and behind them."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            n = batch.column("n").to_numpy()
            column = batch.column("word")
            sizes = np.array([len(x) for x in column.to_pylist()], np.int64)
            data = np.frombuffer(b"".join(column.to_pylist()), np.uint8)
            total += np.bincount(data, np.repeat(n, sizes), 256)
            total[32] += n.sum()
        yield pa.RecordBatch.from_arrays([pa.array(range(256)), pa.array(total.astype(np.int64))], ["byte", "n"])

    counts = np.zeros(256, np.int64)
    for row in words.mapInArrow(work, "byte bigint, n bigint").groupBy("byte").agg(F.sum("n").alias("n")).collect():
        counts[row["byte"]] = row["n"]
    return counts


def common_words(words: DataFrame) -> pa.Table:
    """``word, n`` of the most frequent words, ``HEAD_WORDS`` at most; words about as frequent stay together.

    Ranking the words would send so many of them to the driver from every task.
    """
    level = F.floor(16 * F.log2("n"))
    levels = words.groupBy(level.alias("level")).agg(F.count(F.lit(1)).alias("kinds")).collect()
    room, lowest = HEAD_WORDS, None
    for row in sorted(levels, reverse=True):
        room -= row["kinds"]
        if room < 0:
            break
        lowest = row["level"]
    return words.where(F.lit(False) if lowest is None else level >= lowest).select("word", "n").toArrow()


def _rare_words(docs: DataFrame, head: pa.Table, words: DataFrame) -> DataFrame:
    """``doc_id, rare_known, rare_total``: known words outside the head, and their log counts."""
    shared = docs.sparkSession.sparkContext.broadcast(head.column("word"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = frozenset(shared.value.to_pylist())
        for batch in slices(batches, "text"):
            rows, found, times = [], [], []
            for row, text in enumerate(texts(batch.column("text"))):
                rare = Counter(w for w in words_of(text) if w not in common)
                rows += [row] * len(rare)
                found += rare
                times += rare.values()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(found, pa.binary()),
                 pa.array(times, pa.int64())], ["doc_id", "word", "times"],
            )

    rare = docs.mapInArrow(work, f"doc_id {_kind(docs)}, word binary, times bigint")
    return rare.join(words, "word").groupBy("doc_id").agg(
        F.sum("times").alias("rare_known"),
        F.sum(F.col("times") * (F.log10(F.col("n") + 0.5) - F.log10(F.lit(0.5)))).alias("rare_total"),
    )


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """One row per document: ``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score``.

    Everything is learned from the documents where ``held_out`` is not true.  ``score`` is the
    mixed model's log10 probability of the text.  ``base_score`` is that of single words with
    half a count added to each: ``n_tokens`` counts words and the end mark, ``n_known`` those
    seen in training.  A null or blank text is its end mark alone.  Rows that share a
    ``doc_id`` share the rare words of all of them.  Other columns are not read.
    """
    spark = docs.sparkSession
    folder = work_dir(spark, "words")
    docs = docs.select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where("not held_out")
    word_counts(training).write.parquet(folder)
    words = spark.read.parquet(folder)
    n, kinds = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    head = common_words(words)
    code = ByteCode(_byte_counts(words))
    shared = spark.sparkContext.broadcast((head, code, count_steps(training, code)))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, code, odds = shared.value
        worth = np.log10(head.column("n").to_numpy() + 0.5) - np.log10(0.5)
        gains = dict(zip(head.column("word").to_pylist(), worth.tolist()))
        for batch in slices(batches, "text", BATCH_BYTES):
            own, tokens, known, total = [], [], [], []
            for text in texts(batch.column("text")):
                found = [*words_of(text), bytes([END])]
                own.append(b" ".join(found))
                gain = [gains[w] for w in found if w in gains]
                tokens.append(len(found))
                known.append(len(gain))
                total.append(sum(gain))
            bits = losses(Steps(code, own), odds)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("held_out"), pa.array(tokens, pa.int64()),
                 pa.array(known, pa.int64()), pa.array(total, pa.float64()), pa.array(-bits * np.log10(2))],
                ["doc_id", "held_out", "n_tokens", "head_known", "head_total", "score"],
            )

    scored = docs.mapInArrow(
        work, f"doc_id {_kind(docs)}, held_out boolean, n_tokens bigint, head_known bigint, head_total double, score double"
    )
    # Every token costs as much as an unseen one, less what its count gains.
    unseen = F.log10(F.lit(0.5)) - F.log10(F.lit(n + 0.5 * (kinds + 1)))
    rare = _rare_words(docs.select("doc_id", "text"), head, words)
    return scored.join(rare, "doc_id", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("head_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(n).cast("bigint").alias("train_tokens"),
        (F.col("n_tokens") * unseen + F.col("head_total") + F.coalesce("rare_total", F.lit(0.0))).alias("base_score"),
        "score",
    )
