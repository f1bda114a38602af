"""Phrase mining: word sequences that occur together far more often than their parts suggest.

Every word position gives one window: the word and its followers in lead columns, padded
where the piece of text ends.  Only these longest windows are counted.  ROLLUP then sums
them to successively shorter prefixes, which gives the count of every shorter phrase too.

Most windows are rare.  Phrases are therefore counted by hash first, pairs before longer
ones, and a window is cut before it becomes a phrase that is surely too rare.  Phrases that
share a hash only make the bound looser, so none that is frequent enough is ever lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.llm.text import LOWER, slices, utf8
from meshwork.session import work_dir

#: The hashed counts have about one slot for so many bytes of text, between the two limits.
#: More slots cut more windows early; results don't depend on it.
BYTES_PER_SLOT, FEWEST_SLOTS, MOST_SLOTS = 64, 1 << 20, 1 << 28
#: The counts travel in blocks of so many slots.
BLOCK = 1 << 16
#: Different windows that a task gathers before it hands them on.
MOST_WINDOWS = 400_000
#: Marks that end a piece; phrases never cross them.
MARKS = b".,;:!?\n\x0b\x0c\r"
_BREAK = b","
_TABLE = bytes(_BREAK[0] if b in MARKS else LOWER[b] for b in range(256))
_SEED = np.uint64(0x9E3779B97F4A7C15)


def _words(batch: pa.RecordBatch) -> Iterator[tuple[str, np.ndarray, list[bytes], int]]:
    """Per language of a batch: the word number at each position, the words, and the break's number."""
    langs = batch.column("lang").fill_null("und")
    for lang in pc.unique(langs).to_pylist():
        data, offsets = utf8(batch.column("text").filter(pc.equal(langs, lang)))
        raw = data.tobytes()
        raw = _BREAK.join(raw[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())) + _BREAK
        raw = raw.translate(_TABLE).replace(_BREAK, b" , ")
        one = pa.Array.from_buffers(pa.large_string(), 1, [None, pa.py_buffer(np.array([0, len(raw)], np.int64)), pa.py_buffer(raw)])
        found = pc.split_pattern_regex(one, "[ \t]+").values.dictionary_encode()
        words, at = found.dictionary.cast(pa.large_binary()).to_pylist(), found.indices.to_numpy()
        if b"" in words:
            at = at[at != words.index(b"")]
        yield lang, at, words, words.index(_BREAK)


def _prefixes(
    lang: str, at: np.ndarray, words: list[bytes], stop: int, longest: int, n_slots: int, known: dict[int, np.ndarray]
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each phrase length: the slot of the phrase that starts at each position, and where one may be frequent.

    ``known`` has for some lengths one bit per slot: whether its phrases are frequent together.
    """
    seed, size = xxhash.xxh64_intdigest(lang), len(at)
    hashes = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    one = np.append(hashes[at], np.zeros(longest, np.uint64))
    inside = np.append(at != stop, np.zeros(longest, bool))
    key, go, pairs = one[:size], inside[:size], inside
    for k in range(1, longest + 1):
        if k > 1:
            key = (key * _SEED + one[k - 1 : k - 1 + size]) * _SEED
            go = go & inside[k - 1 : k - 1 + size] & pairs[max(k - 2, 0) : max(k - 2, 0) + size]
        slot = (key >> np.uint64(65 - n_slots.bit_length())).astype(np.int64)
        if k in known:
            go = go & ((known[k][slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1 == 1)
        if k == 2:
            pairs = np.append(go, np.zeros(longest, bool))
        yield k, slot, go


def _frequent_slots(
    docs: DataFrame, min_count: int, lengths: tuple[int, ...], n_slots: int, known: dict[int, np.ndarray]
) -> np.ndarray:
    """One bit per slot: whether its phrases of these lengths together occur ``min_count`` times or more."""
    # Counts stop at the limit, so the smallest type that holds it will do.
    top = min(min_count, 2**31 - 1)
    kind = np.min_scalar_type(top)
    given = docs.sparkSession.sparkContext.broadcast(known)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_slots, kind)
        for batch in slices(batches, "text", 4 << 20):
            for lang, at, words, stop in _words(batch):
                for k, slot, go in _prefixes(lang, at, words, stop, max(lengths), n_slots, given.value):
                    if k in lengths:
                        found, n = np.unique(slot[go], return_counts=True)
                        total[found] = np.minimum(total[found] + n.astype(np.uint64), top)
        for i, x in enumerate(total.reshape(-1, BLOCK)):
            used = np.flatnonzero(x)
            if len(used):
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i]), pa.array([used.astype(np.uint16).tobytes()]), pa.array([x[used].tobytes()])], ["block", "slots", "counts"]
                )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, used, x in zip(*(column.to_pylist() for column in batch.columns)):
                sums = total.setdefault(i, np.zeros(BLOCK, kind))
                used = np.frombuffer(used, np.uint16)
                sums[used] = np.minimum(sums[used] + np.frombuffer(x, kind).astype(np.uint64), top)
        for i, x in total.items():
            yield pa.RecordBatch.from_arrays([pa.array([i]), pa.array([np.packbits(x >= top).tobytes()])], ["block", "bits"])

    counted = docs.mapInArrow(count, "block bigint, slots binary, counts binary").repartition("block")
    bits = np.zeros((n_slots // BLOCK, BLOCK // 8), np.uint8)
    for row in counted.mapInArrow(add, "block bigint, bits binary").toLocalIterator():
        bits[row["block"]] = np.frombuffer(row["bits"], np.uint8)
    return bits.ravel()


def _merged(batches: list[pa.RecordBatch], keys: list[str]) -> list[pa.RecordBatch]:
    """Rows with equal keys as one, their ``n`` summed."""
    table = pa.Table.from_batches(batches).group_by(keys).aggregate([("n", "sum")])
    return table.select([*keys, "n_sum"]).rename_columns([*keys, "n"]).to_batches(max_chunksize=20_000)


def count_windows(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang, w1 .. w<longest>, n``: how often each padded window occurs, counted per task.

    A task with very many different windows counts them in several goes.

    A window ends where the piece ends or where one more word makes a phrase that surely occurs
    fewer than ``min_count`` times.  Words that are too rare by themselves are counted
    together in a window of padding only.
    """
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_slots = min(max(1 << (n_bytes // BYTES_PER_SLOT).bit_length(), FEWEST_SLOTS), MOST_SLOTS)
    # Pairs first: they rule out most longer phrases, which then fit into as few slots.
    pairs = _frequent_slots(docs, min_count, (1, 2), n_slots, {})
    known = {1: pairs, 2: pairs}
    if longest > 2:
        more = tuple(range(3, longest + 1))
        known |= dict.fromkeys(more, _frequent_slots(docs, min_count, more, n_slots, known))
    given = docs.sparkSession.sparkContext.broadcast(known)
    names = [f"w{k}" for k in range(1, longest + 1)]

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 4 << 20):
            for lang, at, words, stop in _words(batch):
                # The padding is a word of its own behind all others.
                pad, after, leads, keep = len(words), np.append(at, np.zeros(longest, at.dtype)), {}, None
                for k, _, go in _prefixes(lang, at, words, stop, longest, n_slots, given.value):
                    keep = go if keep is None else keep
                    leads[f"w{k}"] = np.where(go, after[k - 1 : k - 1 + len(at)], pad)[keep].astype(np.int32)
                table = pa.table(leads).group_by(names).aggregate([([], "count_all")])
                texts = pa.array([*words, b""], pa.binary()).cast(pa.string())
                columns = [texts.take(table[name].combine_chunks()) for name in names]
                n = table["count_all"].combine_chunks()
                if rare := int((at != stop).sum() - keep.sum()):
                    columns = [pa.concat_arrays([c, pa.array([""])]) for c in columns]
                    n = pa.concat_arrays([n, pa.array([rare], pa.int64())])
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n), pa.string()), *columns, n], ["lang", *names, "n"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in found(batches):
            held.append(batch)
            size += batch.num_rows
            if size > MOST_WINDOWS:
                held = _merged(held, ["lang", *names])
                size = sum(b.num_rows for b in held)
                if size > MOST_WINDOWS // 2:
                    yield from held
                    held, size = [], 0
        if held:
            yield from _merged(held, ["lang", *names])

    return docs.mapInArrow(windows, f"lang string, {', '.join(f'{x} string' for x in names)}, n bigint")


def count_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """``lang, words, n``: every phrase of up to ``longest`` words that occurs ``min_count`` times or more.

    The row with no words holds the number of all words of the language.
    """
    names = [f"w{k}" for k in range(1, longest + 1)]
    # Equal windows of all tasks become one row before ROLLUP multiplies the rows.
    windows = count_windows(docs, min_count, longest).groupBy("lang", *names).agg(F.sum("n").alias("n"))
    sums = windows.rollup("lang", *names).agg(
        F.sum("n").alias("n"), F.grouping_id().alias("level")
    )
    # The level has one bit for each column summed away, so the number of words left follows from it.
    size = F.lit(longest) - F.bit_count("level")
    last = F.get(F.array(F.lit("-"), *names), size)
    return sums.where((size == 0) | ((size > 0) & (last != "") & (F.col("n") >= min_count))).select(
        "lang", F.slice(F.array(*names), 1, size).alias("words"), "n"
    )


def _phrase(words: Column) -> Column:
    return F.array_join(words, " ")


def mine_phrases(
    docs: DataFrame, min_count: int = 100, longest: int = 5, top: int | None = 2000, covered: int = 100
) -> DataFrame:
    """The strongest phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` has ``lang`` (null: ``und``) and ``text`` (null: empty); other columns are not
    read.  Texts are lower-cased (A-Z), cut at ``MARKS`` and split at spaces and tabs.  A phrase
    has 2 to ``longest`` words and occurs ``a`` times, at least ``min_count``.  Cut in two, its parts
    occur ``l`` and ``r`` times; its score is 1000 times ``a * n / (l * r)``, rounded down, at the
    cut where that is lowest (the first such cut).  A phrase goes when a longer one holds it and
    occurs in at least ``covered`` percent of its places.  ``top`` phrases are returned for each language by
    score, count and text (None: all).  An empty table gives no rows.
    """
    spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "phrases")
    count_phrases(docs.select("lang", "text"), min_count, longest).write.parquet(folder)
    counted = spark.read.parquet(folder)
    parts = counted.where(F.size("words") > 0).select("lang", _phrase(F.col("words")).alias("part"), F.col("n").alias("times"))
    found = counted.where(F.size("words") > 1).withColumnRenamed("n", "a")

    # A phrase inside a longer one is also inside one with one word more that occurs as often at least.
    inner = found.where(F.size("words") > 2).select(
        "lang", F.explode(F.array(
            _phrase(F.slice("words", 1, F.size("words") - 1)), _phrase(F.slice("words", 2, F.size("words") - 1))
        )).alias("phrase"), F.col("a").alias("longer"),
    ).groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))

    cut = F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("cut")
    cuts = found.select("lang", "words", "a", cut).select(
        "lang", _phrase(F.col("words")).alias("phrase"), "a", "cut",
        _phrase(F.slice("words", F.lit(1), F.col("cut"))).alias("left"),
        _phrase(F.slice("words", F.col("cut") + 1, F.size("words"))).alias("right"),
    )
    cuts = cuts.join(parts.toDF("lang", "left", "l"), ["lang", "left"]).join(parts.toDF("lang", "right", "r"), ["lang", "right"])
    cuts = cuts.join(counted.where(F.size("words") == 0).select("lang", "n"), "lang")
    # Products of counts may pass 64 bits; decimals of 38 digits hold them exactly.
    score = F.expr(
        "(cast(a * 1000 as decimal(20, 0)) * cast(n as decimal(17, 0)))"
        " div (cast(l as decimal(19, 0)) * cast(r as decimal(18, 0)))"
    )
    scored = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("least")
    )
    scored = scored.join(inner, ["lang", "phrase"], "left").where(
        F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * covered)
    ).select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")

    order = [F.desc("score"), F.desc("a"), "phrase"]
    if top is not None:
        # The best of each share first, so that no task ranks all phrases of a large language.
        share = F.pmod(F.xxhash64("phrase"), F.lit(64))
        scored = scored.withColumn("share", share).withColumn(
            "place", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
        ).where(F.col("place") <= top)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    ranked = scored.withColumn("rank", rank)
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
