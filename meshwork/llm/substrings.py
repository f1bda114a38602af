"""Removal of repeated substrings by a distributed suffix array.

A byte goes when a string of ``length`` bytes that covers it also starts somewhere else.

Sorting every suffix of a corpus would move many times its size, so only suffixes that can
matter are sorted.  Every window of ``length`` bytes has an anchor: the place inside it whose
``GRAM`` bytes hash lowest.  Equal windows have equal anchors, so a window whose anchor gram
occurs once is unique.  For grams that repeat, the text around the anchor decides:

1. Equal surroundings are merged into one row first, so a passage copied a million times
   weighs no more than one copied twice.
2. Sampled splitters range-partition the anchors' suffixes by their leading bytes.
3. Each task sorts the suffixes, and the texts in front of them read backwards, by multikey
   quicksort.  Neighbours' common lengths then tell, for every window around an anchor,
   whether another one equals it.
4. A gram too frequent for one task has a stretch of the order for itself.  Its windows are
   compared across tasks by digests.

Documents are cut apart before all this, so no match crosses from one to the next.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.llm.text import slices, texts, utf8
from meshwork.session import work_dir

LENGTH = 200
GRAM = 64
#: Anchors that one task sorts, about; each brings up to 336 bytes.
STRETCH = 20_000
#: Sampled anchors for each stretch.
SAMPLES = 100
#: Size up to which a table of places is broadcast to the texts; beyond it, both are shuffled.
BROADCAST_BYTES = 64 << 20
#: Odd multipliers that mix neighbouring hashes of 1, 2, 4, ... bytes into one of twice the length.
_MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                 0xFF51AFD7ED558CCD, 0xC4CEB9FE1A85EC53, 0x2545F4914F6CDD1D], np.uint64)


def _gram_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` (64) bytes that start at each place."""
    found, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < GRAM:
        found = found[:-width] * _MIX[width.bit_length() - 1] + found[width:]
        found ^= found >> np.uint64(29)
        width *= 2
    return found * _MIX[6]


def _sliding_least(values: np.ndarray, window: int) -> np.ndarray:
    """Smallest of each ``window`` neighbouring values."""
    width = 1
    while 2 * width <= window:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = window - width
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of all windows' anchors in texts laid end to end, and the hashes of their grams."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = _gram_hashes(data)
    # The low bits hold the place, so that the smallest value tells where it stands.
    bits = np.uint64(len(data).bit_length())
    marked = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    least = _sliding_least(marked, length - GRAM + 1)
    whole = np.ones(len(least) + 1, np.int8)
    # Windows that start in the last length - 1 bytes of a text would run into the next.
    edges = np.zeros(len(data) + 1, np.int32)
    ends = offsets[1:]
    np.add.at(edges, np.maximum(offsets[:-1], ends - length + 1), 1)
    np.add.at(edges, ends, -1)
    whole = np.cumsum(edges[: len(least)]) == 0
    places = (least[whole] & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    if len(places):
        places = places[np.concatenate(([True], places[1:] != places[:-1]))]
    return places, hashes[places]


def multikey_order(keys: np.ndarray, group: np.ndarray) -> np.ndarray:
    """Order of rows by group and then by all their keys, by multikey quicksort.

    All rows are sorted by the first key; only those that tie are sorted by the next, and so on.
    """
    order = np.lexsort((keys[:, 0], group))
    at, tied = np.arange(len(order)), group[order]
    for k in range(1, keys.shape[1] + 1):
        own = keys[order[at], k - 1]
        new = np.concatenate(([True], (tied[1:] != tied[:-1]) | (own[1:] != own[:-1])))[: len(at)]
        alone = new & np.concatenate((new[1:], [True]))[: len(at)]
        at, tied = at[~alone], np.cumsum(new)[~alone]
        if k == keys.shape[1] or not len(at):
            return order
        rows = order[at]
        order[at] = rows[np.lexsort((keys[rows, k], tied))]
    return order


def _sides(table: pa.Table, reach: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Grams, and the texts before (backwards) and behind them, padded to ``reach``, with lengths."""
    data, offsets = utf8(table.column("around").combine_chunks())
    place = offsets[:-1] + table.column("left").to_numpy()
    data = np.concatenate((np.zeros(reach, np.uint8), data, np.zeros(reach + GRAM, np.uint8)))
    steps = np.arange(reach)
    grams = data[(place + reach)[:, None] + np.arange(GRAM)]
    lengths = [place - offsets[:-1], offsets[1:] - place - GRAM]
    sides = [data[(place + reach - 1)[:, None] - steps], data[(place + reach + GRAM)[:, None] + steps]]
    for side, length in zip(sides, lengths):
        side[steps >= length[:, None]] = 0
    return grams, sides, lengths


def _keys(texts: np.ndarray, *more: np.ndarray) -> np.ndarray:
    """Rows of bytes as big-endian 8-byte numbers, which sort like the bytes."""
    wide = np.zeros((len(texts), -(-texts.shape[1] // 8) * 8), np.uint8)
    wide[:, : texts.shape[1]] = texts
    return np.column_stack([wide.view(">u8").astype(np.uint64), *(m.astype(np.uint64) for m in more)])


def compare(table: pa.Table, length: int) -> pa.Table:
    """For each row, the first and the last window around the anchor that another row has too."""
    n, reach = table.num_rows, length - GRAM
    grams, sides, lengths = _sides(table, reach)
    order = multikey_order(_keys(grams), np.zeros(n, np.int64))
    group = np.zeros(n, np.int64)
    group[order[1:]] = np.cumsum((grams[order[1:]] != grams[order[:-1]]).any(1))
    common, orders = [], []
    for side, size in zip(sides, lengths):
        order = multikey_order(_keys(side, size), group)
        unequal = side[order[1:]] != side[order[:-1]]
        same = np.where(unequal.any(1), unequal.argmax(1), reach)
        same = np.minimum(same, np.minimum(size[order[1:]], size[order[:-1]]))
        same[group[order[1:]] != group[order[:-1]]] = -1
        common.append(same)
        orders.append(order)
    first, last = np.full(n, -1), np.full(n, -1)
    number = np.zeros((2, n), np.int64)
    for before in range(reach + 1):
        # Rows with one number share this many bytes before the gram, or behind it.
        for side, most in enumerate((before, reach - before)):
            number[side][orders[side]] = np.concatenate(([0], np.cumsum(common[side] < most)))
        own = np.flatnonzero((lengths[0] >= before) & (lengths[1] >= reach - before))
        pair = number[0][own] * n + number[1][own]
        rank = np.argsort(pair, kind="stable")
        twice = np.flatnonzero(pair[rank[1:]] == pair[rank[:-1]])
        found = own[np.concatenate((rank[twice], rank[twice + 1]))]
        last[found] = before
        first[found] = np.where(first[found] < 0, before, first[found])
    hit = last >= 0
    return pa.table({
        "d1": table.column("d1").filter(pa.array(hit)), "d2": table.column("d2").filter(pa.array(hit)),
        "low": -last[hit], "high": length - first[hit],
    })


def _kind(docs: DataFrame) -> str:
    return docs.schema["doc_id"].dataType.simpleString()


def _anchor_rows(docs: DataFrame, length: int, grams_only: bool) -> DataFrame:
    """Every anchor: ``doc_id, place, gram`` and the digest ``d1, d2`` of the text around it."""
    reach = length - GRAM

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", 1 << 19):
            data, offsets = utf8(batch.column("text"))
            places, grams = anchors(data, offsets, length)
            columns = {"gram": pa.array(grams.view(np.int64))}
            if not grams_only:
                row = np.searchsorted(offsets, places, side="right") - 1
                start, end = offsets[row], offsets[row + 1]
                low, high = np.maximum(start, places - reach), np.minimum(end, places + length)
                view = memoryview(np.ascontiguousarray(data))
                digests = b"".join(
                    # How much text stands before the gram is part of what must be equal.
                    xxhash.xxh3_128_digest(view[a:b], seed=p - a)
                    for p, a, b in zip(places.tolist(), low.tolist(), high.tolist())
                )
                digests = np.frombuffer(digests, "<i8").reshape(-1, 2)
                columns |= {
                    "doc_id": batch.column("doc_id").take(pa.array(row)), "place": pa.array(places - start),
                    "d1": pa.array(digests[:, 0].copy()), "d2": pa.array(digests[:, 1].copy()),
                }
            yield pa.RecordBatch.from_arrays([*columns.values()], [*columns])

    more = "" if grams_only else f", doc_id {_kind(docs)}, place bigint, d1 bigint, d2 bigint"
    return docs.mapInArrow(work, f"gram bigint{more}")


def _with_lists(docs: DataFrame, rows: DataFrame, how: str) -> DataFrame:
    """Documents with ``found``, the list of their rows in a saved table.

    The texts stay where they are while the table is small enough to broadcast.
    """
    names = [c for c in rows.columns if c != "doc_id"]
    lists = rows.groupBy("doc_id").agg(F.collect_list(F.struct(*names)).alias("found"))
    small = rows.count() * 8 * (len(names) + 1) <= BROADCAST_BYTES
    return docs.join(F.broadcast(lists) if small else lists, "doc_id", how)


def _around(docs: DataFrame, rows: DataFrame, length: int) -> DataFrame:
    """The texts around the anchors in ``rows``: ``d1, d2, left, around``."""
    data = F.coalesce(F.col("text"), F.lit("")).cast("binary")

    def cut(x: Column) -> Column:
        low = F.greatest(F.lit(0), x["place"] - (length - GRAM))
        size = x["place"] + length - low
        return F.struct(
            x["d1"].alias("d1"), x["d2"].alias("d2"), (x["place"] - low).alias("left"),
            F.substring(data, (low + 1).cast("int"), size.cast("int")).alias("around"),
        )

    joined = _with_lists(docs, rows.select("doc_id", "place", "d1", "d2"), "inner")
    return joined.select(F.explode(F.transform("found", cut)).alias("row")).select("row.*")


def _compare_across(rows: DataFrame, length: int) -> DataFrame:
    """What :func:`compare` finds, for grams too frequent to meet in one task."""
    reach = length - GRAM

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "around", 1 << 16):
            out = []
            for d1, d2, left, text in zip(*(c.to_pylist() for c in batch.columns)):
                for start in range(max(0, left - reach), min(left, len(text) - length) + 1):
                    out.append((d1, d2, left - start, xxhash.xxh3_128_digest(text[start : start + length], left - start)))
            columns = list(zip(*out)) or [()] * 4
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["d1", "d2", "before", "window"]
            )

    windows = rows.select("d1", "d2", "left", "around").mapInArrow(
        work, "d1 bigint, d2 bigint, before bigint, window binary"
    )
    twice = windows.groupBy("window").count().where("count > 1").select("window")
    return windows.join(twice, "window").groupBy("d1", "d2").agg(
        (-F.max("before")).alias("low"), (length - F.min("before")).alias("high")
    )


def _splitters(around: DataFrame, total: int) -> tuple[list[bytes], list[bytes]]:
    """Grams that cut the order into even stretches, and those that fill more than one."""
    stretches = -(-total // STRETCH)
    if stretches <= 1:
        return [], []
    share = max(1, total // (SAMPLES * stretches))
    gram = F.substring("around", F.col("left").cast("int") + 1, F.lit(GRAM))
    sample = sorted(bytes(r[0]) for r in around.where(F.pmod("d1", F.lit(share)) == 0).select(gram).toLocalIterator())
    cuts = sample[SAMPLES::SAMPLES]
    wide = sorted({a for a, b in zip(cuts, cuts[1:]) if a == b})
    return sorted(set(cuts)), wide


def _covers(docs: DataFrame, kinds: DataFrame, length: int) -> DataFrame:
    """``d1, d2, low, high``: the bytes around an anchor that repeated windows cover."""
    spark = docs.sparkSession
    many = kinds.where("kinds > 1")
    total = many.count()
    around = _around(docs, many, length)
    cuts, wide = _splitters(around, total)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        alone = set(wide)
        for batch in batches:
            grams = [t[p : p + GRAM] for t, p in zip(batch.column("around").to_pylist(), batch.column("left").to_pylist())]
            own = [-1 if g in alone else bisect_right(cuts, g) for g in grams]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own, pa.int32())], [*batch.schema.names, "stretch"])

    rows = around.mapInArrow(dealt, "d1 bigint, d2 bigint, left bigint, around binary, stretch int")
    found = rows.where("stretch >= 0").groupBy("stretch").applyInArrow(
        lambda table: compare(table, length), "d1 bigint, d2 bigint, low bigint, high bigint"
    )
    if wide:
        found = found.union(_compare_across(rows.where("stretch < 0"), length))
    # Text around an anchor that repeats as a whole is covered from end to end.
    whole = kinds.where("n > 1").select("d1", "d2", F.lit(None).cast("bigint"), F.lit(None).cast("bigint"))
    folder = work_dir(spark, "covers")
    found.union(whole).groupBy("d1", "d2").agg(
        F.max(F.col("low").isNull()).alias("whole"), F.min("low").alias("low"), F.max("high").alias("high")
    ).write.parquet(folder)
    return spark.read.parquet(folder)


def repeated_spans(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, low, high``: the separate byte ranges that repeated windows cover; one may reach behind its text."""
    spark = docs.sparkSession
    folder = work_dir(spark, "anchors")
    docs = docs.select("doc_id", "text")
    grams = _anchor_rows(docs, length, grams_only=True).groupBy("gram").count().where("count > 1").select("gram")
    _anchor_rows(docs, length, grams_only=False).join(grams, "gram").write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    kinds = places.groupBy("gram", "d1", "d2").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc_id", "place")).alias("at")
    )
    per_gram = kinds.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"))
    kinds.join(per_gram, "gram").select("d1", "d2", "n", "kinds", "at.*").write.parquet(f"{folder}/kinds")
    covers = _covers(docs, spark.read.parquet(f"{folder}/kinds"), length)
    reach = length - GRAM
    spans = places.join(covers, ["d1", "d2"]).select(
        "doc_id",
        F.greatest(F.lit(0), F.col("place") + F.when(F.col("whole"), -reach).otherwise(F.col("low"))).alias("low"),
        (F.col("place") + F.when(F.col("whole"), length).otherwise(F.col("high"))).alias("high"),
    )
    # Every anchor in a passage brings a span; a new one opens where none before it reaches.
    order = Window.partitionBy("doc_id").orderBy("low", "high")
    reached = F.max("high").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = spans.withColumn("opens", F.coalesce(F.col("low") > reached, F.lit(True)).cast("int"))
    return opens.withColumn("span", F.sum("opens").over(order.rowsBetween(Window.unboundedPreceding, 0))).groupBy(
        "doc_id", "span"
    ).agg(F.min("low").alias("low"), F.max("high").alias("high")).drop("span")


def numbered(docs: DataFrame) -> DataFrame:
    """The rows, saved, with a number of their own as ``doc_id``; ``_given_id`` has the id they came with.

    Saved, because a row worked out again may get another number.
    """
    folder = work_dir(docs.sparkSession, "numbered")
    docs = docs.withColumn("_given_id", F.col("doc_id")).withColumn("doc_id", F.monotonically_increasing_id())
    docs.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def with_given_ids(rows: DataFrame) -> DataFrame:
    """Undoes :func:`numbered`."""
    return rows.withColumn("doc_id", F.col("_given_id")).drop("_given_id")


def remove_repeated(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Every document with ``kept`` and ``removed`` in place of its ``text``.

    ``kept`` holds the UTF-8 bytes that stay; a cut may fall inside a character.  ``removed``
    lists the maximal removed ``(start, length)`` in bytes of the input.  All strings are judged
    on the input, overlapping ones and those within one text included, and every copy goes.

    A null text is empty, and texts shorter than ``length`` stay whole.  Every row is a text of
    its own, also where rows share a ``doc_id`` or have none.  Input columns named ``kept`` or ``removed`` are replaced, the others stay.
    """
    spark = docs.sparkSession
    folder, docs = work_dir(spark, "spans"), numbered(docs)
    repeated_spans(docs, length).write.parquet(folder)
    others = [c for c in docs.columns if c.lower() not in ("text", "kept", "removed", "found")]
    spans = spark.read.parquet(folder)
    joined = _with_lists(docs.select(*(F.col(f"`{c}`") for c in others), "text"), spans, "left")
    joined = joined.select(*(F.col(f"`{c}`") for c in others), "text", "found")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            kept, removed = [], []
            for text, found in zip(texts(batch.column("text")), batch.column("found").to_pylist()):
                spans: list[list[int]] = []
                for low, high in sorted((x["low"], min(x["high"], len(text))) for x in found or ()):
                    if spans and low <= spans[-1][1]:
                        spans[-1][1] = max(spans[-1][1], high)
                    elif low < high:
                        spans.append([low, high])
                edges = [0, *(x for span in spans for x in span), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append([{"start": a, "length": b - a} for a, b in spans])
            spans_type = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-2], pa.array(kept, pa.binary()), pa.array(removed, spans_type)],
                [*batch.schema.names[:-2], "kept", "removed"],
            )

    schema = T.StructType([
        *joined.schema.fields[:-2], T.StructField("kept", T.BinaryType()),
        T.StructField("removed", T.ArrayType(T.StructType([
            T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        ]))),
    ])
    return with_given_ids(joined.mapInArrow(cut, schema))
