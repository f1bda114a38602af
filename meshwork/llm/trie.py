"""Prefix trie of conversations: which openings they share, and what sharing them saves.

Turns stand in positional columns, ``WIDTH`` to a block.  ROLLUP over these columns counts
all prefixes in a block at once.  A longer conversation goes on in further blocks, each
keyed by the node that the block before ends in.  That key is a running sum over all
earlier turns, so all blocks are rolled up together, however long a conversation is.

Sums over a subtree come from a second ROLLUP.  Every node belongs to the smallest
conversation that passes through it, so each conversation brings what its own nodes add.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meshwork.session import work_dir

WIDTH = 8


def _total(turns: Column | str, name: str) -> Column:
    """Sum of one field over an array of turns."""
    return F.aggregate(turns, F.lit(0).cast("decimal(38,0)"), lambda s, t: (s + t[name]).cast("decimal(38,0)"))


def _saved(df: DataFrame, label: str) -> DataFrame:
    folder = work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def _running(rows: DataFrame, order: list[Column | str], keep: list[Column | str], sums: dict[str, Column]) -> DataFrame:
    """``keep``, and ``sums`` over all earlier rows of the same ``conv_id`` in ``order``.

    The rows are sorted across tasks and saved.  Totals of the partitions before a row and of
    the rows before it in its own one give sums over all rows; those of the conversation's
    first row are taken off.  So a conversation may span any number of tasks.
    """
    names = list(sums)
    rows = rows.orderBy("conv_id", *order).select(
        "conv_id", *keep, *(c.alias(f"_{n}") for n, c in sums.items()),
        F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_at"),
    )
    rows = _saved(rows, "sorted")
    # One row for each partition, so this window and the broadcast stay small.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part").agg(*(F.sum(f"_{n}").alias(f"_{n}") for n in names)).select(
        "_part", *(F.coalesce(F.sum(f"_{n}").over(before), F.lit(0)).alias(f"{n}_start") for n in names)
    )
    within = Window.partitionBy("_part").orderBy("_at").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.join(F.broadcast(parts), "_part").withColumns(
        {n: F.col(f"{n}_start") + F.coalesce(F.sum(f"_{n}").over(within), F.lit(0)) for n in names}
    )
    first = rows.groupBy("conv_id").agg(F.min(F.struct("_at", *names)).alias("first"))
    kept = [c for c in rows.columns if not c.startswith("_") and c not in names and not c.endswith("_start")]
    return rows.join(first, "conv_id").select(*kept, *((F.col(n) - F.col("first")[n]).alias(n) for n in names))


def number_turns(turns: DataFrame) -> DataFrame:
    """``conv_id, place, role, text`` with places from 1, by ``turn`` (null first), role and text.

    A null role or text becomes empty, repeated rows are kept, and rows without a ``conv_id`` are left out.
    """
    filled = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    rows = _running(filled, ["turn", "role", "text"], ["role", "text"], {"place": F.lit(1).cast("bigint")})
    return rows.select("conv_id", (F.col("place") + 1).alias("place"), "role", "text")


def _blocks(turns: DataFrame, talks: DataFrame) -> DataFrame:
    """One row per conversation and block of turns: turn ids, sizes, and key and characters of all turns before."""
    # A turn's tags depend on its place, so their sum tells sequences apart in any order.
    tag = lambda salt: F.xxhash64("place", "id", F.lit(salt)).cast("decimal(38,0)")
    turns = turns.select(
        "conv_id", "place", F.length("text").cast("bigint").alias("chars"),
        F.unhex(F.md5(F.concat_ws("\n", F.length("role"), "role", "text"))).alias("id"),
    ).withColumns({"tag_a": tag(1), "tag_b": tag(2)})
    turn = F.struct("id", "chars", "tag_a", "tag_b")
    blocks = turns.groupBy("conv_id", F.floor((F.col("place") - 1) / WIDTH).alias("block")).agg(
        *(F.max(F.when((F.col("place") - 1) % WIDTH == k, turn)).alias(f"t{k + 1}") for k in range(WIDTH)),
        *(F.sum(n).alias(n) for n in ("chars", "tag_a", "tag_b")),
    )
    empty = talks.join(blocks.where("block = 0").select("conv_id"), "conv_id", "left_anti").select(
        "conv_id", F.lit(0).cast("bigint").alias("block")
    )
    blocks = blocks.unionByName(empty, allowMissingColumns=True)
    totals = {n: F.coalesce(n, F.lit(0)).cast("decimal(38,0)") for n in ("chars", "tag_a", "tag_b")}
    return _saved(_running(blocks, ["block"], ["block", *(f"t{k + 1}" for k in range(WIDTH))], totals), "blocks")


def _key(depth: Column, a: Column, b: Column) -> Column:
    return F.concat_ws(":", depth, a, b)


def _nodes(blocks: DataFrame, *sums: Column) -> DataFrame:
    """Every prefix by ROLLUP: its key, depth, last turn and parent's key, with ``sums`` over its members."""
    turns = [f"t{k + 1}" for k in range(WIDTH)]
    start = F.struct("block", "chars", "tag_a", "tag_b").alias("start")
    rolled = blocks.withColumn("start", start).rollup("start", *turns).agg(F.grouping_id().alias("level"), *sums)
    size = (WIDTH - F.bit_count("level")).cast("int")
    rolled = rolled.withColumn("size", size).where("size >= 0").withColumn("turns", F.slice(F.array(*turns), 1, F.col("size")))
    last = F.try_element_at("turns", F.greatest("size", F.lit(1)))
    # The first block alone has a node for no turns: the root.  A null turn is padding.
    rolled = rolled.withColumn("last", last).where("last is not null or (size = 0 and start.block = 0)")
    depth = F.col("start.block") * WIDTH + F.col("size")
    total = lambda n: F.col("start")[n] + _total("turns", n)
    a, b, chars = total("tag_a"), total("tag_b"), F.coalesce("last.chars", F.lit(0))
    return rolled.withColumns({
        "depth": depth, "last_chars": chars, "node": _key(depth, a, b),
        "parent": F.when(F.col("size") > 0, _key(depth - 1, a - F.col("last.tag_a"), b - F.col("last.tag_b"))),
        "before": (total("chars") - chars).cast("bigint"),
    }).drop("start", "level", "size", "turns", "last", *turns)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's conversation ids; the rows come sorted, and only one node is open at a time."""
    node, digest = None, None
    for batch in batches:
        done = []
        for name, conv in zip(batch.column("end").to_pylist(), batch.column("conv_id").to_pylist()):
            if name != node:
                done += [(node, digest.hexdigest())] if digest else []
                node, digest = name, hashlib.sha256(str(conv).encode())
            else:
                digest.update(f",{conv}".encode())
        yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in done], pa.string()) for i in (0, 1)], ["node", "ends_sha256"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([node]), pa.array([digest.hexdigest()])], ["node", "ends_sha256"])


def prefix_trie(turns: DataFrame, talks: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns, from the empty one (the root) on.

    ``turns`` has ``conv_id`` (an integer), ``turn``, ``role`` and ``text``; see ``number_turns`` for order and nulls.
    ``talks`` may name further conversations by ``conv_id``; those without turns end at the root.
    Without any conversation there are no rows.  Other columns are not read.  The result has

    * ``conv_id, depth``: the smallest conversation that starts so, and the number of turns; no two nodes share both
    * ``parent_conv_id``: that of the sequence without its last turn (root: null)
    * ``n_convs, n_children, n_leaves``: conversations that start so, longer nodes by one turn, and endings below
    * ``saved_tokens``: characters that need not be read again below here when shared openings are read once
    * ``ends_sha256``: digest of the ascending ids, joined by commas, of conversations that end here
    """
    numbered = number_turns(turns)
    known = numbered.select("conv_id")
    if talks is not None:
        known = known.union(talks.where("conv_id is not null").select("conv_id"))
    blocks = _blocks(numbered, known.distinct())
    nodes = _saved(_nodes(blocks, F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id")), "nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    heads = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = nodes.join(children, "node", "left").join(heads, "parent", "left").fillna(0, ["n_children"])

    # What each conversation's own nodes add to the sums of every node that it passes through.
    own = nodes.groupBy("conv_id").agg(
        F.sum("last_chars").alias("own"), F.min("before").alias("own_from"), F.sum((F.col("n_children") == 0).cast("bigint")).alias("leaves")
    )
    turn = F.array(*(f"t{k + 1}" for k in range(WIDTH)))
    end = F.filter(turn, lambda t: t.isNotNull())
    ends = blocks.groupBy("conv_id").agg(F.max(F.struct(
        "block", F.size(end).alias("size"),
        *((F.col(n) + _total(end, n)).alias(n) for n in ("chars", "tag_a", "tag_b")),
    )).alias("end")).select(
        "conv_id", F.col("end.chars").cast("bigint").alias("total"),
        _key(F.col("end.block") * WIDTH + F.col("end.size"), F.col("end.tag_a"), F.col("end.tag_b")).alias("end"),
    )
    talks = _saved(ends.join(own, "conv_id", "left").fillna(0, ["own", "leaves"]), "talks")
    sums = _nodes(
        blocks.join(talks.select("conv_id", "total", "own", "leaves"), "conv_id"),
        F.sum("total").alias("total"), F.sum("own").alias("own"), F.sum("leaves").alias("n_leaves"),
    ).select("node", "total", "own", "n_leaves")

    digests = talks.select("end", "conv_id").repartition("end").sortWithinPartitions("end", "conv_id").mapInArrow(
        _digests, "node string, ends_sha256 string"
    )
    # Characters of all members from this turn on, less those of the nodes below counted once.
    # The node's own conversation may have nodes above this one, which are taken out again.
    starts = own.select("conv_id", "own_from")
    once = F.col("own") - (F.col("before") - F.col("own_from"))
    saved = F.col("total") - F.col("n_convs") * F.col("before") - once
    return nodes.join(sums, "node").join(starts, "conv_id").join(digests, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", saved.alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
    )
