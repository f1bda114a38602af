"""Benchmark decontamination with a generalised suffix automaton of the test items.

The automaton holds every run of words of every item.  A document's words stream through
it once, keeping the length of the longest run that ends at each word.  Where that length
reaches the window, the words of the window are hit.  An item shorter than the window is
hit only as a whole.

Items are taken in blocks of at most ``BLOCK_WORDS`` words, so an automaton's size is
bounded whatever the benchmark's; documents pass every block in turn and are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meshwork.llm.text import slices, texts

WINDOW = 10
BLOCK_WORDS = 200_000
#: Keeps digits, a-z and all bytes of other alphabets, lower-cases A-Z, and blanks the rest.
_WORD_BYTES = bytes(
    c if c > 127 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90 else 32 for c in range(256)
)


def item_words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_BYTES).split()


class ItemAutomaton:
    """Suffix automaton over the words of many items."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        for _, item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)
        #: Items by the state that holds one of their windows; whole short items by theirs.
        self.owners: dict[int, set[str]] = {}
        self.short: dict[int, dict[int, set[str]]] = {}
        for name, item in items:
            if len(item) < window:
                state = 0
                for word in item:
                    state = self.next[state][word]
                if item:
                    self.short.setdefault(state, {}).setdefault(len(item), set()).add(name)
            else:
                for i, state, matched in self.matches(item):
                    if matched >= window:
                        self.owners.setdefault(self._window_state(state), set()).add(name)
        # Nearest state along the suffix links, itself included, that ends a short item.
        self.above = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.above[state] = state if state in self.short else self.above[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        """Add ``word`` behind the run that ends in ``last``; the state of the longer run."""
        nxt, link, length = self.next, self.link, self.length
        old = nxt[last].get(word)
        if old is not None and length[old] == length[last] + 1:
            return old
        if old is None:
            new = self._state({}, length[last] + 1)
            while last >= 0 and word not in nxt[last]:
                nxt[last][word] = new
                last = link[last]
            if last < 0:
                link[new] = 0
                return new
            old = nxt[last][word]
            if length[old] == length[last] + 1:
                link[new] = old
                return new
        else:
            new = -1
        twin = self._state(dict(nxt[old]), length[last] + 1)
        link[twin], link[old] = link[old], twin
        while last >= 0 and nxt[last].get(word) == old:
            nxt[last][word] = twin
            last = link[last]
        if new < 0:
            return twin
        link[new] = twin
        return new

    def _state(self, following: dict[bytes, int], length: int) -> int:
        self.next.append(following)
        self.link.append(0)
        self.length.append(length)
        return len(self.link) - 1

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """Place, state and length of the longest item run ending at each word that has one."""
        nxt, link, length = self.next, self.link, self.length
        root, state, matched = nxt[0], 0, 0
        for i, word in enumerate(words):
            step = nxt[state].get(word)
            if step is None:
                if not state:
                    continue
                if word not in root:
                    state = matched = 0
                    continue
                while step is None:
                    state = link[state]
                    step = nxt[state].get(word)
                matched = length[state]
            state = step
            matched += 1
            yield i, state, matched

    def hits(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Merged ``(first, behind last)`` word spans inside item windows, and the items found."""
        spans: list[tuple[int, int]] = []
        states, found = set(), set()
        window, above = self.window, self.above
        for i, state, matched in self.matches(words):
            if matched >= window:
                start = i - window + 1
                states.add(state)
            elif above[state] < 0:
                continue
            else:
                start = i + 1
            if above[state] >= 0:
                end = above[state]
                while end >= 0:
                    for size, names in self.short[end].items():
                        if size <= matched:
                            found |= names
                            start = min(start, i - size + 1)
                    end = above[self.link[end]]
            if start > i:
                continue
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, i + 1))
        for state in states:
            found |= self.owners[self._window_state(state)]
        return spans, found


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _without(text: bytes, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans; what stands between kept words stays."""
    flags = np.frombuffer(text.translate(_WORD_BYTES), np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([0], flags.view(np.int8), [0]))))
    starts, ends = edges[::2], edges[1::2]
    kept, at = [], 0
    for first, behind in spans:
        kept.append(text[at : starts[first]])
        at = int(ends[behind - 1])
    return b"".join([*kept, text[at:]]).decode()


def _blocks(items: DataFrame, most_words: int) -> Iterator[list[tuple[str, list[bytes]]]]:
    """The items in blocks of bounded size; the driver holds one block at a time."""
    block, size = [], 0
    rows = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where(F.col("text").isNotNull())
    for row in rows.toLocalIterator():
        words = item_words(row["text"].encode())
        if block and size + len(words) > most_words:
            yield block
            block, size = [], 0
        block.append((row["item_id"] or "", words))
        size += len(words)
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Adds ``item_hits`` to every document: ``n_words, spans, items``.

    ``spans`` are merged ``(first, behind)`` word places inside item windows; ``items`` are the
    ids found, as sorted strings.  Words are runs of digits, letters and non-ASCII characters.
    A null text has no words; null or wordless items match nothing; items with equal text are
    all found.  A column of ``docs`` named ``item_hits`` is replaced, the others stay.
    """
    columns = [c for c in docs.columns if c.lower() != "item_hits"]
    span = T.ArrayType(T.StructType([T.StructField("first", T.IntegerType()), T.StructField("behind", T.IntegerType())]))
    hits = T.StructType([
        T.StructField("n_words", T.LongType()), T.StructField("spans", span),
        T.StructField("items", T.ArrayType(T.StringType())),
    ])
    docs = docs.select(*(F.col(f"`{c}`") for c in columns), F.lit(None).cast(hits).alias("item_hits"))
    arrow = pa.struct([
        ("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("behind", pa.int32())]))),
        ("items", pa.list_(pa.string())),
    ])
    context = docs.sparkSession.sparkContext
    for block in [*_blocks(items, block_words)] or [[]]:
        shared = context.broadcast(block)

        def match(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            automaton = ItemAutomaton(shared.value, window)
            for batch in slices(batches, "text"):
                out = []
                for text, before in zip(texts(batch.column("text")), batch.column("item_hits").to_pylist()):
                    words = item_words(text)
                    spans, found = automaton.hits(words)
                    if before:
                        spans = _merged(spans + [(s["first"], s["behind"]) for s in before["spans"]])
                        found |= set(before["items"])
                    out.append({
                        "n_words": len(words), "items": sorted(found),
                        "spans": [{"first": a, "behind": b} for a, b in spans],
                    })
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(out, arrow)], batch.schema.names)

        docs = docs.mapInArrow(match, docs.schema)
    return docs


def remove_items(docs: DataFrame, items: DataFrame, most_coverage: float = 0.5, window: int = WINDOW) -> DataFrame:
    """The documents without benchmark passages, in their own columns.

    Hit words leave the text.  A document with more than ``most_coverage`` of its words hit
    goes altogether.  Documents without a hit come back unchanged, null texts included.
    """
    found = find_items(docs, items, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            place = batch.schema.get_field_index("text")
            text, hits = batch.column(place).to_pylist(), batch.column("item_hits").to_pylist()
            text = [
                _without(t.encode(), [(s["first"], s["behind"]) for s in h["spans"]]) if h["spans"] else t
                for t, h in zip(text, hits)
            ]
            columns = [*batch.columns[:-1]]
            columns[place] = pa.array(text, batch.schema.field(place).type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])

    hit = F.aggregate("item_hits.spans", F.lit(0), lambda s, x: s + x["behind"] - x["first"])
    found = found.where(hit <= most_coverage * F.col("item_hits.n_words"))
    schema = T.StructType([f for f in found.schema.fields if f.name != "item_hits"])
    return found.mapInArrow(cut, schema)
