"""Token counts by greedy longest match in linear time, without building the pieces.

The vocabulary is a trie.  Where no child fits the next character, a failure link leads to
the node for what is left after the longest pieces have been taken off the front, and a
number on the node says how many pieces those were.  Each character is looked at a constant
number of times on average, however long the word.
"""

from __future__ import annotations

import json
import unicodedata
from collections import deque
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from meshwork.llm.text import slices
from meshwork.llm.vocabulary import PartMemory, space_parts

#: English endings, letters, single digits, or other marks: the words that a piece never crosses.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
WORDS = regex.compile(PATTERN)
END = "</w>"


def _byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    names = {b: chr(b) for b in plain}
    return [names.get(b) or chr(256 + sum(x not in names for x in range(b))) for b in range(256)]


BYTE_NAMES = dict(enumerate(_byte_names()))


def _steps(word: str) -> list[str]:
    """A word's characters, the last one together with the mark of the word's end.

    As one step, they can't come apart: a piece that stops between them would leave the mark
    alone, which is no piece.
    """
    return [*word[:-1], word[-1:] + END]


class PieceCounter:
    """Trie over pieces of characters, with failure links and counts of popped pieces."""

    def __init__(self, pieces: list[str]):
        self.child: list[dict[str, int]] = [{}]
        piece = [False]
        for text in pieces:
            node = 0
            for step in _steps(text.removesuffix(END)) if text.endswith(END) else text:
                if step not in self.child[node]:
                    self.child[node][step] = len(self.child)
                    self.child.append({})
                    piece.append(False)
                node = self.child[node][step]
            piece[node] = node != 0
        self.fail, self.popped = [-1] * len(piece), [0] * len(piece)
        queue = deque([0])
        while queue:
            above = queue.popleft()
            for step, node in self.child[above].items():
                queue.append(node)
                if piece[node]:
                    self.fail[node], self.popped[node] = 0, 1
                    continue
                left, popped = self.fail[above], self.popped[above]
                while left >= 0 and step not in self.child[left]:
                    popped += self.popped[left]
                    left = self.fail[left]
                if left >= 0:
                    self.fail[node], self.popped[node] = self.child[left][step], popped

    def count(self, word: str) -> int:
        """Pieces of one word; a word that the vocabulary can't spell counts as one."""
        child, fail, popped = self.child, self.fail, self.popped
        node = total = 0
        for step in _steps(word):
            while step not in child[node]:
                total += popped[node]
                node = fail[node]
                if node < 0:
                    return 1
            node = child[node][step]
        while node:
            total += popped[node]
            node = fail[node]
            if node < 0:
                return 1
        return total


def split_words(text: str) -> list[str]:
    """Words of a text, composed and lower-cased letter by letter as the tokenizer does."""
    if not text.isascii():
        text = "".join(map(str.lower, unicodedata.normalize("NFC", text)))
    return WORDS.findall(text.lower() if text.isascii() else text)


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """One row per document: ``doc_id, n_words, n_tokens``.

    ``tokenizer`` is the JSON of a byte-level vocabulary whose word ends carry ``</w>``; its
    size is fixed, and it is broadcast.  Texts are composed (NFC) and lower-cased.  Null and blank texts have no
    tokens; repeated rows are counted each; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast([*json.loads(tokenizer)["model"]["vocab"]])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(shared.value)
        spelt = PartMemory(lambda word: counter.count(word.encode().decode("latin-1").translate(BYTE_NAMES)))

        def part(text: str) -> tuple[int, int]:
            words = split_words(text)
            return len(words), sum(map(spelt.__getitem__, words))

        parts = PartMemory(part)
        for batch in slices(batches, "text"):
            words, tokens = [], []
            for text in batch.column("text").to_pylist():
                found = [parts[p] for p in space_parts(text)]
                words.append(sum(n for n, _ in found))
                tokens.append(sum(n for _, n in found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                ["doc_id", "n_words", "n_tokens"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {kind}, n_words bigint, n_tokens bigint")
