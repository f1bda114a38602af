"""Main text of web pages: a linear-chain conditional random field over the blocks of a page.

A block is a run of text that no block-level tag interrupts.  Its features are the elements
and names around it and the look of its text.  The field is trained on labelled pages and
learns how blocks and their neighbours go together; Viterbi's algorithm then finds the most
likely labelling of a whole page.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Callable, Sequence
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meshwork.llm.layouts import labelled_pages

#: Features share so many weights by hash.
BUCKETS = 1 << 15
INLINE = set(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike"
    " strong sub sup time tt u var wbr".split()
)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is never shown as text of the page.
UNSEEN = set("script style template noscript title svg math iframe object canvas audio video textarea".split())
LANDMARKS = set("article main section nav header footer aside form table ul".split())
#: A start tag ends an open element of the same kind if only inline elements are open inside.
SELF_CLOSING = set("p li dt dd tr td th option".split())


class _Blocks(HTMLParser):
    """Blocks of one page as ``(features around it, text, share of text in links, label)``."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.found: list[tuple[tuple, str, float, bool]] = []
        # For each open element: its tag, the features that it gives to text inside, and its label.
        self.open: list[tuple[str, tuple, bool]] = [("", ((), "", ""), False)]
        self.parts: list[str] = []
        self.linked = self.links = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.found.append((self.open[-1][1], text, self.linked / len(text), self.open[-1][2]))
        self.parts, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.parts.append(" ")
        if tag in INLINE:
            self.links += tag == "a"
        else:
            self.end_block()
        if tag in VOID:
            return
        if tag in SELF_CLOSING:
            at = len(self.open) - 1
            while self.open[at][0] in INLINE:
                at -= 1
            if self.open[at][0] == tag:
                del self.open[at:]
        _, (names, landmark, path), label = self.open[-1]
        around = self.open[-1][1]
        if tag not in INLINE:
            given = dict(attrs)
            own = re.findall("[a-z]+", " ".join(given.get(x) or "" for x in ("class", "id", "role")).lower())
            near = f"{landmark.split('>')[-1]}>{tag}" if tag in LANDMARKS else landmark
            around = (tuple(dict.fromkeys([*names, tag, *(f".{x}" for x in own)])), near, f"{path.split('/')[-1]}/{tag}")
            label = given.get("data-main", "1" if label else "0") == "1"
        self.open.append((tag, around, label))
        self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        at = len(self.open) - 1
        while at and self.open[at][0] != tag:
            at -= 1
        if not at:
            return
        if any(x[0] not in INLINE for x in self.open[at:]):
            self.end_block()
        self.links = max(0, self.links - sum(x[0] == "a" for x in self.open[at:]))
        self.unseen -= sum(x[0] in UNSEEN for x in self.open[at:])
        del self.open[at:]

    def handle_data(self, data: str) -> None:
        if not self.unseen:
            self.parts.append(data)
            self.linked += len(data) if self.links else 0


def page_blocks(html: str | None) -> list[tuple[tuple, str, float, bool]]:
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.found


_BUCKET: dict[str, int] = {}


def _bucket(feature: str) -> int:
    if feature not in _BUCKET:
        if len(_BUCKET) > 100_000:
            _BUCKET.clear()
        _BUCKET[feature] = zlib.crc32(feature.encode("utf-8", "replace")) % BUCKETS
    return _BUCKET[feature]


def _features(block: tuple[tuple, str, float, bool]) -> list[int]:
    (names, landmark, path), text, linked, _ = block
    n_words = text.count(" ") + 1
    size = min(n_words.bit_length(), 7)
    found = [f"in {x}" for x in names]
    found += [
        "any", f"copyright {'©' in text}", f"landmark {landmark}", f"nearest {landmark.split('>')[-1]}", f"path {path}", f"size {size}", f"links {round(linked * 3)}", f"{path} {size}", f"{landmark} {path}",
        f"end {text[-1] if text[-1] in '.!?:…' else ''}", f"commas {min(text.count(','), 3)}", f"{size} {linked > 0.5} {text[-1] in '.!?'}",
    ]
    if n_words <= 8:
        found += [f"word {x}" for x in re.findall(r"[^\W\d_]+", text.lower())]
    return [_bucket(x) for x in found]


class MainText:
    """A trained field: ``weights`` of features for main text, and scores of going from one label to the next."""

    def __init__(self, weights: np.ndarray, steps: np.ndarray):
        self.weights, self.steps = weights, steps

    def labels(self, blocks: Sequence[tuple]) -> list[bool]:
        """The most likely labelling of a page's blocks (Viterbi)."""
        (aa, ab), (ba, bb) = self.steps.tolist()
        other, main, back = 0.0, 0.0, []
        for i, block in enumerate(blocks):
            score = float(self.weights[_features(block)].sum())
            if i:
                back.append((ba + main > aa + other, bb + main > ab + other))
                other, main = max(aa + other, ba + main), max(ab + other, bb + main)
            main += score
        found = [main > other]
        for choice in reversed(back):
            found.append(choice[found[-1]])
        return found[::-1][: len(blocks)]

    def text(self, html: str | None) -> str:
        blocks = page_blocks(html)
        return " ".join(b[1] for b, main in zip(blocks, self.labels(blocks)) if main)


def train(pages: Sequence[str], rounds: int = 300, decay: float = 1e-4) -> MainText:
    """Fit the field to labelled pages (see ``layouts``) by gradient ascent on the likelihood of their labels."""
    parsed = [b for b in map(page_blocks, pages) if b]
    found = [_features(b) for page in parsed for b in page]
    index, owner = np.concatenate(found), np.repeat(np.arange(len(found)), [len(x) for x in found])
    longest = max(map(len, parsed))
    # Pages stand side by side, each padded to the longest one.
    place = np.concatenate([np.arange(len(p)) + i * longest for i, p in enumerate(parsed)])
    real, truth = np.zeros(len(parsed) * longest, bool), np.zeros(len(parsed) * longest, int)
    real[place], truth[place] = True, [b[3] for p in parsed for b in p]
    real, truth = real.reshape(-1, longest), truth.reshape(-1, longest)
    pairs = real[:, 1:] & real[:, :-1]
    seen = np.array([[(pairs & (truth[:, :-1] == a) & (truth[:, 1:] == b)).sum() for b in (0, 1)] for a in (0, 1)])

    weights, steps = np.zeros(BUCKETS), np.zeros((2, 2))
    speed = [np.full(BUCKETS, 1e-8), np.full((2, 2), 1e-8)]
    for _ in range(rounds):
        score = np.zeros(real.size)
        score[place] = np.bincount(owner, weights[index], len(found))
        emit = np.stack([np.zeros(real.shape), score.reshape(real.shape)], -1)
        ahead, behind = emit.copy(), np.zeros_like(emit)
        for t in range(1, longest):
            new = emit[:, t] + np.logaddexp(ahead[:, t - 1, :1] + steps[0], ahead[:, t - 1, 1:] + steps[1])
            ahead[:, t] = np.where(real[:, t, None], new, ahead[:, t - 1])
        for t in range(longest - 2, -1, -1):
            later = emit[:, t + 1] + behind[:, t + 1]
            new = np.logaddexp(steps[:, 0] + later[:, :1], steps[:, 1] + later[:, 1:])
            behind[:, t] = np.where(real[:, t + 1, None], new, 0)
        total = np.logaddexp(ahead[:, -1, 0], ahead[:, -1, 1])
        chance = np.exp(ahead[..., 1] + behind[..., 1] - total[:, None])
        joint = ahead[:, :-1, :, None] + steps + (emit + behind)[:, 1:, None, :] - total[:, None, None, None]
        gradients = [
            np.bincount(index, (truth - chance).ravel()[place][owner], BUCKETS) - decay * len(found) * weights / 10,
            seen - np.exp(joint[pairs]).sum(0),
        ]
        for value, gradient, squares in zip((weights, steps), gradients, speed):
            squares += gradient**2
            value += gradient / np.sqrt(squares)
    return MainText(weights, steps)


def train_on_layouts(pages: DataFrame, most_pages: int = 300) -> MainText:
    """Train on labelled layouts filled with sentences of at most ``most_pages`` of the pages, chosen by hash."""
    rows = pages.where("html is not null").select("html").orderBy(F.xxhash64("html"), "html").limit(most_pages).collect()
    texts = sorted({b[1] for r in rows for b in page_blocks(r["html"][:200_000]) if b[1].count(" ") >= 8})
    return train(labelled_pages(texts))


def main_text(model: MainText) -> Callable[[Column | str], Column]:
    """A column function from HTML to main text: blocks joined by spaces, empty where there is none (null: empty)."""
    return F.pandas_udf(lambda html: pd.Series([model.text(x) for x in html], dtype=object), "string")
