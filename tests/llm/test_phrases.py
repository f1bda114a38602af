"""Phrase mining against a plain count of every word sequence."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from meshwork.llm.phrases import count_windows, mine_phrases

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plain(rows, min_count, longest, top):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        phrases = {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        hidden = {
            long[i:j] for long, f in phrases.items() for i in range(len(long)) for j in range(i + 2, len(long) + 1)
            if j - i < len(long) and f >= phrases[long[i:j]]
        }
        ranked = []
        for p, a in phrases.items():
            if p not in hidden:
                score, cut = min((1000 * a * total[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                ranked.append((-score, -a, " ".join(p).encode(), found[p[:cut]], found[p[cut:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def test_equals_counting_every_phrase(spark):
    rng = random.Random(3)
    words = ["New", "york", "city", "É", "été", "a", "a", "the", "of", "x\x1cy", "日本", " ", "ÀB"]
    some = lambda n: "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]) for _ in range(n))
    rows = [(rng.choice(["en", "fr", None, "und", ""]), some(rng.randrange(60))) for _ in range(150)]
    rows += [("en", None), ("en", ""), ("de", " \t\n"), ("en", "a " * 3000), ("de", "New York City. " * 40)]
    docs = spark.createDataFrame([(*x, "n", "w1") for x in rows], "lang string, text string, n string, w1 string")
    for min_count, longest, top in ((5, 5, 2000), (12, 3, 7)):
        got = mine_phrases(docs.repartition(5), min_count, longest, top).collect()
        assert sorted(map(tuple, got)) == plain(rows, min_count, longest, top)


def test_partly_covered_phrases(spark):
    docs = spark.createDataFrame([("en", "big red bus. " * 8 + "big red. " * 2)], "lang string, text string")
    kept = lambda percent: {r["phrase"] for r in mine_phrases(docs, 5, covered=percent).collect()}
    assert kept(80) == {"big red bus"} and kept(81) == {"big red", "big red bus"}


def test_no_rows(spark):
    assert mine_phrases(spark.createDataFrame([], "lang string, text string")).collect() == []


def test_a_task_hands_on_each_window_once(spark):
    # Two long texts are counted one after the other.
    docs = spark.createDataFrame([("en", "big red bus. " * 250_000)] * 2, "lang string, text string").coalesce(1)
    rows = count_windows(docs, 5, 3).collect()
    assert {(r["w1"], r["n"]) for r in rows} == {("big", 500_000), ("red", 500_000), ("bus", 500_000)} and len(rows) == 3
