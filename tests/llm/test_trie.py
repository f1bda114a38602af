"""The conversation trie against one built in plain Python."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from meshwork.llm.trie import prefix_trie

TURNS = "conv_id bigint, turn int, role string, text string, depth string, place string"


def plain(rows, talks):
    """All nodes of the trie as result rows."""
    found = {c: [] for c in talks if c is not None}
    for conv, turn, role, text in rows:
        if conv is not None:
            found.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    found = {c: tuple(t[2:] for t in sorted(turns)) for c, turns in found.items()}
    members = defaultdict(list)
    for conv, turns in sorted(found.items()):
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
    out = []
    for node, convs in members.items():
        below = [x for x in members if x[: len(node)] == node]
        parents = {x[:-1] for x in below if x}
        ends = ",".join(str(c) for c in convs if found[c] == node)
        out.append((
            convs[0], len(node), members[node[:-1]][0] if node else None, len(convs),
            sum(len(x) == len(node) + 1 for x in below), sum(x not in parents for x in below),
            sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(out, key=lambda x: x[:2])


def check(spark, rows, talks=()):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], TURNS).repartition(3)
    known = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    got = sorted(map(tuple, prefix_trie(turns, known).collect()), key=lambda x: x[:2])
    assert got == plain(rows, talks)


def test_equals_plain_trie(spark):
    # Invented turns: few texts, so that many openings are shared.
    rng = random.Random(11)
    rows = []
    for conv in range(-5, 60):
        for turn in range(rng.choice([1, 2, 3, 8, 9, 16, 17, 30])):
            rows.append((conv, turn, ["user", "assistant"][turn % 2], rng.choice(["yes", "no é"]) if rng.random() < 0.3 else "go on"))
    rows += [(70, None, None, None), (70, None, None, None), (70, 3, "", "a\nb"), (71, 1, "a", "b"), (72, 1, "", "a\nb"), (None, 1, "user", "lost")]
    rows += [(80, i, "user", "go on") for i in range(300)] + [(81, i, "user", "go on") for i in range(299)]
    check(spark, rows, [*range(90, 95), None, 3])


def test_conversations_without_turns(spark):
    check(spark, [], [4, 2, 9])
    check(spark, [])
