"""Strong components and similar accounts against plain models."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meshwork.operators.similar import signed, similar_accounts
from meshwork.operators import components, strong
from meshwork.operators.strong import strong_components
from meshwork.plans import follows_jobs


def reach(near, start):
    seen, todo = set(start), list(start)
    while todo:
        new = near.get(todo.pop(), set()) - seen
        seen |= new
        todo += new
    return seen


def plain_strong(links):
    to, back, found = {}, {}, {}
    for a, b in links:
        to.setdefault(a, set()).add(b)
        back.setdefault(b, set()).add(a)
    for v in sorted({v for link in links for v in link}):
        if v not in found:
            group = reach(to, [v]) & reach(back, [v])
            found |= dict.fromkeys(group, (v, len(group)))
    top = min(found.values(), key=lambda x: (-x[1], x[0]))
    core = [v for v in found if found[v] == top]
    after, before = reach(to, core), reach(back, core)
    side = {(True, True): "core", (True, False): "in", (False, True): "out", (False, False): "other"}
    return {v: (*found[v], side[v in before, v in after]) for v in found}


def check_strong(df, links):
    rows = df.collect()
    assert {r["id"]: (r["component"], r["size"], r["side"]) for r in rows} == plain_strong(links)
    assert len(rows) == len({v for link in links for v in link})


def test_strong_components(spark):
    rng = random.Random(6)
    ring = lambda a, n: [(a + i, a + (i + 1) % n) for i in range(n)]
    # Rings in a row, a ring of its own as large as the largest, a tail, a lone self-link and random links.
    links = ring(50, 9) + ring(20, 5) + ring(900, 9) + [(3, 20), (20, 50), (51, 70), (70, 71), (-4, -4), (51, 70)]
    links += [(rng.randrange(1000, 1060), rng.randrange(1000, 1060)) for _ in range(50)]
    df = spark.createDataFrame([*links, (None, 4), (9999, None)], "src bigint, dst bigint").repartition(3)
    check_strong(strong_components(df), links)


def test_strong_components_of_nothing(spark):
    assert strong_components(spark.createDataFrame([], "src bigint, dst bigint")).collect() == []


@pytest.mark.parametrize("module, job", [(strong, strong_components), (components, components.components)])
def test_one_large_group_is_found_without_copies_of_its_links(spark, monkeypatch, scratch, module, job):
    rng = random.Random(3)
    links = {(rng.randrange(200), rng.randrange(200)) for _ in range(6000)}
    links = [link for link in links if link[0] < link[1]] + [(199, 0)] + [(i + 1, i) for i in range(199)]
    monkeypatch.setattr(module, "work_dir", lambda spark, label: f"{scratch}/{module.__name__}")
    assert job(spark.createDataFrame(links, "a bigint, b bigint")).select("component").distinct().collect() == [(0,)]
    saved = Path(f"{scratch}/{module.__name__}").rglob("*.parquet")
    assert sum(pq.read_metadata(file).num_rows for file in saved) < 1.5 * len(links)


def test_long_chain_is_one_component(spark):
    links = [(i, i + 1) for i in range(100)] + [(200, 201)]
    found = components.components(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {tuple(r) for r in found} == {(i, 0) for i in range(101)} | {(200, 200), (201, 200)}


def test_follow_strong_components(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/follows.parquet").select("src", "dst").collect()
    check_strong(follows_jobs.follow_strong_components(spark, sf0001), [tuple(r) for r in rows])


def test_similar_accounts(spark):
    rng = random.Random(2)
    groups = {100 + i: set(rng.sample(range(60), rng.randrange(3, 30))) for i in range(60)}
    for i in range(60):  # doubles that share from few to all followers
        own = sorted(groups[100 + i])
        groups[200 + i] = set(own[: rng.randrange(1, len(own) + 1)]) | set(rng.sample(range(60), rng.randrange(3)))
    rows = [(f, a) for a, fs in groups.items() for f in fs]
    df = spark.createDataFrame([*rows, *rows[:50], (None, 100), (5, None)], "src bigint, dst bigint")
    want = {}
    for a in groups:
        for b in groups:
            common = len(groups[a] & groups[b])
            if a < b and min(len(groups[a]), len(groups[b])) >= 5 and 2 * common >= len(groups[a] | groups[b]):
                want[a, b] = (common, common / len(groups[a] | groups[b]))
    found = similar_accounts(df).collect()
    got = {(r["account_a"], r["account_b"]): (r["common"], r["similarity"]) for r in found}
    assert len(found) == len(got) and got.items() <= want.items()
    assert len(got) >= 0.95 * len(want) and {p for p in want if want[p][1] == 1} <= set(got)


def test_busy_account_has_its_doubles(spark):
    rows = [(f, a) for a in (1, 2) for f in range(1500)] + [(f, 3) for f in range(800)]  # 1 and 2 are over a task's share
    found = similar_accounts(spark.createDataFrame(rows, "src bigint, dst bigint")).collect()
    assert {(r["account_a"], r["account_b"]): r["common"] for r in found} == {(1, 2): 1500, (1, 3): 800, (2, 3): 800}


def test_followers_and_not_signatures_are_shuffled(spark):
    follows = spark.createDataFrame([(1, 2)], "src bigint, dst bigint")
    sizes = spark.createDataFrame([(2, 1)], "dst bigint, followers bigint")
    plan = signed(follows, sizes.hint("merge"))._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan[: plan.index("SortMergeJoin")]
