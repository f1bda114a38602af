"""Components and importance against plain models."""

from __future__ import annotations

import random

import numpy as np
import pytest
from meshwork.operators.components import components, with_sizes
from meshwork.operators.cores import core_numbers
from meshwork.operators import cores, importance as importance_module
from meshwork.operators.importance import importance
from meshwork.operators.partition import BFS, assign
from meshwork.plans import follows_jobs, graph_jobs


def plain_components(links):
    group = {v: v for link in links for v in link}
    members = {v: [v] for v in group}
    for a, b in links:
        a, b = sorted((group[a], group[b]))
        if a != b:
            for v in members.pop(b):
                group[v] = a
                members[a].append(v)
    return {v: (min(members[g]), len(members[g])) for v, g in group.items()}


def check_components(got, links):
    assert {r["id"]: (r["component"], r["size"]) for r in got} == plain_components(links)
    assert len(got) == len(plain_components(links))


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1500)] + [(-5, -5), (-7, -6), (-6, -7)]
    links += [(rng.randrange(3000, 3400), rng.randrange(3000, 3400)) for _ in range(180)]
    df = spark.createDataFrame([*links, (None, 4), (9999, None)], "src bigint, dst bigint").repartition(4)
    check_components(with_sizes(components(df)).collect(), links)
    assert with_sizes(components(df.limit(0))).collect() == []


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_follow_components(spark, data_root, table):
    rows = spark.read.parquet(f"{data_root}/{table}/follows.parquet").select("src", "dst").collect()
    check_components(follows_jobs.follow_components(spark, f"{data_root}/{table}").collect(), [tuple(r) for r in rows])


def plain_importance(lines):
    ids = sorted({v for i, to in lines for v in (i, *(x for x in to if x is not None))})
    place = {v: n for n, v in enumerate(ids)}
    moves = np.zeros((len(ids), len(ids)))
    for i, to in lines:
        for x in to:
            if x is not None:
                moves[place[x], place[i]] += 1
    out = moves.sum(0)
    moves = np.where(out > 0, moves / np.maximum(out, 1), 1 / len(ids))
    return dict(zip(ids, np.linalg.solve(np.eye(len(ids)) - 0.85 * moves, np.full(len(ids), 0.15 / len(ids)))))


def check_importance(df, lines):
    got, want = {r["id"]: r["importance"] for r in df.collect()}, plain_importance(lines)
    assert set(got) == set(want) and abs(sum(got.values()) - 1) < 1e-9
    assert max(abs(got[v] - want[v]) / want[v] for v in want) < 1e-3


def test_importance(spark):
    rng = random.Random(8)
    lines = [(i, [rng.randrange(60) for _ in range(rng.randrange(5))]) for i in range(50)]
    # A star whose value swings to and fro, a ring, a vertex on two lines, null and own entries.
    lines += [(100, list(range(101, 131)))] + [(i, [100]) for i in range(101, 131)] + [(i, [200 + (i + 1) % 7]) for i in range(200, 207)]
    lines += [(3, [None, 3, 3, 61]), (300, [])]
    check_importance(importance(spark.createDataFrame(lines, "id bigint, neighbors array<bigint>")), lines)


def test_importance_sends_only_what_counts(spark, monkeypatch, scratch):
    monkeypatch.setattr(importance_module, "work_dir", lambda *_: f"{scratch}/rounds")
    # The two vertices of the ring take the longest; all others are done after a few rounds.
    lines = [(i, [i + 1]) for i in range(0, 300, 3)] + [(1000, [1001]), (1001, [1000, 1000])]
    check_importance(importance(spark.createDataFrame(lines, "id bigint, neighbors array<bigint>")), lines)
    rows = spark.read.parquet(f"{scratch}/rounds").groupBy("turn").count().orderBy("turn").collect()
    assert rows[0]["count"] == 202 and all(r["count"] <= 2 for r in rows[2:])


def test_link_importance(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/adjacency.parquet").collect()
    check_importance(graph_jobs.link_importance(spark, sf0001), [(r["id"], r["neighbors"]) for r in rows])


def test_null_entries_are_no_links(spark, tmp_path):
    lines = spark.createDataFrame([(0, 1, [None, 2]), (1, 2, [None]), (2, 3, [1])], "pos bigint, id bigint, neighbors array<bigint>")
    assert {r["id"] for r in assign(spark, lines, BFS, str(tmp_path)).collect()} == {1, 2, 3}


def plain_cores(lines):
    near = {v: set() for i, to in lines for v in (i, *to) if v is not None}
    for i, to in lines:
        for x in to:
            if x is not None and x != i:
                near[i].add(x)
                near[x].add(i)
    left, core, k = {v: set(x) for v, x in near.items()}, {}, 0
    while left:
        v = min(left, key=lambda v: len(left[v]))
        k = max(k, len(left[v]))
        core[v] = (len(near[v]), k)
        for x in left.pop(v):
            left[x].discard(v)
    return core


def check_cores(df, lines):
    rows = df.collect()
    assert {r["id"]: (r["links"], r["core"]) for r in rows} == plain_cores(lines)
    assert len(rows) == len(plain_cores(lines))


def test_core_numbers(spark):
    rng = random.Random(3)
    lines = [(i, [rng.randrange(80) for _ in range(rng.randrange(7))]) for i in range(60)]
    # A clique with a tail, a star, a vertex on two lines, null and own entries.
    lines += [(i, list(range(100, 107))) for i in range(100, 107)] + [(i, [i + 1]) for i in range(106, 112)]
    lines += [(200, list(range(201, 1500))), (3, [None, 3, 3, 61]), (300, []), (301, [301])]
    df = spark.createDataFrame(lines, "id bigint, neighbors array<bigint>")
    check_cores(core_numbers(df), lines)
    assert core_numbers(df.limit(0)).collect() == []


def test_core_numbers_renew_their_bounds(spark, monkeypatch, scratch):
    monkeypatch.setattr(cores, "work_dir", lambda *_: scratch)
    # Along a chain, values fall from both ends, by one vertex a round.
    lines = [(i, [i + 1]) for i in range(16)]
    check_cores(core_numbers(spark.createDataFrame(lines, "id bigint, neighbors array<bigint>")), lines)
    at = lambda turn, name: {r["id"]: r[name] for r in spark.read.parquet(f"{scratch}/{turn}").collect()}
    assert at(4, "bound") == at(0, "core") != at(4, "core") == at(5, "bound")


def test_link_core_numbers(spark, data_root):
    rows = spark.read.parquet(f"{data_root}/sf0.01/adjacency.parquet").collect()
    check_cores(graph_jobs.link_core_numbers(spark, f"{data_root}/sf0.01"), [(r["id"], r["neighbors"]) for r in rows])


def plain_profile(lines):
    near = {v: set() for i, to in lines for v in (i, *to) if v is not None}
    for i, to in lines:
        near[i].update(x for x in to if x is not None)
    at = {}
    for v in near:
        seen, edge, far = {v}, {v}, 0
        while edge := {x for y in edge for x in near[y]} - seen:
            seen, far = seen | edge, far + 1
            at[far] = at.get(far, 0) + len(edge)
    return {d: sum(n for e, n in at.items() if e <= d) for d in at}


def check_profile(df, lines, error):
    got, want = [(r["distance"], r["pairs"]) for r in df.collect()], plain_profile(lines)
    assert [d for d, _ in got] == list(range(1, len(got) + 1)) and set(dict(got)) <= set(want)
    assert all(abs(n - want[d]) <= error * want[d] for d, n in got)
    assert not want or abs(got[-1][1] - max(want.values())) <= error * max(want.values())
    assert [n for _, n in got] == sorted(n for _, n in got)


def test_link_distance_profile(spark, sf0001):
    rows = spark.read.parquet(f"{sf0001}/adjacency.parquet").collect()
    check_profile(graph_jobs.link_distance_profile(spark, sf0001), [(r["id"], r["neighbors"]) for r in rows], 0.1)
