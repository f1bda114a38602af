import os
import random

import pytest

from meshwork.operators import adjacency as adj
from meshwork.operators import partition as part
from meshwork.sources.rounds import RoundStore
from tests.fixtures import adjacency_rows

SCHEMA = "pos BIGINT, id BIGINT, neighbors ARRAY<BIGINT>"


def _sizes(df):
    return {r["cluster"]: r["size"] for r in part.cluster_sizes(df).collect()}


@pytest.fixture(scope="module")
def small(spark):
    return spark.createDataFrame(adjacency_rows(), SCHEMA)


def test_fixture_sizes(spark, small, scratch):
    assert _sizes(part.assign(spark, small, part.BFS, f"{scratch}/a")) == {
        -1: 4, 1: 10, 2: 2, 3: 1, 4: 2, 5: 1, 6: 1, 7: 1, 8: 1, 9: 1}
    assert _sizes(part.assign(spark, small, part.MAX_LABEL, f"{scratch}/b")) == {
        -1: 10, 0: 2, 1: 1, 2: 1, 3: 2, 8: 7}
    assert _sizes(part.assign(spark, small, part.FIRST_LABEL, f"{scratch}/c")) == {
        -1: 10, 0: 4, 1: 8, 2: 1, 3: 1, 8: 1}


def model(rows, variant):
    """Round-by-round model of the nearest-seed rule in plain Python."""
    order = sorted(rows)
    out_edges = {}
    for _, v, ns in order:
        out_edges.setdefault(v, []).extend(ns)
    declared = set(out_edges)
    seeds = []
    for _, v, _ in order[: variant.seeds]:
        if v not in seeds and not (variant.drop_seed_zero and v == 0):
            seeds.append(v)
    label = {s: (s, 0) for s in seeds}
    frontier = set(seeds)
    for d in range(1, variant.max_hops + 1):
        offers = {}
        for u in frontier:
            for w in out_edges.get(u, []):
                if w not in label:
                    offers.setdefault(w, []).append(label[u][0])
        pick = min if variant.tie == "min" else max
        for w, labs in offers.items():
            label[w] = (pick(labs), d)
        frontier = set(offers)
    result = {}
    for v in declared:
        result[v] = label.get(v, (-1, None))
    targets = {w for ns in out_edges.values() for w in ns} - declared
    if variant.undeclared == "reached":
        result.update({w: label[w] for w in targets if w in label})
    elif variant.undeclared == "zero":
        result.update({w: (0, None) for w in targets})
    return result


def random_graph(seed, n=40, lines=45):
    rnd = random.Random(seed)
    rows = []
    for pos in range(lines):
        v = rnd.randrange(n)
        k = rnd.choice([0, 1, 1, 2, 3, 5])
        rows.append((pos * 3 + rnd.randrange(3), v, [rnd.randrange(n + 5) for _ in range(k)]))
    return rows


@pytest.mark.parametrize("seed,broadcast_offers", [(1, part.BROADCAST_OFFERS), (2, 0), (3, 5)])
def test_engine_matches_model_on_random_graphs(spark, scratch, seed, broadcast_offers):
    """Broadcast rounds, shuffled rounds (bound 0) and a mix give the model's labels."""
    rows = random_graph(seed)
    df = spark.createDataFrame(rows, SCHEMA)
    for i, variant in enumerate([part.BFS, part.MAX_LABEL, part.FIRST_LABEL]):
        got = {r["id"]: (r["cluster"], r["depth"]) for r in
               part.assign(spark, df, variant, f"{scratch}/{seed}-{i}", broadcast_offers=broadcast_offers).collect()}
        assert got == model(rows, variant), variant


def test_restart_resumes_from_last_complete_round(spark, small, scratch):
    full = {tuple(r) for r in part.assign(spark, small, part.BFS, f"{scratch}/full").collect()}
    state = f"{scratch}/stopped"
    graph = part.prepare_graph(small)
    seeds = part.seed_ids(small, 10, drop_zero=True)
    # A run stopped after round 3 ...
    part.spread(spark, graph, seeds, 3, "min", RoundStore(spark, state))
    # ... and a half-written round 4 left behind by the stop.
    os.makedirs(f"{state}/round=00004/attempt-broken")
    open(f"{state}/round=00004/attempt-broken/part-0.parquet", "w").close()
    assert RoundStore(spark, state).last_complete() == 3
    resumed = {tuple(r) for r in part.assign(spark, small, part.BFS, state).collect()}
    assert resumed == full


def test_negative_ids_fail(spark, scratch):
    df = spark.createDataFrame([(0, 1, [2, -3]), (1, 2, [])], SCHEMA)
    with pytest.raises(Exception, match="negative vertex id"):
        part.assign(spark, df, part.MAX_LABEL, f"{scratch}/neg")


def test_propagate_once_and_seed_labels(spark, small):
    seeds = part.seed_ids(small, 5)
    start = {r["id"]: r["cluster"] for r in part.initial_labels(small, seeds).collect()}
    assert {k for k, v in start.items() if v != -1} == {3, 1, 0, 2, 8}
    assert start[0] == 0
    once = {r["id"]: r["cluster"] for r in part.propagate_once(small, seeds, "max").collect()}
    assert once[20] == 3 and once[21] == 8 and once[22] == 0 and once[1] == 1
    assert once[30] == -1 and 99 not in once


def test_adjacency_views(spark, small):
    assert adj.to_edges(small).count() == sum(len(r[2]) for r in adjacency_rows())
    und = {r["id"]: r["in_links"] for r in adj.undeclared_targets(small).collect()}
    assert und == {99: 1, 98: 1}
    q = adj.quality_report(small).first().asDict()
    assert q["line_count"] == 23 and q["self_loops"] == 1 and q["repeated_entries"] == 1
    assert q["empty_lists"] == 6 and q["undeclared_ids"] == 2 and q["max_list"] == 2
    lines = {r["pos"]: r["line"] for r in adj.text_lines(small).collect()}
    assert lines[1] == "1,20,21" and lines[6] == "5"


def test_edge_cut_law(spark, small, scratch):
    labels = part.assign(spark, small, part.MAX_LABEL, f"{scratch}/cut")
    cut = adj.edge_cut(small, labels)
    declared = {r[1] for r in adjacency_rows()}
    to_declared = sum(1 for r in adjacency_rows() for n in r[2] if n in declared)
    assert sum(r["edges"] for r in cut.collect()) == to_declared
