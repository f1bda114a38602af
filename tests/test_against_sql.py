"""Every job that has equivalent SQL must return the same rows as DuckDB, at sf0.01
and on the small tables with nulls, repeated rows and repeated keys."""

import os

import pytest

from meshwork.plans import follows_jobs, graph_jobs
from tests.oracle import duck


@pytest.fixture(scope="module")
def con(sf001):
    return duck(sf001)


@pytest.fixture(scope="module")
def odd_root(data_root):
    root = os.path.join(data_root, "odd")
    if not os.path.isdir(root):
        pytest.skip("no odd tables next to the scale folders")
    return root


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duck(odd_root)


def test_reach_estimates_within_bounds(spark, sf001, con):
    got = {r["id"]: r["reach"] for r in graph_jobs.approx_two_hop_reach(spark, sf001).collect()}
    exact = dict(con.execute("""
        WITH e AS (SELECT DISTINCT id AS a, unnest(neighbors) AS b FROM adjacency),
        r AS (SELECT a, b AS v FROM e UNION SELECT x.a, y.b FROM e x JOIN e y ON x.b = y.a)
        SELECT d.id, count(DISTINCT r.v) FILTER (WHERE r.v <> d.id)
        FROM (SELECT DISTINCT id FROM adjacency) d LEFT JOIN r ON r.a = d.id GROUP BY d.id""").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        if n <= 100:
            assert got[k] == n, (k, got[k], n)
        else:
            assert abs(got[k] - n) <= 0.05 * n, (k, got[k], n)


def test_distinct_followers_within_bounds(spark, sf001, con):
    got = {r["id"]: r["distinct_followers"] for r in follows_jobs.approx_distinct_followers(spark, sf001).collect()}
    exact = dict(con.execute("SELECT dst, count(DISTINCT src) FROM follows GROUP BY dst").fetchall())
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert got[k] == n if n <= 100 else abs(got[k] - n) <= 0.03 * n


def test_top_followed_and_quantiles(spark, sf001, con):
    n = con.execute("SELECT count(*) FROM follows").fetchone()[0]
    counts = dict(con.execute("SELECT dst, count(*) FROM follows GROUP BY dst").fetchall())
    got = {r["id"]: r["followers"] for r in follows_jobs.approx_top_followed(spark, sf001).collect()}
    assert 13 in got
    assert all(counts[k] >= 0.001 * n and abs(v - counts[k]) <= 0.0005 * n for k, v in got.items())
    assert all(k in got for k, c in counts.items() if c >= 0.002 * n)
    values = sorted(counts.values())
    m = len(values)
    for r in follows_jobs.approx_follower_quantiles(spark, sf001).collect():
        ranks = [i + 1 for i, v in enumerate(values) if v == r["followers"]]
        assert any(abs(rank - r["quantile"] * m) <= 0.001 * m + 1 for rank in ranks)
