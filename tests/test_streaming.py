"""Stream jobs over small follow files written by the tests, with a stop and restart."""

import datetime as dt

import pytest

from meshwork.operators import degrees as deg
from meshwork.streaming import daily_merge
from meshwork.streaming import edge_lines_stream as els
from meshwork.streaming import follows_streams as fs
from meshwork.streaming import points_stream as ps
from meshwork.streaming.tables import append_batch

T0 = dt.datetime(2026, 3, 1, 0, 0, 0)


def _follow_rows():
    h = dt.timedelta(hours=1)
    m = dt.timedelta(minutes=1)
    return [
        # src, dst, followed_at, arrived_at, client
        (1, 13, T0, T0 + m, "web"),
        (1, 13, T0, T0 + m, "web"),  # redelivery
        (2, 13, T0 + 10 * m, T0 + 11 * m, None),
        (3, 13, None, T0 + 20 * m, "api"),  # no event time: never counted in hours
        (4, 4, T0 + 30 * m, T0 + 3 * h, "web"),  # exactly 2 h after its hour closes: counted
        (5, 7, T0 + 40 * m, T0 + 3 * h + m, "web "),  # late by one minute
        (1, 13, T0 + 5 * h, T0 + 5 * h + m, "Web"),  # re-follow
        (6, 7, T0 + 26 * h, T0 + 26 * h - m, None),  # clock skew: arrives before it happened
        (7, 13, T0 + 50 * h, T0 + 50 * h, "web"),
    ]


def _write(spark, rows, path):
    df = spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA)
    df.coalesce(1).write.mode("errorifexists").parquet(path)
    return df


@pytest.fixture()
def follows_in_two_parts(spark, scratch):
    rows = _follow_rows()
    src = f"{scratch}/landing"
    _write(spark, rows[:4], f"{src}/part=1")
    return spark, scratch, src, rows


def _restart_run(start, spark, scratch, src, rows):
    out, ck = f"{scratch}/out", f"{scratch}/ck"
    start(spark, src, out, ck, 1, True).awaitTermination()
    if rows:
        _write(spark, rows[4:], f"{src}/part=2")  # more files arrive while the job is stopped
    start(spark, src, out, ck, 1, True).awaitTermination()  # restart from the checkpoint
    start(spark, src, out, ck, 1, True).awaitTermination()  # nothing new: no change
    return out


def test_counts_and_histogram_survive_restart(follows_in_two_parts):
    spark, scratch, src, rows = follows_in_two_parts
    out = _restart_run(fs.start_follower_counts, spark, scratch, src, rows)
    got = {r["id"]: r["followers"] for r in fs.read_follower_counts(spark, out).collect()}
    batch = spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA)
    assert got == {r["id"]: r["followers"] for r in deg.in_degrees(batch).collect()}
    out2 = _restart_run(fs.start_follower_histogram, spark, f"{scratch}/h", src, [])
    hist = {r["followers"]: r["accounts"] for r in fs.read_follower_histogram(spark, out2).collect()}
    assert hist == {6: 1, 2: 1, 1: 1}


def test_dedup_hourly_and_pairs(follows_in_two_parts):
    spark, scratch, src, rows = follows_in_two_parts
    out = _restart_run(fs.start_dedup, spark, f"{scratch}/d", src, rows)
    assert fs.read_dedup(spark, out).count() == len(set(rows))
    out = _restart_run(fs.start_hourly_follows, spark, f"{scratch}/w", src, [])
    fs.finish_hourly_follows(spark, out)
    got = {(r["window_start"], r["dst"]): r["follows"] for r in fs.read_hourly_follows(spark, out).collect()}
    h = dt.timedelta(hours=1)
    assert got == {(T0, 13): 3, (T0, 4): 1, (T0 + 5 * h, 13): 1, (T0 + 26 * h, 7): 1, (T0 + 50 * h, 13): 1}
    late = fs.read_late_follows(spark, out).collect()
    assert sorted(r["src"] for r in late) == [3, 5]
    out = _restart_run(fs.start_pair_upsert, spark, f"{scratch}/p", src, [])
    pairs = {(r["src"], r["dst"]): r for r in fs.read_pairs(spark, out).collect()}
    assert pairs[(1, 13)]["events"] == 3 and pairs[(1, 13)]["last_followed_at"] == T0 + 5 * h
    assert pairs[(3, 13)]["first_followed_at"] is None and len(pairs) == 7


def test_hourly_windows_close_once_and_a_fast_clock_excludes_nobody(spark, scratch):
    src, h = f"{scratch}/fast", dt.timedelta(hours=1)
    batches = [[(1, 7, T0 + 48 * h, T0, "web"), (2, 7, T0, T0, "web")],
               [(3, 7, T0 + h / 2, T0 + 2 * h, "web"), (4, 7, T0, T0 + 3 * h, "web")],
               [(5, 7, T0, T0 + 4 * h, "web")]]
    seen = []
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA).write.parquet(f"{src}/batch={n}")
        fs.start_hourly_follows(spark, src, f"{scratch}/fo", f"{scratch}/fc").awaitTermination()
        seen.append({r["window_start"]: r["follows"] for r in fs.read_hourly_follows(spark, f"{scratch}/fo").collect()})
    assert seen == [{}, {}, {T0: 3}]
    fs.finish_hourly_follows(spark, f"{scratch}/fo")
    got = {r["window_start"]: r["follows"] for r in fs.read_hourly_follows(spark, f"{scratch}/fo").collect()}
    assert got == {T0: 3, T0 + 48 * h: 1}
    assert [r["src"] for r in fs.read_late_follows(spark, f"{scratch}/fo").collect()] == [5]


def test_days_merge_in_any_order(spark, scratch):
    table = f"{scratch}/days"
    for day in (1, 2, 4, 5, 3, 6, 7, 3):
        rows = [(1, 1, None, dt.datetime(2026, 3, day, 12), None)]
        daily_merge.merge_days(spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA), table)
    assert [tuple(r) for r in daily_merge.saved_counts(spark, table).collect()] == [(1, 7, dt.date(2026, 3, 7))]


def test_hours_are_cut_in_utc(spark, scratch):
    rows = [(1, 7, T0 + dt.timedelta(minutes=m), T0 + dt.timedelta(hours=1), None) for m in (5, 50)]
    _write(spark, rows, f"{scratch}/utc/landing")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        out = f"{scratch}/utc/out"
        fs.start_hourly_follows(spark, f"{scratch}/utc/landing", out, f"{scratch}/utc/ck").awaitTermination()
        fs.finish_hourly_follows(spark, out)
        got = fs.read_hourly_follows(spark, out).selectExpr("unix_seconds(window_start) % 3600", "follows").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == [(0, 2)]


def test_point_assignment_stream(spark, scratch):
    src = f"{scratch}/points"
    rows = [(1, 0.0, 0.0, T0), (2, None, 1.0, T0), (3, 9.0, 1.0, T0), (4, 5.0, 0.0, T0)]
    spark.createDataFrame(rows, ps.POINTS_SCHEMA).write.parquet(f"{src}/batch=a")
    cents = spark.createDataFrame([(0, 0.0, 0.0), (1, 10.0, 0.0)], "cid BIGINT, x DOUBLE, y DOUBLE")
    ps.start_point_assignment(spark, src, cents, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    got = {r["point_id"]: r["cid"] for r in ps.read_assignments(spark, f"{scratch}/out").collect()}
    assert got == {1: 0, 3: 1, 4: 0}
    assert [r["point_id"] for r in ps.read_quarantine(spark, f"{scratch}/out").collect()] == [2]


def test_edge_line_stream(spark, scratch):
    src = f"{scratch}/lines"
    # Damaged lines are made up for the test.
    rows = [("edges/a.csv", 1, "1,2"), ("edges/a.csv", 2, "x,2"), ("edges/a.csv", 3, "")]
    spark.createDataFrame(rows, els.LINES_SCHEMA).write.parquet(f"{src}/batch=a")
    els.start_edge_line_validation(spark, src, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    spark.createDataFrame([("edges/b.csv", 1, "3,4,5")], els.LINES_SCHEMA).write.parquet(f"{src}/batch=b")
    els.start_edge_line_validation(spark, src, f"{scratch}/out", f"{scratch}/ck").awaitTermination()
    assert sorted(tuple(r) for r in els.read_edges(spark, f"{scratch}/out").collect()) == [
        ("edges/a.csv", 1, 1, 2), ("edges/b.csv", 1, 3, 4)]
    assert els.read_rejects(spark, f"{scratch}/out").count() == 2


def _merged(spark, rows, table):
    daily_merge.merge_days(spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA), table)
    return {tuple(r) for r in daily_merge.saved_counts(spark, table).collect()}


def test_daily_merge_is_idempotent(spark, scratch):
    rows, table = _follow_rows(), f"{scratch}/table"
    # A run that was lost after writing part of its rows.
    assert _merged(spark, rows[:2], table) == {(13, 2, dt.date(2026, 3, 1))}
    first = _merged(spark, rows, table)
    assert first == {(13, 6, dt.date(2026, 3, 3)), (4, 1, dt.date(2026, 3, 1)), (7, 2, dt.date(2026, 3, 2))}
    assert _merged(spark, rows, table) == first
    assert _merged(spark, rows[4:6], table) == first
    new = _merged(spark, [(9, 4, None, T0 + dt.timedelta(days=3), None)] * 2, table)
    assert (4, 3, dt.date(2026, 3, 4)) in new and len(new) == 3
    assert _merged(spark, [], f"{scratch}/empty") == set()


def test_daily_merge_refuses_rows_without_a_day(spark, scratch):
    with pytest.raises(Exception, match="without arrived_at"):
        _merged(spark, [(1, 2, T0, None, None)], f"{scratch}/table")


def test_daily_merge_of_many_days(spark, scratch):
    """Days merged together or one by one give the same table as one big count."""
    import random

    rng = random.Random(11)
    rows = []
    for _ in range(400):
        arrived = T0 + dt.timedelta(hours=rng.randint(0, 24 * 20))
        rows.append((rng.randint(1, 9), rng.choice([None, *range(1, 13), 13, 13, 13, 13]), None, arrived, None))
    expect: dict = {}
    for _, dst, _, arrived, _ in rows:
        n, last = expect.get(dst, (0, arrived.date()))
        expect[dst] = (n + 1, max(last, arrived.date()))
    got = _merged(spark, rows, f"{scratch}/table")
    assert {i: (n, last) for i, n, last in got} == expect and len(got) == len(expect)


def test_keyed_streams_ignore_replayed_batches(spark, scratch):
    """Counts, histogram and pairs stay exact over a restart and when the last batch is written twice."""
    rows = _follow_rows()
    want = {r["id"]: r["followers"] for r in deg.in_degrees(spark.createDataFrame(rows, fs.FOLLOWS_SCHEMA)).collect()}
    for start, read, table in [
        (fs.start_follower_counts, fs.read_follower_counts, "counts"),
        (fs.start_follower_histogram, fs.read_follower_histogram, "histogram"),
        (fs.start_pair_upsert, fs.read_pairs, "pairs"),
    ]:
        src, out, ck = (f"{scratch}/{table}/{x}" for x in ("landing", "out", "ck"))
        _write(spark, rows[:3], f"{src}/part=0")
        _write(spark, rows[3:6], f"{src}/part=1")
        start(spark, src, out, ck, 1).awaitTermination()
        _write(spark, rows[6:], f"{src}/part=2")  # arrives while the job is stopped
        start(spark, src, out, ck, 1).awaitTermination()
        start(spark, src, out, ck, 1).awaitTermination()  # nothing new
        got = sorted(map(tuple, read(spark, out).collect()), key=str)
        written = spark.read.parquet(f"{out}/{table}")
        assert {r["batch"] for r in written.select("batch").distinct().collect()} == {0, 1, 2}
        again = spark.createDataFrame(written.where("batch = 2").drop("batch").collect(), written.drop("batch").schema)
        append_batch(again, 2, f"{out}/{table}")
        assert sorted(map(tuple, read(spark, out).collect()), key=str) == got
        if table == "counts":
            assert dict(got) == want
        elif table == "histogram":
            assert dict(got) == {6: 1, 2: 1, 1: 1}
        else:
            assert sum(r[-1] for r in got) == len(rows) and len(got) == 7
