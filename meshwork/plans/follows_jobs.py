"""Jobs over the follow table ``follows(src, dst, followed_at, arrived_at, client)``.

A row is one follow event: ``src`` follows ``dst``.  Degree jobs count rows, so
redeliveries, re-follows and self-follows all count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.functions.parsing import trim_blanks
from meshwork.operators import components
from meshwork.operators import degrees as deg
from meshwork.operators import follow_quality as fq
from meshwork.operators import sketches
from meshwork.operators import strong
from meshwork.session import work_dir
from meshwork.sources.tables import read_table
from meshwork.sources.text import read_lines, read_tsv, write_ordered_lines, write_tsv
from meshwork.streaming import daily_merge

# -- equivalent SQL (DuckDB, over a view named ``follows``) ---------------------

OUT_DEGREES_SQL = "SELECT src AS id, count(*) AS degree FROM follows GROUP BY src"
IN_DEGREES_SQL = "SELECT dst AS id, count(*) AS followers FROM follows GROUP BY dst"
OUT_DEGREE_HISTOGRAM_SQL = f"""
SELECT degree, count(*) AS num_nodes FROM ({OUT_DEGREES_SQL}) GROUP BY degree ORDER BY degree
"""
FOLLOWER_HISTOGRAM_SQL = f"""
SELECT followers, count(*) AS accounts FROM ({IN_DEGREES_SQL}) GROUP BY followers ORDER BY followers
"""
DEGREE_HISTOGRAM_SQL_SQL = f"""
SELECT count(*) AS num_nodes, degree AS num_neighbors FROM ({OUT_DEGREES_SQL})
GROUP BY degree ORDER BY degree
"""
REVERSE_EDGES_SQL = "SELECT dst AS src, src AS dst, followed_at, arrived_at, client FROM follows"
DEGREE_PROFILE_SQL = """
SELECT id, CAST(sum(o) AS BIGINT) AS out_degree, CAST(sum(i) AS BIGINT) AS in_degree
FROM (SELECT src AS id, 1 AS o, 0 AS i FROM follows UNION ALL SELECT dst, 0, 1 FROM follows)
GROUP BY id
"""
TOP_FOLLOWED_ACCOUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY followers DESC, id) AS BIGINT) AS rank, id, followers
FROM ({IN_DEGREES_SQL}) ORDER BY followers DESC, id LIMIT 100
"""
RECIPROCAL_FOLLOWS_SQL = """
SELECT DISTINCT least(a.src, a.dst) AS account_a, greatest(a.src, a.dst) AS account_b
FROM follows a JOIN follows b ON a.src = b.dst AND a.dst = b.src
WHERE a.src <> a.dst
"""
EDGE_QUALITY_REPORT_SQL = """
SELECT count(*) AS row_count,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst, followed_at, arrived_at, client FROM follows)) AS distinct_rows,
  (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM follows)) AS distinct_pairs,
  count(*) FILTER (WHERE src = dst) AS self_follows,
  count(*) FILTER (WHERE followed_at IS NULL) AS null_followed_at,
  count(*) FILTER (WHERE arrived_at > followed_at + INTERVAL 1 HOUR) AS late_rows,
  count(*) FILTER (WHERE arrived_at < followed_at) AS early_rows
FROM follows
"""
REPEATED_FOLLOW_PAIRS_SQL = """
SELECT src, dst, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT src, dst, followed_at, arrived_at, client, count(*) AS n FROM follows GROUP BY ALL)
GROUP BY src, dst HAVING sum(n) >= 2
"""
FOLLOWS_TO_ADJACENCY_SQL = "SELECT src AS id, list(dst ORDER BY dst) AS neighbors FROM follows GROUP BY src"
HISTOGRAM_REPORT_SQL = f"""
SELECT CAST(degree AS VARCHAR) || chr(9) || CAST(num_nodes AS VARCHAR) AS line
FROM ({OUT_DEGREE_HISTOGRAM_SQL})
"""
DEGREES_TSV_ROUNDTRIP_SQL = IN_DEGREES_SQL


def _edges(spark: SparkSession, root: str, *extra: str) -> DataFrame:
    return read_table(spark, root, "follows", "src", "dst", *extra)


def require_ids(edges: DataFrame) -> DataFrame:
    """Fail the job on the first row without both ids (a filter, never pruned)."""
    ok = F.col("src").isNotNull() & F.col("dst").isNotNull()
    return edges.where(F.when(ok, F.lit(True)).otherwise(F.raise_error(F.lit("follow row without both ids"))))


def out_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree of every account that sends at least one follow row."""
    return deg.out_degrees(_edges(spark, root))


def in_degrees(spark: SparkSession, root: str) -> DataFrame:
    """Follower count of every account followed at least once."""
    return deg.in_degrees(_edges(spark, root))


def out_degree_histogram(spark: SparkSession, root: str) -> DataFrame:
    """How many accounts send each number of follow rows; also written as
    ``degree<TAB>num_nodes`` lines in ascending degree."""
    hist = deg.degree_histogram(deg.out_degrees(_edges(spark, root)))
    out = work_dir(spark, "out_degree_histogram")
    write_tsv(hist, out)
    return read_tsv(spark, out, "degree BIGINT, num_nodes BIGINT").orderBy("degree")


def follower_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count distribution in two stages with a saved intermediate.

    Stage one fails on any row without both ids and saves per-account counts as
    ``id<TAB>count``; stage two reads that table back with a declared schema and
    writes the histogram as tab-separated lines.
    """
    base = work_dir(spark, "follower_histogram")
    counts = deg.in_degrees(require_ids(_edges(spark, root)))
    write_tsv(counts, f"{base}/counts")
    saved = read_tsv(spark, f"{base}/counts", "id BIGINT, followers BIGINT")
    hist = deg.degree_histogram(saved, degree="followers", out_degree="followers", out_count="accounts")
    write_tsv(hist, f"{base}/histogram")
    return read_tsv(spark, f"{base}/histogram", "followers BIGINT, accounts BIGINT").orderBy("followers")


def degree_histogram_sql(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree histogram answered by SQL over a registered out-degree view."""
    deg.out_degrees(_edges(spark, root)).createOrReplaceTempView("out_degrees")
    return spark.sql(
        "SELECT count(*) AS num_nodes, degree AS num_neighbors FROM out_degrees "
        "GROUP BY degree ORDER BY degree"
    )


def reverse_edges(spark: SparkSession, root: str) -> DataFrame:
    """Follow rows with direction reversed."""
    return deg.reverse_edges(read_table(spark, root, "follows"))


def degree_profile(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree and follower count of every account seen on either side."""
    return deg.degree_profile(_edges(spark, root))


def top_followed_accounts(spark: SparkSession, root: str) -> DataFrame:
    """The 100 most-followed accounts, ranked."""
    return deg.top_targets(_edges(spark, root), 100)


def reciprocal_follows(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of distinct accounts that follow each other."""
    return deg.reciprocal_pairs(_edges(spark, root))


def edge_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality summary: repeats, re-follows, self-follows, missing and late times."""
    return fq.quality_report(read_table(spark, root, "follows"))


def repeated_follow_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs that occur in more than one row, with their redelivery counts."""
    return fq.repeated_pairs(read_table(spark, root, "follows"))


def follows_to_adjacency(spark: SparkSession, root: str) -> DataFrame:
    """Adjacency form of the follow table: ascending followed ids per follower."""
    return deg.to_adjacency(_edges(spark, root))


def histogram_report(spark: SparkSession, root: str) -> DataFrame:
    """Out-degree histogram as ``degree<TAB>num_nodes`` report lines in one ordered file.

    The histogram has at most sqrt(2 * rows) entries (distinct degrees d with
    sum(d) <= rows), so one output file is bounded.
    """
    hist = deg.degree_histogram(deg.out_degrees(_edges(spark, root)))
    lines = hist.select("degree", F.format_string("%d\t%d", "degree", "num_nodes").alias("line"))
    out = work_dir(spark, "histogram_report")
    write_ordered_lines(lines, out, "degree", single_file=True)
    return read_lines(spark, out)


def degrees_tsv_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Write follower counts as ``id<TAB>count`` text and read them back typed."""
    out = work_dir(spark, "degrees_tsv")
    write_tsv(deg.in_degrees(_edges(spark, root)), out)
    return read_tsv(spark, out, "id BIGINT, followers BIGINT")


def approx_distinct_followers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct followers of every followed account."""
    return sketches.approx_distinct_per_key(_edges(spark, root), "dst", "src", out="distinct_followers")


def approx_follower_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99/99.9th percentiles of follower counts."""
    counts = deg.in_degrees(_edges(spark, root))
    q = sketches.approx_quantiles(counts, "followers", [0.5, 0.9, 0.99, 0.999])
    return q.select(F.col("quantile").cast("double"), F.col("value").cast("bigint").alias("followers"))


def approx_top_followed(spark: SparkSession, root: str) -> DataFrame:
    """Accounts receiving at least 0.2% of all follow rows."""
    return sketches.heavy_targets(_edges(spark, root), 0.002)


DAILY_FOLLOWER_COUNT_MERGE_SQL = """
SELECT dst AS id, count(*) AS followers,
       max(DATE '1970-01-01' + CAST(floor(epoch(arrived_at) / 86400) AS INTEGER)) AS last_batch
FROM follows GROUP BY dst
"""


def daily_follower_count_merge(spark: SparkSession, root: str, table_dir: str | None = None) -> DataFrame:
    """Merge each arrival day's per-account counts into a saved table.

    With the same ``table_dir`` a second run leaves the table's counts unchanged.
    """
    table_dir = table_dir or work_dir(spark, "daily-merge")
    daily_merge.merge_days(read_table(spark, root, "follows", "dst", "arrived_at"), table_dir)
    return daily_merge.saved_counts(spark, table_dir)


FOLLOWER_HISTOGRAM_BY_CLIENT_SQL = """
SELECT client, followers, count(*) AS accounts FROM (
  SELECT lower(trim(client, chr(32) || chr(9) || chr(13))) AS client, dst, count(*) AS followers
  FROM follows GROUP BY 1, 2)
GROUP BY client, followers
"""


def follower_histogram_by_client(spark: SparkSession, root: str) -> DataFrame:
    """Follower-count distribution per client app.

    Client names are trimmed and lower-cased (``web``, ``Web`` and ``web `` are one
    app); rows without a client form their own group.  For each app: how many
    accounts received exactly that many follow rows through it.
    """
    follows = read_table(spark, root, "follows", "dst", "client")
    client = F.lower(trim_blanks("client")).alias("client")
    per_account = follows.groupBy(client, "dst").agg(F.count(F.lit(1)).alias("followers"))
    return per_account.groupBy("client", "followers").agg(F.count(F.lit(1)).alias("accounts"))


def follow_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that no follow connects to the rest, with their sizes."""
    return components.with_sizes(components.components(read_table(spark, root, "follows", "src", "dst")))


def follow_strong_components(spark: SparkSession, root: str) -> DataFrame:
    """Groups of accounts that reach each other along follows, and how all others relate to the largest."""
    return strong.strong_components(read_table(spark, root, "follows", "src", "dst"))
