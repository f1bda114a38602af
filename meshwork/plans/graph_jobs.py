"""Jobs over the link graph ``adjacency(pos, id, neighbors)``.

The three partition jobs share one label-spreading engine and differ in seeds,
hop limit, tie rule and how undeclared targets are reported:

==================== ===================== ===== ======= ========================
job                  seeds                 hops  ties    undeclared targets
==================== ===================== ===== ======= ========================
breadth-first (bfs)  first 10 lines, not 0 8     smaller listed only if reached
largest label        first 5 lines         6     larger  dropped
first label          first 5 lines         6     smaller always listed, label 0
==================== ===================== ===== ======= ========================
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meshwork.operators import adjacency as adj
from meshwork.operators import cores
from meshwork.operators import distances
from meshwork.operators import importance
from meshwork.operators import partition as part
from meshwork.operators import paths
from meshwork.operators import triangles
from meshwork.plans import landed_jobs
from meshwork.session import work_dir
from meshwork.sources import landed
from meshwork.sources.tables import read_table
from meshwork.sources.text import read_lines, read_tsv, write_ordered_lines, write_tsv


def _partition_sql(seeds: int, hops: int, tie: str, undeclared: str, drop_zero: bool) -> str:
    """Equivalent SQL for a partition variant: a recursive search of (vertex, seed, depth)."""
    agg = "min" if tie == "min" else "max"
    zero = "WHERE id <> 0" if drop_zero else ""
    if undeclared == "reached":
        final = """SELECT coalesce(d.id, l.id) AS id, CAST(coalesce(l.cluster, -1) AS BIGINT) AS cluster,
               CAST(l.depth AS INTEGER) AS depth FROM declared d FULL JOIN lab l ON d.id = l.id"""
    else:
        final = """SELECT d.id, CAST(coalesce(l.cluster, -1) AS BIGINT) AS cluster,
               CAST(l.depth AS INTEGER) AS depth FROM declared d LEFT JOIN lab l ON d.id = l.id"""
        if undeclared == "zero":
            final += """ UNION ALL SELECT DISTINCT n, CAST(0 AS BIGINT), CAST(NULL AS INTEGER)
               FROM (SELECT unnest(neighbors) AS n FROM adjacency) WHERE n NOT IN (SELECT id FROM declared)"""
    return f"""
WITH RECURSIVE
  edges AS (SELECT DISTINCT id AS src, unnest(neighbors) AS dst FROM adjacency),
  seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY pos LIMIT {seeds}) {zero}),
  reach(id, seed, depth) AS (
    SELECT id, id, 0 FROM seeds
    UNION
    SELECT e.dst, r.seed, r.depth + 1 FROM reach r JOIN edges e ON e.src = r.id WHERE r.depth < {hops}
  ),
  best AS (SELECT id, min(depth) AS d FROM reach GROUP BY id),
  lab AS (SELECT r.id, {agg}(r.seed) AS cluster, b.d AS depth
          FROM reach r JOIN best b ON r.id = b.id AND r.depth = b.d GROUP BY r.id, b.d),
  declared AS (SELECT DISTINCT id FROM adjacency)
{final}
"""


# -- equivalent SQL (DuckDB, over a view named ``adjacency``) -------------------

BFS_ASSIGNMENTS_SQL = _partition_sql(10, 8, "min", "reached", True)
MAX_LABEL_ASSIGNMENTS_SQL = _partition_sql(5, 6, "max", "drop", False)
FIRST_LABEL_ASSIGNMENTS_SQL = _partition_sql(5, 6, "min", "zero", False)
BFS_PARTITION_SIZES_SQL = f"SELECT cluster, count(*) AS size FROM ({BFS_ASSIGNMENTS_SQL}) GROUP BY cluster"
MAX_LABEL_PARTITION_SIZES_SQL = f"SELECT cluster, count(*) AS size FROM ({MAX_LABEL_ASSIGNMENTS_SQL}) GROUP BY cluster"
FIRST_LABEL_PARTITION_SIZES_SQL = (
    f"SELECT cluster, count(*) AS size FROM ({FIRST_LABEL_ASSIGNMENTS_SQL}) GROUP BY cluster ORDER BY cluster"
)
BFS_DEPTH_PROFILE_SQL = (
    f"SELECT cluster, depth, count(*) AS vertices FROM ({BFS_ASSIGNMENTS_SQL}) GROUP BY cluster, depth"
)
PARTITION_EDGE_CUT_SQL = f"""
WITH lab AS ({MAX_LABEL_ASSIGNMENTS_SQL}),
  e AS (SELECT id AS src, unnest(neighbors) AS dst FROM adjacency)
SELECT a.cluster AS src_cluster, b.cluster AS dst_cluster, count(*) AS edges
FROM e JOIN lab a ON e.src = a.id JOIN lab b ON e.dst = b.id GROUP BY 1, 2
"""
SEED_VERTICES_SQL = "SELECT pos, id FROM adjacency ORDER BY pos LIMIT 10"
SEED_LABELS_SQL = """
WITH seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY pos LIMIT 5))
SELECT DISTINCT a.id, CAST(CASE WHEN s.id IS NULL THEN -1 ELSE a.id END AS BIGINT) AS cluster
FROM adjacency a LEFT JOIN seeds s ON a.id = s.id
"""
PROPAGATE_ONCE_SQL = """
WITH seeds AS (SELECT DISTINCT id FROM (SELECT id FROM adjacency ORDER BY pos LIMIT 5)),
  start AS (SELECT DISTINCT a.id, CASE WHEN s.id IS NULL THEN -1 ELSE a.id END AS label
            FROM adjacency a LEFT JOIN seeds s ON a.id = s.id),
  offers AS (SELECT unnest(a.neighbors) AS id, a.id AS label FROM adjacency a JOIN seeds s ON a.id = s.id),
  best AS (SELECT id, max(label) AS offered FROM offers GROUP BY id)
SELECT st.id, CAST(CASE WHEN st.label <> -1 THEN st.label ELSE coalesce(b.offered, -1) END AS BIGINT) AS cluster
FROM start st LEFT JOIN best b ON st.id = b.id
"""
ADJACENCY_TO_EDGES_SQL = """
SELECT pos, CAST(generate_subscripts(neighbors, 1) - 1 AS INTEGER) AS idx, id AS src, unnest(neighbors) AS dst
FROM adjacency
"""
UNDECLARED_TARGETS_SQL = """
SELECT n AS id, count(*) AS in_links FROM (SELECT unnest(neighbors) AS n FROM adjacency)
WHERE n NOT IN (SELECT id FROM adjacency) GROUP BY n
"""
ADJACENCY_TEXT_LINES_SQL = """
SELECT pos, CASE WHEN len(neighbors) = 0 THEN CAST(id AS VARCHAR)
                 ELSE CAST(id AS VARCHAR) || ',' || array_to_string(neighbors, ',') END AS line
FROM adjacency
"""
ADJACENCY_QUALITY_REPORT_SQL = """
SELECT count(*) AS line_count,
  (SELECT count(DISTINCT id) FROM adjacency) AS vertices,
  (SELECT count(*) FROM (SELECT id FROM adjacency GROUP BY id HAVING count(*) >= 2)) AS ids_on_several_lines,
  count(*) FILTER (WHERE len(neighbors) = 0) AS empty_lists,
  CAST(sum(len(neighbors)) AS BIGINT) AS entries,
  (SELECT count(*) FROM (SELECT id, unnest(neighbors) AS n FROM adjacency) WHERE n = id) AS self_loops,
  CAST(sum(len(neighbors) - len(list_distinct(neighbors))) AS BIGINT) AS repeated_entries,
  (SELECT count(DISTINCT n) FROM (SELECT unnest(neighbors) AS n FROM adjacency)
     WHERE n NOT IN (SELECT id FROM adjacency)) AS undeclared_ids,
  CAST(max(len(neighbors)) AS BIGINT) AS max_list
FROM adjacency
"""
TWO_HOP_PATH_COUNTS_SQL = """
WITH e AS (SELECT DISTINCT a, b FROM (SELECT id AS a, unnest(neighbors) AS b FROM adjacency) WHERE a <> b)
SELECT x.a AS src, y.b AS dst, count(*) AS paths FROM e x JOIN e y ON x.b = y.a GROUP BY 1, 2
"""

_FROM_LINES = f"""
WITH adjacency AS (
  SELECT row_number() OVER (ORDER BY path, line_no) AS pos, id, neighbors FROM ({landed_jobs.READ_ADJACENCY_LINES_SQL})
  WHERE id >= 0 AND len(list_filter(neighbors, lambda x: x < 0)) = 0)
"""
ADJACENCY_FROM_LINES_PARTITION_SQL = _FROM_LINES + BFS_PARTITION_SIZES_SQL.strip()
LABEL_PARTITIONS_FROM_LINES_SQL = f"""{_FROM_LINES}
SELECT 'max_label' AS variant, cluster, size FROM ({MAX_LABEL_PARTITION_SIZES_SQL})
UNION ALL SELECT 'first_label', cluster, size FROM ({FIRST_LABEL_PARTITION_SIZES_SQL})
"""


def _profile_sql(variant: str, assignments: str, hops: int) -> str:
    return f"""
SELECT '{variant}' AS variant, CAST(r AS INTEGER) AS round, count(a.id) AS vertices,
  CAST(CASE WHEN r < {hops} THEN coalesce(sum(e.entries), 0) ELSE 0 END AS BIGINT) AS entries
FROM range({hops} + 1) t(r) LEFT JOIN ({assignments}) a ON a.depth = r
LEFT JOIN (SELECT id, sum(len(list_filter(neighbors, lambda x: x IS NOT NULL))) AS entries
           FROM adjacency GROUP BY id) e ON e.id = a.id
GROUP BY r"""


PARTITION_FRONTIER_PROFILE_SQL = " UNION ALL ".join((
    _profile_sql("bfs", BFS_ASSIGNMENTS_SQL, 8),
    _profile_sql("max_label", MAX_LABEL_ASSIGNMENTS_SQL, 6),
    _profile_sql("first_label", MAX_LABEL_ASSIGNMENTS_SQL, 6),
))

LINK_TRIANGLES_SQL = """
WITH e AS (SELECT id, unnest(neighbors) AS n FROM adjacency),
  l AS (SELECT DISTINCT least(id, n) AS a, greatest(id, n) AS b FROM e WHERE id <> n),
  v AS (SELECT id FROM adjacency WHERE id IS NOT NULL UNION SELECT n FROM e WHERE n IS NOT NULL),
  d AS (SELECT id, count(*) AS links FROM (SELECT unnest([a, b]) AS id FROM l) GROUP BY id),
  t AS (SELECT x.a, x.b, y.b AS c FROM l x JOIN l y ON x.b = y.a JOIN l z ON z.a = x.a AND z.b = y.b),
  k AS (SELECT id, count(*) AS triangles FROM (SELECT unnest([a, b, c]) AS id FROM t) GROUP BY id)
SELECT v.id, coalesce(links, 0) AS links, coalesce(triangles, 0) AS triangles,
  CASE WHEN links >= 2 THEN coalesce(triangles, 0) / (links * (links - 1) / 2) END AS closeness
FROM v LEFT JOIN d ON d.id = v.id LEFT JOIN k ON k.id = v.id
"""


def _adjacency(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "adjacency", "pos", "id", "neighbors")


def adjacency_to_edges(spark: SparkSession, root: str) -> DataFrame:
    """One directed edge per neighbour-list entry."""
    return adj.to_edges(_adjacency(spark, root))


def undeclared_targets(spark: SparkSession, root: str) -> DataFrame:
    """Linked ids without a line of their own, with their link counts."""
    return adj.undeclared_targets(_adjacency(spark, root))


def seed_vertices(spark: SparkSession, root: str) -> DataFrame:
    """The ten first lines by pos: the partition jobs' seed candidates."""
    return adj.first_lines(_adjacency(spark, root), 10)


def seed_labels(spark: SparkSession, root: str) -> DataFrame:
    """Initial labels: the five first-line seeds carry their id, others -1."""
    a = _adjacency(spark, root)
    return part.initial_labels(a, part.seed_ids(a, 5))


def propagate_once(spark: SparkSession, root: str) -> DataFrame:
    """One round of label spreading from the initial labels, largest offer wins."""
    a = _adjacency(spark, root)
    return part.propagate_once(a, part.seed_ids(a, 5), tie="max")


def _assign(spark: SparkSession, root: str, variant: part.Variant, label: str,
            state_dir: str | None = None) -> DataFrame:
    return part.assign(spark, _adjacency(spark, root), variant, state_dir or work_dir(spark, label))


def bfs_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Per-vertex cluster and depth of the 8-hop breadth-first partition."""
    return _assign(spark, root, part.BFS, "bfs")


def bfs_restart_from_saved_round(spark: SparkSession, root: str, state_dir: str | None = None) -> DataFrame:
    """The breadth-first partition with every round saved; calling again with the
    same ``state_dir`` resumes from the last complete round."""
    return _assign(spark, root, part.BFS, "bfs-restartable", state_dir)


def bfs_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Cluster sizes of the breadth-first partition, also written as ``cluster<TAB>size``."""
    base = work_dir(spark, "bfs")
    sizes = part.cluster_sizes(part.assign(spark, _adjacency(spark, root), part.BFS, f"{base}/rounds"))
    write_tsv(sizes.orderBy("cluster"), f"{base}/sizes")
    return read_tsv(spark, f"{base}/sizes", "cluster BIGINT, size BIGINT")


def bfs_depth_profile(spark: SparkSession, root: str) -> DataFrame:
    """Vertices gained by each cluster at each hop distance."""
    return part.depth_profile(bfs_assignments(spark, root))


def max_label_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Per-vertex cluster and depth of the 6-hop largest-label partition."""
    return _assign(spark, root, part.MAX_LABEL, "max-label")


def max_label_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Cluster sizes of the largest-label partition, also written as ``(cluster,size)`` lines."""
    base = work_dir(spark, "max-label")
    sizes = part.cluster_sizes(part.assign(spark, _adjacency(spark, root), part.MAX_LABEL, f"{base}/rounds"))
    lines = sizes.select("cluster", F.format_string("(%d,%d)", "cluster", "size").alias("line"))
    write_ordered_lines(lines, f"{base}/sizes", "cluster")
    return sizes


def first_label_assignments(spark: SparkSession, root: str) -> DataFrame:
    """Per-vertex result of the first-label partition, undeclared ids labelled 0."""
    return _assign(spark, root, part.FIRST_LABEL, "first-label")


def first_label_partition_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Cluster sizes of the first-label partition, written as ``cluster<TAB>size`` ascending."""
    base = work_dir(spark, "first-label")
    sizes = part.cluster_sizes(part.assign(spark, _adjacency(spark, root), part.FIRST_LABEL, f"{base}/rounds"))
    write_tsv(sizes.orderBy("cluster"), f"{base}/sizes")
    return read_tsv(spark, f"{base}/sizes", "cluster BIGINT, size BIGINT").orderBy("cluster")


def _graph_from_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Landed adjacency lines, parsed once and saved; bad ones go to a quarantine table."""
    parsed = landed.parse_graph(read_table(spark, root, "landed_lines", "path", "line_no", "line"))
    landed.rejected(parsed).write.parquet(f"{folder}/quarantine")
    landed.accepted(parsed, "path", "line_no", "id", "neighbors").write.parquet(f"{folder}/lines")
    return spark.read.parquet(f"{folder}/lines")


def _sizes_from_lines(spark: SparkSession, lines: DataFrame, variant: part.Variant, folder: str) -> DataFrame:
    """Cluster sizes of a partition whose seeds stand on the first lines by path and number."""
    seeds = lines.orderBy("path", "line_no").limit(variant.seeds).select("id").distinct()
    if variant.drop_seed_zero:
        seeds = seeds.where("id <> 0")
    return part.cluster_sizes(part.assign(spark, lines, variant, f"{folder}/rounds", seeds))


def adjacency_from_lines_partition(spark: SparkSession, root: str) -> DataFrame:
    """The breadth-first partition from landed text; sizes are also written as ``cluster<TAB>size``."""
    folder = work_dir(spark, "bfs-from-lines")
    sizes = _sizes_from_lines(spark, _graph_from_lines(spark, root, folder), part.BFS, folder)
    write_tsv(sizes, f"{folder}/sizes")
    return read_tsv(spark, f"{folder}/sizes", "cluster BIGINT, size BIGINT")


def label_partitions_from_lines(spark: SparkSession, root: str) -> DataFrame:
    """Both label-passing partitions from landed text, with their sizes written as text.

    Largest-label sizes are ``(cluster,size)`` lines, first-label sizes ``cluster<TAB>size``
    lines by ascending cluster.
    """
    folder = work_dir(spark, "labels-from-lines")
    lines = _graph_from_lines(spark, root, folder)
    found = []
    for name, variant, form in (("max_label", part.MAX_LABEL, "(%d,%d)"), ("first_label", part.FIRST_LABEL, "%d\t%d")):
        _sizes_from_lines(spark, lines, variant, f"{folder}/{name}").write.parquet(f"{folder}/{name}/sizes")
        sizes = spark.read.parquet(f"{folder}/{name}/sizes")
        text = sizes.select("cluster", F.format_string(form, "cluster", "size").alias("line"))
        write_ordered_lines(text, f"{folder}/{name}/text", "cluster")
        found.append(sizes.select(F.lit(name).alias("variant"), "cluster", "size"))
    return found[0].unionByName(found[1])


def partition_frontier_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per partition and round, the vertices newly labelled and the entries they send along.

    Ties decide labels but not distances, so both label-passing partitions share one run.
    """
    graph = _adjacency(spark, root)
    profile = lambda variant, folder: part.round_profile(
        graph, part.assign(spark, graph, variant, work_dir(spark, folder)), variant.max_hops
    )
    labels = profile(part.MAX_LABEL, "label-rounds").select(
        F.explode(F.array(F.lit("max_label"), F.lit("first_label"))).alias("variant"), "*"
    )
    return profile(part.BFS, "bfs-rounds").select(F.lit("bfs").alias("variant"), "*").unionByName(labels)


def partition_edge_cut(spark: SparkSession, root: str) -> DataFrame:
    """Entries within and between clusters of the largest-label partition."""
    a = _adjacency(spark, root)
    labels = part.assign(spark, a, part.MAX_LABEL, work_dir(spark, "edge-cut"))
    return adj.edge_cut(a, labels)


def adjacency_text_lines(spark: SparkSession, root: str) -> DataFrame:
    """Write the graph back as ``id,n1,n2,...`` text in line order."""
    lines = adj.text_lines(_adjacency(spark, root))
    write_ordered_lines(lines, work_dir(spark, "adjacency-lines"), "pos")
    return lines


def adjacency_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row quality summary of the link graph."""
    return adj.quality_report(_adjacency(spark, root))


def two_hop_path_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct middle vertices of every two-step path (a, c)."""
    return paths.two_hop_path_counts(spark, _adjacency(spark, root))


def approx_two_hop_reach(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of vertices each declared vertex reaches in one or two steps."""
    return paths.approx_two_hop_reach(_adjacency(spark, root))


def link_triangles(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex's links and triangles, and how closely its neighbours are linked."""
    return triangles.vertex_triangles(_adjacency(spark, root), work_dir(spark, "triangles"))


def link_importance(spark: SparkSession, root: str) -> DataFrame:
    """How likely a surfer who follows links at random is at each vertex of the link graph."""
    return importance.importance(read_table(spark, root, "adjacency", "id", "neighbors"))


def link_core_numbers(spark: SparkSession, root: str) -> DataFrame:
    """Every vertex's links, and how densely linked the core is that it belongs to."""
    return cores.core_numbers(read_table(spark, root, "adjacency", "id", "neighbors"))


def link_distance_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated number of vertex pairs within each number of steps along links."""
    return distances.distance_profile(read_table(spark, root, "adjacency", "id", "neighbors"))
