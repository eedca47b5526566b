"""Jobs over the comic-character index: the co-appearance graph and its names.

The adjacency lines become a directed edge table (one edge per neighbour
token, parallel edges and self edges kept); the name index becomes one name
per character id. Names are joined onto results with plain equi-joins: the
index grows with the data, so it is never broadcast without a size check.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph
from tessera.operators.relational import top_k
from tessera.session import cut_lineage, shared_path
from tessera.sources.tables import read_table

NAME_LINE = r'^(\d+)\s+"(.*)"$'


def parse_names(lines: DataFrame) -> DataFrame:
    """Each line with its parse: ``character_id`` and ``name``, both null when it does not parse."""
    t = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    ok = t.rlike(NAME_LINE) & F.regexp_extract(t, NAME_LINE, 1).try_cast("bigint").isNotNull()
    return lines.select(
        "line_no",
        F.when(ok, F.regexp_extract(t, NAME_LINE, 1).cast("bigint")).alias("character_id"),
        F.when(ok, F.regexp_replace(F.regexp_extract(t, NAME_LINE, 2), r"^\s+|\s+$", "")).alias("name"))


def names_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One name per character id; among several parsed lines the smallest line_no wins."""
    parsed = parse_names(read_table(spark, tables_dir, "character_names"))
    return (parsed.where(F.col("character_id").isNotNull())
            .groupBy("character_id").agg(F.min_by("name", "line_no").alias("name")))


def names_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the name index, and how many parse and how many are skipped, in one pass."""
    parsed = parse_names(read_table(spark, tables_dir, "character_names"))
    return parsed.agg(F.count(F.lit(1)).alias("lines"), F.count_if(F.col("character_id").isNotNull()).alias("parsed"),
                      F.count_if(F.col("character_id").isNull()).alias("skipped"))


def character_names_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write one name per character and the count of skipped lines; returns the names as read back."""
    out = (out_dir or shared_path(spark, "character_names")).rstrip("/")
    names_table(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/names")
    names_audit(spark, tables_dir).write.mode("overwrite").parquet(f"{out}/audit")
    return spark.read.parquet(f"{out}/names")


def edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The directed co-appearance edges, one row per neighbour token."""
    return graph.adjacency_edges(read_table(spark, tables_dir, "appearances"))


def edge_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct edges with multiplicities, parsed once and checkpointed in the shared folder.

    Jobs that read the graph several times (degrees on both sides, vertices
    and edges, loops) use this, so the adjacency lines are scanned and parsed
    once per job rather than once per use.
    """
    return cut_lineage(graph.edge_weights(edges(spark, tables_dir)))


def appearance_edges_build(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the distinct edges with multiplicities, and the line audit with the skipped count."""
    out = (out_dir or shared_path(spark, "appearance_edges")).rstrip("/")
    lines = read_table(spark, tables_dir, "appearances")
    graph.edge_weights(graph.adjacency_edges(lines)).write.mode("overwrite").parquet(f"{out}/edges")
    (appearance_line_audit(spark, tables_dir).withColumn("skipped", F.col("bad_token") + F.col("empty"))
     .write.mode("overwrite").parquet(f"{out}/audit"))
    return spark.read.parquet(f"{out}/edges")


def appearance_line_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Good, bad-token and empty adjacency lines, counted in one pass."""
    s = graph.line_status(F.col("line"))
    lines = read_table(spark, tables_dir, "appearances")
    return (lines.agg(F.count_if(s == "good").alias("good"), F.count_if(s == "bad_token").alias("bad_token"),
                      F.count_if(s == "empty").alias("empty"), F.count(F.lit(1)).alias("total")))


def graph_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices, edges and distinct edges in one aggregate over both ends of every distinct edge."""
    w = graph.edge_weights(edges(spark, tables_dir))
    ends = w.select(F.posexplode(F.array("src", "dst")).alias("side", "id"), "weight")
    first = F.col("side") == 0
    return ends.agg(F.count_distinct("id").alias("vertices"),
                    F.sum(F.when(first, F.col("weight"))).cast("bigint").alias("edges"),
                    F.count_if(first).alias("distinct_edges"))


def most_popular_character(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The source id with the most outgoing edges over all its lines (larger id on a tie), named."""
    conn = edges(spark, tables_dir).groupBy("src").agg(F.count(F.lit(1)).alias("connections"))
    best = conn.agg(F.max(F.struct("connections", "src")).alias("b")).select(
        F.col("b.src").alias("character_id"), F.col("b.connections").alias("connections"))
    return best.join(names_table(spark, tables_dir), "character_id", "left").select(
        "character_id", "name", "connections")


def character_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    deg = graph.degrees(graph.edge_weights(edges(spark, tables_dir)))
    return deg.select(F.col("id").alias("character_id"), "in_degree", "out_degree", "degree")


def top_degree_characters(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    deg = character_degrees(spark, tables_dir)
    top = top_k(deg, [F.desc("degree"), F.asc("character_id")], k)
    return top.join(names_table(spark, tables_dir), "character_id", "left").select(
        "rank", "character_id", "name", "degree").orderBy("rank")


def neighbour_max_degree(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = edge_table(spark, tables_dir)
    out = graph.neighbour_max_degree(w, graph.degrees(w))
    return out.select(F.col("id").alias("character_id"), "max_out_neighbour_degree", "max_in_neighbour_degree")


def edges_with_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = graph.edge_weights(edges(spark, tables_dir))
    names = cut_lineage(names_table(spark, tables_dir))
    return (w.join(names.select(F.col("character_id").alias("src"), F.col("name").alias("src_name")), "src", "left")
            .join(names.select(F.col("character_id").alias("dst"), F.col("name").alias("dst_name")), "dst", "left")
            .select("src", "dst", "weight", "src_name", "dst_name"))


def strong_ties_subgraph(spark: SparkSession, tables_dir: str, min_weight: int = 3,
                         keep_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Edges seen at least ``min_weight`` times whose ends both pass the vertex filter."""
    w = graph.edge_weights(edges(spark, tables_dir)).where(F.col("weight") >= min_weight)
    if keep_ids is not None:
        keep = keep_ids if isinstance(keep_ids, DataFrame) else spark.createDataFrame(
            [(int(i),) for i in keep_ids], "id long")
        keep = keep.select(F.col(keep.columns[0]).cast("bigint").alias("id"))
        w = (w.join(keep.withColumnRenamed("id", "src"), "src", "left_semi")
             .join(keep.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return w.select("src", "dst", "weight")


def hop_distances(spark: SparkSession, tables_dir: str, source: int = 1, max_hops: int = 10) -> DataFrame:
    """Fewest directed hops from ``source`` to every character (null beyond ``max_hops``)."""
    e = edge_table(spark, tables_dir)
    verts = graph.vertices_of(e)
    if verts.where(F.col("id") == source).isEmpty():
        return spark.createDataFrame([], "character_id long, hops int")
    reached, _ = graph.bfs_levels(e, source, max_hops)
    return verts.join(reached, "id", "left").select(F.col("id").alias("character_id"), "hops")


def degrees_of_separation(spark: SparkSession, tables_dir: str, source: int = 1, target: int = 14,
                          max_hops: int = 10) -> DataFrame:
    """Directed distance from ``source`` to ``target`` and the number of edges reaching the
    target from the level before (parallel edges counted)."""
    e = edge_table(spark, tables_dir)
    reached, level = graph.bfs_levels(e, source, max_hops, target)
    hits = 0
    if level:
        before = reached.where(F.col("hops") == level - 1).select(F.col("id").alias("src"))
        hits = (e.where(F.col("dst") == target).join(before, "src", "left_semi")
                .agg(F.coalesce(F.sum("weight"), F.lit(0))).first()[0])
    return spark.createDataFrame([(level, hits)], "level int, hit_count bigint")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = graph.connected_components(edge_table(spark, tables_dir))
    return labels.select(F.col("id").alias("character_id"), "component")


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = graph.connected_components(edge_table(spark, tables_dir))
    return (labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
            .orderBy(F.desc("size"), F.asc("component")))


def strong_components(spark: SparkSession, tables_dir: str, max_iter: int = 10) -> DataFrame:
    labels = graph.strong_components(edge_table(spark, tables_dir), max_iter)
    return labels.select(F.col("id").alias("character_id"), "component")


def triangle_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return graph.triangle_counts(edge_table(spark, tables_dir)).select(F.col("id").alias("character_id"), "triangles")


def character_pagerank_top(spark: SparkSession, tables_dir: str, k: int = 10, tol: float = 1e-4) -> DataFrame:
    """PageRank of every character, and the top ``k`` with names."""
    ranks = graph.pagerank(edge_table(spark, tables_dir), tol=tol).withColumnRenamed("id", "character_id")
    top = top_k(ranks, [F.desc("rank"), F.asc("character_id")], k, rank_col="position")
    return (top.join(names_table(spark, tables_dir), "character_id", "left")
            .select("position", "character_id", "name", "rank").orderBy("position"))


def character_graph_build(spark: SparkSession, tables_dir: str, unnamed: str = "Nobody", out_dir: str | None = None) -> DataFrame:
    """Write the graph's vertex table (name and degree) and edge table; returns the vertices as read back.

    Characters without a name line are called ``unnamed``. Degrees are summed
    from distinct edges with multiplicities, combined map-side for hubs.
    """
    out = (out_dir or shared_path(spark, "character_graph")).rstrip("/")
    links = edge_table(spark, tables_dir)
    named = names_table(spark, tables_dir).withColumnRenamed("character_id", "id")
    vertices, links = graph.graph_build(named, links, {"name": unnamed})
    ends = links.select(F.col("src").alias("id"), "weight").unionByName(links.select(F.col("dst").alias("id"), "weight"))
    degrees = ends.groupBy("id").agg(F.sum("weight").alias("degree"))
    (vertices.join(degrees, "id", "left")
     .select(F.col("id").alias("character_id"), "name", F.coalesce("degree", F.lit(0)).cast("bigint").alias("degree"))
     .write.mode("overwrite").parquet(f"{out}/vertices"))
    links.write.mode("overwrite").parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/vertices")


# -- reference SQL (DuckDB) ----------------------------------------------------

EDGES_SQL = """
toks AS (
  SELECT string_split_regex(regexp_replace(line, '^\\s+|\\s+$', '', 'g'), '\\s+') AS t FROM appearances
),
good AS (
  SELECT t FROM toks
  WHERE t[1] <> '' AND len(list_filter(t, lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) = 0
),
edges AS (
  SELECT CAST(t[1] AS BIGINT) AS src, CAST(unnest(t[2:]) AS BIGINT) AS dst FROM good
),
w AS (SELECT src, dst, COUNT(*) AS weight FROM edges GROUP BY src, dst)"""

NAMES_SQL = """
nt AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM character_names),
np AS (
  SELECT line_no, TRY_CAST(regexp_extract(t, '^([0-9]+)\\s+"(.*)"$', 1) AS BIGINT) AS id,
         regexp_replace(regexp_extract(t, '^([0-9]+)\\s+"(.*)"$', 2), '^\\s+|\\s+$', '', 'g') AS name
  FROM nt WHERE regexp_matches(t, '^([0-9]+)\\s+"(.*)"$')
),
names AS (SELECT id AS character_id, arg_min(name, line_no) AS name FROM np WHERE id IS NOT NULL GROUP BY id)"""

CHARACTER_NAMES_INGEST_SQL = "WITH " + NAMES_SQL + "\nSELECT character_id, name FROM names"

APPEARANCE_EDGES_BUILD_SQL = "WITH " + EDGES_SQL + "\nSELECT src, dst, CAST(weight AS BIGINT) AS weight FROM w"

APPEARANCE_LINE_AUDIT_SQL = """
WITH s AS (
  SELECT regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS t FROM appearances
),
k AS (
  SELECT CASE WHEN t = '' THEN 'empty'
              WHEN len(list_filter(string_split_regex(t, '\\s+'),
                       lambda x: NOT regexp_full_match(x, '[0-9]+') OR TRY_CAST(x AS BIGINT) IS NULL)) > 0 THEN 'bad_token'
              ELSE 'good' END AS k FROM s
)
SELECT CAST(count_if(k = 'good') AS BIGINT) AS good, CAST(count_if(k = 'bad_token') AS BIGINT) AS bad_token,
       CAST(count_if(k = 'empty') AS BIGINT) AS empty, CAST(COUNT(*) AS BIGINT) AS total FROM k"""

GRAPH_SIZE_SQL = "WITH " + EDGES_SQL + """
SELECT (SELECT CAST(COUNT(*) AS BIGINT) FROM (SELECT src FROM edges UNION SELECT dst FROM edges)) AS vertices,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM edges) AS edges,
       (SELECT CAST(COUNT(*) AS BIGINT) FROM w) AS distinct_edges"""

MOST_POPULAR_CHARACTER_SQL = "WITH " + EDGES_SQL + "," + NAMES_SQL + """,
c AS (SELECT src, COUNT(*) AS n FROM edges GROUP BY src),
b AS (SELECT src, n FROM c ORDER BY n DESC, src DESC LIMIT 1)
SELECT b.src AS character_id, names.name, CAST(b.n AS BIGINT) AS connections
FROM b LEFT JOIN names ON names.character_id = b.src"""

DEGREES_SQL = """,
deg AS (
  SELECT id, CAST(SUM(i) AS BIGINT) AS in_degree, CAST(SUM(o) AS BIGINT) AS out_degree
  FROM (SELECT src AS id, 0 AS i, 1 AS o FROM edges UNION ALL SELECT dst, 1, 0 FROM edges) GROUP BY id
)"""

CHARACTER_DEGREES_SQL = "WITH " + EDGES_SQL + DEGREES_SQL + """
SELECT id AS character_id, in_degree, out_degree, in_degree + out_degree AS degree FROM deg"""

TOP_DEGREE_CHARACTERS_SQL = "WITH " + EDGES_SQL + DEGREES_SQL + "," + NAMES_SQL + """
SELECT CAST(row_number() OVER (ORDER BY in_degree + out_degree DESC, id) AS INTEGER) AS rank, id AS character_id,
       names.name, in_degree + out_degree AS degree
FROM deg LEFT JOIN names ON names.character_id = deg.id
ORDER BY rank LIMIT 10"""

NEIGHBOUR_MAX_DEGREE_SQL = "WITH " + EDGES_SQL + DEGREES_SQL + """
SELECT d.id AS character_id,
       (SELECT max(x.in_degree + x.out_degree) FROM w JOIN deg x ON x.id = w.dst WHERE w.src = d.id)
         AS max_out_neighbour_degree,
       (SELECT max(x.in_degree + x.out_degree) FROM w JOIN deg x ON x.id = w.src WHERE w.dst = d.id)
         AS max_in_neighbour_degree
FROM deg d"""

EDGES_WITH_NAMES_SQL = "WITH " + EDGES_SQL + "," + NAMES_SQL + """
SELECT w.src, w.dst, CAST(w.weight AS BIGINT) AS weight, a.name AS src_name, b.name AS dst_name
FROM w LEFT JOIN names a ON a.character_id = w.src LEFT JOIN names b ON b.character_id = w.dst"""

STRONG_TIES_SUBGRAPH_SQL = "WITH " + EDGES_SQL + """
SELECT src, dst, CAST(weight AS BIGINT) AS weight FROM w WHERE weight >= 3"""

HOP_DISTANCES_SQL = "WITH RECURSIVE " + EDGES_SQL + """,
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges),
bfs(id, hops) AS (
  SELECT id, 0 FROM v WHERE id = 1
  UNION ALL
  SELECT DISTINCT w.dst, bfs.hops + 1 FROM bfs JOIN w ON w.src = bfs.id WHERE bfs.hops < 10
),
best AS (SELECT id, min(hops) AS hops FROM bfs GROUP BY id)
SELECT v.id AS character_id, CAST(best.hops AS INTEGER) AS hops FROM v LEFT JOIN best ON v.id = best.id"""

CHARACTER_GRAPH_BUILD_SQL = "WITH " + EDGES_SQL + DEGREES_SQL + "," + NAMES_SQL + """,
ids AS (SELECT id FROM deg UNION SELECT character_id FROM names)
SELECT ids.id AS character_id, CASE WHEN names.character_id IS NULL THEN 'Nobody' ELSE names.name END AS name,
       coalesce(in_degree + out_degree, 0) AS degree
FROM ids LEFT JOIN names ON names.character_id = ids.id LEFT JOIN deg ON deg.id = ids.id"""
