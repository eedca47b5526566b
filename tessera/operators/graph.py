"""Graph algorithms over edge DataFrames.

A graph is an edge table ``(src long, dst long)`` (parallel edges are rows, or a
``weight`` column after ``edge_weights``) plus the vertex table of all
endpoints. Every algorithm is a loop of joins and aggregates; each round's
state is cut with ``cut_lineage`` (a reliable checkpoint in the shared folder),
so plans do not grow and a lost executor never replays earlier rounds.

Iterative algorithms keep the edge table hash-partitioned on the join key of
the loop, so each round shuffles only the (smaller) per-vertex state.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


class NotConverged(RuntimeError):
    """An iterative algorithm reached its round limit before its result was final."""


# -- building ------------------------------------------------------------------

def adjacency_edges(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Directed edges from adjacency lines ``id n1 n2 ...``, one row per neighbour token.

    A line is trimmed and split on runs of white space; a line that is empty
    or holds a token that is not a decimal integer is skipped whole.
    """
    tokens = F.split(F.regexp_replace(F.col(line_col), r"^\s+|\s+$", ""), r"\s+", -1)
    parsed = lines.select(tokens.alias("t")).where(line_ok(F.col("t")))
    return parsed.select(F.col("t")[0].cast("bigint").alias("src"),
                         F.explode(F.slice("t", 2, F.size("t"))).alias("d")) \
        .select("src", F.col("d").cast("bigint").alias("dst"))


def line_ok(tokens):
    """True for a non-empty token array of decimal integers that fit in 64 bits."""
    return ((F.size(tokens) > 0) & (tokens[0] != "")
            & F.forall(tokens, lambda t: t.rlike(r"^[0-9]+$") & t.try_cast("bigint").isNotNull()))


def line_status(line):
    """``empty``, ``bad_token`` or ``good`` for one adjacency line."""
    trimmed = F.regexp_replace(line, r"^\s+|\s+$", "")
    tokens = F.split(trimmed, r"\s+", -1)
    return (F.when(trimmed == "", "empty")
            .when(~F.forall(tokens, lambda t: t.rlike(r"^[0-9]+$") & t.try_cast("bigint").isNotNull()), "bad_token")
            .otherwise("good"))


def edge_weights(edges: DataFrame) -> DataFrame:
    """Distinct directed edges with their multiplicity as ``weight``.

    An input that already has ``weight`` keeps its multiplicities (they are summed).
    """
    if "weight" in edges.columns:
        return edges.groupBy("src", "dst").agg(F.sum("weight").cast("bigint").alias("weight"))
    return edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("weight"))


def vertices_of(edges: DataFrame) -> DataFrame:
    """All edge endpoints, once each, as ``id``."""
    return edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).distinct()


def undirected_simple(edges: DataFrame) -> DataFrame:
    """Each unordered pair ``{lo, hi}`` with ``lo < hi`` joined by some edge, once."""
    return (edges.where(F.col("src") != F.col("dst"))
            .select(F.least("src", "dst").alias("lo"), F.greatest("src", "dst").alias("hi")).distinct())


# -- degrees -----------------------------------------------------------------------

def degrees(edges: DataFrame) -> DataFrame:
    """In-, out- and total degree (parallel edges counted) of every endpoint, in one shuffle."""
    w = edges if "weight" in edges.columns else edges.withColumn("weight", F.lit(1).cast("bigint"))
    ends = (w.select(F.col("src").alias("id"), F.lit(0).cast("bigint").alias("i"), F.col("weight").alias("o"))
            .unionByName(w.select(F.col("dst").alias("id"), F.col("weight").alias("i"),
                                  F.lit(0).cast("bigint").alias("o"))))
    return (ends.groupBy("id").agg(F.sum("i").alias("in_degree"), F.sum("o").alias("out_degree"))
            .withColumn("degree", F.col("in_degree") + F.col("out_degree")))


def neighbour_max_degree(edges: DataFrame, deg: DataFrame) -> DataFrame:
    """Per vertex: the largest degree among its targets and among its sources."""
    distinct = edges.select("src", "dst").distinct()
    d = deg.select("id", "degree")
    out_side = (distinct.join(d.withColumnRenamed("id", "dst"), "dst")
                .groupBy(F.col("src").alias("id")).agg(F.max("degree").alias("max_out_neighbour_degree")))
    in_side = (distinct.join(d.withColumnRenamed("id", "src"), "src")
               .groupBy(F.col("dst").alias("id")).agg(F.max("degree").alias("max_in_neighbour_degree")))
    return (deg.select("id").join(out_side, "id", "left").join(in_side, "id", "left"))


# -- breadth-first search -------------------------------------------------------

def split_hot_sources(edges: DataFrame, key: str = "src", other: str = "dst",
                      per_partition_share: float = 0.25) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split an edge table so that no join key can overload one task.

    A key is hot when it holds more than ``per_partition_share`` of an even
    partition's rows, i.e. more than ``rows / (partitions / share)``; there are
    therefore at most ``partitions / share`` hot keys, a bound that does not
    grow with the data. Returns ``(cold, hot, hot_keys)``: cold edges
    hash-partitioned by ``key`` for co-partitioned joins, hot edges spread by
    ``other``, and the hot keys (small enough to broadcast).
    """
    parts = edges.sparkSession.sparkContext.defaultParallelism
    parts = max(parts, int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    counts = edges.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    limit = max(1, int(total * per_partition_share / parts))
    hot_keys = cut_lineage(counts.where(F.col("_n") > limit).select(key))
    # An explicit partition count keeps adaptive execution from merging these
    # partitions, so later joins on ``key`` find the edges already in place.
    cold = cut_lineage(edges.join(F.broadcast(hot_keys), key, "left_anti").repartition(parts, key))
    hot = cut_lineage(edges.join(F.broadcast(hot_keys), key, "left_semi").repartition(parts, other))
    return cold, hot, hot_keys


def bfs_levels(edges: DataFrame, source, max_hops: int, target=None) -> tuple[DataFrame, int | None]:
    """Fewest directed hops from ``source`` to every vertex reached within ``max_hops``.

    Returns ``(reached(id, hops), level_of_target)``. With a ``target`` the
    search stops at the first level that reaches it. Each round joins the
    frontier to the source-partitioned edges and drops vertices already
    reached; the edges of hub sources are kept apart and met with a broadcast
    of the (boundedly many) hub vertices in the frontier, so a hub never
    loads one task.
    """
    spark = edges.sparkSession
    cold, hot, hot_keys = split_hot_sources(edges.select("src", "dst").distinct())
    reached = cut_lineage(spark.createDataFrame([(int(source), 0)], "id long, hops int"))
    frontier = reached.select("id")
    found = 0 if target is not None and int(target) == int(source) else None
    level = 0
    has_hot = not hot_keys.isEmpty()
    while found is None and level < max_hops:
        level += 1
        step = frontier.hint("shuffle_hash").join(cold, frontier["id"] == cold["src"]).select("dst")
        if has_hot:
            hot_frontier = F.broadcast(frontier.join(F.broadcast(hot_keys.withColumnRenamed("src", "id")), "id")
                                       .withColumnRenamed("id", "src"))
            step = step.unionByName(hot.join(hot_frontier, "src").select("dst"))
        nxt = step.select(F.col("dst").alias("id")).distinct().join(reached, "id", "left_anti")
        nxt = cut_lineage(nxt)
        if nxt.isEmpty():
            break
        reached = cut_lineage(reached.unionByName(nxt.withColumn("hops", F.lit(level))))
        frontier = nxt
        if target is not None and not nxt.where(F.col("id") == int(target)).isEmpty():
            found = level
    return reached, found


# -- weakly connected components ------------------------------------------------

def _fingerprint(df: DataFrame) -> tuple:
    """Order-free summary of a distinct edge set: size, XOR of 64-bit hashes, sum of 32-bit hashes."""
    row = df.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.hash("a", "b").cast("bigint"))).first()
    return tuple(row)


#: A vertex with fewer edges than this is never a hub.
HUB_EDGES = 10_000


def spread_join(rows: DataFrame, facts: DataFrame, key: str, other: str, n_rows: int) -> DataFrame:
    """Join ``facts``, one row for each ``key`` with its number of rows ``n``, to ``rows``; hubs go to many tasks.

    A hub holds more than a quarter of an even task's share of the ``n_rows``
    rows, so there are at most four for each task and they can be broadcast.
    Its rows are spread by ``other``, and its facts are sent to every part.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    most = max(HUB_EDGES, n_rows // (4 * tasks))
    if n_rows <= most:
        return rows.join(facts.drop("n"), key)
    hubs = F.broadcast(facts.where(F.col("n") > most).select(key, F.lit(tasks).alias("_parts")))
    part = F.pmod(F.hash(other), F.coalesce("_parts", F.lit(1)))
    every = F.explode(F.sequence(F.lit(0), F.when(F.col("n") > most, tasks - 1).otherwise(0)))
    return (rows.join(hubs, key, "left").withColumn("_part", part).drop("_parts")
            .join(facts.withColumn("_part", every).drop("n"), [key, "_part"]).drop("_part"))


def connected_components(edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every vertex with the smallest id of its weakly connected component.

    Alternates large-star and small-star rounds (Kiveris et al., 2014) on the
    undirected simple graph until the edge set stops changing; the number of
    rounds grows with the logarithm of the component size, not its diameter,
    so a long chain does not cost one round per link. Each star step is an
    aggregate of per-vertex minima joined back to the edges. The rounds turn a
    giant component into one star, so the rows of such a hub are spread over
    many tasks and no task receives the whole component.
    """
    verts = vertices_of(edges)
    cur = cut_lineage(undirected_simple(edges).select(F.col("hi").alias("a"), F.col("lo").alias("b")))
    prev = _fingerprint(cur)
    for _ in range(max_rounds):
        # Large star: every neighbour v > u of u is linked to the minimum of u's closed neighbourhood.
        sym = cur.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
            cur.select(F.col("b").alias("u"), F.col("a").alias("v")))
        mins = sym.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        large = (spread_join(sym.where(F.col("v") > F.col("u")), mins, "u", "v", 2 * prev[0])
                 .select(F.col("v").alias("x"), F.least("m", "u").alias("y")))
        # Small star: every vertex u and its smaller neighbours are linked to the smallest of them.
        oriented = (large.select(F.greatest("x", "y").alias("u"), F.least("x", "y").alias("v"))
                    .where(F.col("u") != F.col("v")).distinct())
        mins2 = oriented.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n"))
        small = (spread_join(oriented, mins2, "u", "v", 2 * prev[0]).select(F.col("v").alias("x"), F.col("m").alias("y"))
                 .unionByName(mins2.select(F.col("u").alias("x"), F.col("m").alias("y"))))
        nxt = (small.where(F.col("x") != F.col("y"))
               .select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct())
        nxt = cut_lineage(nxt)
        fp = _fingerprint(nxt)
        cur = nxt
        if fp == prev:
            break
        prev = fp
    else:
        raise NotConverged(f"connected components did not converge in {max_rounds} rounds")
    parent = cur.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("p"))
    return (verts.join(parent, "id", "left")
            .select("id", F.least(F.coalesce("p", "id"), F.col("id")).alias("component")))


# -- strongly connected components ------------------------------------------------

def _restrict(e: DataFrame, alive: DataFrame) -> DataFrame:
    a = alive.select("id")
    return (e.join(a.withColumnRenamed("id", "src"), "src", "left_semi")
            .join(a.withColumnRenamed("id", "dst"), "dst", "left_semi"))


def strong_components(edges: DataFrame, max_iter: int = 10) -> DataFrame:
    """Label every vertex with the smallest id of its strongly connected component.

    One round: (1) trim, repeatedly, vertices with no remaining in- or
    out-edges (each is its own component); (2) colour every vertex with the
    smallest id that reaches it, by forward propagation of minima to a fixed
    point; (3) walk backward from each colour's root inside its colour: the
    vertices reached form the root's component, labelled by the root, which
    is its smallest member. Identified vertices leave the graph and the next
    round starts. ``max_iter`` bounds the rounds; if vertices remain after it,
    ``NotConverged`` is raised instead of returning partial labels.
    """
    spark = edges.sparkSession
    alive = cut_lineage(vertices_of(edges))
    e = cut_lineage(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    done = spark.createDataFrame([], "id long, component long")
    for _ in range(max_iter):
        # (1) trim
        while True:
            ins = e.select(F.col("dst").alias("id")).distinct()
            outs = e.select(F.col("src").alias("id")).distinct()
            keep = cut_lineage(alive.join(ins, "id", "left_semi").join(outs, "id", "left_semi"))
            trimmed = alive.join(keep, "id", "left_anti")
            if trimmed.isEmpty():
                break
            done = cut_lineage(done.unionByName(trimmed.select("id", F.col("id").alias("component"))))
            alive = keep
            e = cut_lineage(_restrict(e, alive))
        if alive.isEmpty():
            return done
        # (2) forward colouring
        colour = alive.select("id", F.col("id").alias("c"))
        while True:
            pushed = (e.join(colour.withColumnRenamed("id", "src"), "src")
                      .groupBy(F.col("dst").alias("id")).agg(F.min("c").alias("m")))
            nxt = colour.join(pushed, "id", "left").select(
                "id", F.least("c", F.coalesce("m", "c")).alias("c"), (F.coalesce("m", "c") < F.col("c")).alias("ch"))
            nxt = cut_lineage(nxt)
            colour = nxt.select("id", "c")
            if nxt.where("ch").isEmpty():
                break
        # (3) backward walk from each root inside its colour
        coloured = e.join(colour.withColumnRenamed("id", "src").withColumnRenamed("c", "cs"), "src") \
            .join(colour.withColumnRenamed("id", "dst").withColumnRenamed("c", "cd"), "dst") \
            .where(F.col("cs") == F.col("cd")).select("src", "dst")
        inner = cut_lineage(coloured)
        found = cut_lineage(colour.where(F.col("id") == F.col("c")))
        frontier = found
        while True:
            back = (inner.join(frontier.select(F.col("id").alias("dst")), "dst").select(F.col("src").alias("id"))
                    .distinct().join(found, "id", "left_anti"))
            back = cut_lineage(back.join(colour, "id"))
            if back.isEmpty():
                break
            found = cut_lineage(found.unionByName(back))
            frontier = back
        done = cut_lineage(done.unionByName(found.select("id", F.col("c").alias("component"))))
        alive = cut_lineage(alive.join(found, "id", "left_anti"))
        e = cut_lineage(_restrict(e, alive))
        if alive.isEmpty():
            return done
    raise NotConverged(f"strong components not final after {max_iter} rounds")


# -- PageRank -----------------------------------------------------------------------

def pagerank(edges: DataFrame, reset: float = 0.15, tol: float = 1e-4, max_iter: int = 300,
             check_every: int = 2) -> DataFrame:
    """Unnormalised PageRank: ``r(v) = reset + (1 - reset) * sum_{u->v} r(u) * w(u,v) / outdeg(u)``.

    Parallel edges count with their multiplicity; a vertex without in-edges
    keeps ``reset``. Iterates from ``reset`` until the largest one-round change
    relative to the rank is below ``tol``.

    Each round is one shuffle: the edge shares (partitioned by source) join the
    ranks (partitioned by vertex) without moving; the products are unioned with
    each vertex's current rank row and summed per vertex with a map-side
    partial aggregate, which also carries the previous rank along, so the
    change of every round is known without another join. The ranks are the
    hash-join build side and move to the edges, never the reverse. Shares of
    hub sources are spread by destination and meet a broadcast of the hub
    ranks (at most a few per partition), so a hub never loads one task.
    """
    w = edge_weights(edges)
    out = w.groupBy("src").agg(F.sum("weight").alias("outdeg"))
    all_shares = w.join(out, "src").select("src", "dst", (F.col("weight") / F.col("outdeg")).alias("share"))
    shares, hot_shares, hot_keys = split_hot_sources(all_shares)
    verts = vertices_of(edges)
    ranks = cut_lineage(verts.select("id", F.lit(reset).alias("rank"), F.lit(None).cast("double").alias("prev")))
    has_hot = not hot_keys.isEmpty()
    done = 0
    while done < max_iter:
        steps = min(check_every, max_iter - done)
        for _ in range(steps):
            src_ranks = ranks.select(F.col("id").alias("src"), "rank")
            pairs = shares.join(src_ranks.hint("shuffle_hash"), "src").select("dst", "share", "rank")
            if has_hot:
                hot_ranks = F.broadcast(src_ranks.join(F.broadcast(hot_keys), "src"))
                pairs = pairs.unionByName(hot_shares.join(hot_ranks, "src").select("dst", "share", "rank"))
            contrib = pairs.select(F.col("dst").alias("id"), (F.col("share") * F.col("rank")).alias("s"),
                                   F.lit(None).cast("double").alias("prev"))
            current = ranks.select("id", F.lit(0.0).alias("s"), F.col("rank").alias("prev"))
            sums = contrib.unionByName(current).groupBy("id").agg(F.sum("s").alias("s"), F.max("prev").alias("prev"))
            ranks = sums.select("id", (F.lit(reset) + F.lit(1 - reset) * F.col("s")).alias("rank"), "prev")
        done += steps
        ranks = cut_lineage(ranks)
        change = ranks.agg(F.max(F.abs(F.col("rank") - F.col("prev")) / F.col("rank"))).first()[0]
        if change is not None and change < tol:
            return ranks.select("id", "rank")
    raise NotConverged(f"PageRank change still above {tol} after {max_iter} iterations")


# -- triangles ------------------------------------------------------------------------

def triangle_counts(edges: DataFrame) -> DataFrame:
    """Triangles through each vertex of the undirected simple graph (0 if none).

    Edges are oriented from the lower-degree end to the higher-degree end (ties
    by id), so no vertex has more than sqrt(2m) out-neighbours and they fit in
    one row. Each vertex sends every out-neighbour the list of those that rank
    above it; what that list shares with the neighbour's own closes a triangle.
    A pair of neighbours is thus one number in a shuffled list, not a row.
    """
    und = cut_lineage(undirected_simple(edges))
    deg = und.select(F.explode(F.array("lo", "hi")).alias("id")).groupBy("id").agg(F.count(F.lit(1)).alias("d"))
    dl = deg.withColumnRenamed("id", "lo").withColumnRenamed("d", "dl")
    dh = deg.withColumnRenamed("id", "hi").withColumnRenamed("d", "dh")
    low, high = F.struct(F.col("dl").alias("d"), F.col("lo").alias("id")), F.struct(F.col("dh").alias("d"), F.col("hi").alias("id"))
    oriented = und.join(dl, "lo").join(dh, "hi").select(F.least(low, high)["id"].alias("u"), F.greatest(low, high).alias("v"))
    out = cut_lineage(oriented.groupBy("u").agg(F.sort_array(F.collect_list("v"))["id"].alias("out")))
    asked = (out.select("u", "out", F.posexplode("out").alias("i", "v"))
             .select("u", "v", F.slice("out", F.col("i") + 2, F.size("out")).alias("above")).where(F.size("above") > 0))
    closed = (asked.join(out.withColumnsRenamed({"u": "v", "out": "own"}), "v")
              .select("u", "v", F.explode(F.array_intersect("above", "own")).alias("w")))
    per_vertex = (closed.select(F.explode(F.array("u", "v", "w")).alias("id"))
                  .groupBy("id").agg(F.count(F.lit(1)).alias("triangles")))
    return (vertices_of(edges).join(per_vertex, "id", "left")
            .select("id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")))


def persist_edges(edges: DataFrame) -> DataFrame:
    """Keep a parsed edge table in memory and on disk while several jobs use it."""
    return edges.persist(StorageLevel.MEMORY_AND_DISK)


# -- property graphs ---------------------------------------------------------------

def graph_build(vertices: DataFrame, edges: DataFrame, defaults: dict) -> tuple[DataFrame, DataFrame]:
    """A property graph whose vertex table covers every edge endpoint.

    Endpoints without a vertex row get the ``defaults`` attributes; the edge
    table is returned unchanged.
    """
    ids = vertices.select("id").unionByName(vertices_of(edges)).distinct()
    full = ids.join(vertices.withColumn("_known", F.lit(True)), "id", "left")
    filled = {c: F.when(F.col("_known").isNull(), F.lit(v)).otherwise(F.col(c)) for c, v in defaults.items()}
    return full.withColumns(filled).drop("_known"), edges


def graph_from_interactions(df: DataFrame, src: dict, dst: dict, edge_cols: list[str],
                            order: str) -> tuple[DataFrame, DataFrame]:
    """Vertices and edges from interaction rows: each row names two vertices and one edge.

    ``src`` and ``dst`` map vertex attribute names to the row's columns and
    must include ``id``. A vertex named by several rows takes its attributes
    from the row with the largest ``order`` value. Parallel edges stay.
    """
    def side(mapping):
        return df.select(*[F.col(c).alias(a) for a, c in mapping.items()], F.col(order).alias("_o"))
    both = side(src).unionByName(side(dst))
    attrs = [a for a in src if a != "id"]
    picked = both.groupBy("id").agg(F.max_by(F.struct(*attrs), "_o").alias("a")) if attrs else both.select("id")
    vertices = picked.select("id", *[F.col(f"a.{a}").alias(a) for a in attrs]) if attrs else picked.distinct()
    edges = df.select(F.col(src["id"]).alias("src"), F.col(dst["id"]).alias("dst"), *edge_cols)
    return vertices, edges


def graph_triplets(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Each edge with the attributes of both ends, prefixed ``src_`` and ``dst_``."""
    attrs = [c for c in vertices.columns if c != "id"]
    s = vertices.select(F.col("id").alias("src"), *[F.col(a).alias(f"src_{a}") for a in attrs])
    d = vertices.select(F.col("id").alias("dst"), *[F.col(a).alias(f"dst_{a}") for a in attrs])
    return edges.join(s, "src", "left").join(d, "dst", "left")


def subgraph_edges(vertices: DataFrame, edges: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """Keep the edges that pass ``predicate``; every vertex stays."""
    return vertices, edges.where(predicate)


def subgraph_vertices(vertices: DataFrame, edges: DataFrame, predicate) -> tuple[DataFrame, DataFrame]:
    """Keep the vertices that pass ``predicate`` and the edges with both ends kept."""
    kept = vertices.where(predicate)
    ids = kept.select("id")
    e = (edges.join(ids.withColumnRenamed("id", "src"), "src", "left_semi")
         .join(ids.withColumnRenamed("id", "dst"), "dst", "left_semi"))
    return kept, e


def neighbour_aggregate(vertices: DataFrame, edges: DataFrame, value: str, agg: str = "max",
                        towards: str = "dst", name: str | None = None) -> DataFrame:
    """Aggregate a neighbour attribute per vertex.

    ``towards='dst'``: each vertex aggregates over the sources of its in-edges
    (its followers); ``towards='src'``: over the targets of its out-edges.
    Vertices with no such neighbour get no row.
    """
    far = "src" if towards == "dst" else "dst"
    vals = vertices.select(F.col("id").alias(far), F.col(value).alias("_v"))
    fn = {"max": F.max, "min": F.min, "sum": F.sum, "count": F.count}[agg]
    return (edges.select("src", "dst").join(vals, far)
            .groupBy(F.col(towards).alias("id")).agg(fn("_v").alias(name or f"{agg}_{value}")))
