"""Generic operators on small inputs with known answers, including odd rows."""

import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tessera.functions import numeric, strings
from tessera.functions.json import json_field, json_minify
from tessera.operators import aggregates, graph, ml, relational, udfs
from tests import graph_reference


@pytest.fixture
def sides(spark):
    a = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "k string, a int")
    b = spark.createDataFrame([("A", 1), ("B", 2), ("D", 4)], "k string, b int")
    return a, b


def test_join_counts(spark, sides):
    a, b = sides
    assert a.join(b, "k", "inner").count() == 2
    assert a.join(b, "k", "left").count() == 3
    assert a.join(b, "k", "right").count() == 3
    full = relational.join_full_keys(a, b, "k")
    assert full.count() == 4 and full.where("a_key IS NULL OR b_key IS NULL").count() == 2
    assert a.join(b, "k", "left_semi").count() == 2
    assert relational.join_anti(a, b, "k").collect()[0]["k"] == "C"


def test_set_operations(spark):
    x = spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "k string, v int")
    y = spark.createDataFrame([("A", 1), ("B", 2), ("D", 4)], "k string, v int")
    assert sorted(r[0] for r in relational.set_intersect(x, y).collect()) == ["A", "B"]
    assert [r[0] for r in relational.set_except(x, y).collect()] == ["C"]
    assert [r[0] for r in relational.set_except(y, x).collect()] == ["D"]
    assert relational.set_union_all(x, y).count() == 6


def test_hypotenuse_and_math(spark):
    df = spark.createDataFrame([(3, 4), (5, 12), (7, 24), (9, 40), (11, 60), (13, 84)], "x int, y int")
    got = [r[0] for r in df.select(numeric.hypotenuse("x", "y")).collect()]
    assert got == [5.0, 13.0, 25.0, 41.0, 61.0, 85.0]
    vals = spark.createDataFrame([(0.0,), (-1.0,), (None,), (math.e,)], "x double").select(
        numeric.safe_ln("x"), numeric.safe_sqrt("x"), numeric.safe_log1p("x")).collect()
    assert vals[0][0] is None and vals[1][1] is None and vals[1][2] is None and vals[2][0] is None
    assert math.isclose(vals[3][0], 1.0)


def test_bucket_toward_zero(spark):
    df = spark.createDataFrame([(37,), (-7,), (-13,), (None,)], "q int")
    assert [r[0] for r in df.select(numeric.bucket_toward_zero("q")).collect()] == [30, 0, -10, None]


def test_bands_first_match_wins(spark):
    df = spark.createDataFrame([(50.0,), (100.0,), (150.0,), (300.0,), (301.0,), (None,)], "f double")
    assert [r[0] for r in df.select(relational.band("f", (100, 200, 300))).collect()] == [1, 1, 2, 3, 4, 4]


def test_casts_go_through_double(spark):
    df = spark.createDataFrame([("34.5",), ("x",), (None,), ("7",)], "s string")
    got = [r[0] for r in relational.cast_columns(df, {"s": "int"}).collect()]
    assert got == [34, None, None, 7]
    assert [r[0] for r in relational.cast_or_default(df, "s", 0.0).collect()] == [34.5, 0.0, 0.0, 7.0]


def test_drop_and_fill_nulls(spark):
    df = spark.createDataFrame([(1, 2.0), (None, 3.0), (3, float("nan"))], "a int, b double")
    kept, dropped = relational.drop_nulls(df)
    assert kept.count() == 1 and df.agg(dropped).first()[0] == 2
    assert relational.fill_nulls(df, 0).where("a IS NULL").count() == 0


def test_count_containing_is_case_sensitive(spark):
    # Made-up lines for the test.
    lines = spark.createDataFrame([("the data",), ("The end",), ("and the and",)], "line string")
    got = {r["needle"]: r["lines"] for r in relational.count_containing(lines, "line", ["the", "and", "data"]).collect()}
    assert got == {"the": 2, "and": 1, "data": 1}


def test_positional_join_and_row_index(spark):
    a = spark.range(0, 50).withColumn("x", F.col("id") * 2)
    b = spark.range(100, 150).withColumnRenamed("id", "y")
    paired = relational.join_positional(a, b, ["x"], ["y"]).collect()
    assert len(paired) == 50 and all(r["y"] - 100 == r["x"] // 2 for r in paired)


def test_self_pairs(spark):
    df = spark.createDataFrame([(1, "a"), (1, "b"), (1, "c"), (2, "a")], "k int, item string")
    assert relational.join_self_pairs(df, "k", "item").count() == 3


def test_top_k_and_argmax(spark):
    df = spark.createDataFrame([(1, 5.0), (2, 7.0), (3, 7.0), (4, 1.0)], "id int, score double")
    top = relational.top_k(df, [F.desc("score"), F.asc("id")], 2).collect()
    assert [(r["rank"], r["id"]) for r in top] == [(1, 2), (2, 3)]
    assert aggregates.agg_argmax(df, "id", "score").first()["id"] == 3


def test_aggregates(spark):
    df = spark.createDataFrame([(18, 10), (18, 13), (19, 5), (19, None)], "age int, friends int")
    got = {r["age"]: r["avg_int"] for r in aggregates.agg_integer_avg(df, "age", "friends").collect()}
    assert got == {18: 11, 19: 5}
    assert aggregates.agg_fold(df.where("age > 99"), "friends").first()[0] == 0
    members = aggregates.agg_collect(df, "age", "friends").orderBy("age").collect()
    assert members[0]["members"] == [10, 13] and members[1]["members_count"] == 1


def test_describe_and_correlations(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 7.0), (4.0, 7.0)], "x double, y double")
    d = {r["measure"]: r for r in aggregates.stat_describe(df, ["x"]).collect()}
    assert d["x"]["count"] == 4 and math.isclose(d["x"]["stddev"], 1.2909944487358056)
    c = aggregates.stat_correlations(df, "x", "y").first()
    assert math.isclose(c["spearman"], 0.9486832980505138) and c["n"] == 4
    const = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "x double, y double")
    assert aggregates.stat_correlations(const, "x", "y").first()["pearson"] is None


def test_crosstab_fills_zeros(spark):
    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), ("b", 9)], "c string, s int")
    rows = {r[0]: r for r in aggregates.stat_crosstab(df, "c", "s", [1, 2, 3]).collect()}
    assert (rows["a"]["1"], rows["a"]["3"], rows["b"]["3"], rows["b"]["1"]) == (1, 0, 1, 0)


def test_strings(spark):
    # Made-up words for the test.
    df = spark.createDataFrame([("  Word,.",), ("it’s",), ("ALFKI ",)], "w string")
    got = [r[0] for r in df.select(strings.normalize_word("w")).collect()]
    assert got == ["word,", "it's", "alfki"]
    assert df.select(strings.clean_code("w")).collect()[2][0] == "ALFKI"
    assert df.select(strings.suffix("w", 2)).collect()[1][0] == "’s"


def test_json_helpers(spark):
    df = spark.createDataFrame([("[1, 2, 3]",), ('{"a": {"b": 2.5}}',)], "j string")
    assert df.select(json_minify(F.col("j"))).collect()[0][0] == "[1,2,3]"
    assert df.select(json_field(F.col("j"), "$.a.b", "double")).collect()[1][0] == 2.5


def test_arrays(spark):
    df = spark.createDataFrame([(["1", "2.5", None],), ([],)], "a array<string>")
    rows = df.select(numeric.array_cast_sum("a"), numeric.array_head("a"), numeric.array_last("a"),
                     F.size(numeric.array_tail("a"))).collect()
    assert rows[0][0] == 3.5 and rows[0][1] == "1" and rows[0][2] is None and rows[0][3] == 2
    assert rows[1][0] == 0.0 and rows[1][1] is None and rows[1][3] == 0


def small_graph():
    """Ages of 16 vertices in two separate halves, and random weighted edges inside each half."""
    rng = random.Random(11)
    ages = {v: rng.randrange(5, 90) for v in range(16)}
    pairs = {(a, b) for half in (range(8), range(8, 16)) for a in half for b in half if a != b and rng.random() < 0.22}
    return ages, {pair: rng.randrange(1, 10) for pair in sorted(pairs)}


@pytest.fixture
def people(spark):
    ages, weights = small_graph()
    v = spark.createDataFrame(list(ages.items()), "id long, age int")
    e = spark.createDataFrame([(a, b, w) for (a, b), w in weights.items()], "src long, dst long, weight long")
    return v, e


def test_graph_operators_match_plain_python(people):
    v, e = people
    ages, weights = small_graph()
    edges = list(weights)
    ids = graph_reference.vertices(edges)
    deg = {r["id"]: (r["in_degree"], r["out_degree"]) for r in graph.degrees(e.drop("weight")).collect()}
    assert deg == {x: (sum(b == x for _, b in edges), sum(a == x for a, _ in edges)) for x in ids}
    start = edges[0][0]
    reached, _ = graph.bfs_levels(e, start, 10)
    assert {r["id"]: r["hops"] for r in reached.collect()} == graph_reference.bfs(edges, start, 10)
    assert {r["id"]: r["component"] for r in graph.connected_components(e).collect()} == graph_reference.weak_components(edges)
    assert {r["id"]: r["component"] for r in graph.strong_components(e).collect()} == graph_reference.strong_components(edges)
    near = {x: {b if a == x else a for a, b in edges if x in (a, b)} for x in ids}
    want = {x: sum(len(near[x] & near[y]) for y in near[x]) // 2 for x in ids}
    found = {r["id"]: r["triangles"] for r in graph.triangle_counts(e).collect()}
    assert any(want.values()) and {x: found.get(x, 0) for x in ids} == want
    oldest = {r["id"]: r["max_age"] for r in graph.neighbour_aggregate(v, e, "age", "max", "dst").collect()}
    assert oldest == {x: max(ages[a] for a, b in edges if b == x) for x in {b for _, b in edges}}
    youngest = {r["id"]: r["min_age"] for r in graph.neighbour_aggregate(v, e, "age", "min", "src").collect()}
    assert youngest == {x: min(ages[b] for a, b in edges if a == x) for x in {a for a, _ in edges}}
    assert graph.subgraph_edges(v, e, F.col("weight") > 4)[1].count() == sum(w > 4 for w in weights.values())
    kept_v, kept_e = graph.subgraph_vertices(v, e, F.col("age") >= 30)
    assert {r["id"] for r in kept_v.collect()} == {x for x, age in ages.items() if age >= 30}
    assert kept_e.count() == sum(ages[a] >= 30 and ages[b] >= 30 for a, b in edges)
    triplets = {(r["src"], r["dst"]): (r["src_age"], r["dst_age"]) for r in graph.graph_triplets(v, e).collect()}
    assert triplets == {(a, b): (ages[a], ages[b]) for a, b in edges}


def test_graph_build_fills_defaults(people):
    v, e = people
    ids = graph_reference.vertices(small_graph()[1])
    full, _ = graph.graph_build(v.where("id <= 3"), e, {"age": 0})
    assert full.count() == len(ids | {0, 1, 2, 3}) and full.where("age = 0").count() == len(ids - {0, 1, 2, 3})


def test_regression_through_origin_and_with_intercept(spark):
    df = spark.createDataFrame([(0.0, 0.0), (10.0, 9.0), (20.0, 22.0), (30.0, 32.0)], "x double, y double")
    origin = ml.linear_regression(df, ["x"], "y", intercept=False)
    assert math.isclose(origin.coefficients[0], 1.06428571429, rel_tol=1e-9)
    full = ml.linear_regression(df, ["x"], "y", intercept=True)
    assert math.isclose(full.coefficients[0], 1.09, rel_tol=1e-9) and math.isclose(full.intercept, -0.6, rel_tol=1e-9)


CLUSTER_POINTS = {
    "A": [(4, 10), (7, 10), (4, 8), (6, 8), (5, 11)],
    "B": [(2, 2), (5, 2), (3, 4), (4, 3)],
    "C": [(12, 3), (9, 3), (11, 4), (10, 5), (12, 6), (13, 5), (10, 3), (10, 6)],
    "D": [(12, 12), (15, 14), (14, 16), (14, 14)],
}


def test_kmeans_recovers_planted_groups(spark):
    rows = [(i, g, float(x), float(y)) for i, (g, (x, y)) in
            enumerate((g, p) for g, ps in CLUSTER_POINTS.items() for p in ps)]
    df = spark.createDataFrame(rows, "id long, g string, x double, y double")
    assigned, centres, _ = ml.kmeans(df, "id", ["x", "y"], 4)
    groups = assigned.join(df.select("id", "g"), "id").groupBy("cluster").agg(
        F.collect_set("g").alias("gs")).collect()
    assert sorted(tuple(r["gs"]) for r in groups) == [("A",), ("B",), ("C",), ("D",)]
    two, _, _ = ml.kmeans(df, "id", ["x", "y"], 2)
    sizes = sorted(r["count"] for r in two.groupBy("cluster").count().collect())
    assert sizes == [4, 17]
    cost = ml.cluster_cost(df, ["x", "y"], centres).first()
    assert cost["points"] == 21 and cost["sum_distance"] <= math.sqrt(21 * cost["sum_squared"]) + 1e-9


def test_classification_metrics_weighted(spark):
    df = spark.createDataFrame([(1.0, 1.0), (1.0, 0.0), (0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    m = ml.classification_metrics(df).first()
    assert m["accuracy"] == 0.75 and math.isclose(m["weighted_recall"], 0.75)
    assert math.isclose(m["weighted_precision"], (2 / 3 * 2 + 1.0 * 2) / 4)


def test_hash_split_is_stable(spark):
    df = spark.range(0, 20000)
    a = ml.hash_split(df, "id", (0.9, 0.1), seed=7)
    share = a.where("split = 'test'").count() / 20000
    assert abs(share - 0.1) < 0.01
    assert a.exceptAll(ml.hash_split(df.repartition(3), "id", (0.9, 0.1), seed=7)).count() == 0


def test_udf_surface(spark):
    df = spark.createDataFrame([(1, "a b"), (1, "c"), (2, "d e f")], "k int, s string")
    up = udfs.udf_scalar(df, lambda s: s.upper(), "string", ["s"], "u")
    assert [r["u"] for r in up.orderBy("s").collect()] == ["A B", "C", "D E F"]
    udfs.udf_sql_registered(spark, "word_len", lambda s: len(s), "int")
    assert spark.sql("SELECT word_len('abc')").first()[0] == 3

    def count_words(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"k": [pdf["k"].iloc[0]], "n": [int(pdf["s"].str.split().str.len().sum())]})
    grouped = {r["k"]: r["n"] for r in udfs.udf_group_reduce(df, ["k"], count_words, "k int, n long").collect()}
    assert grouped == {1: 3, 2: 3}
    flat = udfs.udf_flat_map(df, lambda s: [(w,) for w in s.split()], "word string", ["s"])
    assert flat.count() == 6

    def add_len(batches):
        for pdf in batches:
            yield pdf.assign(n=pdf["s"].str.len())
    assert sum(r["n"] for r in udfs.udf_map_batches(df, add_len, "k int, s string, n long").collect()) == 9


def test_views(spark):
    df = spark.createDataFrame([(1, "WA"), (2, "OR")], "id int, state string")
    assert relational.sql_temp_view(df, "staff", "SELECT id FROM staff WHERE state = 'WA'").count() == 1
    g = relational.sql_global_view(df, "staff_g", "SELECT count(*) FROM global_temp.staff_g")
    assert g.first()[0] == 2


def test_threshold_split(spark):
    df = spark.createDataFrame([(1.0,), (5.0,), (None,)], "x double")
    got = sorted((r["x"], r["split"]) for r in ml.split_threshold(df, "x", 1.0).collect())
    assert got == [(1.0, "train"), (5.0, "test")]


def test_graph_from_interactions_keeps_parallel_edges(spark):
    # Made-up interaction rows for the test: two rows name vertex 1 with different attributes.
    rows = [(1, "ann", 2, "bob", "x", 1), (1, "ann2", 3, "cy", "y", 2), (1, "ann", 2, "bob", "z", 0)]
    df = spark.createDataFrame(rows, "s long, sn string, d long, dn string, kind string, t long")
    v, e = graph.graph_from_interactions(df, {"id": "s", "name": "sn"}, {"id": "d", "name": "dn"}, ["kind"], "t")
    names = {r["id"]: r["name"] for r in v.collect()}
    assert names == {1: "ann2", 2: "bob", 3: "cy"}
    assert e.count() == 3 and e.where("src = 1 AND dst = 2").count() == 2
