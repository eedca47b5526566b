"""Character-graph jobs against DuckDB reference SQL and brute-force Python answers."""

import itertools
import math

import pytest
from hypothesis import given, settings, strategies as st

from tessera.operators import graph
from tessera.plans import characters
from tests import graph_reference as ref
from tests.conftest import assert_matches_sql, shuffled_rows

JOBS = [
    (characters.appearance_line_audit, characters.APPEARANCE_LINE_AUDIT_SQL, False),
    (characters.graph_size, characters.GRAPH_SIZE_SQL, False),
    (characters.most_popular_character, characters.MOST_POPULAR_CHARACTER_SQL, False),
    (characters.character_degrees, characters.CHARACTER_DEGREES_SQL, False),
    (characters.top_degree_characters, characters.TOP_DEGREE_CHARACTERS_SQL, True),
    (characters.neighbour_max_degree, characters.NEIGHBOUR_MAX_DEGREE_SQL, False),
    (characters.edges_with_names, characters.EDGES_WITH_NAMES_SQL, False),
    (characters.strong_ties_subgraph, characters.STRONG_TIES_SUBGRAPH_SQL, False),
    (characters.hop_distances, characters.HOP_DISTANCES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_edges_build_counts_skipped_lines(spark, small_dir, scratch):
    got = characters.appearance_edges_build(spark, small_dir, scratch)
    assert_matches_sql(got, characters.APPEARANCE_EDGES_BUILD_SQL, small_dir)
    audit = spark.read.parquet(f"{scratch}/audit").first()
    assert audit["skipped"] == audit["bad_token"] + audit["empty"] > 0


def test_names_ingest_counts_skipped(spark, odd_dir, scratch):
    names = characters.character_names_ingest(spark, odd_dir, scratch)
    assert_matches_sql(names, characters.CHARACTER_NAMES_INGEST_SQL, odd_dir)
    audit = spark.read.parquet(f"{scratch}/audit").first()
    assert audit["skipped"] > 0 and audit["lines"] == audit["parsed"] + audit["skipped"]


def test_components_match_union_find(spark, small_dir):
    expected = ref.weak_components(ref.table_edges(small_dir))
    got = {r[0]: r[1] for r in characters.connected_components(spark, small_dir).collect()}
    assert got == expected
    sizes = characters.component_sizes(spark, small_dir).collect()
    assert sum(r["size"] for r in sizes) == len(expected)
    assert [r["size"] for r in sizes] == sorted((r["size"] for r in sizes), reverse=True)


def test_strong_components_match_tarjan(spark, small_dir):
    expected = ref.strong_components(ref.table_edges(small_dir))
    got = {r[0]: r[1] for r in characters.strong_components(spark, small_dir).collect()}
    assert got == expected


def test_strong_components_say_when_not_final(spark):
    # A directed chain 1 -> 2 -> ... with one cycle needs more than one round.
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 4)], "src long, dst long")
    with pytest.raises(graph.NotConverged):
        graph.strong_components(e, max_iter=1)


def test_triangles_match_brute_force(spark, small_dir):
    expected = ref.triangles(ref.table_edges(small_dir))
    got = {r[0]: r[1] for r in characters.triangle_counts(spark, small_dir).collect()}
    assert got == expected


def test_triangles_shuffle_fewer_rows_than_pairs_of_neighbours(spark, no_broadcast):
    """Among 60 vertices that are all joined there are 34,220 triangles, and as many pairs to look up."""
    edges = spark.createDataFrame(list(itertools.combinations(range(60), 2)), "src long, dst long")
    found = graph.triangle_counts(edges)
    assert shuffled_rows(found) < 34_220 / 3
    assert {r["id"]: r["triangles"] for r in found.collect()} == {v: 59 * 58 // 2 for v in range(60)}


def test_triangles_ignore_direction_loops_copies_and_missing_ends(spark, no_broadcast):
    rows = [(1, 2), (2, 1), (2, 3), (3, 1), (3, 1), (1, 1), (4, 4), (None, 2), (3, None), (3, 5)]
    found = graph.triangle_counts(spark.createDataFrame(rows, "src long, dst long")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, 1), (2, 1), (3, 1), (4, 0), (5, 0), (None, 0)], key=str)
    assert graph.triangle_counts(spark.createDataFrame([], "src long, dst long")).count() == 0


def test_pagerank_matches_power_iteration(spark, small_dir):
    expected = ref.pagerank(ref.table_edges(small_dir))
    top = characters.character_pagerank_top(spark, small_dir).collect()
    assert [r["position"] for r in top] == list(range(1, 11))
    want = sorted(expected.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    assert [r["character_id"] for r in top] == [k for k, _ in want]
    for r in top:
        assert math.isclose(r["rank"], expected[r["character_id"]], rel_tol=1e-3)


def test_separation_and_hops_match_bfs(spark, small_dir):
    e = ref.table_edges(small_dir)
    dist = ref.bfs(e, 1, 10)
    row = characters.degrees_of_separation(spark, small_dir, 1, 14, 10).first()
    assert row["level"] == dist.get(14)
    if row["level"]:
        before = {v for v, d in dist.items() if d == row["level"] - 1}
        assert row["hit_count"] == sum(1 for a, b in e if b == 14 and a in before)
    same = characters.degrees_of_separation(spark, small_dir, 5, 5, 10).first()
    assert (same["level"], same["hit_count"]) == (0, 0)


edge_lists = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 12)), min_size=1, max_size=30)


@settings(max_examples=8, deadline=None)
@given(edge_lists)
def test_random_graphs_against_brute_force(spark, edges):
    df = spark.createDataFrame(edges, "src long, dst long")
    cc = {r[0]: r[1] for r in graph.connected_components(df).collect()}
    assert cc == ref.weak_components(edges)
    scc = {r[0]: r[1] for r in graph.strong_components(df, max_iter=50).collect()}
    assert scc == ref.strong_components(edges)
    tri = {r[0]: r[1] for r in graph.triangle_counts(df).collect()}
    assert tri == ref.triangles(edges)
