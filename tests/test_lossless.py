"""Inputs shaped like large feeds: wide rows, quoted text, folders of files in any order."""

import os

from pyspark.sql import functions as F

from tessera.operators.graph import graph_build
from tessera.operators.relational import cast_columns, join_positional
from tessera.sources.tables import table_path
from tessera.streaming import posts


def test_positional_join_keeps_wide_rows(spark):
    a = spark.range(400_000).select(F.col("id").alias("a"), F.sha1(F.col("id").cast("string")).alias("more"))
    b = spark.range(400_000).select(F.col("id").alias("b"))
    out = join_positional(a, b, ["a"], ["b"])
    assert out.count() == 400_000 and out.filter("a != b").count() == 0


def test_long_ids_survive_casts(spark):
    df = spark.createDataFrame([("9007199254740993",), ("34.5",), ("x",)], "v string")
    assert [r[0] for r in cast_columns(df, {"v": "bigint"}).collect()] == [9007199254740993, 34, None]


def test_defaults_are_for_missing_vertices_only(spark):
    vertices = spark.createDataFrame([(1, None), (2, "b")], "id long, name string")
    edges = spark.createDataFrame([(1, 3)], "src long, dst long")
    assert {tuple(r) for r in graph_build(vertices, edges, {"name": "?"})[0].collect()} == {(1, None), (2, "b"), (3, "?")}


def test_unsorted_feed_in_a_folder_loses_no_post(spark, tiny_dir, scratch):
    feed = spark.read.parquet(table_path(tiny_dir, "posts"))
    feed.union(feed.limit(20)).orderBy(F.xxhash64("post_id")).repartition(4).write.parquet(table_path(scratch, "posts"))
    posts.run_post_stream(spark, table_path(scratch, "posts"), f"{scratch}/out", max_files_per_trigger=1)
    got = posts.read_output(spark, f"{scratch}/out", "posts")
    assert got.count() == feed.select("post_id").distinct().count() == posts.posts_stream_ingest(spark, scratch).count()
