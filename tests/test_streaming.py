"""Post stream: reference SQL for every query, and exactly-once results across a stop and restart."""

import random

import pytest
from pyspark.sql import functions as F

from tessera.streaming import posts
from tests.conftest import assert_matches_sql

JOBS = [
    (posts.posts_stream_ingest, posts.POSTS_STREAM_INGEST_SQL, False),
    (posts.hashtag_extract, posts.HASHTAG_EXTRACT_SQL, False),
    (posts.hashtag_counts, posts.HASHTAG_COUNTS_SQL, True),
    (posts.hashtag_sliding_counts, posts.HASHTAG_SLIDING_COUNTS_SQL, False),
    (posts.trending_hashtags, posts.TRENDING_HASHTAGS_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, tiny_dir, job, sql, ordered):
    assert_matches_sql(job(spark, tiny_dir), sql, tiny_dir, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", JOBS[:3], ids=[j[0].__name__ for j in JOBS[:3]])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_restart_neither_loses_nor_repeats(spark, tiny_dir, scratch):
    raw = spark.read.parquet(f"{tiny_dir}/posts.parquet")
    cut = raw.select(F.percentile_approx(F.unix_micros("ingested_at"), 0.5)).first()[0]
    early = raw.where(F.unix_micros("ingested_at") < cut)
    late = raw.where(F.unix_micros("ingested_at") >= cut)
    src, out = f"{scratch}/src", f"{scratch}/out"
    early.coalesce(1).write.parquet(f"{src}/part1")
    posts.run_post_stream(spark, f"{src}/part*", out)
    first = posts.read_output(spark, out, "posts").count()
    # The second delivery repeats one post of the first part, as a redelivery would.
    late.unionByName(early.orderBy(F.desc("ingested_at")).limit(1)).coalesce(1).write.parquet(f"{src}/part2")
    posts.run_post_stream(spark, f"{src}/part*", out)
    ingested = posts.read_output(spark, out, "posts")
    distinct_ids = raw.select("post_id").distinct().count()
    assert first < distinct_ids
    assert ingested.count() == ingested.select("post_id").distinct().count() == distinct_ids
    resumed = posts.sliding_counts(posts.read_output(spark, out, "second_counts"))
    whole = posts.hashtag_sliding_counts(spark, tiny_dir)
    assert resumed.exceptAll(whole).count() == 0 and whole.exceptAll(resumed).count() == 0


def test_hashtag_rules(spark):
    # Made-up posts for the test: mixed case, punctuation, a bare '#', doubled spaces.
    rows = [(1, "a #Lumen, #lumen  # x#y #", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "post_id long, text string, created_at string").withColumn(
        "created_at", F.to_timestamp("created_at"))
    got = [(r["position"], r["tag"]) for r in posts.hashtags(df).orderBy("position").collect()]
    assert got == [(1, "#Lumen,"), (2, "#lumen"), (4, "#"), (6, "#")]


@pytest.mark.parametrize("length,slide", [(5, 1), (6, 2), (7, 3), (2, 5), (1, 1)])
def test_sliding_counts_equal_a_count_of_every_window(spark, length, slide):
    rng = random.Random(length)
    rows = [(rng.randrange(-12, 40), rng.choice("ab"), rng.randrange(1, 4)) for _ in range(40)] + [(90, "b", 1)]
    want = {}
    for second, tag, n in rows:
        for start in range(-60, 120):
            if start % slide == 0 and start <= second < start + length:
                want[start, tag] = want.get((start, tag), 0) + n
    out = posts.sliding_counts(spark.createDataFrame(rows, "second long, tag string, n long"), length, slide)
    got = out.select(F.unix_seconds("window_start").alias("start"), F.unix_seconds("window_end").alias("stop"), "tag", "tag_count").collect()
    assert all(r["stop"] == r["start"] + length for r in got)
    assert len(got) == len(want) and {(r["start"], r["tag"]): r["tag_count"] for r in got} == want
