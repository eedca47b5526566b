"""Structured Streaming over the post feed: ingest, hashtags and sliding counts.

One streaming query does the stateful work: it reads post files as they
arrive, drops redelivered posts (a copy repeats every column, arrival time
included, and arrival time never decreases, so a watermark on it bounds the
de-duplication state without ever letting a copy through), and in
``foreachBatch`` writes three tables, each batch into its own folder keyed
by the batch id, so a replayed batch overwrites itself (exactly once):

* ``posts``          - the distinct posts;
* ``tags``           - one row per hashtag occurrence;
* ``second_counts``  - occurrences per (event-time second, tag) in the batch.

Sliding 300-second windows every second are then derived from the
per-second counts by a sweep over the seconds at which a tag's count changes:
each count is added at its first window and taken away after its last. A late
post only adds a per-second row, so it is counted in every window it belongs to however late
it arrives, and no window state has to be held open for it.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators.relational import top_k_per_group
from tessera.session import shared_path
from tessera.sources.tables import SCHEMAS, table_path


def post_stream(spark: SparkSession, source_dir: str, file_glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Posts arriving as Parquet files in ``source_dir``, read with the declared schema."""
    reader = (spark.readStream.schema(SCHEMAS["posts"]).option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source_dir)


def distinct_posts(posts: DataFrame) -> DataFrame:
    """Drop redelivered posts: one row per post id.

    Files may arrive in any order, so no watermark bounds the state: it keeps the
    ids of all posts, and a post is never taken for a late one and lost.
    """
    return posts.dropDuplicates(["post_id"])


def hashtags(posts: DataFrame) -> DataFrame:
    """One row per hashtag occurrence: tokens of a single-space split that start with '#'.

    Case and trailing punctuation stay, a bare '#' is a tag, and ``position``
    is the token's 0-based index in the split.
    """
    tokens = posts.select("post_id", "created_at", F.posexplode(F.split("text", " ", -1)).alias("position", "tag"))
    return tokens.where(F.col("tag").startswith("#")).select(
        "post_id", F.col("position").cast("int").alias("position"), "created_at", "tag")


def second_counts(tags: DataFrame) -> DataFrame:
    """Occurrences per event-time second and tag."""
    sec = F.unix_seconds(F.col("created_at"))
    return tags.groupBy(sec.alias("second"), "tag").agg(F.count(F.lit(1)).alias("n"))


def sliding_counts(per_second: DataFrame, length: int = 300, slide: int = 1) -> DataFrame:
    """Counts per window ``[start, start + length)`` for every start that is a multiple of ``slide``.

    Each count of a second and tag is added at the first window that holds the
    second and taken away after the last one, so it is shuffled as two rows. Time
    is cut into blocks as long as a window, and a tag is swept in each block on its
    own: what leaves in a block without having come in it was there from its start.
    Only windows with a positive count appear.
    """
    span = -(-length // slide) * slide
    second = F.col("second")
    first = second - length + slide - F.pmod(second - length, F.lit(slide))
    end = second - F.pmod(second, F.lit(slide)) + slide
    block = lambda at: at - F.pmod(at, F.lit(span))
    stays = block(first) != block(end)
    change = lambda at, n, carried: F.struct(block(at).alias("block"), at.alias("at"), n.alias("change"), carried.alias("carried"))
    zero = F.lit(0).cast("bigint")
    changes = (per_second.where(first < end)
               .select("tag", F.explode(F.array(change(first, F.col("n"), zero), change(end, -F.col("n"), F.when(stays, F.col("n")).otherwise(zero)))).alias("c"))
               .groupBy("tag", "c.block", "c.at").agg(F.sum("c.change").alias("change"), F.sum("c.carried").alias("carried")))
    whole = Window.partitionBy("tag", "block")
    sweep = whole.orderBy("at")
    swept = changes.select(
        "tag", "block", "at", F.sum("carried").over(whole).alias("base"), F.sum("change").over(sweep).alias("change"),
        F.lead("at").over(sweep).alias("next"), F.row_number().over(sweep).alias("place"))
    run = lambda start, stop, n: F.struct(start.alias("start"), stop.alias("stop"), n.alias("tag_count"))
    runs = F.array(run(F.col("at"), F.coalesce("next", F.col("block") + span), F.col("base") + F.col("change")),
                   run(F.col("block"), F.when(F.col("place") == 1, F.col("at")).otherwise(F.col("block")), F.col("base")))
    return (swept.select("tag", F.explode(runs).alias("r")).where("r.tag_count > 0 and r.start < r.stop")
            .select("tag", "r.tag_count", F.explode(F.sequence("r.start", F.col("r.stop") - slide, F.lit(slide).cast("bigint"))).alias("start"))
            .select(F.timestamp_seconds("start").alias("window_start"),
                    F.timestamp_seconds(F.col("start") + length).alias("window_end"), "tag", "tag_count"))


def trending(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` leading tags of each window (ties by tag), ranked 1..k."""
    top = top_k_per_group(counts, ["window_start"], [F.desc("tag_count"), F.asc("tag")], k)
    return top.select("window_start", "rank", "tag", "tag_count")


# -- the streaming job -----------------------------------------------------------

def _write_batch(out: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            folder = f"batch={batch_id}"
            batch.write.mode("overwrite").parquet(f"{out}/posts/{folder}")
            tags = hashtags(batch)
            tags.write.mode("overwrite").parquet(f"{out}/tags/{folder}")
            second_counts(tags).write.mode("overwrite").parquet(f"{out}/second_counts/{folder}")
        finally:
            batch.unpersist()
    return write


def run_post_stream(spark: SparkSession, source_dir: str, out: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> None:
    """Process every post file currently in ``source_dir`` and stop.

    State and progress live in ``<out>/checkpoint``; a later run resumes from
    it and reads only files it has not seen.
    """
    stream = distinct_posts(post_stream(spark, source_dir, file_glob, max_files_per_trigger))
    query = (stream.writeStream.foreachBatch(_write_batch(out))
             .option("checkpointLocation", f"{out}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _empty(spark: SparkSession, ddl: str) -> DataFrame:
    return spark.createDataFrame([], ddl)


def read_output(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table written by the streaming job (all batches so far)."""
    ddl = {"posts": "post_id long, created_at timestamp, ingested_at timestamp, user_id long, lang string, text string",
           "tags": "post_id long, position int, created_at timestamp, tag string",
           "second_counts": "second long, tag string, n long"}[table]
    try:
        return spark.read.schema(ddl).parquet(f"{out}/{table}")
    except AnalysisException:
        return _empty(spark, ddl)


def _ingested(spark: SparkSession, tables_dir: str) -> str:
    """Run the stream over the feed table into a new run folder and return that folder.

    Each call starts from an empty checkpoint, so its result reflects exactly
    the feed and this code; a long-running deployment passes its own stable
    folder to ``run_post_stream`` and resumes from it instead.
    """
    out = shared_path(spark, "post_stream", uuid.uuid4().hex)
    # as a pattern, the path may name one file as well as a folder of files
    run_post_stream(spark, table_path(tables_dir, "posts").removesuffix("t") + "[t]", out)
    return out


# -- queries over the feed ----------------------------------------------------------

def posts_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The distinct posts appended by the stream, one row per post id."""
    out = _ingested(spark, tables_dir)
    return read_output(spark, out, "posts").select("post_id", "created_at", "ingested_at", "user_id", "lang", "text")


def hashtag_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = _ingested(spark, tables_dir)
    return read_output(spark, out, "tags").select("post_id", "position", "created_at", "tag")


def hashtag_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and distinct posts per tag over the whole feed, most frequent first."""
    tags = read_output(spark, _ingested(spark, tables_dir), "tags")
    return (tags.groupBy("tag").agg(F.count(F.lit(1)).alias("tag_count"), F.count_distinct("post_id").alias("posts"))
            .orderBy(F.desc("tag_count"), F.asc("tag")))


def hashtag_sliding_counts(spark: SparkSession, tables_dir: str, length: int = 300, slide: int = 1) -> DataFrame:
    per_second = read_output(spark, _ingested(spark, tables_dir), "second_counts")
    return sliding_counts(per_second, length, slide)


def trending_hashtags(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Leading tags of every window. The stream has read all available posts first, so every
    window is final when it is ranked."""
    return trending(hashtag_sliding_counts(spark, tables_dir), k)


# -- reference SQL (DuckDB) ----------------------------------------------------------

POSTS_SQL = """
p AS (SELECT DISTINCT post_id, created_at, ingested_at, user_id, lang, text FROM posts),
t AS (
  SELECT post_id, created_at, CAST(generate_subscripts(string_split(text, ' '), 1) - 1 AS INTEGER) AS position,
         unnest(string_split(text, ' ')) AS tag
  FROM p
),
tags AS (SELECT * FROM t WHERE starts_with(tag, '#'))"""

POSTS_STREAM_INGEST_SQL = "WITH " + POSTS_SQL + """
SELECT post_id, created_at, ingested_at, user_id, lang, text FROM p"""

HASHTAG_EXTRACT_SQL = "WITH " + POSTS_SQL + """
SELECT post_id, position, created_at, tag FROM tags"""

HASHTAG_COUNTS_SQL = "WITH " + POSTS_SQL + """
SELECT tag, CAST(COUNT(*) AS BIGINT) AS tag_count, CAST(COUNT(DISTINCT post_id) AS BIGINT) AS posts
FROM tags GROUP BY tag ORDER BY tag_count DESC, tag"""

HASHTAG_SLIDING_COUNTS_SQL = "WITH " + POSTS_SQL + """,
s AS (SELECT CAST(epoch(created_at) AS BIGINT) AS sec, tag FROM tags),
w AS (SELECT unnest(range(sec - 299, sec + 1)) AS start, tag FROM s)
SELECT make_timestamptz(start * 1000000) AS window_start, make_timestamptz((start + 300) * 1000000) AS window_end,
       tag, CAST(COUNT(*) AS BIGINT) AS tag_count
FROM w GROUP BY start, tag"""

TRENDING_HASHTAGS_SQL = "WITH " + POSTS_SQL + """,
s AS (SELECT CAST(epoch(created_at) AS BIGINT) AS sec, tag FROM tags),
w AS (SELECT unnest(range(sec - 299, sec + 1)) AS start, tag FROM s),
c AS (SELECT start, tag, COUNT(*) AS n FROM w GROUP BY start, tag),
r AS (SELECT start, tag, n, row_number() OVER (PARTITION BY start ORDER BY n DESC, tag) AS rk FROM c)
SELECT make_timestamptz(start * 1000000) AS window_start, CAST(rk AS INTEGER) AS rank, tag,
       CAST(n AS BIGINT) AS tag_count
FROM r WHERE rk <= 10"""
