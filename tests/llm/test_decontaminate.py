"""Benchmark windows against a brute-force search of every document."""

import hashlib
import re

from tessera.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    doc = words(text)
    hit, found = set(), set()
    for item, item_text in items:
        w = words(item_text)
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n and item is not None else set()
        for i in range(len(doc) - n + 1 if windows else 0):
            if tuple(doc[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item))
    return len(doc), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def check(spark, folder):
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()]
    items = [tuple(r) for r in spark.read.parquet(f"{folder}/benchmark.parquet").select("item_id", "text").collect()]
    got = sorted((tuple(r) for r in decontaminate.contamination_report(spark, folder).collect()), key=str)
    want = sorted(((i, *expected(t, items)) for i, t in docs), key=str)
    assert got == want
    return want


def test_odd_rows(spark, scratch):
    # made up for the test
    passage = "Ten words Make one WINDOW of an item, éclair À now then more words"
    docs = [(1, passage), (1, passage), (2, None), (None, ""), (3, "x " * 50 + passage.upper()), (4, "tiny item!"),
            (5, "a tiny-ITEM here, tiny item"), (6, passage.replace("À", "à")), (7, "..."), (None, "tiny item"), (8, "word " * 3000)]
    items = [(1, passage), (10, passage), (2, "Tiny item"), (3, None), (4, "--"), (None, "a b"), (5, "word " * 12)]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    assert sum(r[5] for r in check(spark, scratch)) == 6


def test_corpus_and_filter(spark, tiny_dir):
    want = check(spark, tiny_dir)
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    kept = decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tiny_dir}/benchmark.parquet"))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(r[0] for r in want if not r[5])


def test_empty_benchmark(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontaminate.remove_contaminated(docs, empty).count() == 1


def test_long_texts_without_a_broadcast(spark, monkeypatch):
    # made up for the test
    item = " ".join(f"item{i}" for i in range(12))
    long = " ".join(f"w{i % 700}" for i in range(20_000))
    docs = spark.createDataFrame([(1, f"{long} {item} {long}"), (1, f"{long} {item} {long}"), (2, long), (3, "Short one!")], "doc_id long, text string")
    benchmark = spark.createDataFrame([("a", item), ("b", "short ONE")], "item_id string, text string")
    monkeypatch.setattr(decontaminate, "MAX_BROADCAST_WINDOWS", 0)
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    spark.conf.set(threshold, "-1")
    try:
        hits = decontaminate.find_hits(docs, benchmark).collect()
        kept = decontaminate.remove_contaminated(docs, benchmark).collect()
    finally:
        spark.conf.unset(threshold)
    assert sorted((len(h["hits"]), h["items"]) for h in hits) == [(1, ["b"]), (3, ["a"])]
    assert [r["doc_id"] for r in kept] == [2]


def test_documents_without_hits_are_not_shuffled(spark, tiny_dir):
    """Also when Spark broadcasts nothing by itself, the keys of documents to drop go to the others."""
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        kept = decontaminate.remove_contaminated(docs, spark.read.parquet(f"{tiny_dir}/benchmark.parquet"))
        plan = kept._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan and "hashpartitioning" not in plan
