"""Near-duplicate groups against all pairs, and the alignment against a plain table."""

import itertools
import random
import re

import numpy as np

from pyspark.sql import functions as F

from tessera.llm import near_duplicates as near
from tessera.llm.common import likely_in, stored


def shingle_set(text):
    w = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def invented(rng, n):
    return [f"w{rng.randrange(5000)}" for _ in range(n)]


def test_groups_match_all_pairs(spark, scratch):
    rng = random.Random(3)
    texts = [None, None, "", "a b", "A b", "a b", "Ünd " * 30]
    passage = invented(rng, 40)  # shared by texts that are otherwise different
    for n in (6, 12, 60, 400, 3000):
        base = invented(rng, n)
        texts += [" ".join(base), " ".join(base), " ".join(base).upper()]
        for edits in (1, 2, max(1, n // 60), n // 8):
            copy = base[:]
            for _ in range(edits):
                copy[rng.randrange(len(copy))] = "new"
            texts.append(" ".join(copy))
        texts.append(" ".join(base[3:]))
        texts += [" ".join(passage + invented(rng, 90)) for _ in range(5)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, key string").repartition(5)
    docs.write.parquet(f"{scratch}/documents.parquet")
    got = {r["doc_id"]: r["class_id"] for r in near.duplicate_groups(spark, scratch).collect()}
    sets = [shingle_set(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        union = len(sets[i] | sets[j])
        if (texts[i] or "") == (texts[j] or "") or union and len(sets[i] & sets[j]) >= 0.8 * union:
            parent[max(root(i), root(j))] = min(root(i), root(j))
    assert got == {i: root(i) for i in range(len(texts))}
    kept = near.keep_one(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(got.values()))
    assert near.keep_one(docs.limit(0)).count() == 0


def test_copies_alike_only_through_their_original(spark):
    # made up for the test: each copy has its own 20 edits, so two copies are less than 0.8 alike
    rng = random.Random(5)
    base = invented(rng, 1000)
    texts = [" ".join(base)]
    for i in range(400):
        copy = base[:]
        for k in range(20):
            copy[50 * k + rng.randrange(8, 42)] = f"new{i}x{k}"
        texts.append(" ".join(copy))
    sets = [shingle_set(t) for t in texts]
    assert all(len(sets[0] & s) >= 0.8 * len(sets[0] | s) for s in sets)
    assert all(len(a & b) < 0.8 * len(a | b) for a, b in itertools.combinations(sets[1:60], 2))
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    assert [r["doc_id"] for r in near.keep_one(docs).collect()] == [0]


def test_texts_without_a_partner_stay_where_they_are(spark):
    rows = spark.range(40_000).select(F.md5(F.col("id").cast("string")).alias("key"), "id")
    wanted = stored(rows.filter("id % 10 = 3").select("key"))
    got = [r["id"] for r in likely_in(rows, wanted, "key").select("id").collect()]
    assert len(got) == len(set(got)) < 6_000
    assert {i for i in got if i % 10 == 3} == set(range(3, 40_000, 10))
    assert likely_in(rows, stored(wanted.limit(0)), "key").count() == 0


def test_texts_are_filtered_before_they_are_shuffled(spark):
    texts = stored(spark.range(2_000).select(F.md5(F.col("id").cast("string")).alias("key"), F.col("id").cast("string").alias("text")))
    keys = stored(texts.limit(50).select("key", F.lit(1).alias("weight")))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = near.only_in(texts, keys)
        plan = found._jdf.queryExecution().sparkPlan().toString()
        assert found.columns == ["key", "text"] and found.count() == 50
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert 0 < plan.index("SortMergeJoin") < plan.index("BroadcastHashJoin")  # the outer join comes first


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    for n, m in ((1, 1), (20, 25), (60, 50)):
        a, b = rng.integers(0, 9, n), rng.integers(0, 9, m)
        best = np.zeros((n + 1, m + 1), int)
        for i, j in itertools.product(range(n), range(m)):
            best[i + 1, j + 1] = best[i, j] + 1 if a[i] == b[j] else max(best[i, j + 1], best[i + 1, j])
        assert near.aligned_words(a, b, 100) == best[-1, -1]
        assert near.aligned_words(a, b, 3) <= best[-1, -1]
