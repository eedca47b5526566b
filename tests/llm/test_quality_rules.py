"""Quality rules against a plain Python count of the same statistics."""

import re
from collections import Counter

from tessera.llm import quality_rules as rules

LONG = " ".join(f"w{i % 700}x{i // 700}" for i in range(4000))
# made up for the test
TEXTS = [None, "", "   \n\t ", "one", "a b c d e a b c d e", "the the the the the the the", "x\n\nx\n x\nx\n",
         "a b c d e f\na b c d e f", "é \x0b ü\x1cz # $a% 𝒳𝒴", LONG, LONG + " " + LONG[:200], "a b c d e " * 3 + "q r s a b c d e",
         "the cat and the dog of the house is in the garden with a ball that was red for it and to be",
         "the cat and the dog of the house is in the garden with a ball that was red for it and to be"]


def expected(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    hit = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit))


def check(df, texts):
    got = {r["doc_id"]: r for r in df.collect()}
    assert len(got) == len(texts)
    for i, text in texts.items():
        want = expected(text)
        assert tuple(got[i][c] for c in rules.STATISTICS[:5]) == want, text
        n, repeated = want[0], want[4]
        assert got[i]["base_failed"] == (n < 10 or 100 * repeated > 20 * n)
        assert not (got[i]["base_failed"] and got[i]["kept"])


def test_statistics_of_odd_texts(spark, scratch):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id long, text string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    out = rules.judge_documents(spark, scratch)
    check(out, dict(enumerate(TEXTS)))
    kept = {r["doc_id"] for r in out.filter("kept").collect()}
    assert {12, 13} <= kept and not kept & {0, 1, 2, 3, 4, 5}


def test_statistics_of_a_corpus(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    check(rules.judge_documents(spark, small_dir), {r["doc_id"]: r["text"] for r in docs.collect()})


def test_keeping_leaves_columns_alone(spark):
    docs = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int, _words string")
    kept = rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert [r["n_words"] for r in kept.orderBy("doc_id").collect()][-2:] == [12, 13]
    assert rules.keep_good(docs.limit(0)).count() == 0
