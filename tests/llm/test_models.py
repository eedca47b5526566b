"""Host trust, languages, perplexity and toxicity on small tables and on held-out documents."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import host_trust, kneser_ney, language, perplexity, toxicity
from tests.conftest import data_root


def test_url_rules_and_spread(spark):
    # made up for the test
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a>' for h in hosts)
    urls = [(1, "http://WWW.Example.com/en/a?b", link("fine.org")), (2, "x://a.example.com/en/", None), (3, "https://b.com/", ""),
            (4, "https://bad.net/fr/1#x", link("b.com")), (5, "https://bad.net/de/1", None), (6, "https://farm.org/?/en/", link("bad.net", "BAD.net")),
            (7, "https://fine.org", None), (8, None, link("bad.net")), (8, "no host", None), (9, "https://notnet/es/", None), (9, "://", "")]
    rows = host_trust.judge(spark.createDataFrame(urls, "page_id long, url string, html string")).collect()
    got = sorted((r["page_id"], r["host"], r["path"], r["rule"] or "", r["verdict"]) for r in rows)
    assert got == [
        (1, "www.example.com", "/en/a", "www.example.com/en/", "allow"), (2, "a.example.com", "/en/", "example.com/en/", "block"),
        (3, "b.com", "/", "com/", "allow"), (4, "bad.net", "/fr/1", "net/fr/", "block"), (5, "bad.net", "/de/1", "", "block"),
        (6, "farm.org", "/", "", "block"), (7, "fine.org", "", "", "allow"), (8, "", "", "", "allow"), (8, "", "", "", "allow"),
        (9, "", "", "", "allow"), (9, "notnet", "/es/", "", "allow")]


def test_probabilities_sum_to_one():
    counts = np.bincount(kneser_ney.grams(np.array([1, 2, 3, 1, 2, 4, 0, 1, 2, 3, 5] * 9)), minlength=kneser_ney.SYMBOLS ** kneser_ney.ORDER)
    for shared in (None, counts * 2.0):
        p = np.exp(kneser_ney.log_probabilities(counts.astype(float), shared)).reshape(-1, kneser_ney.SYMBOLS)
        assert np.allclose(p.sum(1), 1, atol=1e-4) and p.min() > 0


def test_forward_backward_equals_all_label_sequences():
    rng = np.random.default_rng(2)
    e, move = rng.normal(size=(5, 1, 3)), rng.normal(size=(3, 3))
    want = np.zeros((5, 3))
    for path in itertools.product(range(3), repeat=5):
        weight = np.exp(sum(e[t, 0, x] for t, x in enumerate(path)) + sum(move[a, b] for a, b in itertools.pairwise(path)))
        want[np.arange(5), path] += weight
    got = language.forward_backward(e, move, np.ones((5, 1), bool))[2][:, 0]
    assert np.allclose(got, want / want.sum(1, keepdims=True))


def test_held_out_languages(spark, small_dir):
    out = language.identify_documents(spark, small_dir).join(spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert out.filter("held_out").selectExpr("avg(int(lang = lang_pred))").first()[0] > 0.97


def test_trusted_documents_are_kept(spark, small_dir):
    out = perplexity.classify_documents(spark, small_dir).join(spark.read.parquet(f"{small_dir}/labels.parquet"), "doc_id")
    share = {r[0]: r[1] for r in out.selectExpr("quality", "int(kept) k").groupBy("quality").avg("k").collect()}
    assert share[1] > 0.99 and share[0] < 0.3


def test_word_model_equals_plain_counts(spark, monkeypatch):
    # made up for the test
    rng = np.random.default_rng(3)
    texts = [" ".join(rng.choice(["Ab", "ab,", "cé", "d", "e", "f"], 9, p=[0.4, 0.2, 0.2, 0.1, 0.05, 0.05])) for _ in range(30)] + ["once", "", None]
    pairs, follows, totals, kept = Counter(), Counter(), Counter(), Counter()
    for t in texts:
        words = ["<", *(t or "").split(), "<"]
        if len(words) > 2:
            pairs.update(zip(words, words[1:]))
    of = lambda counts: perplexity.discounts([sum(c == k for c in counts.values()) for k in (1, 2, 3, 4)])
    off = of(pairs)
    for (a, b), n in pairs.items():
        totals[a] += n
        follows[b] += 1
        kept[a] += n - off[min(n, 3) - 1] if n > 1 else 0
    off_words = of(follows)

    def probability(a, b):
        n, lower = pairs[a, b], (follows[b] - off_words[min(follows[b], 3) - 1]) / len(pairs)
        return (n - off[min(n, 3) - 1] if n > 1 else 0) / totals[a] + (1 - kept[a] / totals[a]) * lower

    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts[:5], "f f Ab", "ab Ab once", " ", None])], "doc_id long, text string")
    table, unknown = perplexity.entries(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert math.exp(unknown) == pytest.approx(1 - sum(follows[w] - off_words[min(follows[w], 3) - 1] for w in follows if totals[w] > 1) / len(pairs))
    letters = np.log(np.full(kneser_ney.SYMBOLS ** kneser_ney.ORDER, 0.1))
    results = []
    for most in (1_000_000, 6, 0):  # all entries sent to the tasks, some, none
        monkeypatch.setattr(perplexity, "MAX_FREQUENT", most)
        results.append({r["doc_id"]: (r["n_words"], r["log_likelihood"], r["log_plain"]) for r in perplexity.score(rows, table, unknown, letters).collect()})
    for got in results:
        for i, t in enumerate([*texts[:5], "f f Ab"]):
            words = ["<", *t.split(), "<"]
            assert got[i][:2] == (len(words) - 2, pytest.approx(sum(math.log(probability(a, b)) for a, b in zip(words, words[1:])), abs=1e-4))
        assert [got[i][0] for i in (6, 7, 8)] == [3, 0, 0]
        for i in got:
            assert got[i] == pytest.approx(results[0][i], abs=1e-4), i


def test_toxic_expressions_are_found(spark, scratch):
    # made up for the test
    rng = np.random.default_rng(4)
    word = lambda: "".join(rng.choice(["an", "the", "on", "re", "ti"], 3))
    text = lambda toxic: " ".join([*(word() for _ in range(60)), *(["zugwump"] * toxic)])
    docs = [(i, text(i % 4 == 0)) for i in range(400)] + [(400, None), (401, ""), (None, "zugwump zugwump")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)] + [(None, None)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")
    got = toxicity.score_documents(spark, scratch).collect()
    assert len(got) == len(docs) and all(0 <= r["score"] <= 1 for r in got)
    assert all(r["predicted"] == int(r["doc_id"] % 4 == 0) for r in got if r["held_out"] and r["doc_id"] is not None and r["doc_id"] < 400)
    assert [r["predicted"] for r in got if r["doc_id"] in (400, 401)] == [0, 0]


def test_equal_texts_score_equally_and_probabilities_sum_to_one(spark, monkeypatch):
    # made up for the test: one text under both labels and without any
    rng = np.random.default_rng(6)
    texts = [" ".join(rng.choice(["one", "two", "three", "vile", "grim", "calm"], 12)) for _ in range(60)]
    same = "vile words among calm ones"
    rows = [(i, t) for i, t in enumerate(texts + [same] * 3)]
    labels = spark.createDataFrame([(i, i % 3 // 2) for i in range(62)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r["doc_id"]: r["score"] for r in toxicity.score(docs, labels, F.lit(True)).collect()}
    assert got[60] == got[61] == got[62]
    monkeypatch.setattr(toxicity, "TOXIC_TEXTS", 1)
    monkeypatch.setattr(toxicity, "ANY_TEXTS", 1)
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("row"), "doc_id", F.col("toxic").alias("own"), "text")
    model = toxicity.WordModel(labelled, np.zeros(kneser_ney.SYMBOLS ** kneser_ney.ORDER))
    shared = F.col("texts") / model.sums["texts"]
    for c in ("toxic", "plain"):
        assert abs(model.known.agg(F.sum(model.probability(c, F.col(c), shared))).first()[0] - 1) < 1e-9


def test_frequent_words_are_not_shuffled_when_many_are_known(spark, scratch, monkeypatch):
    # made up for the test: half of the words stand in nearly every text
    rng = np.random.default_rng(8)
    text = lambda i: " ".join([*rng.choice(["one", "two", "three", "four"], 20), *rng.choice([f"word{c}" for c in "abcdefghijklmnopqrst"], 3), *["zugwump"] * (i % 4 == 0)])
    spark.createDataFrame([(i, text(i)) for i in range(200)] + [(None, None), (7, "one wordb new")], "doc_id long, text string").write.parquet(f"{scratch}/documents.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(150)], "doc_id long, toxic int")
    scores = lambda: sorted((r["doc_id"] or -1, round(r["score"], 9)) for r in toxicity.score(docs, labels, F.lit(True)).collect())
    usual = scores()
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_LABELS", 10)
    shuffled = scores()
    assert [s for _, s in shuffled] == pytest.approx([s for _, s in usual], abs=0.01)  # letters at the ends of batches count a little differently
    monkeypatch.setattr(toxicity, "MAX_BROADCAST_WORDS", 8)
    assert scores() == shuffled
    labelled = docs.join(labels, "doc_id").select(F.col("doc_id").alias("row"), "doc_id", F.col("toxic").alias("own"), "text")
    model = toxicity.WordModel(labelled, np.zeros(kneser_ney.SYMBOLS ** kneser_ney.ORDER))
    assert 4 <= model.frequent.count() <= 8 < model.known.count() == model.frequent.count() + model.rest.count()


def test_held_out_toxic_documents_are_found(spark):
    tables = f"{data_root()}/sf0.1"
    out = toxicity.score_documents(spark, tables).filter("held_out").join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    share = {r[0]: r[1] for r in out.groupBy("toxic").avg("predicted").collect()}
    assert share[1] > 0.85 and share[0] < 0.01


@pytest.mark.parametrize("texts", [[], [(1, None, None), (None, "", "en"), (2, "12 !", "en"), (3, "word " * 50_000, None)]])
def test_odd_rows_without_anything_to_learn(spark, scratch, texts):
    docs = spark.createDataFrame(texts, "doc_id long, text string, lang string")
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    for job in (language.identify_documents, perplexity.classify_documents, toxicity.score_documents):
        assert job(spark, scratch).count() == len(texts)


def test_copies_of_one_text_do_not_fill_the_language_sample(spark):
    # made up for the test: one text makes up nearly all rows
    rows = [(i, "the same words again and again", "en") for i in range(3000)]
    rows += [(3000 + i, f"der hund und die katze nummer {i}", "de") for i in range(50)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sample = language.fit_sample(docs, F.lit(True)).groupBy("lang").count().collect()
    counts = {r["lang"]: r["count"] for r in sample}
    assert counts["en"] == 1 and counts["de"] > 40
