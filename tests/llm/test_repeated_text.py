"""Removal of repeated strings against a search of all windows."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from tessera.llm import common, repeated_text


def expected(texts):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + 200] for d in data for i in range(len(d) - 199))
    for d in data:
        hit = bytearray(len(d))
        for i in range(len(d) - 199):
            if seen[d[i:i + 200]] > 1:
                hit[i:i + 200] = b"\1" * 200
        kept = bytes(b for b, h in zip(d, hit) if not h)
        runs = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
        yield len(d), sum(hit), runs, hashlib.sha256(kept).hexdigest()


def invented(rng, n):
    return "".join(rng.choice("abcdé fgh\n") for _ in range(n))


def odd_texts():
    rng = random.Random(5)
    passage, other = invented(rng, 260), invented(rng, 900)
    texts = [None, None, "", "short", "a" * 199, "ab" * 150, "z" * 201, passage, passage, other[:199], other]
    texts += [invented(rng, rng.randrange(150)) + passage[rng.randrange(40):] + invented(rng, 90) for _ in range(12)]
    for length in (199, 200, 201, 230, 380, 420):
        at = rng.randrange(400)
        texts.append(invented(rng, 50) + other[at:at + length] + invented(rng, 300))
    return texts


def report(spark, folder, texts):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").repartition(4)
    docs.write.parquet(f"{folder}/documents.parquet")
    rows = repeated_text.repeated_text_report(spark, folder).collect()
    return [tuple(r)[1:] for r in sorted(rows, key=lambda r: r["doc_id"])]


def test_odd_texts(spark, scratch):
    assert report(spark, scratch, odd_texts()) == list(expected(odd_texts()))


def test_buckets_resolved_by_counting(spark, scratch, monkeypatch):
    monkeypatch.setattr(repeated_text, "HOT_CLASSES", 2)
    assert report(spark, scratch, odd_texts()) == list(expected(odd_texts()))


def test_cutting_keeps_the_columns(spark):
    texts = odd_texts()
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id long, text string, key string, spans int")
    out = repeated_text.without_repeated(docs)
    assert out.columns == docs.columns and out.count() == len(texts)
    assert out.filter("doc_id = 3").first()["text"] == "short"
    assert repeated_text.without_repeated(docs.limit(0)).count() == 0


def test_finished_steps_are_deleted(spark, monkeypatch):
    """Once the spans are known, only they are left in the shared storage."""
    made, gone = [], []
    monkeypatch.setattr(repeated_text, "stored", lambda df: made.append(common.stored(df)) or made[-1])
    monkeypatch.setattr(repeated_text, "discard", lambda *steps: gone.extend(steps) or common.discard(*steps))
    # made up for the test: two texts with a long string in common
    same = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, "first " + same), (2, "second " + same)], "doc_id long, text string")
    assert [r["n_removed"] for r in repeated_text.remove_repeated(docs).collect()] == [len(same) + 1] * 2
    assert len(made) > 1 and len(made) - len(gone) == 1


def test_buckets_are_resolved_in_pieces(monkeypatch):
    """A task compares few classes at once, and a bucket that goes on over several pieces is still whole."""
    rng = np.random.default_rng(3)
    passages = [rng.bytes(210) for _ in range(6)]
    bucket = np.repeat([1, 2, 3, 4, 5], [3, 700, 2500, 1, 6796])
    texts = [passages[b] + rng.bytes(90) if i % 650 == 0 else rng.bytes(300) for i, b in enumerate(bucket)]
    rows = pa.RecordBatch.from_arrays([pa.array(bucket), pa.array(np.arange(len(bucket))), pa.array(texts, pa.binary())], ["bucket", "cls", "bytes"])
    sizes, windows = [], repeated_text._windows
    monkeypatch.setattr(repeated_text, "_windows", lambda table: sizes.append(len(table)) or windows(table))
    found = [tuple(r.values()) for b in repeated_text.resolve_buckets(iter([rows.slice(0, 5000), rows.slice(5000)])) for r in b.to_pylist()]
    alone = {b for b, n in Counter(bucket[::650].tolist()).items() if n == 1}
    assert found == [(bucket[i], i, 0, 10) for i in range(0, len(bucket), 650) if bucket[i] not in alone]
    assert len(sizes) > 2 and sizes[0] < 1500
