"""Packing: every token lies in one piece, sequences have no gaps, and little is padded."""

import functools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="TOKENIZER_DIR names no tokenizer")

# made up for the test
TEXTS = ["", None, " ", "a", "a  b", "a   b\n \n c ", "\n x", "tab\t y  ", "don't 12 it's  z", "é ü　 ß", "<|endoftext|> x", "x " * 5000, "a b"]


@functools.cache
def tokenizer():
    t = Tokenizer.from_file(TOKENIZER)
    t.encode_special_tokens = True
    return t


def ids_of(text):
    return tokenizer().encode(text or "", add_special_tokens=False).ids + [0]


def check(pieces, texts):
    by_doc, by_seq = defaultdict(list), defaultdict(list)
    for r in pieces:
        by_doc[r["doc_id"]].append(r)
        by_seq[r["sequence_id"]].append((r["offset"], r["length"]))
    assert by_doc.keys() == texts.keys()
    for doc, rows in by_doc.items():
        rows.sort(key=lambda r: r["start"])
        assert b"".join(r["ids"] for r in rows) == np.array(ids_of(texts[doc]), "<u4").tobytes(), texts[doc]
        assert [r["start"] for r in rows] == [sum(x["length"] for x in rows[:i]) for i in range(len(rows))]
    used = []
    for places in by_seq.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= packing.CAPACITY
        used.append(end)
    return sum(used) / (len(used) * packing.CAPACITY)


def test_odd_texts(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, ids string").coalesce(1)
    check(packing.pack(docs, TOKENIZER).collect(), dict(enumerate(TEXTS)))
    assert packing.pack(docs.limit(0), TOKENIZER).count() == 0


def test_corpus_is_packed_tightly(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    share = check(packing.pack(docs, TOKENIZER).collect(), {r["doc_id"]: r["text"] for r in docs.collect()})
    assert share > 0.98
    row = packing.pack_documents(spark, small_dir).filter("doc_id = 0 and start = 0").first()
    ids = ids_of(docs.filter("doc_id = 0").first()["text"])[:row["length"]]
    assert row["ids_crc32"] == zlib.crc32(np.array(ids, "<u4").tobytes())


def test_cuts_fill_their_class():
    for n in (1, 31, 33, 500, 1023, 1024, 1025, 5000):
        cuts = packing.cut_lengths(n)
        assert sum(cuts) == n and max(cuts) <= packing.CAPACITY
        assert all(packing.CAPACITY // (packing.CAPACITY // c) == c for c in cuts if c > packing.SHORT)


def test_words_encoded_together_equal_whole_texts():
    # made up for the test: random mixes of white space, letters and control strings
    pick = random.Random(3)
    parts = [" ", " ", " ", "a", "B", "é", "\n", "\t", "1", ".", "'s", packing.SPACE, "<|endoftext|>", "\r", "漢", "　", "🙂", "\x00"]
    texts = ["".join(pick.choices(parts, k=pick.randint(0, 14))) for _ in range(5000)]
    encoder = packing.WordCachingEncoder(TOKENIZER)
    found = [ids for i in range(0, len(texts), 256) for ids in encoder.encode(texts[i:i + 256])]
    assert found == [np.array(ids_of(t)[:-1], "<u4").tobytes() for t in texts]
