"""Token ids against a reference encoder, and the way back to the bytes."""

import hashlib
import os
import random

import numpy as np
import pytest
import tiktoken

from tessera.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks_path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="module")
def reference(ranks_path):
    return tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT, mergeable_ranks=byte_pairs.read_ranks(ranks_path), special_tokens={})


def test_ids_equal_the_reference_and_decode_to_the_text(spark, ranks_path, reference):
    rng = random.Random(2)
    texts = [None, "", " ", "<|endoftext|> it's", "a" * 30_000, "the" * 9000 + " end", "word " * 60_000, "\x00\x1c x　"]
    texts += ["".join(rng.choice("ab  \n\t'stеéß1²!.,aaaeeththe \U0001f600 ") for _ in range(rng.randrange(80))) for _ in range(3000)]
    texts += texts[-5:]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    got = {r["doc_id"]: r for r in byte_pairs.decode(byte_pairs.encode(rows, ranks_path).selectExpr("*", "ids copy"), ranks_path).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        assert np.frombuffer(got[i]["copy"], "<u4").tolist() == reference.encode_ordinary(text or "")
        assert bytes(got[i]["text_bytes"]).decode() == (text or "")
    digests = byte_pairs.round_trip_digests(rows, ranks_path).filter("doc_id < 3").collect()
    assert all(r["decoded_sha256"] == hashlib.sha256((texts[r["doc_id"]] or "").encode()).hexdigest() for r in digests)
    assert byte_pairs.round_trip_digests(rows.limit(0), ranks_path).count() == 0


def test_a_merge_that_makes_an_earlier_one_possible():
    # made-up ranks: "bc" is late, but "a" and "bc" together are an early token
    ranks = {bytes([b]): b for b in range(256)} | {b"abc": 256, b"xa": 257, b"bc": 258, b"aa": 259}
    plain = tiktoken.Encoding("odd", pat_str=r"\S+|\s+", mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(1)
    words = ["".join(rng.choice("abcx") for _ in range(rng.randrange(1, 30))) for _ in range(2000)] + ["a" * 99]
    for group in (words, words[:5]):
        ids = byte_pairs.MergeReplay(ranks).encode([w.encode() for w in group])
        assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [plain.encode_ordinary(w) for w in group]
