"""Harmonic packing: fill fixed-length training sequences with pieces of tokenised documents.

A document's token ids (plus a separator) are cut into pieces. Lengths fall into
reciprocal classes: class k holds lengths above C/(k+1) and up to C/k, and each
of its bins takes k pieces. Since documents may be cut anywhere, a cut always
takes the longest piece C/k that still fits, so pieces fill their class exactly
and only short ends leave padding. Every task fills the bins of its own rows,
without a shuffle; at the end of a task the bins still open are merged.

Defined results: a null text is an empty document and packs its separator only;
repeated rows are packed once each; extra columns are ignored.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator
from itertools import chain, filterfalse, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

CAPACITY = 1024
SEPARATOR = 0
#: A rest of this many tokens or fewer is not cut again.
SHORT = 32
#: Words whose ids a task remembers at once.
CACHE = 800_000
#: New words encoded in one call.
TOGETHER = 500
#: How byte-level vocabularies write a space.
SPACE = "\u0120"
SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


class WordCachingEncoder:
    """Token ids of whole texts by a byte-level BPE tokenizer, as little-endian unsigned 32-bit bytes.

    Such a tokenizer never merges across a single space between two words, so
    each `` word`` is encoded once and remembered. White space that isn't a
    single space takes the text as a whole to the tokenizer.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[str, bytes] = {}
        vocabulary = self.tokenizer.get_vocab()
        self.opens_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.opens_word[[i for token, i in vocabulary.items() if token.startswith(SPACE)]] = True

    def _encode(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    def _learn(self, words: list[str]) -> None:
        """Encode words together, each behind a space, and cut the ids where a token begins with that space."""
        ids = self._encode(" " + " ".join(words))
        start = np.flatnonzero(self.opens_word[ids])
        if len(start) == len(words):
            raw, cut = ids.tobytes(), [*(4 * start).tolist(), 4 * len(ids)]
            self.known.update((w, raw[i:j]) for w, i, j in zip(words, cut, cut[1:]))
        else:
            self.known.update((w, self._encode(" " + w).tobytes()) for w in words)

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        if len(self.known) > CACHE:
            self.known.clear()
        known = self.known
        split = [t.split(" ") for t in texts]
        new = []
        for w in filterfalse(known.__contains__, set(chain.from_iterable(split))):
            # a word that is empty or ends in white space would merge with the space behind it
            if w and not w[-1].isspace():
                new.append(w)
            else:
                known[w] = b""
        for at in range(0, len(new), TOGETHER):
            self._learn(new[at:at + TOGETHER])
        for text, words in zip(texts, split):
            first = words[0]
            parts = list(map(known.__getitem__, islice(words, 1, None)))
            if b"" in parts or first[-1:].isspace():
                yield self._encode(text).tobytes()
            else:
                yield b"".join((self._encode(first).tobytes(), *parts)) if first else b"".join(parts)


@functools.cache
def encoder_of(path: str) -> WordCachingEncoder:
    """One encoder for all tasks that a Python worker runs, so known words stay known."""
    return WordCachingEncoder(path)


def cut_lengths(n: int, capacity: int = CAPACITY) -> list[int]:
    """Piece lengths for a document of ``n`` tokens: whole sequences, then the longest C/k that fits each time."""
    out = [capacity] * (n // capacity)
    rest = n % capacity
    while rest:
        k = -(-capacity // rest)
        piece = rest if rest <= SHORT else capacity // k
        out.append(piece)
        rest -= piece
    return out


class HarmonicBins:
    """Open bins of one task, one per class; ``add`` and ``finish`` return the bins that closed."""

    def __init__(self, capacity: int = CAPACITY):
        self.capacity, self.open = capacity, {}

    def add(self, length: int, piece) -> list | None:
        k = self.capacity // length
        bin_ = self.open.setdefault(k, [])
        bin_.append((length, piece))
        return self.open.pop(k) if len(bin_) == k else None

    def finish(self) -> list[list]:
        """Merge what is left: longest piece first, into the first bin with room."""
        rest = sorted((p for b in self.open.values() for p in b), key=lambda p: -p[0])
        bins: list[list] = []
        room: list[int] = []
        for p in rest:
            i = next((i for i, r in enumerate(room) if r >= p[0]), None)
            if i is None:
                bins.append([p])
                room.append(self.capacity - p[0])
            else:
                bins[i].append(p)
                room[i] -= p[0]
        self.open = {}
        return bins


def pack(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text",
         capacity: int = CAPACITY) -> DataFrame:
    """Pack every document; one row per piece, with its token ids and its place in a sequence."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, bins = encoder_of(tokenizer_path), HarmonicBins(capacity)
        sequence = TaskContext.get().partitionId() << 33
        rows: list[tuple] = []
        held = 0

        def close(full: list) -> None:
            nonlocal sequence, held
            offset = 0
            for length, (doc, start, ids, total) in full:
                rows.append((doc, start, length, ids, total, sequence, offset))
                offset += length
            sequence, held = sequence + 1, held + offset

        def flush() -> pa.RecordBatch:
            nonlocal held
            out = pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3)],
                ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])
            rows.clear()
            held = 0
            return out

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [t or "" for t in part.column(1).to_pylist()]
                for doc, ids in zip(part.column(0).to_pylist(), encoder.encode(texts)):
                    ids += SEPARATOR.to_bytes(4, "little")
                    total, start = len(ids) // 4, 0
                    for length in cut_lengths(total, capacity):
                        piece = (doc, start, ids[4 * start:4 * (start + length)], total)
                        if full := bins.add(length, piece):
                            close(full)
                        start += length
                    if held > 1_000_000:
                        yield flush()
        for full in bins.finish():
            close(full)
        if rows:
            yield flush()

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(run, SCHEMA)


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place and checksum of every piece of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return (pack(read(spark, tables_dir, "documents"), path)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))
