"""Language of a text by a linear-chain conditional random field over its words.

Each word is labelled with a language from its affixes and inner letter triples
(see ``kneser_ney`` for the letter classes), a hashed lexicon of whole words, and
learned transitions between the languages of neighbouring words, so texts that
switch language are labelled piece by piece. Forward-backward gives every word's
probabilities; a document's language is the one that most of its words speak.

The field is fitted on a bounded sample of labelled documents, spliced into
sequences that switch language. Every document is then labelled in full.

Defined results: null texts and texts without a letter are ``und`` with score 0,
as is everything where no labelled text is known.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import kneser_ney
from tessera.llm.common import read
from tessera.session import bounded_broadcast

#: Different labelled texts of each language that the field is fitted on at most, and the longest of them in characters.
MAX_FIT_TEXTS = 750
MAX_FIT_CHARS = 20_000
MAX_BROADCAST_TEXTS = 1_000_000
LEXICON = 1 << 16
TRIPLES = kneser_ney.SYMBOLS ** 3
#: Words labelled together, and neighbours on either side that they are labelled with.
BLOCK, CONTEXT = 100, 20


def words_of(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Start of every word, then its features: all letter triples, each word's first one, its lexicon slot."""
    symbols = np.append(symbols, 0)  # a last word ends with a blank too
    inside = np.concatenate([[False], symbols > 0])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    size = end + 1 - start
    first = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - start, size)
    triples = kneser_ney.grams(symbols, 3)[at]
    weight = (np.arange(first[-1]) - np.repeat(first[:-1], size) + 1).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    mixed = (triples.astype(np.uint64) + np.uint64(1)) * (weight ^ weight >> np.uint64(29))
    slot = np.add.reduceat(mixed, first[:-1]) >> np.uint64(48) if len(start) else np.zeros(0, np.uint64)
    return start, triples, first, slot.astype(np.int64)


def forward_backward(emission: np.ndarray, move: np.ndarray, there: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Messages of many sequences at once: (time, sequence, label) arrays, and each word's label probabilities."""
    e = np.exp(emission - emission.max(2, keepdims=True)) * there[..., None] + (~there)[..., None]
    fore, back = np.empty_like(e), np.ones_like(e)
    step = np.exp(move)
    same = np.eye(len(move))
    fore[0] = e[0] / e[0].sum(1, keepdims=True)
    for t in range(1, len(e)):
        on = there[t][:, None]
        now = np.where(on, fore[t - 1] @ step, fore[t - 1] @ same) * e[t]
        fore[t] = now / now.sum(1, keepdims=True)
    for t in range(len(e) - 2, -1, -1):
        now = back[t + 1] * e[t + 1]
        now = np.where(there[t + 1][:, None], now @ step.T, now)
        back[t] = now / now.sum(1, keepdims=True)
    both = fore * back
    return fore, back * 1.0, both / both.sum(2, keepdims=True)


class LanguageField:
    """Weights of letter triples, lexicon slots and transitions for each label."""

    def __init__(self, labels: list[str]):
        self.labels = labels
        k = len(labels)
        self.triple, self.word, self.move = np.zeros((TRIPLES, k)), np.zeros((LEXICON, k)), np.eye(k)

    def emissions(self, triples: np.ndarray, first: np.ndarray, slot: np.ndarray) -> np.ndarray:
        return np.add.reduceat(self.triple[triples], first[:-1]) + self.word[slot]

    def fit(self, texts: list[str], labels: list[str], steps: int = 200, batch: int = 64, length: int = 40, seed: int = 0) -> None:
        """Raise the likelihood of the labels of spliced word sequences by adaptive gradient steps."""
        rng, k = np.random.default_rng(seed), len(self.labels)
        streams = []
        for label in self.labels:
            own = " ".join(t for t, x in zip(texts, labels) if x == label)
            symbols = kneser_ney.CLASSES[np.frombuffer(own.encode(), np.uint8)]
            streams.append(words_of(symbols)[1:])
        scale = [np.full(x.shape, 1e-6) for x in (self.triple, self.word, self.move)]
        for _ in range(steps):
            # each sequence reads on in one language's text until it switches
            label = np.empty((length, batch), np.int64)
            label[0] = rng.integers(k, size=batch)
            for t in range(1, length):
                label[t] = np.where(rng.random(batch) < 1 / 15, rng.integers(k, size=batch), label[t - 1])
            place = rng.random((k, batch))
            triples, size, slot = [], [], []
            for t in range(length):
                for b in range(batch):
                    tr, first, sl = streams[label[t, b]]
                    w = (int(place[label[t, b], b] * len(sl)) + t) % len(sl)
                    triples.append(tr[first[w]:first[w + 1]])
                    size.append(len(triples[-1]))
                    slot.append(sl[w])
            triples, size, slot = np.concatenate(triples), np.array(size), np.array(slot)
            emission = self.emissions(triples, np.concatenate([[0], np.cumsum(size)]), slot).reshape(length, batch, k)
            there = np.ones((length, batch), bool)
            fore, back, p = forward_backward(emission, self.move, there)
            error = np.eye(k)[label] - p
            e = np.exp(emission - emission.max(2, keepdims=True))
            pairs = fore[:-1, :, :, None] * np.exp(self.move) * (e * back)[1:, :, None, :]
            pairs /= pairs.sum((2, 3), keepdims=True)
            seen = np.zeros((k, k))
            np.add.at(seen, (label[:-1].ravel(), label[1:].ravel()), 1)
            flat = error.reshape(-1, k)
            up = np.repeat(flat, size, 0)
            gradients = (np.stack([np.bincount(triples, up[:, j], TRIPLES) for j in range(k)], 1),
                         np.stack([np.bincount(slot, flat[:, j], LEXICON) for j in range(k)], 1), seen - pairs.sum((0, 1)))
            for weights, total, g in zip((self.triple, self.word, self.move), scale, gradients):
                total += g * g
                weights += 0.2 * g / np.sqrt(total)

    def shares(self, symbols: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """The part of each row's words that each label speaks; zeros for a row without words."""
        start, triples, first, slot = words_of(symbols)
        out = np.zeros((len(begin), len(self.labels)))
        if not len(start):
            return out
        emission = self.emissions(triples, first, slot)
        doc = np.searchsorted(begin, start, "right") - 1
        lo = np.searchsorted(doc, np.arange(len(begin)))
        n = np.searchsorted(doc, np.arange(len(begin)), "right") - lo
        blocks = -(-n // BLOCK)
        owner = np.repeat(np.arange(len(begin)), blocks)
        core = lo[owner] + BLOCK * (np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        at = core + np.arange(-CONTEXT, BLOCK + CONTEXT)[:, None]
        there = (at >= lo[owner]) & (at < (lo + n)[owner])
        p = forward_backward(emission[np.clip(at, 0, len(doc) - 1)], self.move, there)[2]
        counted = (p * there[..., None])[CONTEXT:-CONTEXT].sum(0)
        np.add.at(out, owner, counted)
        return out / np.maximum(n, 1)[:, None]


def fit_sample(docs: DataFrame, learn: Column) -> DataFrame:
    """Up to MAX_FIT_TEXTS different texts of each language; copies count once, so no repeated text fills the sample.

    Texts are dealt into slots by hash and the smallest hash of each slot is taken: only hashes are shuffled to choose.
    """
    usable = docs.filter(learn & F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}") & (F.length("text") <= MAX_FIT_CHARS))
    usable = usable.select("text", "lang", F.xxhash64("text").alias("hash"))
    picked = usable.groupBy("lang", F.pmod("hash", F.lit(MAX_FIT_TEXTS)).alias("slot")).agg(F.min("hash").alias("hash")).drop("slot")
    return usable.join(bounded_broadcast(picked, MAX_BROADCAST_TEXTS), ["lang", "hash"]).dropDuplicates(["lang", "hash"]).orderBy("lang", "hash")


def identify(docs: DataFrame, learn: Column) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` of (doc_id, text, lang) rows, learning where ``learn`` holds."""
    sample = fit_sample(docs, learn).collect()
    field = LanguageField(sorted({r["lang"] for r in sample}))
    if sample:
        field.fit([r["text"] for r in sample], [r["lang"] for r in sample])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best, score = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for row, symbols, begin in kneser_ney.letters(batch.column(1)) if field.labels else ():
                share = field.shares(symbols, begin)
                best[row:row + len(begin)], score[row:row + len(begin)] = share.argmax(1), np.clip(share.max(1), 0, 1)
            names = pa.array([*field.labels, "und"]).take(pa.array(np.where(score > 0, best, len(field.labels))))
            yield pa.RecordBatch.from_arrays([batch.column(0), names, pa.array(score)], ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike("\\p{L}"), F.col("text"))
    return docs.select("doc_id", lettered.alias("text")).mapInArrow(run, "doc_id long, lang_pred string, score double")


def identify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 4 == 2
    docs = read(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    return identify(docs, ~held_out).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
