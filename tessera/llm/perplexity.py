"""Quality classifier: perplexity under a Kneser-Ney word model of trusted text.

The interpolated modified Kneser-Ney model counts words and word pairs of trusted
documents. Words are taken as written, between white space, and known by 32 bits of
their hash, so a pair is one number. Words that trusted text holds only once are
unknown and valued by their letters (see ``kneser_ney``); pairs seen once lend their
weight to the backoff. A text's log probability is then a sum of table entries: one
for each word (its backoff weight and how many words it follows) and one for each
known pair (what the pair adds to that).

The table grows with the trusted text. The most frequent entries, a bounded number,
are sent to every task. What else a text needs is joined from the rest of the table,
which is sharded by key; a bitmap of bounded size tells which keys may be there.

A fifth of the trusted documents is not counted: their mean log probabilities per
word set the quantiles for each language. Texts with a lower mean are garbled. The
mean without what pairs add has an upper quantile too: above it a text is made of a
few frequent words. Copies of trusted texts don't pass it, as only their pairs are
well known. Short texts vary more, so means are drawn towards the median. Where few
documents set a quantile, it lies at least SPREAD quartile distances from the median.

Defined results: null texts and texts without a word have no perplexity and are not
kept; a language without such documents, or a null one, is held to the quantiles of
all; without any trusted document everything with a word is kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType

from tessera.llm import kneser_ney
from tessera.llm.common import discard, read, stored
from tessera.llm.near_duplicates import word_ids
from tessera.llm.repeated_text import buffers
from tessera.session import bounded_broadcast

QUANTILE = 0.001
#: A document may lie outside the quantiles by this many nats per word.
SLACK = 0.4
SPREAD = 4
#: Words of typical text that every document is taken to have besides its own.
PRIOR_WORDS = 30
MAX_BROADCAST_IDS = 1_000_000
MAX_BROADCAST_LANGUAGES = 10_000
MAX_BROADCAST_WORDS = 1_000_000
#: At most this many table entries are sent to every task.
MAX_FREQUENT = 4_000_000
#: Bits that mark where the other entries may be.
BITS = 1 << 27
#: Stands before and after every text.
BOUNDARY = 1
#: A task counts the pairs of this many words before it hands them on.
BLOCK = 4_000_000
ROWS = 1 << 16
#: Every byte but white space and control characters belongs to a word.
IN_WORDS = np.random.default_rng(8).integers(1, 1 << 63, 256, np.uint64)
IN_WORDS[:33] = 0


def words_of(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For groups of rows: first row, number of rows, and of each word its row, its number, its place and the letter classes."""
    data, offsets = buffers(column)
    for row, symbols, begin in kneser_ney.letters(column):
        text = np.ones(len(symbols), bool)
        text[(begin[:, None] + np.arange(kneser_ney.ORDER - 1)).ravel()] = False
        padded = np.zeros(len(symbols), np.uint8)
        padded[text] = data[offsets[row]:offsets[row + len(begin)]]
        start, words = word_ids(padded, IN_WORDS)
        yield row, len(begin), np.searchsorted(begin, start, "right") - 1, np.maximum(words >> np.uint64(32), 2).astype(np.int64), start, symbols


def pairs_of(doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every word with the one before it, then the last word of each text with the boundary; also their texts."""
    first = np.concatenate([[True], doc[1:] != doc[:-1]])[:len(doc)]
    before = np.where(first, BOUNDARY, np.roll(words, 1))
    last = np.roll(first, -1)
    return np.concatenate([before << 32 | words, words[last] << 32 | BOUNDARY]), np.concatenate([doc, doc[last]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    waiting, size = [], 0

    def summed():
        pair, n = np.unique(np.concatenate(waiting), return_counts=True)
        for i in range(0, len(pair), ROWS):
            yield pa.RecordBatch.from_arrays([pa.array(pair[i:i + ROWS]), pa.array(n[i:i + ROWS])], ["pair", "n"])

    for batch in batches:
        for _, _, doc, words, _, _ in words_of(batch.column(0)):
            waiting.append(pairs_of(doc, words)[0])
            size += len(waiting[-1])
            if size > BLOCK:
                yield from summed()
                waiting, size = [], 0
    if waiting:
        yield from summed()


def discounts(n: list[int]) -> list[float]:
    """What is taken from counts of 1, 2 and more, given how many counts are 1, 2, 3 and 4."""
    n = [max(1, k) for k in n]
    y = n[0] / (n[0] + 2 * n[1])
    return [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.9 * k) for k in (1, 2, 3)]


def _left(count: Column, off: list[float]) -> Column:
    return count - F.when(count >= 3, off[2]).when(count == 2, off[1]).otherwise(off[0])


def _kinds(count: str) -> list[Column]:
    return [F.count_if(F.col(count) == k) for k in (1, 2, 3, 4)]


def entries(texts: DataFrame) -> tuple[DataFrame, float]:
    """The model's table (``key``, ``n``, ``value``) and the log probability of meeting an unknown word."""
    pairs = stored(texts.select("text").mapInArrow(_count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")))
    off = discounts(list(pairs.agg(*_kinds("n")).first()))
    before, word = F.shiftrightunsigned("pair", 32), F.col("pair").bitwiseAND((1 << 32) - 1)
    contexts = pairs.groupBy(before.alias("id")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 1, _left(F.col("n"), off)).otherwise(0.0)).alias("kept"))
    followed = pairs.groupBy(word.alias("id")).agg(F.count("*").alias("contexts"))
    words = stored(contexts.join(followed, "id").select("id", "n", "contexts", (1 - F.col("kept") / F.col("n")).alias("freed")))
    *kinds, total = words.agg(*_kinds("contexts"), F.sum("contexts")).first()
    off_words, total = discounts(kinds), total or 1
    known = words.filter("n > 1").withColumn("follows", _left(F.col("contexts"), off_words) / total)
    unknown = 1 - (known.agg(F.sum("follows")).first()[0] or 0.0)
    lookup = lambda **names: bounded_broadcast(known.select(*[F.col(c).alias(a) for a, c in names.items()]), MAX_BROADCAST_WORDS)
    more = (pairs.filter("n > 1").select("pair", "n", before.alias("before"), word.alias("word"))
            .join(lookup(before="id", total="n", freed="freed"), "before").join(lookup(word="id", follows="follows"), "word"))
    gain = F.log1p(_left(F.col("n"), off) / (F.col("total") * F.col("freed") * F.col("follows")))
    table = stored(known.select(F.col("id").alias("key"), "n", (F.log("freed") + F.log("follows")).alias("value"))
                   .union(more.select("pair", "n", gain)))
    discard(pairs, words)
    return table, float(np.log(max(unknown, 1e-9)))


class Table:
    """The frequent entries, and a bitmap of where the others may be."""

    def __init__(self, table: DataFrame):
        size, least = 0, 64
        for power, rows in sorted(table.groupBy(F.floor(F.log2("n")).cast("int")).count().collect(), reverse=True):
            size += rows
            if size > MAX_FREQUENT:
                break
            least = power
        frequent = F.floor(F.log2("n")) >= least
        rows = table.filter(frequent).select("key", F.col("value").cast("float")).toArrow()
        keys, values = (c.to_numpy() for c in rows.columns)
        order = np.argsort(keys)
        self.keys, self.values = np.append(keys[order], np.iinfo(np.int64).max), np.append(values[order], np.float32(0))
        end = table.filter(F.col("key") == BOUNDARY).first()
        self.ends = end["value"] if end else 0.0
        self.rest = table.filter(~frequent).select("key", "value")
        bit = F.shiftrightunsigned("key", 32).bitwiseXOR(F.col("key")).bitwiseAND(BITS - 1) + 1
        marks = self.rest.groupBy(F.bitmap_bucket_number(bit)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit))).toArrow()
        self.bits = np.zeros((BITS >> 15, 4096), np.uint8)
        for bucket, bits in zip(marks.column(0).to_pylist(), marks.column(1).to_pylist()):
            self.bits[bucket - 1] = np.frombuffer(bits, np.uint8)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Value of each frequent key (else 0), whether it is one, and whether the rest may hold it."""
        order, at = np.argsort(keys), np.empty(len(keys), np.int64)
        at[order] = np.searchsorted(self.keys, keys[order])  # in order, neighbours share most of the way through the table
        found = self.keys[at] == keys
        bit = (keys >> 32 ^ keys) & (BITS - 1)
        return np.where(found, self.values[at], 0).astype(float), found, ~found & (self.bits.ravel()[bit >> 3] >> (bit & 7) & 1 > 0)


def score(texts: DataFrame, table: DataFrame, unknown: float, letters: np.ndarray) -> DataFrame:
    """Add ``n_words``, ``log_likelihood`` and ``log_plain`` (without pairs) to the columns of ``texts``, whose last one is the text."""
    frequent = Table(table)
    rest, frequent.rest = frequent.rest, None  # tasks get the arrays only

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, doc, words, start, symbols in words_of(batch.columns[-1]):
                gaps = np.flatnonzero(np.append(symbols, 0) == 0)
                spelt = np.concatenate([[0], np.cumsum(letters[kneser_ney.grams(np.append(symbols, 0))], dtype=float)])
                spelt = unknown + spelt[gaps[np.searchsorted(gaps, start)] + 1] - spelt[start]
                value, known, open_words = frequent.find(words)
                pairs, pair_doc = pairs_of(doc, words)
                gain, _, open_pairs = frequent.find(pairs)
                plain = np.bincount(doc, np.where(known, value, spelt), rows).astype(float)  # without words it counts in integers
                total = plain + np.bincount(pair_doc, gain, rows) + (frequent.ends if len(doc) else 0.0)
                # a word that the rest holds gives back what its letters were taken to be worth
                keys, at = np.concatenate([words[open_words], pairs[open_pairs]]), np.concatenate([doc[open_words], pair_doc[open_pairs]])
                back = np.concatenate([spelt[open_words], np.zeros(int(open_pairs.sum()))])
                order = np.argsort(at, kind="stable")
                cuts = pa.array(np.searchsorted(at[order], np.arange(rows + 1)).astype(np.int32))
                lists = [pa.ListArray.from_arrays(cuts, pa.array(x[order])) for x in (keys, back)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, rows) for c in batch.columns[:-1]), pa.array(np.bincount(doc, minlength=rows)), pa.array(total), pa.array(plain), *lists],
                    [*batch.schema.names[:-1], "n_words", "log_likelihood", "log_plain", "keys", "back"])

    schema = (texts.select(*texts.columns[:-1]).schema.add("n_words", "long").add("log_likelihood", "double")
              .add("log_plain", "double").add("keys", ArrayType(LongType())).add("back", ArrayType(DoubleType())))
    first = stored(texts.mapInArrow(run, schema).withColumn("row", F.monotonically_increasing_id()))
    asked = first.filter(F.size("keys") > 0).select("row", F.explode(F.arrays_zip("keys", "back")).alias("k")).select("row", F.col("k.keys").alias("key"), "k.back")
    found = F.col("value") - F.col("back")
    more = asked.join(rest, "key").groupBy("row").agg(F.sum(found).alias("more"), F.sum(F.when(F.col("key").between(0, (1 << 32) - 1), found)).alias("more_plain"))
    return (first.drop("keys", "back").join(more, "row", "left").drop("row")
            .withColumns({"log_likelihood": F.col("log_likelihood") + F.coalesce("more", F.lit(0.0)),
                          "log_plain": F.col("log_plain") + F.coalesce("more_plain", F.lit(0.0))}).drop("more", "more_plain"))


def classify(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """``doc_id``, ``lang``, ``n_words``, ``perplexity`` per word, ``word_perplexity`` without pairs, the bounds for both, and ``kept``."""
    ids = bounded_broadcast(trusted_ids.select("doc_id").distinct(), MAX_BROADCAST_IDS)
    rows = docs.select("doc_id", "lang", "text")
    counted = F.pmod(F.xxhash64("doc_id"), F.lit(5)) != 0
    learnt = rows.join(ids, "doc_id", "left_semi").filter(counted)
    counts = kneser_ney.count_grams(learnt.select(F.lit(0).alias("label"), "text"))
    letters = kneser_ney.log_probabilities(counts.get(0, np.zeros(kneser_ney.SYMBOLS ** kneser_ney.ORDER)))
    table, unknown = entries(learnt)
    scored = stored(score(rows, table, unknown, letters))
    discard(table)
    mean = F.col("log_likelihood") / F.nullif(F.col("n_words"), F.lit(0))
    new = scored.join(ids, "doc_id", "left_semi").filter(~counted & (F.col("n_words") > 0))

    def by_language(marks: list[Column], of: DataFrame) -> tuple[DataFrame, dict[str, float]]:
        table = stored(of.filter("lang is not null").groupBy("lang").agg(*marks))
        return bounded_broadcast(table, MAX_BROADCAST_LANGUAGES), of.agg(*marks).first().asDict()

    quantile = lambda value, share, name: F.percentile_approx(value, share, 10_000).alias(name)
    plain = F.col("log_plain") / F.nullif(F.col("n_words"), F.lit(0))
    middles, middle = by_language([quantile(mean, 0.5, "middle"), quantile(plain, 0.5, "middle_plain")], new)
    bound = lambda name, overall, none: F.coalesce(name, F.lit(none if overall[name] is None else overall[name]))
    drawn = lambda total, name: (F.col(total) + PRIOR_WORDS * bound(name, middle, 0.0)) / (F.col("n_words") + PRIOR_WORDS)
    whole, words = drawn("log_likelihood", "middle"), drawn("log_plain", "middle_plain")

    def spread(value: Column, share: float, quarter: float, outer, name: str) -> Column:
        far, near, half = (F.percentile_approx(value, q, 10_000) for q in (share, quarter, 0.5))
        return outer(far, half + SPREAD * (near - half)).alias(name)

    ends, end = by_language([spread(whole, QUANTILE, 0.25, F.least, "low"), spread(words, 1 - QUANTILE, 0.75, F.greatest, "high")], new.join(middles, "lang", "left"))
    low, high = bound("low", end, float("-inf")) - SLACK, bound("high", end, float("inf")) + SLACK
    return (scored.join(middles, "lang", "left").join(ends, "lang", "left")
            .select("doc_id", "lang", "n_words", F.exp(-mean).alias("perplexity"), F.exp(-plain).alias("word_perplexity"),
                    F.exp(-low).alias("highest"), F.exp(-high).alias("lowest_word"),
                    ((F.col("n_words") > 0) & (whole >= low) & (words <= high)).alias("kept")))


def classify_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Perplexity and verdict of every document; documents labelled as good are the trusted ones."""
    good = read(spark, tables_dir, "labels").filter("quality = 1")
    return classify(read(spark, tables_dir, "documents"), good)
