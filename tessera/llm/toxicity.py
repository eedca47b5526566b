"""Toxicity: class-conditional Kneser-Ney models compare how likely toxic and ordinary texts use a word.

The words of the labelled texts are counted by class. A class's counts are
discounted, and what this frees goes to a backoff that both classes share: in how
many texts a word stands. So a rare expression weighs little until several toxic
texts use it. Words that too few texts hold are valued by their letters: one
Kneser-Ney letter model is counted from toxic and one from ordinary texts, and a
word gets the difference of its log likelihoods, divided by its length. A few
expressions make a long text toxic, so a document is described by its most telling
words and its mean for each word; a logistic curve turns these into a score.

The curve is fitted on labelled texts whose own words are taken out of the counts,
as if they were new. Scores use all counts, so equal texts score equally.

Defined results: null and empty texts have no words and score as texts without
a toxic word; without labels of both classes every score is the share of toxic labels.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import kneser_ney
from tessera.llm.common import discard, read, stored
from tessera.llm.near_duplicates import word_ids
from tessera.llm.repeated_text import buffers

#: The logistic curve is fitted on about this many labelled documents, chosen by their ids.
MAX_FIT_ROWS = 20_000
#: Up to this many labels are sent to every task; with more, the labelled texts are joined and stored once.
MAX_BROADCAST_LABELS = 2_000_000
#: At most this many known words, the most frequent ones, are sent to every task; only words that are none of these are joined by key.
MAX_BROADCAST_WORDS = 2_000_000
#: A word is known when it stands in this many toxic texts, or in this many texts of any class.
TOXIC_TEXTS, ANY_TEXTS = 2, 5
#: Shorter words count as if they had this many letters.
LEAST_LETTERS = 4
#: Letter values are summed in steps of one part in this many.
SCALE = 1 << 20
FEATURES = ["most", "second", "mean"]


def document_words(texts: DataFrame, ratio: np.ndarray) -> DataFrame:
    """One row for each different word of a text: how often it stands there (``n``) and its ``letters``' value.

    ``texts`` has the columns row, doc_id, own and text. A row without a word comes first for each text.
    """

    whole = np.rint(ratio * SCALE).astype(np.int64)  # exact sums, so a word's value does not depend on what stands before it

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = buffers(batch.column(3))
            for row, symbols, begin in kneser_ney.letters(batch.column(3)):
                text = np.ones(len(symbols), bool)
                text[(begin[:, None] + np.arange(kneser_ney.ORDER - 1)).ravel()] = False
                padded = np.zeros(len(symbols), np.uint8)
                padded[text] = data[offsets[row]:offsets[row + len(begin)]]
                start, words = word_ids(padded)
                symbols = np.append(symbols, 0)  # the last word ends with a blank too
                gaps = np.flatnonzero((symbols == 0) | (symbols == 28))
                end = gaps[np.searchsorted(gaps, start)]
                sums = np.concatenate([[0], np.cumsum(whole[kneser_ney.grams(symbols)])])
                value = (sums[end + 1] - sums[start]) / (SCALE * np.maximum(end + 1 - start, LEAST_LETTERS))
                doc = np.searchsorted(begin, start, "right") - 1
                order = np.lexsort((words, doc))
                words, doc, value = words[order], doc[order], value[order]
                new = np.flatnonzero(np.concatenate([[True], (words[1:] != words[:-1]) | (doc[1:] != doc[:-1])])[:len(words)])
                n = np.diff(np.append(new, len(words)))
                none = np.arange(len(begin))
                at = pa.array(np.concatenate([none, doc[new]]) + row)
                with_none = lambda x: pa.array(np.concatenate([np.zeros(len(none), x.dtype), x]))
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(at) for c in batch.columns[:3]), with_none(words[new].view(np.int64)), with_none(n), with_none(value[new])],
                    ["row", "doc_id", "own", "word", "n", "letters"])

    return texts.mapInArrow(run, "row long, doc_id long, own int, word long, n long, letters double")


def strongest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (row, doc_id, own, n, value) to the two highest values, the sum and the number of words of each row of a batch."""
    for batch in batches:
        row, n, value = (batch.column(i).to_numpy() for i in (0, 3, 4))
        if not len(row):
            continue
        value = np.where(n > 0, value, -np.inf)
        order = np.lexsort((-value, row))
        row, n, value = row[order], n[order], value[order]
        first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
        last = np.append(first[1:], len(row)) - 1
        follower = np.where(n[first] > 1, value[first], np.where(last > first, value[np.minimum(first + 1, last)], -np.inf))
        total = np.add.reduceat(np.where(n > 0, value, 0) * n, first)
        ids = [batch.column(i).take(pa.array(order[first])) for i in range(3)]
        yield pa.RecordBatch.from_arrays([*ids, *map(pa.array, (value[first], follower, total, np.add.reduceat(n, first)))],
                                         ["row", "doc_id", "own", "most", "second", "total", "n"])


class WordModel:
    """Counts of words in toxic and ordinary texts, and how telling they make a word."""

    def __init__(self, labelled: DataFrame, ratio: np.ndarray):
        self.ratio = ratio
        toxic = F.col("own") == 1
        counts = stored(document_words(labelled, ratio).filter("n > 0").groupBy("word").agg(
            F.sum(F.when(toxic, F.col("n")).otherwise(0)).alias("toxic"), F.sum(F.when(toxic, 0).otherwise(F.col("n"))).alias("plain"),
            F.count("*").alias("texts"), F.count_if(toxic).alias("toxic_texts")))
        sums = [F.sum("texts").alias("texts")]
        for c in ("toxic", "plain"):
            sums += [F.sum(c).alias(c), *(F.count_if(F.col(c) == k).alias(f"{c}_{k}") for k in (1, 2, 3, 4)), F.count_if(F.col(c) > 0).alias(f"{c}_kinds"),
                     F.count_if(F.col(c) > 2).alias(f"{c}_more")]
        self.sums = {k: v or 0 for k, v in counts.agg(*sums).first().asDict().items()}
        known = stored(counts.filter((F.col("toxic_texts") >= TOXIC_TEXTS) | (F.col("texts") >= ANY_TEXTS)).drop("toxic_texts"))
        discard(counts)
        power = F.floor(F.log2("texts")).cast("int")
        size, least = 0, 64
        for group, words in sorted(known.groupBy(power).count().collect(), reverse=True):
            size += words
            if size > MAX_BROADCAST_WORDS:
                break
            least = group
        self.known = known
        self.frequent = F.broadcast(known.filter(power >= least))
        self.rest = known.filter(power < least) if size > MAX_BROADCAST_WORDS else None

    def counted(self, words: DataFrame) -> DataFrame:
        """Add the counts of each word, null for unknown ones. Frequent words, most of any text, are not shuffled."""
        near = words.join(self.frequent, "word", "left")
        if self.rest is None:
            return near
        far = words.filter("n > 0").join(self.frequent, "word", "left_anti").join(self.rest, "word", "left")
        return near.filter("texts is not null or n = 0").unionByName(far)

    def probability(self, c: str, count: Column, shared: Column) -> Column:
        """Interpolated modified Kneser-Ney estimate of a word in class ``c``."""
        n = [max(1, self.sums[f"{c}_{k}"]) for k in (1, 2, 3, 4)]
        y = n[0] / (n[0] + 2 * n[1])
        off = [min(max(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k), 0.9 * k) for k in (1, 2, 3)]
        freed = off[0] * self.sums[f"{c}_1"] + off[1] * self.sums[f"{c}_2"] + off[2] * self.sums[f"{c}_more"]
        discount = F.when(count >= 3, off[2]).when(count == 2, off[1]).when(count == 1, off[0]).otherwise(0.0)
        return (count - discount + freed * shared) / max(1, self.sums[c])

    def features(self, texts: DataFrame, as_new: bool) -> DataFrame:
        """``row``, ``doc_id``, ``own`` and ``FEATURES`` of every text; ``as_new`` takes its own words out of the counts."""
        own = lambda label: F.when(F.col("own") == label, F.col("n")).otherwise(0) if as_new else F.lit(0)
        texts_left = F.col("texts") - (1 if as_new else 0)
        shared = texts_left / float(max(1, self.sums["texts"]))
        ratio = F.log(self.probability("toxic", F.col("toxic") - own(1), shared) / self.probability("plain", F.col("plain") - own(0), shared))
        value = F.when(texts_left > 0, ratio).otherwise(F.col("letters"))
        words = self.counted(document_words(texts, self.ratio))
        parts = words.select("row", "doc_id", "own", "n", value.alias("value")).mapInArrow(
            strongest, "row long, doc_id long, own int, most double, second double, total double, n long")
        top = F.sort_array(F.flatten(F.collect_list(F.array("most", "second"))), asc=False)
        finite = lambda c: F.when(c > float("-inf"), c).otherwise(0.0)
        return (parts.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("own").alias("own"), top.alias("top"),
                                         F.coalesce(F.try_divide(F.sum("total"), F.sum("n")), F.lit(0.0)).alias("mean"))
                .select("row", "doc_id", "own", finite(F.col("top")[0]).alias("most"), finite(F.col("top")[1]).alias("second"), "mean"))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> tuple[np.ndarray, float]:
    """Weights and intercept by Newton's method, on features brought to one scale."""
    centre, scale = x.mean(0), x.std(0) + 1e-9
    z = np.column_stack([(x - centre) / scale, np.ones(len(x))])
    penalty = np.diag([ridge] * x.shape[1] + [1e-6])
    w = np.zeros(z.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(z @ w, -30, 30)))
        w -= np.linalg.solve(z.T @ (z * (p * (1 - p))[:, None]) + penalty, z.T @ (p - y) + penalty @ w)
    weights = w[:-1] / scale
    return weights, float(w[-1] - weights @ centre)


def score(docs: DataFrame, labels: DataFrame, learn: Column) -> DataFrame:
    """``doc_id``, ``FEATURES`` and ``score`` of (doc_id, text) rows, learning from the (doc_id, toxic) labels of rows where ``learn`` holds."""
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("label"))
    many = known.limit(MAX_BROADCAST_LABELS + 1).count() > MAX_BROADCAST_LABELS
    text = F.lower(F.coalesce("text", F.lit(""))).alias("text")
    labelled = (docs.filter(learn).join(known if many else F.broadcast(known), "doc_id")
                .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.col("label").cast("int").alias("own"), text))
    if many:
        labelled = stored(labelled)  # read several times below
    counts = kneser_ney.count_grams(labelled.select("own", "text"))
    empty = np.zeros(kneser_ney.SYMBOLS ** kneser_ney.ORDER)
    toxic, plain = counts.get(1, empty), counts.get(0, empty)
    letters = lambda own: kneser_ney.log_probabilities(own, toxic + plain)
    model = WordModel(labelled, letters(toxic) - letters(plain))
    n_labels, n_toxic = labelled.agg(F.count("*"), F.sum("own")).first()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.lit(None).cast("int").alias("own"), text)
    measured = model.features(rows, as_new=False).drop("row", "own")
    if not n_labels or n_toxic in (0, n_labels):
        return measured.withColumn("score", F.lit(n_toxic / n_labels if n_labels else 0.0))
    some = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, MAX_FIT_ROWS / n_labels))
    sample = model.features(labelled.filter(some), as_new=True).select("own", *FEATURES).toArrow()
    y = sample.column("own").to_numpy().astype(float)
    weights, intercept = fit_logistic(np.column_stack([sample.column(c).to_numpy() for c in FEATURES]), y)
    total = sum((F.col(c) * float(w) for c, w in zip(FEATURES, weights)), F.lit(intercept))
    return measured.withColumn("score", 1 / (1 + F.exp(-total)))


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is held out from learning."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    scored = score(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), *FEATURES)
