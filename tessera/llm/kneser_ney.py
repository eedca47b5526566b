"""Interpolated modified Kneser-Ney models over letters, small enough to score any text in any task.

Texts are read as sequences of SYMBOLS letter classes, so a model of ORDER
letters has at most ``SYMBOLS ** ORDER`` (about a million) counts whatever the
size or language of the corpus. Every text is counted: tasks sum their own texts
first, Spark adds up the partial sums, and only the bounded table reaches the driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm.repeated_text import buffers

ORDER = 4
SYMBOLS = 32
CHUNK = 1 << 21


def _letter_class(b: int) -> int:
    """0 white space and controls, 1-26 letters, 27 digits, 28 other ASCII, 29-31 parts of other characters."""
    c = chr(b)
    if b >= 128:
        return 29 + b % 3
    return 0 if b < 33 else ord(c.lower()) - 96 if c.isalpha() else 27 if c.isdigit() else 28


CLASSES = np.array([_letter_class(b) for b in range(256)], np.int64)


def letters(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For groups of rows: the first row, their letter classes, and where each row begins.

    Every row begins with ORDER - 1 blanks, so its first letters have a context of their own.
    """
    data, offsets = buffers(column)
    row = 0
    while row < len(column):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
        size = np.diff(offsets[row:last + 1])
        begin = offsets[row:last] - offsets[row] + (ORDER - 1) * np.arange(last - row)
        out = np.zeros(int(size.sum()) + (ORDER - 1) * (last - row), np.int64)
        blank = np.zeros(len(out), bool)
        blank[(begin[:, None] + np.arange(ORDER - 1)).ravel()] = True
        out[~blank] = CLASSES[data[offsets[row]:offsets[last]]]
        yield row, out, begin
        row = last


def grams(symbols: np.ndarray, order: int = ORDER) -> np.ndarray:
    """The number of the ``order`` letters that end at each position; blanks stand before the first."""
    padded = np.concatenate([np.zeros(order - 1, np.int64), symbols])
    out = np.zeros(len(symbols), np.int64)
    for k in range(order):
        out = out * SYMBOLS + padded[k:k + len(symbols)]
    return out


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        label = batch.column(0).to_numpy()
        for value in np.unique(label):
            rows = batch.column(1).filter(pa.array(label == value))
            for _, symbols, _ in letters(rows):
                total = sums.setdefault(int(value), np.zeros(SYMBOLS ** ORDER, np.int64))
                total += np.bincount(grams(symbols), minlength=len(total))
    for value, total in sums.items():
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(np.full(len(seen), value, np.int32)), pa.array(seen), pa.array(total[seen])],
                                         ["label", "gram", "n"])


def count_grams(texts: DataFrame) -> dict[int, np.ndarray]:
    """Counts of each label's letter sequences, for (label int, text) rows."""
    table = texts.mapInArrow(_count, "label int, gram long, n long").groupBy("label", "gram").sum("n").toArrow()
    label, gram, n = (c.to_numpy() for c in table.columns)
    out = {}
    for value in np.unique(label):
        out[int(value)] = np.zeros(SYMBOLS ** ORDER)
        out[int(value)][gram[label == value]] = n[label == value]
    return out


def _interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Discount the counts and give what is freed to the lower order's probabilities."""
    n = [max(1, int((counts == k).sum())) for k in range(1, 5)]
    y = n[0] / (n[0] + 2 * n[1])
    discounts = np.array([0, *(np.clip(k - (k + 1) * y * n[k] / n[k - 1], 0.1 * k, 0.9 * k) for k in (1, 2, 3))])
    table = counts.reshape(-1, SYMBOLS)
    off = np.minimum(discounts[np.minimum(table, 3).astype(np.int64)], table)
    total = table.sum(1, keepdims=True)
    lower = np.tile(lower.reshape(-1, SYMBOLS), (max(1, SYMBOLS * len(table) // lower.size), 1))[:len(table)]
    return np.where(total > 0, (table - off + off.sum(1, keepdims=True) * lower) / np.maximum(total, 1), lower).ravel()


def log_probabilities(counts: np.ndarray, shared: np.ndarray | None = None) -> np.ndarray:
    """log P(last letter | the letters before it) of every sequence.

    Lower orders count in how many contexts a sequence occurs, within ``shared`` if given:
    models of several classes then agree on what none of them has seen.
    """
    support = [(counts if shared is None else shared) > 0]
    for _ in range(ORDER - 1):
        support.append(support[-1].reshape(SYMBOLS, -1).sum(0))
    lower = np.full(SYMBOLS, 1 / SYMBOLS)
    for contexts in reversed(support[1:]):
        lower = _interpolate(contexts.astype(float), lower)
    if shared is not None:
        lower = _interpolate(shared, lower)
        return np.log(_interpolate(counts, lower)).astype(np.float32)
    return np.log(_interpolate(counts, lower)).astype(np.float32)
