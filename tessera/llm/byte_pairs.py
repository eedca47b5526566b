"""Byte-level BPE: token ids of whole texts and back, by replaying the merges over a corpus's words.

A text is split by a pattern, and every split is encoded separately. Since most
splits are known words, a task collects the new ones of its share of the corpus
and encodes them together: their bytes stand in one row of linked tokens, an
inverted index leads from each merge to the places where it applies, and the
merges are replayed in rank order. A merge visits only its own places and
updates the two neighbours of each, so one very long word costs no more per byte
than many short ones. No row leaves its task.

Defined results: a null text has the ids of an empty one, that is none; repeated
rows are encoded once each; other columns are kept unless they are called as the output is.
"""

from __future__ import annotations

import base64
import functools
import heapq
import os
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain, filterfalse
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read

#: Contractions, then letters, digits or other characters behind a space at most, then white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Bytes of new words whose merges are replayed together, unless a single word is longer.
REPLAY = 1 << 20
#: Words whose ids a Python worker remembers at once.
CACHE = 1_000_000
#: Characters of text that are split at once, unless a single text is longer.
CHUNK = 1 << 22
#: A merge with this many places is applied to all at once.
MANY = 40
#: The rank of a pair that never merges.
NONE = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of ``base64 rank`` lines."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class MergeReplay:
    """Encodes words by ``ranks``; a token's id is its rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        self.width = max(ranks.values()) + 1
        pairs = [(ranks[a], ranks[b], rank) for token, rank in ranks.items()
                 for a, b in ((token[:i], token[i:]) for i in range(1, len(token))) if a in ranks and b in ranks]
        #: left id * width + right id -> id of both together
        self.merges = {a * self.width + b: rank for a, b, rank in pairs}
        #: tokens that make an earlier merge possible
        self.early = {max(a, b) for a, b, rank in pairs if rank < max(a, b)}
        self.keys = np.array(sorted(self.merges) + [NONE * NONE >> 20])
        self.found = np.array([*map(self.merges.get, self.keys[:-1].tolist()), NONE])

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        key = np.where((left >= 0) & (right >= 0), left * self.width + right, -1)
        at = np.searchsorted(self.keys, key)
        return np.where(self.keys[at] == key, self.found[at], NONE)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of every word, as little-endian unsigned 32-bit bytes."""
        # linked tokens; -1 stands between words and merges with nothing, -2 has merged into the token before it
        size = np.array([len(w) for w in words])
        tokens = np.full(int(size.sum()) + len(words) + 1, -1)
        inside = np.ones(len(tokens), bool)
        inside[0] = inside[np.cumsum(size + 1)] = False
        tokens[inside] = self.single[np.frombuffer(b"".join(words), np.uint8)]
        # arrays for single steps, and views of the same memory for many at once
        token, after = array("q", tokens.tobytes()), array("q", range(1, len(tokens) + 1))
        before, wanted = array("q", range(-1, len(tokens) - 1)), array("q", [NONE]) * len(tokens)
        links = Links(*(np.frombuffer(x, np.int64) for x in (token, after, before, wanted)))
        places: dict[int, list[int]] = {}
        agenda: list[int] = []
        merges, width = self.merges, self.width

        def note(rank: int, found: list[int]) -> None:
            if rank not in places:
                places[rank] = []
                heapq.heappush(agenda, rank)
            places[rank] += found

        def note_all(left: np.ndarray) -> None:
            """Look up the merges of tokens with their followers."""
            rank = self.rank_of(links.token[left], links.token[links.after[left]])
            links.wanted[left] = rank
            left, rank = left[rank < NONE], rank[rank < NONE]
            order = np.argsort(rank, kind="stable")
            left, rank = left[order].tolist(), rank[order]
            new = np.flatnonzero(np.diff(rank, prepend=-1)).tolist()
            for r, i, j in zip(rank[new].tolist(), new, [*new[1:], len(left)]):
                note(r, left[i:j])

        note_all(np.flatnonzero(inside))
        while agenda:
            rank = heapq.heappop(agenda)
            todo = places.pop(rank)
            if len(todo) >= MANY and rank not in self.early:
                at = np.unique(todo)
                at = at[links.wanted[at] == rank]
                gone = links.after[at]
                if not (at[1:] == gone[:-1]).any():
                    note_all(links.merge(at, gone, rank))
                    continue
            todo.sort()  # of overlapping places the left one merges
            for i, at in enumerate(todo):
                if wanted[at] != rank:
                    continue  # a neighbour has merged since
                gone = after[at]
                following, previous = after[gone], before[at]
                token[at], token[gone], wanted[gone] = rank, -2, NONE
                after[at], before[following] = following, at
                right, left = token[following], token[previous]
                wanted[at] = behind = merges.get(rank * width + right, NONE) if right >= 0 else NONE
                if behind < NONE:
                    note(behind, [at])
                if left >= 0:
                    wanted[previous] = ahead = merges.get(left * width + rank, NONE)
                    if ahead < NONE:
                        note(ahead, [previous])
                    behind = min(behind, ahead)
                if behind < rank:  # an earlier merge has become possible and comes first
                    note(rank, todo[i + 1:])
                    break
        left = links.token[links.token != -2]
        ends = np.flatnonzero(left == -1).tolist()
        raw = left.astype("<u4").tobytes()
        return [raw[4 * i + 4:4 * j] for i, j in zip(ends, ends[1:])]


class Links(NamedTuple):
    """Tokens in a row, their neighbours, and the rank of each one's merge with its follower."""

    token: np.ndarray
    after: np.ndarray
    before: np.ndarray
    wanted: np.ndarray

    def merge(self, at: np.ndarray, gone: np.ndarray, rank: int) -> np.ndarray:
        """Merge tokens that don't overlap; returns those with a new follower."""
        following = self.after[gone]
        self.token[at], self.token[gone], self.wanted[gone] = rank, -2, NONE
        self.after[at], self.before[following] = following, at
        return np.unique(np.concatenate([at, self.before[at]]))


class CorpusEncoder:
    """Ids of whole texts; words met before keep their ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT):
        self.replay, self.split, self.known = MergeReplay(ranks), regex.compile(pattern).findall, {}

    def encode(self, texts: list[str]) -> list[bytes]:
        if len(self.known) > CACHE:
            self.known.clear()
        words = [self.split(t) for t in texts]
        new = list(filterfalse(self.known.__contains__, dict.fromkeys(chain.from_iterable(words))))
        size, group = 0, []
        for word in chain(new, [None]):
            if group and (word is None or size > REPLAY):
                self.known.update(zip(group, self.replay.encode([w.encode() for w in group])))
                size, group = 0, []
            if word is not None:
                group.append(word)
                size += len(word)
        return [b"".join(map(self.known.__getitem__, w)) for w in words]


@functools.cache
def encoder_of(path: str, pattern: str) -> CorpusEncoder:
    """One encoder for all tasks that a Python worker runs, so known words stay known."""
    return CorpusEncoder(read_ranks(path), pattern)


@functools.cache
def tokens_of(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all tokens in a row, and where each one starts."""
    by_id = {rank: token for token, rank in read_ranks(path).items()}
    parts = [by_id.get(i, b"") for i in range(max(by_id) + 1)]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def in_chunks(sizes: Iterable[int], limit: int) -> Iterator[tuple[int, int]]:
    """Bounds of groups of neighbouring rows that hold ``limit`` together, or a single larger row."""
    first, held, row = 0, 0, -1
    for row, size in enumerate(sizes):
        if row > first and held + size > limit:
            yield first, row
            first, held = row, 0
        held += size
    if row >= first:
        yield first, row + 1


def _with_bytes(rows: DataFrame, column: str, name: str, convert) -> DataFrame:
    """``rows`` with the binary column ``name``, which ``convert`` makes of slices of ``column``."""
    kept = [c for c in rows.columns if c not in (name, column)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = (s or 0 for s in pc.binary_length(batch.column(len(kept))).to_pylist())
            for first, end in in_chunks(sizes, CHUNK):
                part = batch.slice(first, end - first)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(convert(part.column(len(kept))), pa.binary())], [*kept, name])

    schema = rows.select(*kept).schema.add(name, "binary")
    return rows.select(*kept, column).mapInArrow(run, schema)


def encode(docs: DataFrame, ranks_path: str, text_col: str = "text", pattern: str = SPLIT) -> DataFrame:
    """Replace the text by ``ids``, its token ids as little-endian unsigned 32-bit integers."""
    def convert(texts: pa.Array) -> list[bytes]:
        return encoder_of(ranks_path, pattern).encode([t or "" for t in texts.to_pylist()])

    return _with_bytes(docs, text_col, "ids", convert)


def decode(rows: DataFrame, ranks_path: str, ids_col: str = "ids") -> DataFrame:
    """Replace token ids by ``text_bytes``, what they stand for; a cut may lie inside a character."""
    def convert(column: pa.Array) -> Iterator[bytes]:
        data, start = tokens_of(ranks_path)
        for raw in column.to_pylist():
            ids = np.frombuffer(raw or b"", "<u4")
            size = start[ids + 1] - start[ids]
            end = np.cumsum(size)
            yield data[np.repeat(start[ids] - end + size, size) + np.arange(size.sum())].tobytes()

    return _with_bytes(rows, ids_col, "text_bytes", convert)


def round_trip_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``n_tokens`` and digests of a document's ids and of what they decode to."""
    ids = encode(docs.select("doc_id", "text"), ranks_path)
    both = decode(ids.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                             F.sha2("ids", 256).alias("ids_sha256"), "ids"), ranks_path)
    return both.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text_bytes", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return round_trip_digests(read(spark, tables_dir, "documents"), path)
