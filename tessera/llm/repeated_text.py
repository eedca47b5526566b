"""Exact removal of long repeated strings, by refining buckets of suffixes.

Every byte covered by a string of ``LENGTH`` bytes that also starts somewhere
else in the corpus is removed. Suffixes are put into buckets by their first 8
bytes; the bucket identifiers found at later offsets refine them to 16, 32, 64,
128 and LENGTH bytes, each step reusing the identifiers of the one before.

Only part of the suffixes is shuffled. All windows of LENGTH bytes that share
the same smallest 16-byte bucket (their anchor) form one run, described by its
anchor bucket and a class identifier of its whole content:

1. Anchor buckets seen once have no repeated window. Nearly all text ends here.
2. Runs whose class occurs twice are repeated as a whole.
3. For the other runs of a shared bucket, one copy of each class's bytes goes
   to the bucket, where the first and last window that another class holds too
   are found. Buckets with very many classes count windows by hash instead, so
   no task ever holds a whole hot bucket.

Defined results: null is an empty text; matches never cross texts; identical
texts of LENGTH bytes or more vanish altogether, every copy of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, let, read, stored

LENGTH = 200
ANCHOR = 16
#: Window starts handled at once within a task.
CHUNK = 1 << 20
#: Buckets with more classes than this are resolved by counting windows across tasks.
HOT_CLASSES = 5_000
#: Classes whose windows a task compares at once; more only where one bucket has more.
PIECE = 1_000

RUNS = "key binary, lo int, back int, span int, bucket long, cls long"


def mix(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """One identifier for each pair of identifiers."""
    x = a * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(29)
    x += b
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(32)
    return x


def refine(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bucket identifiers of the ANCHOR-byte and LENGTH-byte strings at each position."""
    ids = np.ndarray((len(data) - 7,), "<u8", np.ascontiguousarray(data), 0, (1,)).astype(np.uint64)
    length, anchors = 8, None
    while length < LENGTH:
        step = min(length, LENGTH - length)
        ids = mix(ids[:-step], ids[step:])
        length += step
        anchors = ids if length == ANCHOR else anchors
    return anchors, ids


def sliding_argmin(ids: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest value in each window; the leftmost of equals."""
    n, bits = len(ids), int(CHUNK + 2 * LENGTH).bit_length()
    packed = np.full(-(-n // width) * width, np.iinfo(np.uint64).max, np.uint64)
    packed[:n] = (ids >> np.uint64(bits) << np.uint64(bits)) | np.arange(n, dtype=np.uint64)
    blocks = packed.reshape(-1, width)
    left = np.minimum.accumulate(blocks, axis=1).ravel()
    right = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    least = np.minimum(right[:n - width + 1], left[width - 1:n])
    return (least & np.uint64((1 << bits) - 1)).astype(np.int64)


def buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a binary column and the offsets of its rows."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), offsets


def window_starts(offsets: np.ndarray, lo: int, hi: int) -> np.ndarray:
    """Positions in [lo, hi) where a window of LENGTH bytes lies within one row."""
    rows = slice(max(0, np.searchsorted(offsets, lo, "right") - 1), np.searchsorted(offsets, hi, "left"))
    start, end = offsets[:-1][rows], offsets[1:][rows]
    change = np.zeros(hi - lo + 1, np.int32)
    np.add.at(change, np.clip(start - lo, 0, hi - lo), 1)
    np.add.at(change, np.clip(np.maximum(start, end - LENGTH + 1) - lo, 0, hi - lo), -1)
    return np.flatnonzero(np.cumsum(change[:-1]) > 0) + lo


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, text) to one row for each run of windows with the same anchor."""
    for batch in batches:
        data, offsets = buffers(batch.column(1))
        for at in range(int(offsets[0]), int(offsets[-1]) - LENGTH + 1, CHUNK):
            end = min(at + CHUNK, int(offsets[-1]) - LENGTH + 1)
            starts = window_starts(offsets, at, end)
            if not len(starts):
                continue
            anchors, ids = refine(data[at:end + LENGTH - 1])
            least = sliding_argmin(anchors, LENGTH - ANCHOR + 1)[starts - at] + at
            first = np.flatnonzero(np.concatenate([[True], least[1:] != least[:-1]]))
            last = np.concatenate([first[1:], [len(starts)]]) - 1
            lo, hi, anchor = starts[first], starts[last], least[first]
            row = np.searchsorted(offsets, lo, "right") - 1
            shape = ((anchor - lo) << 32 | (hi - lo)).astype(np.uint64)
            cls = mix(mix(ids[lo - at], ids[hi - at]), shape)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), *[pa.array(x.astype(np.int32)) for x in (lo - offsets[row], anchor - lo, hi - lo)],
                 pa.array(anchors[anchor - at].view(np.int64)), pa.array(cls.view(np.int64))],
                ["key", "lo", "back", "span", "bucket", "cls"])


def _windows(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, start within the row, and identifier of every window of the ``bytes`` column."""
    data, offsets = buffers(table.column("bytes").combine_chunks())
    starts = window_starts(offsets, int(offsets[0]), int(offsets[-1]))
    row = np.searchsorted(offsets, starts, "right") - 1
    return row, starts - offsets[row], refine(data[offsets[0]:])[1][starts - offsets[0]]


def resolve_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by bucket: first and last window of each class that another class holds too."""

    def resolve(table: pa.Table) -> pa.RecordBatch:
        row, start, ids = _windows(table)
        order = np.argsort(ids, kind="stable")
        same = ids[order][1:] == ids[order][:-1]
        shared = np.zeros(len(ids), bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        row, start = row[shared], start[shared]
        rows, first = np.unique(row, return_index=True)
        last = np.searchsorted(row, rows, "right") - 1
        chosen = table.take(pa.array(rows))
        return pa.RecordBatch.from_arrays(
            [chosen.column("bucket").combine_chunks(), chosen.column("cls").combine_chunks(),
             pa.array(start[first].astype(np.int32)), pa.array(start[last].astype(np.int32))],
            ["bucket", "cls", "first", "last"])

    held: pa.Table | None = None
    for new in (pa.Table.from_batches([batch.slice(at, PIECE)]) for batch in batches for at in range(0, batch.num_rows, PIECE)):
        held = pa.concat_tables([held, new]) if held else new
        if len(held) >= PIECE:
            bucket = held.column("bucket").to_numpy()
            whole = int(np.flatnonzero(bucket == bucket[-1])[0])  # the last bucket may go on
            if whole:
                yield resolve(held.slice(0, whole))
                held = held.slice(whole)
    if held:
        yield resolve(held)


def list_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for every window of a class, to be counted by its identifier."""
    for batch in batches:
        for at in range(0, batch.num_rows, PIECE):
            table = pa.Table.from_batches([batch.slice(at, PIECE)])
            row, start, ids = _windows(table)
            chosen = table.select(["bucket", "cls"]).take(pa.array(row))
            yield pa.RecordBatch.from_arrays([*[c.combine_chunks() for c in chosen.columns], pa.array(start.astype(np.int32)),
                                              pa.array(ids.view(np.int64))], ["bucket", "cls", "start", "id"])


def _shared_parts(texts: DataFrame, classes: DataFrame) -> DataFrame:
    """``first`` and ``last`` repeated window of the classes that occur once in a shared bucket, stored."""
    buckets = (classes.groupBy("bucket").agg(F.min("n").alias("least"), F.count("*").alias("members"))
               .filter("least = 1 and members > 1").select("bucket", (F.col("members") > HOT_CLASSES).alias("hot")))
    buckets = stored(buckets)
    wanted = (classes.join(buckets, "bucket")
              .select("one.key", F.struct("bucket", "cls", "hot", "one.lo", "one.span").alias("w"))
              .groupBy("key").agg(F.collect_list("w").alias("wanted")))
    cut = lambda text: F.transform("wanted", lambda w: F.struct(
        w["bucket"].alias("bucket"), w["cls"].alias("cls"), w["hot"].alias("hot"),
        F.substring(text, w["lo"] + 1, w["span"] + LENGTH).alias("bytes")))
    contents = stored(texts.join(wanted.hint("shuffle_hash"), "key")
                      .select(F.inline(let(F.col("text").cast("binary"), cut)))
                      .groupBy("bucket", "cls", "hot").agg(F.first("bytes").alias("bytes")))
    cold = (contents.filter("not hot").select("bucket", "cls", "bytes").repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(resolve_buckets, "bucket long, cls long, first int, last int"))
    windows = contents.filter("hot").select("bucket", "cls", "bytes").mapInArrow(
        list_windows, "bucket long, cls long, start int, id long")
    repeated = stored(windows.groupBy("id").count().filter("count > 1").select("id"))
    hot = windows.join(repeated, "id").groupBy("bucket", "cls").agg(F.min("start").alias("first"), F.max("start").alias("last"))
    parts = stored(cold.unionByName(hot))
    discard(buckets, contents, repeated)
    return parts


def repeated_spans(texts: DataFrame) -> DataFrame:
    """For (key, text) rows, ``key`` identifying the text: sorted ``spans`` of bytes to remove, stored; none, no row."""
    runs = texts.select("key", "text").mapInArrow(find_runs, RUNS)
    buckets = (runs.groupBy("bucket").agg(F.count("*").alias("n"), F.min("cls").alias("a"), F.max("cls").alias("b"))
               .filter("n > 1").select("bucket", (F.col("a") != F.col("b")).alias("mixed")))
    buckets = stored(buckets)
    found = stored(runs.join(buckets, "bucket"))
    discard(buckets)
    classes = stored(found.filter("mixed").groupBy("bucket", "cls")
                     .agg(F.count("*").alias("n"), F.min(F.struct("key", "lo", "span")).alias("one")))
    shared = _shared_parts(texts, classes)
    parts = stored(classes.filter("n > 1").select("bucket", "cls", F.lit(0).alias("first"), F.col("one.span").alias("last"))
                   .unionByName(shared.join(classes.filter("n = 1").select("bucket", "cls"), ["bucket", "cls"])))
    discard(classes, shared)
    span = lambda first, last: F.struct((F.col("lo") + first).alias("start"), (F.col("lo") + last + LENGTH).alias("end")).alias("s")
    whole = found.filter("not mixed").select("key", span(F.lit(0), F.col("span")))
    mixed = found.filter("mixed").join(parts, ["bucket", "cls"]).select("key", span(F.col("first"), F.col("last")))
    spans = stored(whole.unionByName(mixed).groupBy("key").agg(F.array_sort(F.collect_set("s")).alias("spans")))
    discard(found, parts)
    return spans


def cut_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the spans of the last column out of the text before it; other columns pass through."""
    for batch in batches:
        *rest, texts, spans = batch.columns
        kept, removed, count = [], [], []
        for text, cuts in zip(texts.cast(pa.binary()).to_pylist(), spans.to_pylist()):
            text, parts, end, runs = text or b"", [], -1, 0
            for s in cuts or []:
                if s["start"] > end:
                    parts.append(text[max(end, 0):s["start"]])
                    runs += 1
                end = max(end, s["end"])
            parts.append(text[max(end, 0):])
            kept.append(b"".join(parts))
            removed.append(len(text) - len(kept[-1]))
            count.append(runs)
        yield pa.RecordBatch.from_arrays([*rest, pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(count, pa.int64())],
                                         [*batch.schema.names[:-2], "kept", "n_removed", "n_spans"])


def remove_repeated(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``row`` (a struct of the input's columns), ``kept`` (the bytes left), ``n_removed`` and ``n_spans``.

    A row that repeats a text of the corpus is joined on the text's content, so ids may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    spans = repeated_spans(rows.select("key", "text"))
    joined = rows.join(spans.hint("shuffle_hash"), "key", "left").select("row", "text", "spans")
    schema = joined.select("row").schema.add("kept", "binary").add("n_removed", "long").add("n_spans", "long")
    return joined.mapInArrow(cut_spans, schema)


def without_repeated(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The rows with their repeated strings cut out; a character cut in half goes too."""
    out = remove_repeated(docs, text_col)
    text = F.when(F.col("n_removed") == 0, F.col(f"row.{text_col}")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\uFFFD", ""))
    return out.select(*[text.alias(c) if c == text_col else F.col(f"row.`{c}`") for c in docs.columns])


def repeated_text_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is removed from every document, with a digest of what is left."""
    docs = remove_repeated(read(spark, tables_dir, "documents").select("doc_id", "text"))
    return docs.select("row.doc_id", (F.octet_length("kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans",
                       F.sha2("kept", 256).alias("kept_sha256"))
