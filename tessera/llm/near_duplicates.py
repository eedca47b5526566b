"""Near-duplicate documents by order MinHash, verified by banded alignment.

A text's five-word shingles are hashed into BINS classes. From each class the
PICK smallest are taken, repeated shingles counting once per occurrence, and
kept in text order; together they make the class's sketch. Two texts of
similarity s share a given sketch with probability near s**PICK, and only if
the shingles come in the same order.

Sketches are sorted across the cluster, each followed by the text's other
sketches, so similar texts become neighbours. A text is compared with the text
before it and with the first one of its run that are most alike; partitions of a
range sort split any hot sketch. It is also compared with the most central text
that shares a sketch with it, such as the original of many copies.

What is still open after this is settled exactly: two texts that are similar must
share one of their rarest shingles, among the first fifth of each. So only texts
that share a rare shingle are compared, and passages that many different texts
hold pair nobody. Two similar texts can only be missed if they share no sketch at
all, about one pair in 200,000. Candidates are verified on their words; connected
components of the verified links are the groups.

Defined results: texts with the same content are one group, whatever their
length, null and empty ones too; other texts of fewer than five words are alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import discard, likely_in, read, row_key, stored
from tessera.llm.repeated_text import buffers, mix
from tessera.operators.graph import connected_components, spread_join
from tessera.session import bounded_broadcast

SHINGLE = 5
SIMILARITY = 0.8
#: Pairs of texts that a task compares at once.
PAIRS = 64
BINS = 12
PICK = 2
#: Bytes of text whose shingles a task sorts at once; a longer text is taken alone.
CHUNK = 1 << 21
#: Up to this many names of documents to drop are sent to all tasks.
MAX_BROADCAST_DROPPED = 1_000_000

#: A value for each byte; 0 for what separates words: ASCII that is neither letter nor digit.
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, np.uint64)
_CODES[[b for b in range(128) if not chr(b).isalnum()]] = 0
_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2 ** 64 for i below n."""
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


def word_ids(data: np.ndarray, in_words: np.ndarray = _CODES) -> tuple[np.ndarray, np.ndarray]:
    """Start position and 64-bit identifier of every word in lower-case UTF-8 bytes.

    ``in_words`` gives each byte's number within words, 0 between them.
    A word's identifier is a difference of running polynomial sums, so no word is handled on its own.
    """
    codes = in_words[data]
    inside = np.concatenate([[False], codes > 0, [False]])
    edge = np.flatnonzero(inside[1:] != inside[:-1])
    start, end = edge[::2], edge[1::2]
    power = _powers(_FACTOR, len(data))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(codes * power, dtype=np.uint64)])
    ids = (sums[end] - sums[start]) * _powers(_INVERSE, len(data))[start]
    return start, mix(ids, (end - start).astype(np.uint64))


def shingles(words: np.ndarray) -> np.ndarray:
    out = words[:max(0, len(words) - SHINGLE + 1)]
    for k in range(1, SHINGLE):
        out = mix(out, words[k:len(words) - SHINGLE + 1 + k])
    return out


def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, lower-case text) to one row per filled class: ``key``, ``bin``, ``value``, ``others``."""
    for batch in batches:
        data, offsets = buffers(batch.column(1))
        row = 0
        while row < batch.num_rows:
            last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK, "right")) - 1)
            yield _sketch(batch.column(0), data, offsets, row, last)
            row = last


def _sketch(keys: pa.Array, data: np.ndarray, offsets: np.ndarray, first: int, last: int) -> pa.RecordBatch:
    base = offsets[first]
    # a separator between texts keeps the last word of one apart from the first of the next
    size = offsets[first + 1:last + 1] - offsets[first:last]
    begin = offsets[first:last] - base + np.arange(last - first)
    padded = np.zeros(int(size.sum()) + last - first, np.uint8)
    keep = np.ones(len(padded), bool)
    keep[begin + size] = False
    padded[keep] = data[base:offsets[last]]
    start, words = word_ids(padded)
    doc = np.searchsorted(begin, start, "right") - 1
    ids = shingles(words)
    whole = doc[:len(ids)] == doc[len(words) - len(ids):]
    ids, doc, at = ids[whole], doc[:len(ids)][whole], np.flatnonzero(whole)
    order = np.lexsort((ids, doc))
    ids, doc, at = ids[order], doc[order], at[order]
    again = np.flatnonzero(np.concatenate([[False], (ids[1:] == ids[:-1]) & (doc[1:] == doc[:-1])])[:len(ids)])
    if len(again):  # a repeated shingle is another one each time
        once = np.ones(len(ids), bool)
        once[again] = False
        occurrence = again - np.maximum.accumulate(np.where(once, np.arange(len(ids)), 0))[again]
        ids[again] = mix(ids[again], occurrence.astype(np.uint64))
        order = np.lexsort((ids, doc))
        ids, doc, at = ids[order], doc[order], at[order]
    bins = ((ids >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    group = doc * BINS + bins
    new = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]])) if len(group) else np.zeros(0, np.int64)
    end = np.concatenate([new[1:], [len(group)]])[:len(new)]
    picked = [np.minimum(new + k, end - 1) for k in range(PICK)]
    by_place = np.argsort(np.stack([at[p] for p in picked]), axis=0, kind="stable")
    chosen = np.take_along_axis(np.stack([ids[p] for p in picked]), by_place, 0)
    value = chosen[0]
    for more in chosen[1:]:
        value = mix(value, more)
    table = np.zeros((last - first, BINS), ">u2")
    table[doc[new], bins[new]] = (value >> np.uint64(48)).astype(np.uint16) | 1
    turned = (bins[new][:, None] + np.arange(BINS)) % BINS
    others = np.ascontiguousarray(table[doc[new][:, None], turned])
    return pa.RecordBatch.from_arrays(
        [keys.take(pa.array(doc[new] + first)), pa.array(bins[new].astype(np.int32)), pa.array(value.view(np.int64)),
         pa.array([o.tobytes() for o in others], pa.binary())], ["key", "bin", "value", "others"])


def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by (bin, value, others, key): each text with the one before it and with the first of its run.

    ``head`` tells the two kinds apart; ``alike`` is the number of sketches that both texts have.
    """
    before = None  # last row of the batch before, and the first row of its run
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if before is not None:
            table = pa.concat_tables([before, table])
        runs = table.column("bin").to_numpy() ^ table.column("value").to_numpy()
        others = np.frombuffer(b"".join(table.column("others").to_pylist()), np.uint16).reshape(len(table), BINS)
        key = table.column("key").combine_chunks()
        new = np.concatenate([[True], runs[1:] != runs[:-1]])
        head = np.maximum.accumulate(np.where(new, np.arange(len(runs)), 0))
        row = np.flatnonzero(~new)
        a, b = np.concatenate([row, row]), np.concatenate([row - 1, head[row]])
        alike = ((others[a] == others[b]) & (others[a] > 0)).sum(1)
        filled = np.minimum((others[a] > 0).sum(1), (others[b] > 0).sum(1))
        good = alike >= np.minimum(2, filled)
        yield pa.RecordBatch.from_arrays([key.take(pa.array(a[good])), key.take(pa.array(b[good])), pa.array((np.arange(len(a)) >= len(row))[good]),
                                          pa.array(alike[good].astype(np.int32))], ["src", "dst", "head", "alike"])
        before = table.take(pa.array([head[-1], len(runs) - 1]))


def aligned_words(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """Length of the longest common subsequence within ``band`` positions of the diagonal.

    One bit per word of ``a``; each word of ``b`` updates all of them at once.
    """
    places: dict[int, int] = {}
    for i, w in enumerate(a.tolist()):
        places[w] = places.get(w, 0) | 1 << i
    every = (1 << len(a)) - 1
    width = (1 << 2 * band + 1) - 1
    row = every
    for j, w in enumerate(b.tolist()):
        hit = places.get(w, 0)
        if hit:
            hit &= width << j - band if j >= band else width >> band - j
        match = row & hit
        row = (row + match | row - match) & every
    return len(a) - row.bit_count()


def similar(a: bytes, b: bytes) -> bool:
    """Whether two lower-case texts share enough shingles, in the same order."""
    x, y = (word_ids(np.frombuffer(t, np.uint8))[1] for t in (a, b))
    longest = max(len(x), len(y))
    if min(len(x), len(y)) < max(SHINGLE, SIMILARITY * longest - SHINGLE):
        return False
    s, t = np.unique(shingles(x)), np.unique(shingles(y))
    common = len(np.intersect1d(s, t, assume_unique=True))
    if common < SIMILARITY * (len(s) + len(t) - common):
        return False
    band = int((1 - SIMILARITY) * longest) + SHINGLE
    same = 0
    for _ in range(2):  # equal ends need no alignment
        ahead = x[:min(len(x), len(y))] != y[:min(len(x), len(y))]
        n = int(ahead.argmax()) if ahead.any() else len(ahead)
        same, x, y = same + n, x[n:][::-1], y[n:][::-1]
    return same + aligned_words(x, y, band) >= SIMILARITY * longest - SHINGLE


def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for at in range(0, batch.num_rows, PAIRS):
            a, b = (batch.column(i).slice(at, PAIRS).cast(pa.binary()).to_pylist() for i in (2, 3))
            good += map(similar, a, b)
        yield batch.select(["src", "dst"]).filter(pa.array(good, pa.bool_()))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``src``, ``dst`` whose texts are similar; ``texts`` has one row for each key."""
    pairs = stored(pairs.filter("src != dst").select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct())
    ends = [stored(pairs.groupBy(F.col(end).alias("key")).agg(F.count("*").alias("n"))) for end in ("src", "dst")]
    a, b = (texts.join(e, "key") for e in ends)
    n_pairs = pairs.count()
    # the original of many copies is one end of many pairs
    both = spread_join(pairs, a.select(F.col("key").alias("src"), F.col("text").alias("a"), "n"), "src", "dst", n_pairs)
    both = spread_join(both, b.select(F.col("key").alias("dst"), F.col("text").alias("b"), "n"), "dst", "src", n_pairs)
    out = stored(both.select("src", "dst", "a", "b").mapInArrow(verify, "src binary, dst binary"))
    discard(pairs, *ends)
    return out


def to_centres(rows: DataFrame) -> DataFrame:
    """Each text with the most central one it shares a run with: that whose own runs are largest, as an original's are."""
    centres = stored(rows.groupBy("value").agg(F.max_by(F.struct("key", "others", "weight"), F.struct("weight", "key")).alias("best"), F.first("n").alias("n")))
    place = [(f"substring(others, {2 * i + 1}, 2)", f"substring(best.others, {2 * i + 1}, 2)") for i in range(BINS)]
    alike = " + ".join(f"int({x} = {y} and {x} != X'0000')" for x, y in place)
    filled = [" + ".join(f"int({p[i]} != X'0000')" for p in place) for i in (0, 1)]
    pairs = stored(spread_join(rows.drop("n"), centres, "value", "key", rows.count())
                   .filter(f"key != best.key and {alike} >= least(2, {filled[0]}, {filled[1]})")
                   .groupBy(F.col("key").alias("src")).agg(F.max_by("best.key", F.struct("best.weight", "best.key")).alias("dst")))
    discard(centres)
    return pairs


def own_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From (key, part, lower-case text) to the different shingles of each text."""
    for batch in batches:
        texts = batch.column(2).cast(pa.binary()).to_pylist()
        found = [np.unique(shingles(word_ids(np.frombuffer(t, np.uint8))[1])).view(np.int64) for t in texts]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found) if found else np.zeros(0, np.int64)))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], lists], ["key", "part", "shingles"])


def rare_shingles(texts: DataFrame) -> DataFrame:
    """The first shingles of each text from rare to common, for (key, part, lower-case text) rows.

    If a pair is similar, the first one both share leaves enough shingles behind it
    in either text (``left``). Shingles of one part only pair nobody and need no row.
    ``shared`` is the share of a text's shingles that other parts have too.
    """
    sets = stored(texts.mapInArrow(own_shingles, "key binary, part binary, shingles array<long>"))
    each = sets.select(F.xxhash64("key").alias("text"), F.xxhash64("part").alias("part"), F.explode("shingles").alias("shingle"))
    shared = stored(each.groupBy("shingle").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
                    .filter("low != high").select("shingle", "n"))
    common = (likely_in(each.select("text", "shingle"), shared, "shingle").join(shared, "shingle").groupBy("text")
              .agg(F.array_sort(F.collect_list(F.struct("n", "shingle"))).alias("common")))
    size = F.size("shingles")
    rare = size - F.size("common")
    first = F.floor((1 - SIMILARITY) * size).cast("int") + 2 - rare  # one more, against rounding
    rows = stored(sets.select("key", "part", "shingles", F.xxhash64("key").alias("text")).join(common, "text").filter(first > 0)
                  .select("key", "part", size.alias("size"), rare.alias("rare"), F.posexplode(F.slice("common", 1, first)).alias("at", "_c"))
                  .select("key", "part", "size", F.col("_c.shingle").alias("shingle"), (F.col("size") - F.col("rare") - F.col("at")).alias("left"),
                          (1 - F.col("rare") / F.col("size")).alias("shared")))
    discard(sets, shared)
    return rows


def enough(a: str, b: str) -> str:
    """Whether two rows of one shingle can belong to similar texts."""
    return f"least({a}.left, {b}.left) * {1 + SIMILARITY} >= {SIMILARITY} * ({a}.size + {b}.size) - 0.001"


def to_originals(rows: DataFrame) -> DataFrame:
    """Each text with one text of another part that it shares a rare shingle with: that with the fewest shingles of its own.

    An original has none, while each of its copies has those of its changes.
    """
    best = F.max_by(F.struct("key", "part", "size", "left", "shared"), F.struct("shared", "key")).alias("best")
    originals = stored(rows.groupBy("shingle").agg(best, F.count("*").alias("n")))
    pairs = stored(spread_join(rows.withColumn("own", F.struct("size", "left")), originals, "shingle", "key", rows.count())
                   .filter(f"part != best.part and {enough('own', 'best')}")
                   .groupBy(F.col("key").alias("src")).agg(F.max_by("best.key", F.struct("best.shared", "best.key")).alias("dst")))
    discard(originals)
    return pairs


def rare_pairs(rows: DataFrame) -> DataFrame:
    """All pairs of texts of different parts that can be similar, for rows of ``rare_shingles``."""
    mixed = rows.groupBy("shingle").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high").select("shingle")
    rows = stored(rows.join(mixed, "shingle", "left_semi"))
    pairs = stored(rows.alias("a").join(rows.alias("b"), F.expr(f"a.shingle = b.shingle and a.key < b.key and a.part != b.part and {enough('a', 'b')}"))
                   .select(F.col("a.key").alias("src"), F.col("b.key").alias("dst")).distinct())
    discard(rows)
    return pairs


def merged(rows: DataFrame, found: DataFrame) -> DataFrame:
    """``rows`` with one name for all parts that the links ``found`` connect."""
    part = rows.select("key", "part").distinct()
    ends = (found.join(part.toDF("src", "a"), "src").join(part.toDF("dst", "b"), "dst").filter("a != b")
            .select(F.col("a").alias("src"), F.col("b").alias("dst")).distinct())
    names = connected_components(stored(ends)).select(F.col("id").alias("part"), "component")
    return stored(rows.join(names, "part", "left").withColumn("part", F.coalesce("component", "part")).drop("component"))


def only_in(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The texts whose ``key`` is in ``keys``, a stored table with one row for each key; few others are shuffled.

    An inner join, because Spark moves a semi-join ahead of the filter and then shuffles all texts.
    """
    return likely_in(texts, keys, "key").join(keys.select("key"), "key")


def links(texts: DataFrame) -> DataFrame:
    """Verified pairs ``src``, ``dst`` that connect all similar texts, for (key, text) rows where key identifies the text."""
    low = texts.select("key", F.lower("text").alias("text"))
    order = ["bin", "value", "others", "key"]
    drawn = stored(low.mapInArrow(sketch, "key binary, bin int, value long, others binary"))
    # one shuffle sorts the sketches and brings those of equal texts together
    sketches = stored(drawn.repartitionByRange(*order).dropDuplicates(order).sortWithinPartitions(*order).select("key", "bin", "value", "others"))
    discard(drawn)
    beside = stored(sketches.mapInArrow(neighbours, "src binary, dst binary, head boolean, alike int")
                    .groupBy("src", "head").agg(F.max_by("dst", F.struct("alike", "dst")).alias("dst")))
    # classes share no shingles, so a value tells its class
    runs = stored(sketches.groupBy("value").agg(F.count("*").alias("n")).filter("n > 1"))
    shared = stored(likely_in(sketches.drop("bin"), runs, "value").join(runs, "value"))
    discard(sketches)
    weights = stored(shared.groupBy("key").agg(F.sum("n").alias("weight")))
    texts = stored(only_in(low, weights).groupBy("key").agg(F.first("text").alias("text")))  # only these can have a partner
    central = to_centres(shared.join(weights, "key"))
    found = verified(beside.select("src", "dst").unionByName(central), texts)
    discard(beside, runs, central, weights)
    parts = stored(connected_components(found).select(F.col("id").alias("key"), F.col("component").alias("part")))
    rows = shared.select("value", "key").join(parts, "key", "left").withColumn("part", F.coalesce("part", "key"))
    mixed = rows.groupBy("value").agg(F.min("part").alias("low"), F.max("part").alias("high")).filter("low != high").select("value")
    left = stored(rows.join(mixed, "value", "left_semi").groupBy("key").agg(F.first("part").alias("part")))
    rare = rare_shingles(texts.join(left, "key").select("key", "part", "text"))
    discard(shared, parts, left)
    originals = to_originals(rare)
    near = verified(originals, texts)
    open_rows = merged(rare, near)
    discard(originals, rare)
    pairs = rare_pairs(open_rows)
    last = verified(pairs, texts)
    discard(open_rows, pairs, texts)
    return found.unionByName(near).unionByName(last)


def with_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``key`` of the text, and ``group``, the same for near duplicates, of each row."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("key"), text.alias("text"))
    groups = connected_components(links(rows.select("key", "text"))).select(F.col("id").alias("key"), F.col("component").alias("group"))
    return stored(rows.drop("text").join(groups, "key", "left").withColumn("group", F.coalesce("group", "key")))


def keep_one(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row of each group: that of the smallest id, then of the smallest text key.

    Ids decide before any text moves; the rows to drop are then taken out of the table.
    """
    rows = with_group(docs, id_col, text_col)
    name = row_key(F.col("id"), F.lower(F.hex("key")))
    best = rows.groupBy("group").agg(F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "key")).alias("best")).select("best.*")
    dropped = stored(rows.groupBy(name.alias("_name")).agg(F.count("*").alias("n"))
                     .join(best.select(name.alias("_name"), F.lit(True).alias("best")), "_name", "left").filter("best is null or n > 1"))
    named = docs.select(F.struct(*docs.columns).alias("_row"), row_key(F.col(id_col), F.md5(F.coalesce(F.col(text_col), F.lit("")))).alias("_name"))
    discard(rows)
    # sent to the documents, so that these need not be shuffled
    out = named.join(bounded_broadcast(dropped.select("_name"), MAX_BROADCAST_DROPPED), "_name", "left_anti")
    repeated = dropped.filter("best")  # rows to keep that stand in the table several times
    if not repeated.isEmpty():
        out = out.unionByName(named.join(repeated, "_name", "left_semi").dropDuplicates(["_name"]))
    return out.select("_row.*")


def duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the smallest id of its group and the group's number of documents."""
    rows = with_group(read(spark, tables_dir, "documents"))
    groups = stored(rows.groupBy("group").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size")).withColumn("n", F.col("class_size")))
    return spread_join(rows, groups, "group", "key", rows.count()).select(F.col("id").alias("doc_id"), "class_id", "class_size")
