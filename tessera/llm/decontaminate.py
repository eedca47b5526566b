"""Benchmark decontamination: find word windows of benchmark items in training text.

Each benchmark item is cut into windows of ten words (an item of fewer words is
one window). Their hashes are the build side of a hash join that every word
window of every document probes inside the scan stage. Documents with a hit are
then read again and verified on the words themselves. The benchmark side is
broadcast after its number of windows has been checked; above the bound, Spark
shuffles the hashes and places of windows, never their words.

Defined results: null texts have no words and no hits; items without words or
id take no part; repeated documents get the same answer each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read, row_key, stored
from tessera.session import bounded_broadcast

WINDOW = 10
MAX_BROADCAST_WINDOWS = 1_000_000
#: Up to this many keys of documents with hits are sent to the texts; beyond, the texts are shuffled.
MAX_BROADCAST_HITS = 1_000_000

#: Everything in ASCII that is neither a digit nor a letter. Listed one by one, since a
#: regular expression finds single characters in a table but tries ranges in turn.
SEPARATOR_CHARACTERS = "".join(chr(i) for i in range(128) if not chr(i).isalnum())
SEPARATORS = "".join(f"\\x{ord(c):02X}" for c in SEPARATOR_CHARACTERS)
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normal_words(text: Column) -> Column:
    """Lower-case A-Z, then the runs of digits, letters and non-ASCII characters.

    ``lower`` is much faster than ``translate`` but also changes non-ASCII
    letters, so only pure ASCII texts take it.
    """
    text = F.coalesce(text, F.lit(""))
    low = F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))
    # trimmed first, so that the split has no empty ends to cut off and runs once per text
    low = F.btrim(low, F.lit(SEPARATOR_CHARACTERS))
    return F.when(low == "", F.array().cast("array<string>")).otherwise(F.split(low, f"[{SEPARATORS}]+"))


def _hash(words: Column, at: Column, length: int) -> Column:
    return F.xxhash64(F.lit(length), *[F.get(words, at + k) for k in range(length)])


def benchmark_windows(benchmark: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """One row per distinct window: ``length``, ``words``, ``items`` (ids that hold it)."""
    words = F.col("_w")
    size = F.least(F.size(words), F.lit(WINDOW))
    return (benchmark.filter(F.col(id_col).isNotNull())
            .select(F.col(id_col).cast("string").alias("item"), normal_words(F.col(text_col)).alias("_w"))
            .filter(F.size(words) > 0)
            .select("item", size.alias("length"),
                    F.explode(F.transform(F.sequence(F.lit(1), F.size(words) - size + 1),
                                          lambda i: F.slice(words, i, size))).alias("words"))
            .groupBy("length", "words").agg(F.array_sort(F.collect_set("item")).alias("items")))


def find_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents with hits: ``key`` (see ``row_key``), ``hits`` (start and length in words) and ``items``."""
    windows = benchmark_windows(benchmark)
    lengths = sorted(r[0] for r in windows.select("length").distinct().collect()) or [WINDOW]  # ten values at most
    words = F.col("words")
    side = F.coalesce(*[F.when(F.col("length") == n, _hash(words, F.lit(0), n)) for n in lengths])
    side = windows.select(side.alias("hash"), "length", words.alias("wanted"), "items")
    name = row_key(F.col(id_col), F.col(text_col)).alias("key")
    window = lambda n: F.when(F.col("at") <= F.size("_w") - n, _hash(F.col("_w"), F.col("at"), n))
    each = (docs.select(name, normal_words(F.col(text_col)).alias("_w")).select("key", "_w", F.posexplode("_w").alias("at", "_word"))
            .select("key", "at", F.explode(F.array(*map(window, lengths))).alias("hash")).filter("hash is not null"))
    near = stored(each.join(bounded_broadcast(side, MAX_BROADCAST_WINDOWS), "hash")
                  .groupBy("key").agg(F.collect_set(F.struct("at", "length", "wanted", "items")).alias("near")))
    # Only documents with a hit are read again for their words. Their keys are sent to the texts first,
    # so other texts are not shuffled. The words are a lambda's argument to be split once for all hits.
    right = lambda w: F.filter("near", lambda h: F.slice(w, h["at"] + 1, h["length"]) == h["wanted"])
    keys = bounded_broadcast(near.select("key"), MAX_BROADCAST_HITS)
    found = (docs.select(name, F.col(text_col).alias("_text")).join(keys, "key", "left_semi").join(near, "key").dropDuplicates(["key"])
             .select("key", F.transform(F.array(normal_words(F.col("_text"))), right)[0].alias("near"))
             .filter(F.size("near") > 0))
    spot = lambda h: F.struct(h["at"].alias("at"), h["length"].alias("length"))
    return found.select("key", F.array_sort(F.array_distinct(F.transform("near", spot))).alias("hits"),
                        F.array_distinct(F.flatten(F.transform("near", lambda h: h["items"]))).alias("items"))


def covered_words(hits: Column) -> Column:
    """Number of words inside any of the (start, length) spans, which are sorted by start."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("end"))

    def step(a, h):
        end = F.greatest(a["end"], h["at"] + h["length"])
        return F.struct((a["n"] + end - F.greatest(a["end"], h["at"])).alias("n"), end.alias("end"))

    return F.aggregate(hits, start, step, lambda a: a["n"])


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """The documents without any benchmark window, unchanged."""
    hit = bounded_broadcast(stored(find_hits(docs, benchmark, id_col, text_col).select(F.col("key").alias("_key"))), MAX_BROADCAST_HITS)
    held = docs.select(F.struct(*docs.columns).alias("_row"), row_key(F.col(id_col), F.col(text_col)).alias("_key"))
    return held.join(hit, "_key", "left_anti").select("_row.*")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words hit and items found in every document."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    hits = find_hits(docs, read(spark, tables_dir, "benchmark"))
    hits = hits.select("key", covered_words(F.col("hits")).cast("long").alias("hit"),
                       F.size("items").cast("long").alias("items"),
                       F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("digest"))
    words = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(f"[^{SEPARATORS}]+"))
    rows = docs.select("doc_id", row_key(F.col("doc_id"), F.col("text")).alias("key"), words.cast("long").alias("n_words"))
    n_hit = F.coalesce("hit", F.lit(0).cast("long"))
    return (rows.join(hits, "key", "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.lit(0).cast("long")).alias("n_items"),
                    F.coalesce("digest", F.sha2(F.lit(""), 256)).alias("items_sha256"), (n_hit > 0).alias("contaminated")))
