"""Small column helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import discard, stored
from tessera.sources.tables import table_path

__all__ = ["discard", "let", "likely_in", "read", "row_key", "stored", "white_space_words"]

#: Space and the control characters tab to carriage return.
WHITE = "\\x20\\x09\\x0A\\x0B\\x0C\\x0D"
#: Bits in one row of a key filter, as ``bitmap_construct_agg`` makes them, and the most rows: 32 MB in all.
FILTER_BITS, FILTER_ROWS = 1 << 15, 1 << 13


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, also where ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), body)[0]


def white_space_words(text: Column) -> Column:
    """The maximal runs of non-white-space characters of a text; none for null."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, f"[{WHITE}]+"))


def row_key(*columns: Column) -> Column:
    """A 128-bit content key of a row, for tables whose ids may be null or repeated."""
    parts = [F.coalesce(c.cast("string"), F.lit("\x00null")) for c in columns]
    return F.md5(F.concat_ws("\x00", *parts))


def likely_in(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """``rows`` without most of those whose ``key`` is not in ``keys``, a stored table; none that is there is lost.

    Each key sets one bit of a table of bits that is sent to all tasks, so the rows stay where they are.
    With 32 bits for each key, one foreign row in 32 stays; past eight million keys, more do. An exact join follows.
    """
    parts = min(FILTER_ROWS, keys.count() * 32 // FILTER_BITS + 1)
    place = F.pmod(F.xxhash64(key), F.lit(parts * FILTER_BITS))
    part, bit = F.floor(place / FILTER_BITS).alias("_part"), (place % FILTER_BITS).alias("_bit")
    bits = keys.select(part, bit).groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    byte = F.conv(F.hex(F.expr("substring(_bits, int(_bit div 8) + 1, 1)")), 16, 10).cast("int")
    return (rows.select("*", part, bit).join(F.broadcast(bits), "_part")
            .filter(F.getbit(byte, (F.col("_bit") % 8).cast("int")) == 1).select(*rows.columns))
