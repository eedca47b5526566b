"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, tables_dir) and works on all that the one before
kept. Its result is written as Parquet and read again for the next stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import decontaminate, near_duplicates, packing, quality_rules, repeated_text
from tessera.llm.common import read
from tessera.session import shared_path


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that break a quality rule."""
    return quality_rules.keep_good(docs)


def near_duplicate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def repeated_strings(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut out strings that occur elsewhere too; the character counts follow."""
    out = repeated_text.without_repeated(docs)
    return out.select(*[F.length("text").cast(out.schema[c].dataType).alias(c) if c == "n_chars" else F.col(c) for c in out.columns])


def benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a window of a benchmark item."""
    return decontaminate.remove_contaminated(docs, read(spark, tables_dir, "benchmark"))


def sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the token ids of what is left into training sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicate),
    ("repeated strings", repeated_strings),
    ("benchmark decontamination", benchmark),
    ("packing", sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the table of documents."""
    docs, folder = read(spark, tables_dir, "documents"), shared_path(spark, "pipeline", uuid.uuid4().hex)
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}"
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
