"""Typed reads out of the JSON properties of events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.json import json_int_field, json_minify
from tessera.sources.tables import read_table


def event_props_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The integer field ``k`` of every event's properties and the minified properties.

    A repeated key is valid JSON, so the session is told to parse it; its last value counts.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    ev = read_table(spark, tables_dir, "events")
    return ev.select("event_id", json_int_field(F.col("props"), "k").alias("k"),
                     json_minify(F.col("props")).alias("props_min"))


# -- reference SQL (DuckDB) ----------------------------------------------------

EVENT_PROPS_EXTRACT_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                 AND json_type(props, '$.k') IN ('BIGINT', 'UBIGINT')
            THEN CAST(json_extract(props, '$.k') AS BIGINT) END AS k,
       CASE WHEN json_valid(props) THEN regexp_replace(props, '("(?:[^"\\\\]|\\\\.)*")|[ \\t\\n\\r]+', '\\1', 'g') END
         AS props_min
FROM events"""
