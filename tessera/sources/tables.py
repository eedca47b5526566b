"""Declared schemas of the raw feeds and a loader that binds them.

Reading with a declared schema skips Parquet footer inference across files,
fails fast on drift, and lets Catalyst prune columns at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, I, L, D, T = StringType(), IntegerType(), LongType(), DoubleType(), TimestampType()

SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", L), ("customer_code", S), ("employee_id", I), ("order_date", S),
        ("required_date", S), ("shipped_date", S), ("ship_via", I), ("freight", D),
        ("ship_name", S), ("ship_city", S), ("ship_country", S), ("updated_at", T)),
    "order_details": _schema(
        ("order_id", L), ("product_id", I), ("unit_price", D), ("qty", I), ("discount", D)),
    "employees": _schema(
        ("employee_id", I), ("last_name", S), ("first_name", S), ("title", S),
        ("birth_date", S), ("hire_date", S), ("city", S), ("state", S), ("zip", S),
        ("country", S), ("reports_to", I)),
    "movies": _schema(("movie_id", L), ("title", S), ("genres", S)),
    "raters": _schema(("user_id", L), ("gender", S), ("age", I), ("occupation", I), ("zip", S)),
    "ratings": _schema(("user_id", L), ("movie_id", L), ("rating", I), ("ts", L)),
    "character_names": _schema(("line_no", L), ("line", S)),
    "appearances": _schema(("line_no", L), ("line", S)),
    "posts": _schema(
        ("post_id", L), ("created_at", T), ("ingested_at", T), ("user_id", L),
        ("lang", S), ("text", S)),
    "weather": _schema(
        ("station", S), ("obs_date", S), ("element", S), ("value", I), ("m_flag", S),
        ("q_flag", S), ("s_flag", S), ("obs_time", S)),
    "passengers": _schema(
        ("passenger_id", L), ("survived", I), ("pclass", I), ("name", S), ("sex", S),
        ("age", D), ("sibsp", I), ("parch", I), ("ticket", S), ("fare", D), ("cabin", S),
        ("embarked", S)),
    "flyers": _schema(
        ("member_id", L), ("balance", D), ("top_status_qual_miles", D), ("non_flight_miles", D),
        ("non_flight_trans", D), ("flight_miles", D), ("flight_trans", D),
        ("days_since_enroll", D)),
    "documents": _schema(
        ("doc_id", L), ("text", S), ("lang", S), ("source", S), ("n_chars", L)),
    "events": _schema(
        ("event_id", L), ("ts", T), ("user_id", L), ("event_type", S), ("value", D),
        ("props", S)),
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw feed with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))
