"""Daily weather readings: cleaning and per-station temperature extremes.

A reading is ignored when its quality flag is set or its value is missing.
Extremes are computed by a partial-then-final hash aggregate per station, so
the station holding a tenth of all rows is reduced map-side. Exact repeats do
not change a minimum or maximum, so those reports skip de-duplication.
"""

from __future__ import annotations

import math
from fractions import Fraction
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_compact_date
from tessera.session import shared_path
from tessera.sources.tables import read_table


def usable_readings(weather: DataFrame) -> DataFrame:
    return weather.where(F.col("q_flag").isNull() & F.col("value").isNotNull())


def fahrenheit(tenths_celsius):
    """Tenths of a degree Celsius to degrees Fahrenheit: ``t * 0.1 * 9 / 5 + 32``."""
    return tenths_celsius * 0.1 * 9 / 5 + 32


def weather_readings_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct usable readings with parsed dates, partitioned by observation year."""
    out = (out_dir or shared_path(spark, "weather_readings_ingest")).rstrip("/")
    w = usable_readings(read_table(spark, tables_dir, "weather")).distinct()
    d = parse_compact_date("obs_date")
    clean = (w.withColumn("obs_date", d).where(F.col("obs_date").isNotNull())
             .select("station", "obs_date", "element", "value",
                     F.when(F.col("element").isin("TMAX", "TMIN"), F.col("value") / 10.0).alias("value_c"),
                     F.year("obs_date").alias("obs_year")))
    clean.write.mode("overwrite").partitionBy("obs_year").parquet(f"{out}/readings")
    return spark.read.parquet(f"{out}/readings").select(
        "station", "obs_date", "element", "value", "value_c", "obs_year")


def station_min_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = usable_readings(read_table(spark, tables_dir, "weather")).where(F.col("element") == "TMIN")
    return (w.groupBy("station").agg(F.min("value").alias("min_tenths"))
            .withColumn("min_f", fahrenheit(F.col("min_tenths"))))


def station_max_temperature(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = usable_readings(read_table(spark, tables_dir, "weather")).where(F.col("element") == "TMAX")
    return (w.groupBy("station").agg(F.max("value").alias("max_tenths"))
            .withColumn("max_f", fahrenheit(F.col("max_tenths"))))


def temperature_days(weather: DataFrame) -> DataFrame:
    """``tmax``, ``tmin`` and ``prcp`` of each station and day that has all three."""
    day = usable_readings(weather).withColumn("day", parse_compact_date("obs_date")).where(F.col("day").isNotNull())
    value = lambda element: F.when(F.col("element") == element, F.col("value"))
    return day.groupBy("station", "day").agg(F.max(value("TMAX")).alias("tmax"), F.min(value("TMIN")).alias("tmin"),
                                             F.max(value("PRCP")).alias("prcp")).dropna(subset=["tmax", "tmin", "prcp"])


def temperature_model_holdout(spark: SparkSession, tables_dir: str, cut: str = "2009-12-31") -> DataFrame:
    """Least squares for the daily maximum from minimum and rainfall, fitted up to ``cut`` and tested after it.

    One pass sums the products of all value pairs per split. They are integers,
    so the normal equations and both errors are solved from them exactly.
    """
    days = temperature_days(read_table(spark, tables_dir, "weather"))
    values = {"one": F.lit(1), "tmin": F.col("tmin"), "prcp": F.col("prcp"), "tmax": F.col("tmax")}
    pairs = list(combinations_with_replacement(values, 2))
    sums = [F.sum((values[a].cast("bigint") * values[b]).cast("decimal(20,0)")).alias(f"{a}_{b}") for a, b in pairs]
    split = F.when(F.col("day") <= F.lit(cut).cast("date"), "train").otherwise("test")
    found = {r["split"]: {p: int(r["_".join(p)]) for p in pairs} for r in days.groupBy(split.alias("split")).agg(*sums).collect()}
    weights = _least_squares(found["train"], ["one", "tmin", "prcp"], "tmax") if "train" in found else None
    rows = []
    for name in ("train", "test"):
        m, rmse = found.get(name), None
        if m and weights:
            terms = {**weights, "tmax": Fraction(-1)}
            squares = sum((1 if a == b else 2) * terms[a] * terms[b] * m[a, b] for a, b in pairs)
            rmse = math.sqrt(squares / m["one", "one"])
        rows.append((name, m["one", "one"] if m else 0, rmse, *([float(w) for w in weights.values()] if weights else [None] * 3)))
    return spark.createDataFrame(rows, "split string, days bigint, rmse double, intercept double, w_tmin double, w_prcp double")


def _least_squares(moments: dict, inputs: list[str], target: str) -> dict[str, Fraction] | None:
    """Exact solution of the normal equations; none where they don't fix one."""
    get = lambda a, b: Fraction(moments[a, b] if (a, b) in moments else moments[b, a])
    rows = [[get(a, b) for b in [*inputs, target]] for a in inputs]
    for i in range(len(rows)):
        pivot = next((r for r in rows[i:] if r[i]), None)
        if pivot is None:
            return None
        rows.remove(pivot)
        rows.insert(i, [x / pivot[i] for x in pivot])
        rows = [r if j == i else [x - r[i] * y for x, y in zip(r, rows[i])] for j, r in enumerate(rows)]
    return {a: r[-1] for a, r in zip(inputs, rows)}


# -- reference SQL (DuckDB) ----------------------------------------------------

WEATHER_READINGS_INGEST_SQL = """
WITH w AS (SELECT DISTINCT * FROM weather WHERE q_flag IS NULL AND value IS NOT NULL),
d AS (SELECT *, CASE WHEN regexp_matches(obs_date, '^[0-9]{8}$')
                     THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d FROM w)
SELECT station, d AS obs_date, element, value,
       CASE WHEN element IN ('TMAX', 'TMIN') THEN value / 10.0 END AS value_c, CAST(year(d) AS INTEGER) AS obs_year
FROM d WHERE d IS NOT NULL"""

STATION_MIN_TEMPERATURE_SQL = """
SELECT station, min(value) AS min_tenths, min(value) * 0.1 * 9 / 5 + 32 AS min_f
FROM weather WHERE q_flag IS NULL AND value IS NOT NULL AND element = 'TMIN' GROUP BY station"""

STATION_MAX_TEMPERATURE_SQL = """
SELECT station, max(value) AS max_tenths, max(value) * 0.1 * 9 / 5 + 32 AS max_f
FROM weather WHERE q_flag IS NULL AND value IS NOT NULL AND element = 'TMAX' GROUP BY station"""

TEMPERATURE_MODEL_HOLDOUT_SQL = """
WITH r AS (SELECT *, CASE WHEN regexp_matches(obs_date, '^[0-9]{8}$') THEN CAST(try_strptime(obs_date, '%Y%m%d') AS DATE) END AS d
           FROM weather WHERE q_flag IS NULL AND value IS NOT NULL),
days AS (
  SELECT CASE WHEN d <= DATE '2009-12-31' THEN 'train' ELSE 'test' END AS split, max(value) FILTER (element = 'TMAX') AS y,
         min(value) FILTER (element = 'TMIN') AS a, max(value) FILTER (element = 'PRCP') AS b
  FROM r WHERE d IS NOT NULL GROUP BY station, d HAVING y IS NOT NULL AND a IS NOT NULL AND b IS NOT NULL
),
c AS (SELECT var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab, covar_pop(a, y) AS ay, covar_pop(b, y) AS by_,
             avg(a) AS ma, avg(b) AS mb, avg(y) AS my FROM days WHERE split = 'train'),
w AS (SELECT (ay * bb - by_ * ab) / (aa * bb - ab * ab) AS wa, (by_ * aa - ay * ab) / (aa * bb - ab * ab) AS wb, ma, mb, my FROM c)
SELECT split, COUNT(*) AS days, sqrt(avg(pow(y - (my - wa * ma - wb * mb) - wa * a - wb * b, 2))) AS rmse,
       any_value(my - wa * ma - wb * mb) AS intercept, any_value(wa) AS w_tmin, any_value(wb) AS w_prcp
FROM days, w GROUP BY split"""
