"""Frequent-flyer statistics, clustering and balance regressions.

Members are the distinct rows of the feed; the seven measures are unscaled
and skewed, so clustering runs on standardised values. Everything that
reaches the driver is bounded by the model: a few means, k centres, weights.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.operators.aggregates import stat_vector_summary
from tessera.session import shared_path
from tessera.sources.files import LINE_STATUSES, scan_number_lines
from tessera.sources.tables import read_table

MEASURES = ["balance", "top_status_qual_miles", "non_flight_miles", "non_flight_trans", "flight_miles",
            "flight_trans", "days_since_enroll"]
Z = [f"z_{m}" for m in MEASURES]
PREDICTORS = MEASURES[1:]


def members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "flyers").distinct()


def complete_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    return members(spark, tables_dir).dropna(subset=MEASURES)


def flyers_vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stat_vector_summary(members(spark, tables_dir), MEASURES)


def flyers_standardize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each measure of every complete member as ``(x - mean) / sample deviation``."""
    return ml.standardize(complete_members(spark, tables_dir), MEASURES).select("member_id", *Z)


def flyers_cluster_cost(spark: SparkSession, tables_dir: str,
                        centres: Sequence[Sequence[float]] | None = None) -> DataFrame:
    """Squared and plain distances of standardised members to their nearest given centre.

    Default centres: the points of the three members with the smallest ids.
    """
    points = flyers_standardize(spark, tables_dir)
    if centres is None:
        centres = [[r[c] for c in Z] for r in points.orderBy("member_id").limit(3).collect()]
    return ml.cluster_cost(points, Z, centres)


def _kmeans(spark: SparkSession, tables_dir: str, k: int):
    points = flyers_standardize(spark, tables_dir)
    return ml.kmeans(points, "member_id", Z, k)


def flyers_kmeans(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Cluster of every member (best of ten random starts) and the distance to its centre."""
    assigned, _, _ = _kmeans(spark, tables_dir, k)
    return assigned.select("member_id", "cluster", "distance")


def flyers_kmeans_sweep(spark: SparkSession, tables_dir: str, ks: Sequence[int] = (2, 5, 10)) -> DataFrame:
    rows = []
    for k in ks:
        _, centres, cost = _kmeans(spark, tables_dir, k)
        rows.append((int(k), float(cost), len(centres)))
    return spark.createDataFrame(rows, "k int, cost double, clusters int")


def flyers_cluster_profile(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Size, mean original measures and the five smallest member ids of each cluster."""
    assigned, _, _ = _kmeans(spark, tables_dir, k)
    joined = assigned.select("member_id", "cluster").join(members(spark, tables_dir), "member_id")
    stats = joined.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"),
                                          F.avg("balance").alias("mean_balance"),
                                          F.avg("flight_miles").alias("mean_flight_miles"),
                                          F.avg("days_since_enroll").alias("mean_days_since_enroll"))
    samples = ml.first_rows_per_group(joined, "cluster", "member_id", 5, "samples")
    return stats.join(samples, "cluster").select("cluster", "size", "mean_balance", "mean_flight_miles",
                                                  "mean_days_since_enroll", "samples")


def _balance_model(spark: SparkSession, tables_dir: str, reg: float, mix: float, intercept: bool) -> DataFrame:
    data = complete_members(spark, tables_dir)
    model = ml.linear_regression(data, PREDICTORS, "balance", reg, mix, intercept)
    scored = ml.score(model, data, PREDICTORS)
    return ml.regression_summary(model, PREDICTORS, scored, "balance")


def flyer_balance_ols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unpenalised least squares of balance on the six other measures, with an intercept."""
    return _balance_model(spark, tables_dir, 0.0, 0.0, True)


def flyer_balance_ridge(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """L2-penalised least squares, no intercept."""
    return _balance_model(spark, tables_dir, reg, 0.0, False).where(F.col("feature") != "intercept")


def flyer_balance_lasso(spark: SparkSession, tables_dir: str, reg: float = 0.01) -> DataFrame:
    """L1-penalised least squares, no intercept."""
    return _balance_model(spark, tables_dir, reg, 1.0, False).where(F.col("feature") != "intercept")


def _elastic_net(spark: SparkSession, tables_dir: str):
    """Elastic net with an intercept on members whose id is not a multiple of 5; also those members and the rest."""
    data = complete_members(spark, tables_dir)
    train = data.where(F.pmod("member_id", F.lit(5)) != 0)
    test = data.where(F.pmod("member_id", F.lit(5)) == 0)
    model = ml.linear_regression(train, PREDICTORS, "balance", reg=0.3, mix=0.8, intercept=True,
                                 max_iter=100, tol=1e-6)
    return model, train, test


def flyer_balance_elastic_net(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Balance of the held-out members as the elastic net predicts it."""
    model, _, test = _elastic_net(spark, tables_dir)
    return ml.score(model, test, PREDICTORS).select("member_id", F.col("balance").alias("label"), "prediction")


def flyer_balance_residuals(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How far the elastic net is off for each member it learned from.

    The objective after each iteration is written to ``<out_dir>/objective``.
    """
    model, train, _ = _elastic_net(spark, tables_dir)
    history = spark.createDataFrame([(i, float(v)) for i, v in enumerate(model.summary.objectiveHistory)], "iteration int, objective double")
    history.write.mode("overwrite").parquet(f"{out_dir or shared_path(spark, 'flyer_balance_residuals')}/objective")
    scored = ml.score(model, train, PREDICTORS)
    return scored.select("member_id", F.col("balance").alias("label"), "prediction", (F.col("balance") - F.col("prediction")).alias("residual"))


def load_number_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load lines of comma-separated measures; count and add them up by status.

    The lines are parsed once and written to ``<out_dir>/lines``, one folder for each status: numbers of
    ``good`` lines, and text and numbers of rejected ones. The report reads only their sums.
    """
    scan_number_lines(spark, path, len(MEASURES)).write.mode("overwrite").partitionBy("status").parquet(f"{out_dir}/lines")
    lines = spark.read.schema("line_sum double, status string").parquet(f"{out_dir}/lines")
    found = lines.groupBy("status").agg(F.count("*").alias("lines"), F.sum("line_sum").alias("number_sum"))
    every = spark.createDataFrame([(s,) for s in LINE_STATUSES], "status string")
    total = F.when(F.col("status") != "unparseable", F.coalesce("number_sum", F.lit(0.0)))
    return every.join(found, "status", "left").select("status", F.coalesce("lines", F.lit(0)).alias("lines"), total.alias("number_sum"))


# -- reference SQL (DuckDB) ----------------------------------------------------

FLYERS_VECTOR_SUMMARY_SQL = "WITH m AS (SELECT DISTINCT * FROM flyers)\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS measure, CAST(count({c}) AS BIGINT) AS count, min({c}) AS min, max({c}) AS max, "
    f"avg({c}) AS mean, var_samp({c}) AS variance FROM m" for c in MEASURES)

FLYERS_STANDARDIZE_SQL = ("WITH m AS (SELECT DISTINCT * FROM flyers WHERE "
                          + " AND ".join(f"{c} IS NOT NULL" for c in MEASURES) + "),\ns AS (SELECT "
                          + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in MEASURES)
                          + " FROM m)\nSELECT member_id, "
                          + ", ".join(f"CASE WHEN s_{c} = 0 OR s_{c} IS NULL THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END "
                                      f"AS z_{c}" for c in MEASURES)
                          + "\nFROM m, s")
