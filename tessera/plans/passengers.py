"""Survival models over the passenger list.

Feature rows: gender flag, age with missing values replaced by the mean age,
and the label where known. Labelled rows are split 90/10 by a seeded hash of
the passenger id, so the split does not move when the cluster is resized.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators import ml
from tessera.session import cut_lineage, shared_path
from tessera.sources.files import csv_fields, scan_libsvm, sink_text
from tessera.sources.tables import SCHEMAS, read_table

FEATURES = ["pclass", "gender", "age", "sibsp", "parch", "fare"]


def _sex():
    return F.lower(F.regexp_replace("sex", r"^\s+|\s+$", ""))


def passenger_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Numeric model rows; passengers without a fare are dropped (see ``passenger_fare_audit``)."""
    p = read_table(spark, tables_dir, "passengers")
    mean_age = p.agg(F.avg("age")).first()[0]
    return p.where(F.col("fare").isNotNull()).select(
        "passenger_id", F.col("survived").cast("double").alias("label"),
        F.col("pclass").cast("double").alias("pclass"),
        F.when(_sex() == "female", 1.0).otherwise(0.0).alias("gender"),
        F.coalesce(F.col("age"), F.lit(mean_age)).cast("double").alias("age"),
        F.col("sibsp").cast("double").alias("sibsp"), F.col("parch").cast("double").alias("parch"),
        F.col("fare").cast("double").alias("fare"))


def passenger_fare_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read, rows dropped for a null fare, and rows kept as features, in one pass."""
    p = read_table(spark, tables_dir, "passengers")
    return (p.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("fare").isNull()).alias("dropped_null_fare"))
            .withColumn("kept", F.col("rows") - F.col("dropped_null_fare")))


def passengers_random_split(spark: SparkSession, tables_dir: str, weights=(0.9, 0.1), seed: int = ml.SEED) -> DataFrame:
    feats = passenger_features(spark, tables_dir)
    return ml.hash_split(feats, "passenger_id", weights, seed).select("passenger_id", "split")


def _labelled_split(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    feats = passenger_features(spark, tables_dir).where(F.col("label").isNotNull())
    split = ml.hash_split(feats, "passenger_id", (0.9, 0.1))
    return split.where(F.col("split") == "train"), split.where(F.col("split") == "test")


def embarked_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ports by falling passenger count (ties by port), indexed from 0."""
    p = read_table(spark, tables_dir, "passengers").select(
        F.regexp_replace("embarked", r"^\s+|\s+$", "").alias("port"))
    indexed = ml.index_strings(p, "port")
    return indexed.groupBy("port", "index").agg(F.count(F.lit(1)).alias("passengers")).select(
        "port", "passengers", "index")


def survival_rate_by_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = read_table(spark, tables_dir, "passengers").where(F.col("survived").isNotNull())
    return (p.groupBy(_sex().alias("sex"), "pclass")
            .agg(F.count(F.lit(1)).alias("passengers"), F.count_if(F.col("survived") == 1).alias("survivors"))
            .withColumn("rate_pct", 100.0 * F.col("survivors") / F.col("passengers")))


def survival_rule_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict that exactly the women survive."""
    p = read_table(spark, tables_dir, "passengers")
    return p.select("passenger_id", F.when(_sex() == "female", 1).otherwise(0).alias("prediction"),
                    F.col("survived").alias("label"))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and weighted precision, recall and F1 of the rule baseline on labelled rows."""
    base = survival_rule_baseline(spark, tables_dir).where(F.col("label").isNotNull())
    return ml.classification_metrics(base).select("n", "accuracy", "weighted_precision", "weighted_recall",
                                                  "weighted_f1")


def _tree(spark: SparkSession, tables_dir: str):
    train, test = _labelled_split(spark, tables_dir)
    return ml.decision_tree(train, FEATURES), train, test


def survival_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, test = _tree(spark, tables_dir)
    return ml.score(model, test, FEATURES).select("passenger_id", "label", "prediction")


def survival_tree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    model, _, _ = _tree(spark, tables_dir)
    return ml.tree_summary(model, FEATURES, spark)


def survival_tree_rules(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One readable rule for each leaf of the survival tree, with the passengers it covers.

    The model is saved below ``out_dir``. All passengers are matched in one pass that sums per leaf before the shuffle.
    """
    model, _, _ = _tree(spark, tables_dir)
    rules = ml.tree_rules(model, FEATURES, out_dir or shared_path(spark, "survival_tree_rules"), spark)
    leaf = F.lit(None).cast("int")
    for i, (tests, _) in enumerate(rules, 1):
        holds = F.lit(True)
        for name, op, cut in tests:
            holds = holds & ((F.col(name) <= cut) if op == "<=" else (F.col(name) > cut))
        leaf = F.coalesce(leaf, F.when(holds, i))
    covered = passenger_features(spark, tables_dir).groupBy(leaf.alias("leaf")).agg(
        F.count("*").alias("passengers"), F.count("label").alias("labelled"), F.count_if(F.col("label") == 1).alias("survivors"))
    table = spark.createDataFrame([(i, tests, prediction) for i, (tests, prediction) in enumerate(rules, 1)],
                                  "leaf int, conditions array<struct<feature:string,op:string,threshold:double>>, prediction int")
    return (table.join(covered, "leaf", "left").na.fill(0, ["passengers", "labelled", "survivors"])
            .select("leaf", "conditions", "prediction", "passengers", "labelled", "survivors"))


def survival_random_forest(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _labelled_split(spark, tables_dir)
    model = ml.random_forest(train, FEATURES)
    return ml.score(model, test, FEATURES).select("passenger_id", "label", "prediction")


def survival_logistic_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    train, test = _labelled_split(spark, tables_dir)
    model = ml.logistic_regression(train, FEATURES)
    scored = ml.score(model, test, FEATURES)
    prob = vector_to_array("probability")[1]
    return scored.select("passenger_id", "label", prob.alias("probability"),
                         F.when(prob > 0.5, 1.0).otherwise(0.0).alias("prediction"))


def logistic_regression_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights and intercept of the elastic-net logistic model."""
    train, _ = _labelled_split(spark, tables_dir)
    model = ml.logistic_regression(train, FEATURES)
    rows = [(f, float(w)) for f, w in zip(FEATURES, model.coefficients.toArray())] + [
        ("intercept", float(model.intercept))]
    return spark.createDataFrame(rows, "feature string, weight double")


def survival_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hinge-loss classifier without intercept on unscaled features; held-out predictions."""
    train, test = _labelled_split(spark, tables_dir)
    model = ml.linear_svm(train, FEATURES)
    return ml.score(model, test, FEATURES).select("passenger_id", "label", "prediction")


def survival_batch_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score unlabelled passengers with the tree and export ``PassengerId,Survived`` as one CSV file."""
    out = (out_dir or shared_path(spark, "survival_batch_export")).rstrip("/")
    model, _, _ = _tree(spark, tables_dir)
    unlabelled = passenger_features(spark, tables_dir).where(F.col("label").isNull())
    scored = ml.score(model, unlabelled, FEATURES).select(
        F.col("passenger_id").alias("PassengerId"), F.col("prediction").cast("int").alias("Survived"))
    scored.repartition(1).write.mode("overwrite").option("header", True).csv(f"{out}/csv")
    back = spark.read.schema("PassengerId long, Survived int").option("header", True).csv(f"{out}/csv")
    return back.select(F.col("PassengerId").alias("passenger_id"), F.col("Survived").alias("survived"))


def logistic_gradient_steps(spark: SparkSession, tables_dir: str, iterations: int = 100,
                            step: float = 1.0) -> DataFrame:
    """Final weights of plain full-table gradient descent on labelled passengers."""
    feats = passenger_features(spark, tables_dir).where(F.col("label").isNotNull())
    w = ml.logistic_gradient_descent(feats, FEATURES, "label", iterations, step)
    return spark.createDataFrame(list(zip(FEATURES, map(float, w))), "feature string, weight double")


def load_passenger_file(spark: SparkSession, path: str, out_dir: str) -> DataFrame:
    """Load a passenger file with a header; malformed records go to a quarantine with their text and the reason.

    A record is ``short`` (or ``long``) when its number of fields is wrong, and
    ``bad_number`` when a number field does not read as its type. Written below
    ``out_dir``: ``passengers``, ``quarantine`` and ``counts`` per reason.
    Quoted text may hold line breaks, so a file is read by one task: split large lists into several files.
    """
    fields = SCHEMAS["passengers"]
    raw = (spark.read.schema(StructType([*fields, StructField("_record", StringType())]))
           .options(header=True, multiLine=True, quote='"', escape='"', lineSep="\n", columnNameOfCorruptRecord="_record").csv(path))
    raw = cut_lineage(raw)
    size = F.size(csv_fields(F.col("_record")))
    reason = F.when(size < len(fields), "short").when(size > len(fields), "long").otherwise("bad_number")
    tagged = raw.withColumn("reason", F.when(F.col("_record").isNotNull(), reason))
    number = F.when(F.col("ticket").rlike(r"\A[0-9]{1,18}\z"), F.col("ticket")).cast("bigint")
    good = tagged.where(F.col("reason").isNull()).withColumn("fare", F.coalesce("fare", F.lit(0.0)))
    good = good.select(*[number.alias("ticket_number") if c == "ticket" else F.col(c) for c in fields.names])
    good.write.mode("overwrite").parquet(f"{out_dir}/passengers")
    tagged.where(F.col("reason").isNotNull()).select("_record", "reason").write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    (tagged.groupBy(F.coalesce("reason", F.lit("good")).alias("reason")).agg(F.count(F.lit(1)).alias("records"))
     .write.mode("overwrite").parquet(f"{out_dir}/counts"))
    return spark.read.parquet(f"{out_dir}/passengers")


def passenger_vectors_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store the labelled feature rows as sparse text lines ``label index:value ...`` and read them back."""
    out = (out_dir or shared_path(spark, "passenger_vectors_export")).rstrip("/")
    rows = passenger_features(spark, tables_dir).where(F.col("label").isNotNull())
    entries = [F.when(F.col(c) != 0, F.concat(F.lit(f"{i}:"), F.col(c).cast("string"))) for i, c in enumerate(FEATURES, 1)]
    sink_text(rows, f"{out}/lines", F.concat_ws(" ", F.col("label").cast("string"), *entries))
    return scan_libsvm(spark, f"{out}/lines", len(FEATURES)).select("label", vector_to_array("features").alias("features"))


# -- reference SQL (DuckDB) ----------------------------------------------------

_SEX_SQL = "lower(regexp_replace(sex, '^\\s+|\\s+$', '', 'g'))"

PASSENGER_FEATURES_SQL = f"""
SELECT passenger_id, CAST(survived AS DOUBLE) AS label, CAST(pclass AS DOUBLE) AS pclass,
       CASE WHEN {_SEX_SQL} = 'female' THEN 1.0 ELSE 0.0 END AS gender,
       CAST(coalesce(age, (SELECT avg(age) FROM passengers)) AS DOUBLE) AS age,
       CAST(sibsp AS DOUBLE) AS sibsp, CAST(parch AS DOUBLE) AS parch, fare
FROM passengers WHERE fare IS NOT NULL"""

EMBARKED_INDEX_SQL = """
WITH p AS (SELECT regexp_replace(embarked, '^\\s+|\\s+$', '', 'g') AS port FROM passengers WHERE embarked IS NOT NULL),
c AS (SELECT port, COUNT(*) AS n FROM p GROUP BY port)
SELECT port, CAST(n AS BIGINT) AS passengers, CAST(row_number() OVER (ORDER BY n DESC, port) - 1 AS DOUBLE) AS index
FROM c"""

SURVIVAL_RATE_BY_GROUP_SQL = f"""
SELECT {_SEX_SQL} AS sex, pclass, CAST(COUNT(*) AS BIGINT) AS passengers,
       CAST(count_if(survived = 1) AS BIGINT) AS survivors, 100.0 * count_if(survived = 1) / COUNT(*) AS rate_pct
FROM passengers WHERE survived IS NOT NULL GROUP BY 1, 2"""

SURVIVAL_RULE_BASELINE_SQL = f"""
SELECT passenger_id, CAST(CASE WHEN {_SEX_SQL} = 'female' THEN 1 ELSE 0 END AS INTEGER) AS prediction,
       survived AS label
FROM passengers"""

CLASSIFICATION_METRICS_SQL = f"""
WITH b AS (SELECT CAST(CASE WHEN {_SEX_SQL} = 'female' THEN 1 ELSE 0 END AS DOUBLE) AS p,
                  CAST(survived AS DOUBLE) AS y FROM passengers WHERE survived IS NOT NULL),
k AS (SELECT DISTINCT y AS k FROM b UNION SELECT DISTINCT p FROM b),
s AS (SELECT k.k, (SELECT COUNT(*) FROM b WHERE y = k.k) AS actual, (SELECT COUNT(*) FROM b WHERE p = k.k) AS pred,
             (SELECT COUNT(*) FROM b WHERE y = k.k AND p = k.k) AS tp FROM k),
m AS (SELECT actual, tp, CASE WHEN pred > 0 THEN tp / pred ELSE 0.0 END AS pr,
             CASE WHEN actual > 0 THEN tp / actual ELSE 0.0 END AS rc FROM s)
SELECT CAST(SUM(actual) AS BIGINT) AS n, SUM(tp) / SUM(actual) AS accuracy,
       SUM(pr * actual) / SUM(actual) AS weighted_precision, SUM(rc * actual) / SUM(actual) AS weighted_recall,
       SUM(CASE WHEN pr + rc > 0 THEN 2 * pr * rc / (pr + rc) ELSE 0.0 END * actual) / SUM(actual) AS weighted_f1
FROM m"""

PASSENGER_VECTORS_EXPORT_SQL = f"""
SELECT label, [pclass, gender, age, sibsp, parch, fare] AS features FROM ({PASSENGER_FEATURES_SQL}) WHERE label IS NOT NULL"""
