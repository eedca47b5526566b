"""Passenger and flyer models: reference SQL where exact, otherwise the laws each job promises."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import ml
from tessera.plans import flyers, passengers
from tests.conftest import assert_matches_sql, duck_query

JOBS = [
    (passengers.passenger_features, passengers.PASSENGER_FEATURES_SQL, False),
    (passengers.embarked_index, passengers.EMBARKED_INDEX_SQL, False),
    (passengers.survival_rate_by_group, passengers.SURVIVAL_RATE_BY_GROUP_SQL, False),
    (passengers.survival_rule_baseline, passengers.SURVIVAL_RULE_BASELINE_SQL, False),
    (passengers.classification_metrics, passengers.CLASSIFICATION_METRICS_SQL, False),
    (flyers.flyers_vector_summary, flyers.FLYERS_VECTOR_SUMMARY_SQL, False),
    (flyers.flyers_standardize, flyers.FLYERS_STANDARDIZE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), sql, small_dir, ordered=ordered, rel=1e-7)


@pytest.mark.parametrize("job,sql,ordered", JOBS, ids=[j[0].__name__ for j in JOBS])
def test_job_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered, rel=1e-7)


def test_null_fares_are_counted(spark, odd_dir):
    n = passengers.passenger_features(spark, odd_dir).count()
    audit = passengers.passenger_fare_audit(spark, odd_dir).first()
    assert n == audit["kept"] and audit["dropped_null_fare"] > 0
    assert audit["rows"] == spark.read.parquet(f"{odd_dir}/passengers.parquet").count()


def test_split_laws(spark, small_dir):
    a = passengers.passengers_random_split(spark, small_dir)
    b = passengers.passengers_random_split(spark, small_dir)
    assert a.count() == a.select("passenger_id").distinct().count() == passengers.passenger_features(
        spark, small_dir).count()
    assert a.exceptAll(b).count() == 0
    big = passengers.passengers_random_split(spark, small_dir.replace("sf0.01", "sf0.1"))
    share = big.where("split = 'test'").count() / big.count()
    assert abs(share - 0.1) <= 0.01


def _accuracy(df):
    return df.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]


def _majority_share(df):
    return df.agg(F.greatest(F.avg("label"), 1 - F.avg("label"))).first()[0]


def test_tree_and_summary_laws(spark, small_dir):
    test = passengers.survival_decision_tree(spark, small_dir)
    assert test.where("prediction NOT IN (0, 1)").count() == 0
    summary = passengers.survival_tree_summary(spark, small_dir).collect()
    assert len(summary) == 6
    total = sum(r["importance"] for r in summary)
    assert all(r["importance"] >= 0 for r in summary) and (math.isclose(total, 1.0) or total == 0)
    assert summary[0]["depth"] <= 5 and summary[0]["num_nodes"] <= 63


def test_forest_and_logistic_quality(spark, small_dir):
    train, _ = passengers._labelled_split(spark, small_dir)
    majority = _majority_share(train)
    forest = passengers.survival_random_forest(spark, small_dir)
    base = passengers.survival_rule_baseline(spark, small_dir).join(forest.select("passenger_id"), "passenger_id")
    assert _accuracy(forest) >= max(majority - 0.05, _accuracy(base.withColumn("label", F.col("label"))) - 0.02)
    logit = passengers.survival_logistic_regression(spark, small_dir)
    assert logit.where("probability < 0 OR probability > 1").count() == 0
    assert _accuracy(logit) >= _majority_share(train) - 0.01 - 0.05


def test_batch_export_one_file(spark, small_dir, scratch):
    out = passengers.survival_batch_export(spark, small_dir, scratch)
    unlabelled = passengers.passenger_features(spark, small_dir).where("label IS NULL")
    assert out.count() == unlabelled.count() == out.select("passenger_id").distinct().count()
    assert len(out.inputFiles()) == 1
    with open(out.inputFiles()[0].replace("file://", "")) as fh:
        assert fh.readline().strip() == "PassengerId,Survived"


def test_gradient_steps_match_numpy(spark, small_dir):
    got = {r["feature"]: r["weight"] for r in passengers.logistic_gradient_steps(spark, small_dir, iterations=5).collect()}
    cols, rows = duck_query(passengers.PASSENGER_FEATURES_SQL + " AND survived IS NOT NULL", small_dir)
    data = np.array([[float(r[cols.index(f)]) for f in passengers.FEATURES] for r in rows])
    y = np.array([2 * float(r[cols.index("label")]) - 1 for r in rows])
    w = np.zeros(len(passengers.FEATURES))
    for _ in range(5):
        factor = y * (1 / (1 + np.exp(-y * (data @ w))) - 1)
        w = w - (data * factor[:, None]).sum(axis=0)
    for f, v in zip(passengers.FEATURES, w):
        assert math.isclose(got[f], v, rel_tol=1e-6, abs_tol=1e-9)


def test_ols_matches_numpy(spark, small_dir):
    got = {r["feature"]: r for r in flyers.flyer_balance_ols(spark, small_dir).collect()}
    cols, rows = duck_query("SELECT DISTINCT * FROM flyers", small_dir)
    data = np.array([[r[cols.index(c)] for c in flyers.MEASURES] for r in rows
                     if all(r[cols.index(c)] is not None for c in flyers.MEASURES)])
    x = np.column_stack([data[:, 1:], np.ones(len(data))])
    coef, *_ = np.linalg.lstsq(x, data[:, 0], rcond=None)
    for f, v in zip(flyers.PREDICTORS + ["intercept"], coef):
        assert math.isclose(got[f]["weight"], v, rel_tol=1e-5, abs_tol=1e-6)
    resid = data[:, 0] - x @ coef
    assert math.isclose(got["intercept"]["rmse"], math.sqrt((resid ** 2).mean()), rel_tol=1e-6)


def test_penalised_regressions(spark, small_dir):
    ridge = flyers.flyer_balance_ridge(spark, small_dir).collect()
    lasso = flyers.flyer_balance_lasso(spark, small_dir).collect()
    assert len(ridge) == len(lasso) == 6
    net = flyers.flyer_balance_elastic_net(spark, small_dir)
    train_mean = flyers.complete_members(spark, small_dir).where("member_id % 5 != 0").agg(F.avg("balance")).first()[0]
    row = net.agg(F.sqrt(F.avg((F.col("label") - F.col("prediction")) ** 2)).alias("m"),
                  F.sqrt(F.avg((F.col("label") - F.lit(train_mean)) ** 2)).alias("b")).first()
    assert row["m"] < row["b"]


def test_cluster_cost_default_centres(spark, small_dir):
    row = flyers.flyers_cluster_cost(spark, small_dir).first()
    assert row["points"] == flyers.flyers_standardize(spark, small_dir).count()
    assert row["sum_squared"] >= 0 and row["sum_distance"] >= 0


def test_kmeans_settles_in_few_passes(spark):
    """Evenly spread points take dozens of rounds; most of them need only the points near a border."""
    rng = np.random.default_rng(3)
    df = spark.createDataFrame([(i, float(x), float(y)) for i, (x, y) in enumerate(rng.random((4000, 2)))], "id long, x double, y double")
    assigned, centres, _ = ml.kmeans(df, "id", ["x", "y"], 8, starts=1, polish_rounds=10)
    means = {r["cluster"]: (r["x"], r["y"]) for r in df.join(assigned, "id").groupBy("cluster").agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect()}
    assert len(means) == 8
    for i, centre in enumerate(centres):
        assert means[i] == pytest.approx(tuple(centre), abs=1e-9)


def test_kmeans_laws(spark, tiny_dir):
    assigned = flyers.flyers_kmeans(spark, tiny_dir, k=5)
    assert assigned.select("cluster").distinct().count() == 5
    points = flyers.flyers_standardize(spark, tiny_dir)
    joined = points.join(assigned, "member_id").collect()
    centres = {}
    for c in range(5):
        members = [r for r in joined if r["cluster"] == c]
        centres[c] = [sum(r[z] for r in members) / len(members) for z in flyers.Z]
    for r in joined:
        d = [math.dist([r[z] for z in flyers.Z], centres[c]) for c in range(5)]
        assert d[r["cluster"]] <= min(d) + 1e-9
        assert math.isclose(r["distance"], d[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)
    sweep = {r["k"]: r["cost"] for r in flyers.flyers_kmeans_sweep(spark, tiny_dir).collect()}
    assert sweep[10] < sweep[2]
    profile = flyers.flyers_cluster_profile(spark, tiny_dir).collect()
    assert sum(r["size"] for r in profile) == len(joined)
    assert all(r["samples"] == sorted(r["samples"]) and len(r["samples"]) == min(5, r["size"]) for r in profile)


def test_no_cluster_stays_empty(spark):
    # made up for the test: most points are equal, so starts pick the same point twice
    points = [(i, 0.0, 0.0) for i in range(200)] + [(200, 5.0, 0.0), (201, 0.0, 9.0), (202, 7.0, 7.0)]
    df = spark.createDataFrame(points, "id long, x double, y double")
    assigned, centres, cost = ml.kmeans(df, "id", ["x", "y"], 4, starts=2)
    assert cost == 0 and sorted(centres) == [[0, 0], [0, 9], [5, 0], [7, 7]]
    assert assigned.select("cluster").distinct().count() == 4
    assert len(ml.kmeans(df, "id", ["x", "y"], 6, starts=2)[1]) == 4


def test_tree_rules_give_the_predictions_of_the_tree(spark, small_dir):
    rules = passengers.survival_tree_rules(spark, small_dir).collect()
    rows = passengers.passenger_features(spark, small_dir).collect()
    assert len(rules) <= 32 and sum(r["passengers"] for r in rules) == len(rows)
    holds = lambda row, t: row[t["feature"]] <= t["threshold"] if t["op"] == "<=" else row[t["feature"]] > t["threshold"]
    given, covered = {}, {r["leaf"]: [] for r in rules}
    for row in rows:
        rule, = (r for r in rules if all(holds(row, t) for t in r["conditions"]))
        given[row["passenger_id"]] = rule["prediction"]
        covered[rule["leaf"]].append(row["label"])
    for r in rules:
        labels = covered[r["leaf"]]
        assert (r["passengers"], r["labelled"], r["survivors"]) == (len(labels), len(labels) - labels.count(None), labels.count(1.0))
    for row in passengers.survival_decision_tree(spark, small_dir).collect():
        assert given[row["passenger_id"]] == row["prediction"]


def test_residuals_and_objective(spark, small_dir, scratch):
    rows = flyers.flyer_balance_residuals(spark, small_dir, scratch).collect()
    data = [r for r in flyers.complete_members(spark, small_dir).collect() if r["member_id"] % 5]
    x = np.column_stack([[r[c] for r in data] for c in flyers.PREDICTORS] + [np.ones(len(data))])
    y = np.array([r["balance"] for r in data])
    best = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    off = np.array([r["residual"] for r in rows])
    assert len(rows) == len(data) and all(r["label"] - r["prediction"] == r["residual"] for r in rows)
    assert abs(off.mean()) < 0.001 * y.std() and np.sqrt((off ** 2).mean()) <= 1.01 * np.sqrt((best ** 2).mean())
    history = [r["objective"] for r in spark.read.parquet(f"{scratch}/objective").orderBy("iteration").collect()]
    assert len(history) > 1 and all(b <= a * (1 + 1e-9) for a, b in zip(history, history[1:]))


def test_penalised_regressions_minimise_their_objective(spark, small_dir):
    """No small step away from the ridge or lasso weights lowers the penalised error, on features scaled to deviation 1."""
    data = flyers.complete_members(spark, small_dir).collect()
    x = np.column_stack([[r[c] for r in data] for c in flyers.PREDICTORS]).astype(float)
    y = np.array([r["balance"] for r in data])
    x_dev, y_dev = x.std(0, ddof=1), y.std(ddof=1)
    for job, penalty in ((flyers.flyer_balance_ridge, lambda w: 0.5 * (w ** 2).sum()), (flyers.flyer_balance_lasso, lambda w: np.abs(w).sum())):
        weights = {r["feature"]: r["weight"] for r in job(spark, small_dir).collect()}
        w = np.array([weights[c] for c in flyers.PREDICTORS]) * x_dev / y_dev
        loss = lambda v: 0.5 * ((y / y_dev - (x / x_dev) @ v) ** 2).mean() + 0.01 / y_dev * penalty(v)
        for i in range(len(w)):
            for step in (-0.01, 0.01):
                moved = w.copy()
                moved[i] += step
                assert loss(moved) > loss(w) - 1e-9, (job.__name__, i)
