"""Machine-learning operators: features, splits, models and metrics.

Models come from ``pyspark.ml``; everything around them (feature rows, splits,
metrics, cluster costs, gradient steps) is native DataFrame expressions.
Anything that reaches the driver is bounded by the model size (weights,
k centres), never by the number of rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd

from pyspark.ml.classification import (DecisionTreeClassifier, LinearSVC, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


SEED = 42
#: Between two passes over all points, k-means rounds go on with at most this many that may change cluster.
BORDER_POINTS = 50_000


# -- features and splits ---------------------------------------------------------

def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Numeric columns into one vector column."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="error").transform(df)


def index_strings(df: DataFrame, col: str, out: str = "index") -> DataFrame:
    """Category to index by falling frequency (ties alphabetical); nulls are not indexed."""
    model = StringIndexer(inputCol=col, outputCol=out, stringOrderType="frequencyDesc", handleInvalid="skip").fit(
        df.where(F.col(col).isNotNull()))
    return model.transform(df.where(F.col(col).isNotNull()))


def impute_mean(df: DataFrame, col: str, source: DataFrame | None = None) -> DataFrame:
    """Fill nulls of ``col`` with the mean of its non-null values (of ``source`` if given)."""
    mean = (source if source is not None else df).agg(F.avg(col)).first()[0]
    return df.withColumn(col, F.coalesce(F.col(col), F.lit(mean)))


def hash_split(df: DataFrame, key: str, weights: Sequence[float], seed: int = SEED,
               names: Sequence[str] = ("train", "test")) -> DataFrame:
    """Assign each row to a named split by a seeded hash of its key.

    Unlike ``randomSplit``, the result does not depend on partitioning or
    row order, so reruns on a resized cluster give the same split.
    """
    total = float(sum(weights))
    u = (F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(1_000_000_007)) / F.lit(1_000_000_007.0))
    expr, acc = None, 0.0
    for w, name in zip(weights, names):
        acc += w / total
        expr = F.when(u < acc, name) if expr is None else expr.when(u < acc, name)
    return df.withColumn("split", expr.otherwise(names[len(weights) - 1]))


def split_threshold(df: DataFrame, col: str, cut: float) -> DataFrame:
    """``train`` where ``col <= cut``, ``test`` above it (null goes to neither and is dropped)."""
    return (df.where(F.col(col).isNotNull())
            .withColumn("split", F.when(F.col(col) <= cut, "train").otherwise("test")))


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """``(x - mean) / sample standard deviation`` per column, 0 where the deviation is 0."""
    stats = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_samp(c).alias(f"s_{c}") for c in cols]).first()
    out = {}
    for c in cols:
        m, s = stats[f"m_{c}"], stats[f"s_{c}"]
        out[f"{prefix}{c}"] = F.lit(0.0) if not s else (F.col(c) - F.lit(m)) / F.lit(s)
    return df.withColumns(out)


# -- regression --------------------------------------------------------------------

def linear_regression(train: DataFrame, features: Sequence[str], label: str, reg: float = 0.0, mix: float = 0.0,
                      intercept: bool = True, max_iter: int = 100, tol: float = 1e-6):
    """Least squares, optionally with an elastic-net penalty (``mix`` 0 is ridge, 1 is lasso)."""
    solver = "normal" if reg == 0.0 or mix == 0.0 else "auto"
    lr = LinearRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=mix,
                          fitIntercept=intercept, maxIter=max_iter, tol=tol, solver=solver)
    return lr.fit(assemble(train, features))


def regression_summary(model, features: Sequence[str], scored: DataFrame, label: str) -> DataFrame:
    """One row per weight (and the intercept), each repeating R-squared and RMSE over ``scored``."""
    spark = scored.sparkSession
    m = regression_metrics(scored, label).first()
    rows = [(f, float(w), m["r2"], m["rmse"]) for f, w in zip(features, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept), m["r2"], m["rmse"]))
    return spark.createDataFrame(rows, "feature string, weight double, r2 double, rmse double")


def regression_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """MSE, RMSE and R-squared over scored rows, with their number."""
    err = F.col(label) - F.col(prediction)
    agg = scored.agg(F.avg(err * err).alias("mse"), F.count(F.lit(1)).alias("n"),
                     F.sum(err * err).alias("sse"), F.var_pop(label).alias("vp"))
    return agg.select("mse", F.sqrt("mse").alias("rmse"),
                      (F.lit(1.0) - F.try_divide(F.col("sse"), F.col("vp") * F.col("n"))).alias("r2"), "n")


def score(model, df: DataFrame, features: Sequence[str]) -> DataFrame:
    return model.transform(assemble(df, features)).drop("features")


# -- classification ----------------------------------------------------------------

def decision_tree(train: DataFrame, features: Sequence[str], label: str = "label", depth: int = 5,
                  bins: int = 32, impurity: str = "gini", seed: int = SEED):
    dt = DecisionTreeClassifier(featuresCol="features", labelCol=label, maxDepth=depth, maxBins=bins,
                                impurity=impurity, seed=seed)
    return dt.fit(assemble(train, features))


def random_forest(train: DataFrame, features: Sequence[str], label: str = "label", trees: int = 42,
                  depth: int = 4, seed: int = SEED):
    rf = RandomForestClassifier(featuresCol="features", labelCol=label, numTrees=trees, maxDepth=depth, seed=seed)
    return rf.fit(assemble(train, features))


def logistic_regression(train: DataFrame, features: Sequence[str], label: str = "label", reg: float = 0.3,
                        mix: float = 0.8, max_iter: int = 10):
    lr = LogisticRegression(featuresCol="features", labelCol=label, regParam=reg, elasticNetParam=mix,
                            maxIter=max_iter)
    return lr.fit(assemble(train, features))


def linear_svm(train: DataFrame, features: Sequence[str], label: str = "label", max_iter: int = 100,
               reg: float = 0.01):
    """Hinge loss with an L2 penalty, no intercept, on the features as given (no scaling)."""
    svm = LinearSVC(featuresCol="features", labelCol=label, maxIter=max_iter, regParam=reg, fitIntercept=False,
                    standardization=False)
    return svm.fit(assemble(train, features))


def tree_summary(model, features: Sequence[str], spark) -> DataFrame:
    """One row per feature: importance, plus the tree's node count and depth."""
    imp = model.featureImportances.toArray()
    rows = [(f, float(imp[i]), int(model.numNodes), int(model.depth)) for i, f in enumerate(features)]
    return spark.createDataFrame(rows, "feature string, importance double, num_nodes int, depth int")


def tree_rules(model, features: Sequence[str], folder: str, spark) -> list[tuple[list[tuple[str, str, float]], int]]:
    """The tests (feature, ``<=`` or ``>``, threshold) from the root to each leaf, and the leaf's class.

    Read from the node table that the model saves to ``folder``; its size is bounded by the tree's depth.
    """
    model.write().overwrite().save(folder)
    nodes = {n["id"]: n for n in spark.read.parquet(f"{folder}/data").select("id", "prediction", "leftChild", "rightChild", "split").collect()}
    rules, open_nodes = [], [(0, [])]
    while open_nodes:
        at, tests = open_nodes.pop()
        node = nodes[at]
        if node["leftChild"] < 0:
            rules.append((tests, int(node["prediction"])))
            continue
        name, cut = features[node["split"]["featureIndex"]], float(node["split"]["leftCategoriesOrThreshold"][0])
        open_nodes += [(node["rightChild"], [*tests, (name, ">", cut)]), (node["leftChild"], [*tests, (name, "<=", cut)])]
    return rules


def classification_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Accuracy and class-weighted precision, recall and F1 from one confusion-count aggregate."""
    cm = scored.groupBy(F.col(label).cast("double").alias("y"), F.col(prediction).cast("double").alias("p")) \
        .agg(F.count(F.lit(1)).alias("c"))
    per_class = (cm.select(F.col("y").alias("k")).union(cm.select(F.col("p").alias("k"))).distinct()
                 .join(cm.groupBy(F.col("y").alias("k")).agg(F.sum("c").alias("actual")), "k", "left")
                 .join(cm.groupBy(F.col("p").alias("k")).agg(F.sum("c").alias("predicted")), "k", "left")
                 .join(cm.where(F.col("y") == F.col("p")).select(F.col("y").alias("k"), F.col("c").alias("tp")),
                       "k", "left")
                 .na.fill(0, ["actual", "predicted", "tp"]))
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(0.0)
    r = F.when(F.col("actual") > 0, F.col("tp") / F.col("actual")).otherwise(0.0)
    scoredc = per_class.select("actual", "tp", p.alias("p"), r.alias("r"))
    f1 = F.when(F.col("p") + F.col("r") > 0, 2 * F.col("p") * F.col("r") / (F.col("p") + F.col("r"))).otherwise(0.0)
    n = F.sum("actual")
    return scoredc.agg(n.alias("n"), (F.sum("tp") / n).alias("accuracy"),
                       (F.sum(F.col("p") * F.col("actual")) / n).alias("weighted_precision"),
                       (F.sum(F.col("r") * F.col("actual")) / n).alias("weighted_recall"),
                       (F.sum(f1 * F.col("actual")) / n).alias("weighted_f1"))


def logistic_gradient_descent(df: DataFrame, features: Sequence[str], label: str = "label",
                              iterations: int = 100, step: float = 1.0) -> list[float]:
    """Plain full-table gradient descent on the logistic loss with labels mapped to -1/+1.

    Each step is one aggregate over the cached table; only the weight vector
    travels to the driver and back as literals.
    """
    y = F.lit(2.0) * F.col(label) - F.lit(1.0)
    data = df.select(*[F.col(f).cast("double").alias(f) for f in features], y.alias("_y")).cache()
    w = [0.0] * len(features)
    try:
        for _ in range(iterations):
            dot = sum((F.lit(wi) * F.col(f) for wi, f in zip(w, features)), F.lit(0.0))
            factor = F.col("_y") * (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("_y") * dot)) - F.lit(1.0))
            grads = data.agg(*[F.sum(F.col(f) * factor).alias(f) for f in features]).first()
            w = [wi - step * (grads[f] or 0.0) for wi, f in zip(w, features)]
    finally:
        data.unpersist()
    return w


# -- clustering ---------------------------------------------------------------------

def _sq_dist(point_cols: Sequence[str], centre: Sequence[float]) -> Column:
    return sum(((F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(point_cols, centre)), F.lit(0.0))


def _nearest_index(point_cols: Sequence[str], centres: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """Index of the nearest centre (lowest index on a tie) and the squared distance to it."""
    d = [_sq_dist(point_cols, c) for c in centres]
    best = F.least(*d) if len(d) > 1 else d[0]
    idx = None
    for i, di in enumerate(d):
        idx = F.when(di == best, F.lit(i)) if idx is None else idx.when(di == best, F.lit(i))
    return idx.cast("int"), best


def nearest_centre(df: DataFrame, point_cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Add ``cluster`` (nearest centre) and ``_d2`` (squared distance to it).

    The centres are a short literal list; distances are native expressions.
    """
    idx, best = _nearest_index(point_cols, centres)
    return df.withColumn("_d2", best).withColumn("cluster", idx)


def cluster_cost(df: DataFrame, point_cols: Sequence[str], centres: Sequence[Sequence[float]]) -> DataFrame:
    """Sum of squared distances and sum of distances to the nearest centre."""
    near = nearest_centre(df, point_cols, centres)
    return near.agg(F.sum("_d2").alias("sum_squared"), F.sum(F.sqrt("_d2")).alias("sum_distance"),
                    F.count(F.lit(1)).alias("points"))


def cluster_means(assigned: DataFrame, point_cols: Sequence[str]) -> list[list[float]]:
    rows = assigned.groupBy("cluster").agg(*[F.avg(c).alias(c) for c in point_cols]).orderBy("cluster").collect()
    return [[r[c] for c in point_cols] for r in rows]


def _fit_start(data: DataFrame, k: int, max_iter: int, seed: int) -> tuple[float, list[list[float]]]:
    model = KMeans(k=k, maxIter=max_iter, seed=seed, initMode="random", featuresCol="features").fit(data)
    return model.summary.trainingCost, [list(map(float, c)) for c in model.clusterCenters()]


def _lloyd_partials(point_cols: Sequence[str], centres, prev):
    """Per-partition function: nearest-centre counts, coordinate sums and moved points."""
    cols = list(point_cols)
    cur = np.asarray(centres, dtype=float)
    old = None if prev is None else np.asarray(prev, dtype=float)
    k = len(cur)

    def nearest(x, c):
        return ((x[:, None, :] - c[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)

    def partials(batches):
        sums = np.zeros_like(cur)
        counts = np.zeros(k, dtype=np.int64)
        moved = 0
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            a = nearest(x, cur)
            np.add.at(sums, a, x)
            counts += np.bincount(a, minlength=k)
            if old is not None:
                moved += int((a != nearest(x, old)).sum())
        out = {"cluster": np.arange(k, dtype=np.int32), "n": counts,
               "moved": np.r_[moved, np.zeros(k - 1, dtype=np.int64)]}
        for j, c in enumerate(cols):
            out[c] = sums[:, j]
        yield pd.DataFrame(out)
    return partials


def _assign(key: str, point_cols: Sequence[str], centres):
    """Per-partition function: each point's nearest centre and the distance to it."""
    cols = list(point_cols)
    cur = np.asarray(centres, dtype=float)

    def assign(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            d2 = ((x[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2)
            a = d2.argmin(axis=1)
            yield pd.DataFrame({key: pdf[key], "cluster": a.astype(np.int32),
                                "distance": np.sqrt(d2[np.arange(len(a)), a])})
    return assign


def _margins(point_cols: Sequence[str], centres):
    """Per-partition function: each point, its nearest centre and how much farther the second nearest is."""
    cols = list(point_cols)
    cur = np.asarray(centres, dtype=float)

    def margins(batches):
        for pdf in batches:
            x = pdf[cols].to_numpy(dtype=float)
            d = np.sqrt(((x[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2))
            two = np.partition(d, 1, axis=1)
            yield pdf[cols].assign(cluster=d.argmin(axis=1).astype(np.int32), margin=two[:, 1] - two[:, 0])
    return margins


def _border_rounds(points: DataFrame, point_cols: Sequence[str], centres: list[list[float]], n: int) -> tuple[list[list[float]] | None, list[list[float]]]:
    """As many exact Lloyd rounds from ``centres`` as the points near a border decide; the last two sets of centres.

    While no centre has moved by half a point's margin, the point keeps its cluster. So all but the
    points with the smallest margins, a bounded number, enter as sums per cluster.
    """
    cols = list(point_cols)
    near = points.select(*cols).mapInPandas(_margins(cols, centres), ", ".join(f"`{c}` double" for c in cols) + ", cluster int, margin double")
    least = near.agg(F.percentile_approx("margin", min(0.5, 0.8 * BORDER_POINTS / max(1, n)), 10_000)).first()[0]
    if not least:
        return None, centres
    start, k = np.asarray(centres, dtype=float), len(centres)
    sums, counts = np.zeros_like(start), np.zeros(k)
    for row in near.where(F.col("margin") >= least).groupBy("cluster").agg(F.count(F.lit(1)), *[F.sum(c) for c in cols]).collect():
        counts[row[0]], sums[row[0]] = row[1], row[2:]
    x = near.where(F.col("margin") < least).select(*cols).toPandas().to_numpy(dtype=float)
    prev, cur = None, start
    while np.sqrt(((cur - start) ** 2).sum(axis=1)).max() < 0.499 * least:
        a = ((x[:, None, :] - cur[None, :, :]) ** 2).sum(axis=2).argmin(axis=1)
        size = counts + np.bincount(a, minlength=k)
        if not size.all():
            break
        total = sums + np.column_stack([np.bincount(a, x[:, j], k) for j in range(x.shape[1])])
        prev, cur = cur, total / size[:, None]
        if np.abs(cur - prev).max() <= 1e-12:
            break
    return None if prev is None else prev.tolist(), cur.tolist()


def kmeans(df: DataFrame, key: str, point_cols: Sequence[str], k: int, max_iter: int = 10, starts: int = 10,
           seed: int = SEED, polish_rounds: int = 1000,
           parallel_starts: int = 4) -> tuple[DataFrame, list[list[float]], float]:
    """Best of ``starts`` seeded random-start k-means runs (lowest sum of squared distances).

    The starts are independent ``pyspark.ml`` jobs and run concurrently. The
    winning run is then polished with Lloyd rounds until no point changes
    cluster, so every point is nearest to its own centre and every centre is the mean of its points;
    a run that takes over ``polish_rounds`` passes fails. A cluster that ends up empty starts again at the point
    farthest from its centre; with fewer different points than ``k`` there are fewer clusters. In a pass every partition assigns its points
    with numpy and emits only ``k`` partial sums, which Spark adds up per
    cluster. Between passes, further rounds need only the points near a border between clusters;
    a bounded number of these and the ``k`` centres reach the driver. Returns
    ``(assigned, centres, cost)``; ``assigned`` has ``key``, ``cluster`` and ``distance``.
    """
    data = assemble(df, point_cols).cache()
    try:
        with ThreadPoolExecutor(max_workers=max(1, min(parallel_starts, starts))) as pool:
            runs = list(pool.map(lambda s: _fit_start(data, k, max_iter, seed + s), range(starts)))
    finally:
        data.unpersist()
    best = min(range(len(runs)), key=lambda i: (runs[i][0], i))
    centres = runs[best][1]
    centres += centres[:1] * (k - len(centres))
    base = df.select(key, *[F.col(c).cast("double").alias(c) for c in point_cols]).cache()
    schema = "cluster int, n long, moved long, " + ", ".join(f"`{c}` double" for c in point_cols)
    try:
        prev = None
        for _ in range(polish_rounds):
            partial = base.select(*point_cols).mapInPandas(_lloyd_partials(point_cols, centres, prev), schema)
            rows = (partial.groupBy("cluster")
                    .agg(F.sum("n").alias("n"), F.sum("moved").alias("moved"),
                         *[F.sum(c).alias(c) for c in point_cols])
                    .orderBy("cluster").collect())
            empty = [r["cluster"] for r in rows if not r["n"]]
            if prev is not None and not empty and sum(r["moved"] for r in rows) == 0:
                break
            prev, centres = centres, [[r[c] / r["n"] for c in point_cols] if r["n"] else centres[r["cluster"]] for r in rows]
            if empty:
                far = nearest_centre(base, point_cols, centres).agg(F.max(F.struct("_d2", *point_cols)).alias("far")).first()["far"]
                if far and far["_d2"] > 0:
                    centres[empty[0]] = [far[c] for c in point_cols]
                else:  # every point is a centre already
                    prev, centres = None, [c for i, c in enumerate(centres) if i not in empty]
            elif len(centres) > 1:
                before, centres = _border_rounds(base, point_cols, centres, sum(r["n"] for r in rows))
                prev = before or prev
        else:
            raise RuntimeError(f"points still change clusters after {polish_rounds} rounds")
        assigned = base.mapInPandas(_assign(key, point_cols, centres),
                                    f"`{key}` {dict(df.dtypes)[key]}, cluster int, distance double")
        cost = assigned.agg(F.sum(F.col("distance") * F.col("distance"))).first()[0]
        return assigned, centres, cost
    finally:
        base.unpersist()


def first_rows_per_group(df: DataFrame, group: str, order: str, n: int, name: str) -> DataFrame:
    """The ``n`` smallest ``order`` values of each group as a sorted array.

    A row-number filter lets Spark keep only ``n`` rows per group and input
    partition before the shuffle, so no group is gathered whole.
    """
    w = Window.partitionBy(group).orderBy(order)
    top = df.select(group, order).withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.groupBy(group).agg(F.sort_array(F.collect_list(order)).alias(name))


def vector_column_to_array(df: DataFrame, col: str, out: str) -> DataFrame:
    return df.withColumn(out, vector_to_array(col))
