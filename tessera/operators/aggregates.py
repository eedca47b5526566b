"""Aggregations and statistics as single-pass DataFrame aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def agg_integer_avg(df: DataFrame, key: str, col: str, name: str = "avg_int") -> DataFrame:
    """Truncated mean per key: ``sum div count``, as integer arithmetic gives it."""
    return df.groupBy(key).agg(F.expr(f"sum({col}) div count({col})").alias(name))


def agg_fold(df: DataFrame, col: str, zero: float = 0) -> DataFrame:
    """Global sum that is ``zero`` (not null) on empty input."""
    return df.agg(F.coalesce(F.sum(col), F.lit(zero)).alias(f"sum_{col}"))


def agg_count_if(df: DataFrame, predicate: Column) -> DataFrame:
    """How many rows pass a test, and their share (null on empty input)."""
    return df.agg(F.count_if(predicate).alias("passed"), F.count(F.lit(1)).alias("rows")) \
        .withColumn("share", F.try_divide(F.col("passed").cast("double"), F.col("rows")))


def agg_collect(df: DataFrame, key: str, col: str, name: str = "members", distinct: bool = True) -> DataFrame:
    """Sorted members of each group, with their number.

    The list is built from per-key partial sets, so duplicate members are
    removed before the shuffle; the result is one row per key.
    """
    gather = F.collect_set(col) if distinct else F.collect_list(col)
    return (df.where(F.col(col).isNotNull()).groupBy(key)
            .agg(F.sort_array(gather).alias(name))
            .withColumn(f"{name}_count", F.size(name).cast("bigint")))


def agg_argmax(df: DataFrame, id_col: str, score: str) -> DataFrame:
    """The row with the top score; on a tie the larger id wins."""
    best = df.agg(F.max(F.struct(score, id_col)).alias("m"))
    return best.select(F.col(f"m.{id_col}").alias(id_col), F.col(f"m.{score}").alias(score))


def agg_count_distinct(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Row count beside exact distinct counts of each column."""
    return df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_distinct(c).alias(f"distinct_{c}") for c in cols])


def stat_describe(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Count, mean, sample standard deviation, min and max per column, as typed rows.

    One aggregate pass computes every statistic of every column; the wide
    result row is then unpivoted.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"{c}__count"), F.avg(x).alias(f"{c}__mean"),
                 F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"{c}__stddev"),
                 F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias(name_col), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__stddev").alias("stddev"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max")) for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def stat_vector_summary(df: DataFrame, cols: Sequence[str], name_col: str = "measure") -> DataFrame:
    """Count, min, max, mean and sample variance per measure; each skips its own nulls."""
    aggs = []
    for c in cols:
        x = F.col(c)
        aggs += [F.count(x).alias(f"{c}__count"), F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                 F.avg(x).alias(f"{c}__mean"), F.when(F.count(x) >= 2, F.var_samp(x)).alias(f"{c}__variance")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias(name_col), F.col(f"{c}__count").alias("count"),
                     F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"),
                     F.col(f"{c}__mean").alias("mean"), F.col(f"{c}__variance").alias("variance"))
            for c in cols]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def pearson(x: str, y: str) -> Column:
    """Pearson correlation that is null (not an error) for a constant column or n < 2."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def average_rank(df: DataFrame, col: str, name: str) -> DataFrame:
    """Distinct values of ``col`` with their 1-based rank, ties sharing the mean rank.

    Distinct values are counted with a hash aggregate, range-partitioned so that
    equal values share a partition, and numbered locally; partition offsets
    come from one small aggregate of partition sizes. No step sends all rows
    to one task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_c"))
    ranged = cut_lineage(counts.repartitionByRange(col).withColumn("_pid", F.spark_partition_id()))
    w = Window.partitionBy("_pid").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_cum", F.sum("_c").over(w))
    sizes = ranged.groupBy("_pid").agg(F.sum("_c").alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranked = local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
    rank = F.col("_offset") + F.col("_cum") - F.col("_c") + (F.col("_c") + 1) / 2.0
    return ranked.select(col, rank.cast("double").alias(name))


def stat_correlations(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson, Spearman (Pearson of average ranks) and sample covariance of two columns."""
    pairs = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(x, y)
    rx = average_rank(pairs, x, "_rx")
    ry = average_rank(pairs, y, "_ry")
    ranked = pairs.join(rx, x).join(ry, y)
    both = ranked.agg(pearson(x, y).alias("pearson"), pearson("_rx", "_ry").alias("spearman"),
                      F.covar_samp(x, y).alias("covariance"), F.count(F.lit(1)).alias("n"))
    return (both
            .select(F.when(F.col("n") >= 2, F.col("pearson")).alias("pearson"),
                    F.when(F.col("n") >= 2, F.col("spearman")).alias("spearman"),
                    F.when(F.col("n") >= 2, F.col("covariance")).alias("covariance"), "n"))


def stat_crosstab(df: DataFrame, row: str, col: str, values: Sequence) -> DataFrame:
    """Contingency table with known column values; empty cells are 0.

    The first column is named ``<row>_<col>`` and holds the row value as text.
    Listing the values keeps the pivot to one aggregation pass.
    """
    first = f"{row}_{col}"
    table = df.groupBy(F.col(row).cast("string").alias(first)).pivot(col, list(values)).count()
    return table.fillna(0, subset=[str(v) for v in values])


def stat_group_rate(df: DataFrame, keys: Sequence[str], outcome: str) -> DataFrame:
    """Group size, number of positive outcomes and their percentage."""
    return (df.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col(outcome) == 1).alias("positives"))
            .withColumn("rate_pct", 100.0 * F.col("positives") / F.col("n")))
