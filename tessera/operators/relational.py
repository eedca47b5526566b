"""Relational operators: projections, filters, joins, set operations and top-k.

Most of these are one Spark call; they exist where the call needs a decision
made once (how nulls are treated, how keys are kept, which side is hinted).
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage, bounded_broadcast


# -- projections and filters -------------------------------------------------

def project_columns(df: DataFrame, cols: Mapping[str, str] | Sequence[str]) -> DataFrame:
    """Pick columns, renaming where a mapping ``{source: target}`` is given."""
    if isinstance(cols, Mapping):
        return df.select(*[F.col(src).alias(dst) for src, dst in cols.items()])
    return df.select(*cols)


def project_derived(df: DataFrame, exprs: Mapping[str, Column]) -> DataFrame:
    """Add computed columns in one projection."""
    return df.withColumns(dict(exprs))


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast text columns; unreadable text becomes null instead of failing.

    Text that is no integer, such as ``34.5``, is truncated toward zero for
    integer targets; whole numbers keep all 64 bits.
    """
    out = {}
    for name, target in types.items():
        if target in ("int", "integer", "bigint", "long", "smallint"):
            out[name] = F.coalesce(F.col(name).try_cast(target), F.col(name).try_cast("double").try_cast(target))
        else:
            out[name] = F.col(name).try_cast(target)
    return df.withColumns(out)


def cast_or_default(df: DataFrame, col: str, default: float = 0.0) -> DataFrame:
    """Parse a number, falling back to ``default`` when the text does not parse."""
    return df.withColumn(col, F.coalesce(F.col(col).try_cast("double"), F.lit(float(default))))


def filter_null(df: DataFrame, col: str, keep_null: bool = True, flag: str | None = None) -> DataFrame:
    """Keep the rows where ``col`` is (or is not) null, or add a boolean flag column."""
    test = F.col(col).isNull() if keep_null else F.col(col).isNotNull()
    return df.withColumn(flag, test) if flag else df.where(test)


def filter_not_in(df: DataFrame, col: str, values: Iterable) -> DataFrame:
    """Drop members of a literal list (null values are kept out as well)."""
    return df.where(~F.col(col).isin(list(values)))


def filter_nonblank(df: DataFrame, col: str, min_len: int = 2) -> DataFrame:
    """Trim white space, then keep values at least ``min_len`` characters long."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return df.withColumn(col, trimmed).where(F.length(col) >= min_len)


def count_containing(df: DataFrame, col: str, needles: Sequence[str]) -> DataFrame:
    """How many rows contain each substring (case-sensitive), all in one pass."""
    counts = df.agg(*[F.count_if(F.col(col).contains(n)).alias(f"n{i}") for i, n in enumerate(needles)])
    pairs = ", ".join(f"'{i}', n{i}" for i in range(len(needles)))
    stacked = counts.selectExpr(f"stack({len(needles)}, {pairs}) AS (i, lines)")
    names = df.sparkSession.createDataFrame([(str(i), n) for i, n in enumerate(needles)], "i string, needle string")
    return stacked.join(F.broadcast(names), "i").select("needle", F.col("lines").cast("bigint"))


def band(col: Column | str, bounds: Sequence[float]) -> Column:
    """1-based band of a value: the first bound it does not exceed; above all, or null, is last."""
    c = F.col(col) if isinstance(col, str) else col
    expr = None
    for i, b in enumerate(bounds, start=1):
        expr = F.when(c <= b, F.lit(i)) if expr is None else expr.when(c <= b, F.lit(i))
    return expr.otherwise(F.lit(len(bounds) + 1))


def drop_nulls(df: DataFrame, subset: Sequence[str] | None = None) -> tuple[DataFrame, Column]:
    """Rows without null or NaN in ``subset`` and an aggregate counting the dropped ones."""
    cols = list(subset) if subset else df.columns
    bad = None
    for c in cols:
        t = F.col(c).isNull()
        if dict(df.dtypes)[c] in ("double", "float"):
            t = t | F.isnan(c)
        bad = t if bad is None else bad | t
    return df.where(~bad), F.count_if(bad).alias("dropped")


def fill_nulls(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    return df.na.fill(value, subset=list(subset) if subset else None)


def sql_temp_view(df: DataFrame, name: str, sql: str) -> DataFrame:
    """Register a session view and run SQL over it."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def sql_global_view(df: DataFrame, name: str, sql: str, session: SparkSession | None = None) -> DataFrame:
    """Register an application-wide view; ``sql`` may read it as ``global_temp.<name>``
    from any session of the application."""
    df.createOrReplaceGlobalTempView(name)
    return (session or df.sparkSession.newSession()).sql(sql)


# -- joins -------------------------------------------------------------------

def join_full_keys(a: DataFrame, b: DataFrame, key: str, a_key: str = "a_key",
                   b_key: str = "b_key") -> DataFrame:
    """Full outer join keeping both key columns, so each side's absence shows as null."""
    left = a.withColumnRenamed(key, a_key)
    right = b.withColumnRenamed(key, b_key)
    return left.join(right, F.col(a_key) == F.col(b_key), "full")


def join_anti(a: DataFrame, b: DataFrame, on: str | Sequence[str], distinct: bool = False) -> DataFrame:
    """Rows of ``a`` with no match in ``b``; ``distinct`` also removes repeats (``subtract``)."""
    out = a.join(b.select(*([on] if isinstance(on, str) else on)), on, "left_anti")
    return out.distinct() if distinct else out


def join_lookup(facts: DataFrame, names: DataFrame, on: str | Sequence[str],
                max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Attach lookup attributes; an unknown id gets nulls.

    The lookup is broadcast only when it provably has at most
    ``max_broadcast_rows`` rows; otherwise Spark shuffles both sides.
    """
    return facts.join(bounded_broadcast(names, max_broadcast_rows), on, "left")


def join_self_pairs(df: DataFrame, key: str, item: str, value: str | None = None) -> DataFrame:
    """Unordered item pairs sharing a key: ``item_a < item_b`` (an equi-join plus a theta test)."""
    cols = [key, item] + ([value] if value else [])
    a = df.select(*cols).alias("a")
    b = df.select(*cols).alias("b")
    picked = [F.col(f"a.{key}").alias(key), F.col(f"a.{item}").alias(f"{item}_a"),
              F.col(f"b.{item}").alias(f"{item}_b")]
    if value:
        picked += [F.col(f"a.{value}").alias(f"{value}_a"), F.col(f"b.{value}").alias(f"{value}_b")]
    return (a.join(b, (F.col(f"a.{key}") == F.col(f"b.{key}")) & (F.col(f"a.{item}") < F.col(f"b.{item}")))
            .select(*picked))


def with_row_index(df: DataFrame, order: Sequence[str], name: str = "row_index") -> DataFrame:
    """A dense 0-based row index in ``order`` without moving all rows to one task.

    Rows are range-partitioned on ``order``; each partition numbers its rows
    locally and adds the row count of the partitions before it (one small
    aggregate over partition sizes). The partitioned rows are stored once, since
    planning the range partitioning twice could number partitions differently.
    """
    ranged = cut_lineage(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    local = ranged.withColumn("_local", F.row_number().over(Window.partitionBy("_pid").orderBy(*order)) - 1)
    sizes = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn("_offset", F.coalesce(
        F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    return (local.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def join_positional(a: DataFrame, b: DataFrame, order_a: Sequence[str], order_b: Sequence[str],
                    position: str | None = None) -> DataFrame:
    """Pair the n-th row of ``a`` with the n-th row of ``b`` (each in its own order).

    ``position`` names an output column for the 0-based n.
    """
    ia = with_row_index(a, order_a, "_pos")
    ib = with_row_index(b, order_b, "_pos")
    paired = ia.join(ib, "_pos").orderBy("_pos")
    return paired.withColumnRenamed("_pos", position) if position else paired.drop("_pos")


# -- sets, sorts and limits --------------------------------------------------

def set_union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.unionByName(b)


def set_intersect(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def set_except(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.subtract(b)


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` (which must end in a unique column), numbered 1..k.

    ``orderBy().limit()`` plans as a per-partition top-k and a final merge of
    at most ``k`` rows per partition, never a full sort.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group, numbered 1..k within the group."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w).cast("int")).where(F.col(rank_col) <= k)
