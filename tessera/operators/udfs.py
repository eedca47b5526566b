"""Extension points for user code: scalar, grouped, one-to-many and batch functions.

Built-in jobs never use these; they exist so callers can plug in logic that
native expressions cannot state. All of them move data through Arrow batches
rather than row by row, except the one-to-many table function, which Spark
runs per input row by design.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType


def udf_scalar(df: DataFrame, fn: Callable, return_type: DataType | str, cols: Sequence[str], out: str) -> DataFrame:
    """Add ``out = fn(*cols)`` computed by an Arrow-batched Python function."""
    f = F.udf(fn, return_type, useArrow=True)
    return df.withColumn(out, f(*[F.col(c) for c in cols]))


def udf_sql_registered(spark: SparkSession, name: str, fn: Callable, return_type: DataType | str = "string"):
    """Make ``fn`` callable from SQL as ``name``; its result is text unless a type is given."""
    return spark.udf.register(name, fn, return_type)


def udf_group_reduce(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                     schema: StructType | str) -> DataFrame:
    """Run ``fn`` on all rows of each group as one pandas frame.

    A group is gathered in one task, so use this only where groups are
    bounded; prefer native aggregates for anything a column expression states.
    """
    return df.groupBy(*keys).applyInPandas(fn, schema)


def udf_flat_map(df: DataFrame, fn: Callable[..., Iterable[tuple]], schema: str, cols: Sequence[str],
                 name: str = "flat_map_fn") -> DataFrame:
    """Zero or more output rows per input row, through a Python table function and a lateral join."""
    class _Fn:
        def eval(self, *args):
            yield from fn(*args)
    table_fn = F.udtf(_Fn, returnType=schema)
    spark = df.sparkSession
    spark.udtf.register(name, table_fn)
    view = f"_{name}_input"
    df.createOrReplaceTempView(view)
    args = ", ".join(f"t.`{c}`" for c in cols)
    return spark.sql(f"SELECT t.*, f.* FROM {view} t, LATERAL {name}({args}) f")


def udf_map_batches(df: DataFrame, fn: Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]],
                    schema: StructType | str) -> DataFrame:
    """Run ``fn`` over the pandas batches of each partition."""
    return df.mapInPandas(fn, schema)


def pandas_scalar(fn: Callable[[pd.Series], pd.Series], return_type: DataType | str) -> Callable[..., Column]:
    """Wrap a vectorised pandas function as a column function."""
    return F.pandas_udf(fn, return_type)
