"""Cleaning of the shop feed: current order versions and distinct order lines.

The order export holds one row per order *version*. The current version of an
order is the one with the greatest ``updated_at``; rows that tie on
``(order_id, updated_at)`` are exact copies, so the pick is deterministic.

Plan shape. Picking the current version is a ``groupBy(order_id)`` with a
partial aggregate before the shuffle, so the exchange carries at most one row
per order per input partition. Order lines are de-duplicated with a map-side
combine before their shuffle (copies of one line collapse where they are
read, however many there are) and then summed per order with another partial
aggregate, so the second shuffle carries per-order partial sums, not lines.
No single order, however hot, is gathered into one task as raw lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import parse_order_date
from tessera.functions.strings import clean_code
from tessera.sources.tables import read_table

# Money is summed as an exact decimal and only then turned into a double, so a
# total does not depend on the order in which partitions are combined.
MONEY = "decimal(30,10)"


def latest_orders(shop_orders: DataFrame, columns: Iterable[str]) -> DataFrame:
    """One row per ``order_id``: the listed raw columns of its latest version.

    Only the listed columns are read, so the scan prunes everything else.
    """
    others = [c for c in dict.fromkeys(columns) if c not in ("order_id", "updated_at")]
    latest = F.max(F.struct("updated_at", *others)).alias("v")
    return (shop_orders.groupBy("order_id").agg(latest)
            .select("order_id", *[F.col(f"v.{c}").alias(c) for c in ["updated_at", *others]]))


def clean_order_columns(orders: DataFrame, pivot: int = 69) -> DataFrame:
    """Apply the cleaning rules to whichever raw order columns are present.

    Codes and countries are stripped and upper-cased; dates are parsed from
    either accepted shape; ``order_year`` and ``order_month`` follow
    ``order_date``.
    """
    cols = orders.columns
    out = {}
    for c in ("customer_code", "ship_country"):
        if c in cols:
            out[c] = clean_code(c)
    for c in ("order_date", "required_date", "shipped_date"):
        if c in cols:
            out[c] = parse_order_date(c, pivot)
    orders = orders.withColumns(out)
    if "order_date" in cols:
        orders = orders.withColumns({
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
        })
    return orders


def clean_orders(shop_orders: DataFrame, columns: Iterable[str], pivot: int = 69) -> DataFrame:
    """Current version of every order with the cleaning rules applied."""
    return clean_order_columns(latest_orders(shop_orders, columns), pivot)


def distinct_lines(order_details: DataFrame) -> DataFrame:
    """Order lines with exact repeats counted once.

    The de-duplication keys on every column, so repeats are combined before
    the shuffle and distinct lines of one order spread over many tasks.
    """
    return order_details.distinct()


def net_amount(unit_price: str = "unit_price", qty: str = "qty", discount: str = "discount"):
    """``unit_price * qty * (1 - discount)``; a null discount counts as 0."""
    return F.col(unit_price) * F.col(qty) * (F.lit(1.0) - F.coalesce(F.col(discount), F.lit(0.0)))


def order_sums(lines: DataFrame) -> DataFrame:
    """Per order: the exact decimal sum of net amounts and the line count."""
    return (lines.groupBy("order_id")
            .agg(F.sum(net_amount().cast(MONEY)).alias("total_exact"),
                 F.count(F.lit(1)).alias("line_count")))


def read_shop(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "shop_orders"), read_table(spark, tables_dir, "order_details")


# ---------------------------------------------------------------------------
# Reference SQL fragments (DuckDB) for the same cleaning rules. Tests compose
# them into full queries over views named after the raw tables.

def duck_strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def duck_code(x: str) -> str:
    return f"upper({duck_strip(x)})"


def duck_date(x: str) -> str:
    s = duck_strip(x)
    yy = f"TRY_CAST(split_part({s}, '/', 3) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({s}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{2}}$') "
            f"THEN CAST(try_strptime(CAST(CASE WHEN {yy} >= 69 THEN 1900 + {yy} ELSE 2000 + {yy} END AS VARCHAR)"
            f" || '-' || split_part({s}, '/', 1) || '-' || split_part({s}, '/', 2), '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_matches({s}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")


LATEST_ORDERS_SQL = """
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC) AS rn
    FROM shop_orders) WHERE rn = 1
)"""

CLEAN_ORDERS_SQL = LATEST_ORDERS_SQL + f""",
orders AS (
  SELECT order_id, {duck_code('customer_code')} AS customer_code, employee_id,
         {duck_date('order_date')} AS order_date, {duck_date('required_date')} AS required_date,
         {duck_date('shipped_date')} AS shipped_date, ship_via, freight,
         {duck_code('ship_country')} AS ship_country, updated_at
  FROM latest
),
orders_y AS (
  SELECT *, CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month
  FROM orders
)"""

CLEAN_LINES_SQL = """
lines AS (
  SELECT DISTINCT * FROM order_details
),
lines_net AS (
  SELECT *, unit_price * qty * (1.0 - coalesce(discount, 0.0)) AS net FROM lines
)"""

ORDER_TOTALS_CTE_SQL = CLEAN_ORDERS_SQL + "," + CLEAN_LINES_SQL + """,
sums AS (
  SELECT order_id, SUM(CAST(net AS DECIMAL(30,10))) AS total_exact, COUNT(*) AS line_count
  FROM lines_net GROUP BY order_id
),
totals AS (
  SELECT o.order_id, o.customer_code, o.ship_country, o.order_date, o.order_year, o.order_month,
         s.total_exact, s.line_count
  FROM orders_y o JOIN sums s ON o.order_id = s.order_id
)"""
