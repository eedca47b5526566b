"""Sales reports over the shop feed: order totals and the timed summaries.

Every report starts from the same two steps: total each order from its
distinct lines, then join the current order version. Aggregating the lines
before the join means the join sees one row per order, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans.shop import (CLEAN_ORDERS_SQL, ORDER_TOTALS_CTE_SQL, clean_orders, distinct_lines, net_amount,
                                order_sums, read_shop, MONEY)
from tessera.session import shared_path

TOTAL_COLUMNS = ["order_id", "customer_code", "ship_country", "order_date", "order_year",
                 "order_month", "total", "line_count"]


def order_totals_exact(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Order totals keeping the exact decimal sum (``total_exact``) for later sums."""
    orders = clean_orders(shop_orders, ["customer_code", "ship_country", "order_date"])
    sums = order_sums(distinct_lines(order_details))
    return orders.join(sums, "order_id", "inner")


def order_totals_of(shop_orders: DataFrame, order_details: DataFrame) -> DataFrame:
    """Net total and line count of each order that has lines."""
    exact = order_totals_exact(shop_orders, order_details)
    return exact.withColumn("total", F.col("total_exact").cast("double")).select(*TOTAL_COLUMNS)


def sales_by_month_of(totals: DataFrame) -> DataFrame:
    """Net sales and order count per year and month, in calendar order."""
    return (totals.where(F.col("order_date").isNotNull())
            .groupBy("order_year", "order_month")
            .agg(F.sum("total_exact").cast("double").alias("net_sales"),
                 F.count(F.lit(1)).alias("order_count"))
            .orderBy("order_year", "order_month"))


def sales_by_customer_year_of(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_code", "order_year")
            .agg(F.sum("total_exact").cast("double").alias("net_sales")))


def avg_order_by_customer_year_of(totals: DataFrame) -> DataFrame:
    """Mean over orders (not lines): exact sum of totals over the order count."""
    return (totals.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_code", "order_year")
            .agg(F.sum("total_exact").alias("s"), F.count(F.lit(1)).alias("order_count"))
            .select("customer_code", "order_year",
                    (F.col("s").cast("double") / F.col("order_count")).alias("avg_order"),
                    "order_count"))


def avg_order_by_customer_of(totals: DataFrame) -> DataFrame:
    return (totals.where(F.col("customer_code").isNotNull())
            .groupBy("customer_code")
            .agg(F.sum("total_exact").alias("s"), F.count(F.lit(1)).alias("order_count"))
            .select("customer_code",
                    (F.col("s").cast("double") / F.col("order_count")).alias("avg_order"),
                    "order_count")
            .orderBy(F.desc("avg_order"), F.asc("customer_code")))


# -- jobs over the raw tables ------------------------------------------------

def order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net total of each order with its customer, country and date parts."""
    return order_totals_of(*read_shop(spark, tables_dir))


def sales_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Net sales and order count per year and month."""
    return sales_by_month_of(order_totals_exact(*read_shop(spark, tables_dir)))


def sales_by_customer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_customer_year_of(order_totals_exact(*read_shop(spark, tables_dir)))


def avg_order_by_customer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_order_by_customer_year_of(order_totals_exact(*read_shop(spark, tables_dir)))


def avg_order_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_order_by_customer_of(order_totals_exact(*read_shop(spark, tables_dir)))


def orders_missing_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders with no line at all: a left anti join of orders against line order ids."""
    shop_orders, order_details = read_shop(spark, tables_dir)
    orders = clean_orders(shop_orders, ["customer_code", "order_date"])
    return (orders.join(order_details.select("order_id").distinct(), "order_id", "left_anti")
            .select("order_id", "customer_code", "order_date"))


def customer_spend_sorted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spent per customer over all time, smallest first."""
    totals = order_totals_exact(*read_shop(spark, tables_dir))
    return (totals.where(F.col("customer_code").isNotNull())
            .groupBy("customer_code").agg(F.sum("total_exact").cast("double").alias("spent"))
            .orderBy("spent", "customer_code"))


def discount_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Money given away as discount, ``unit_price * qty * discount``, per shipping country.

    Lines are reduced to a per-order discount sum before the join to orders.
    """
    shop_orders, order_details = read_shop(spark, tables_dir)
    orders = clean_orders(shop_orders, ["ship_country"]).where(F.col("ship_country").isNotNull())
    given = (F.col("unit_price") * F.col("qty") * F.coalesce(F.col("discount"), F.lit(0.0))).cast(MONEY)
    per_order = distinct_lines(order_details).groupBy("order_id").agg(F.sum(given).alias("d"))
    return (orders.join(per_order, "order_id")
            .groupBy(F.col("ship_country").alias("country"))
            .agg(F.sum("d").cast("double").alias("discount_amount"))
            .orderBy(F.desc("discount_amount"), F.asc("country")))


def sales_reports_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole sales job: order totals plus the four timed reports, written as tables.

    Order totals are written once and read back; the reports are computed from
    that written table, so the raw feeds are scanned once and the lineage is cut.
    Reruns overwrite every output. Returns the written order totals.
    """
    out = (out_dir or shared_path(spark, "sales_reports")).rstrip("/")
    exact = order_totals_exact(*read_shop(spark, tables_dir))
    exact.write.mode("overwrite").parquet(f"{out}/order_totals_exact")
    totals_exact = spark.read.parquet(f"{out}/order_totals_exact")
    totals = totals_exact.withColumn("total", F.col("total_exact").cast("double")).select(*TOTAL_COLUMNS)
    totals.write.mode("overwrite").parquet(f"{out}/order_totals")
    reports = {
        "sales_by_month": sales_by_month_of(totals_exact),
        "sales_by_customer_year": sales_by_customer_year_of(totals_exact),
        "avg_order_by_customer_year": avg_order_by_customer_year_of(totals_exact),
        "avg_order_by_customer": avg_order_by_customer_of(totals_exact),
    }
    for name, report in reports.items():
        report.write.mode("overwrite").parquet(f"{out}/{name}")
    return spark.read.parquet(f"{out}/order_totals")


# -- reference SQL (DuckDB, over views named after the raw tables) -----------

ORDER_TOTALS_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT order_id, customer_code, ship_country, order_date, order_year, order_month,
       CAST(total_exact AS DOUBLE) AS total, CAST(line_count AS BIGINT) AS line_count
FROM totals"""

SALES_BY_MONTH_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT order_year, order_month, CAST(SUM(total_exact) AS DOUBLE) AS net_sales,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM totals WHERE order_date IS NOT NULL
GROUP BY order_year, order_month ORDER BY order_year, order_month"""

SALES_BY_CUSTOMER_YEAR_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT customer_code, order_year, CAST(SUM(total_exact) AS DOUBLE) AS net_sales
FROM totals WHERE customer_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_code, order_year"""

AVG_ORDER_BY_CUSTOMER_YEAR_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT customer_code, order_year, CAST(SUM(total_exact) AS DOUBLE) / COUNT(*) AS avg_order,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM totals WHERE customer_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_code, order_year"""

AVG_ORDER_BY_CUSTOMER_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT customer_code, CAST(SUM(total_exact) AS DOUBLE) / COUNT(*) AS avg_order,
       CAST(COUNT(*) AS BIGINT) AS order_count
FROM totals WHERE customer_code IS NOT NULL
GROUP BY customer_code ORDER BY avg_order DESC, customer_code"""

ORDERS_MISSING_TOTALS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT order_id, customer_code, order_date FROM orders
WHERE order_id NOT IN (SELECT order_id FROM order_details WHERE order_id IS NOT NULL)"""

CUSTOMER_SPEND_SORTED_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """
SELECT customer_code, CAST(SUM(total_exact) AS DOUBLE) AS spent
FROM totals WHERE customer_code IS NOT NULL
GROUP BY customer_code ORDER BY spent, customer_code"""

DISCOUNT_BY_COUNTRY_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """,
given AS (
  SELECT order_id, SUM(CAST(unit_price * qty * coalesce(discount, 0.0) AS DECIMAL(30,10))) AS d
  FROM lines GROUP BY order_id
)
SELECT o.ship_country AS country, CAST(SUM(g.d) AS DOUBLE) AS discount_amount
FROM orders o JOIN given g ON o.order_id = g.order_id
WHERE o.ship_country IS NOT NULL
GROUP BY o.ship_country ORDER BY discount_amount DESC, country"""
