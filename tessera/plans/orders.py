"""Order-level reports over the current order versions.

All of them start from ``clean_orders``, which reads only the raw columns a
report needs. Counts per customer or country run as partial aggregates, so the
hot customer (about one order in twenty) is combined map-side before the shuffle.
"""

from __future__ import annotations

import datetime as dt
import math
from fractions import Fraction

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.strings import strip
from tessera.operators.aggregates import stat_correlations, stat_crosstab, stat_describe
from tessera.operators.relational import band, join_lookup, join_positional, top_k
from tessera.plans.shop import (CLEAN_LINES_SQL, CLEAN_ORDERS_SQL, ORDER_TOTALS_CTE_SQL, clean_orders,
                                distinct_lines, duck_strip, latest_orders, net_amount, read_shop, MONEY)
from tessera.plans.sales import order_totals_of
from tessera.session import cut_lineage
from tessera.sources.tables import read_table

# Employees and other fixed lookups are broadcast only below this row count.
LOOKUP_BROADCAST_ROWS = 100_000
# Pairs of products are first counted in so many buckets, however many products there are.
PAIR_BUCKETS = 1 << 18


def shipping_delay_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, shipped and late ones, and mean and median days to shipping, for each shipper and order year."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["order_date", "required_date", "shipped_date", "ship_via"])
    days = F.datediff("shipped_date", "order_date")
    return (orders.where(F.col("order_date").isNotNull()).groupBy("ship_via", "order_year")
            .agg(F.count("*").alias("orders"), F.count("shipped_date").alias("shipped"),
                 F.count_if(F.col("shipped_date") > F.col("required_date")).alias("late"),
                 F.avg(days).alias("mean_days"), F.median(days).alias("median_days")))


def frequent_product_sets(spark: SparkSession, tables_dir: str, min_share: Fraction = Fraction(1, 1000)) -> DataFrame:
    """Sets of two or more products that lie together in at least two orders and ``min_share`` of all.

    ``lift`` compares a set's share with what it would be if its products were bought independently.
    """
    shop_orders, order_details = read_shop(spark, tables_dir)
    lines = order_details.where(F.col("product_id").isNotNull()).join(shop_orders, "order_id", "left_semi")
    baskets = cut_lineage(lines.groupBy("order_id").agg(F.sort_array(F.collect_set("product_id")).alias("items")))
    n = baskets.count()
    least = max(2, math.ceil(min_share * n))
    likely = cut_lineage(likely_together(baskets, least))
    # half an order below the limit, so that rounding can't move it
    model = FPGrowth(minSupport=min(1.0, (least - 0.5) / max(likely.count(), 1))).fit(likely)
    found = cut_lineage(model.freqItemsets.where((F.col("freq") >= least) & (F.size("items") > 1))
                        .select(F.sort_array("items").alias("products"), F.col("freq").alias("orders")))
    single = (baskets.select(F.explode("items").alias("product")).groupBy("product")
              .agg((F.count(F.lit(1)) / n).alias("single")))
    sets = found.select("products", "orders", F.explode("products").alias("product")).join(single, "product")
    share = F.col("orders") / F.lit(float(n))
    return (sets.groupBy("products", "orders").agg(F.product("single").alias("chance"))
            .select("products", "orders", share.alias("share"), (share / F.col("chance")).alias("lift")))


def likely_together(baskets: DataFrame, least: int) -> DataFrame:
    """The baskets without products that can't be in a set of two or more that ``least`` baskets hold.

    Pairs are counted by hash bucket. A pair is in no more baskets than its
    bucket has pairs, and a product of a frequent set is in a frequent pair
    with each other one. So the frequent sets and their counts stay as they are.
    """
    pairs = (baskets.select("order_id", "items", F.posexplode("items").alias("at", "a"))
             .select("order_id", "a", F.explode(F.slice("items", F.col("at") + 2, F.size("items"))).alias("b"))
             .withColumn("bucket", F.pmod(F.hash("a", "b"), F.lit(PAIR_BUCKETS))))
    full = pairs.groupBy("bucket").agg(F.count(F.lit(1)).alias("pairs")).where(F.col("pairs") >= least).select("bucket")
    return (pairs.join(F.broadcast(full), "bucket", "left_semi")
            .select("order_id", F.explode(F.array("a", "b")).alias("item"))
            .groupBy("order_id").agg(F.collect_set("item").alias("items")))


def orders_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per customer, largest first."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code"])
    return (orders.where(F.col("customer_code").isNotNull())
            .groupBy("customer_code").agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("customer_code")))


def orders_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of orders per shipping country, largest first."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["ship_country"])
    return (orders.where(F.col("ship_country").isNotNull())
            .groupBy(F.col("ship_country").alias("country")).agg(F.count(F.lit(1)).alias("order_count"))
            .orderBy(F.desc("order_count"), F.asc("country")))


def orders_by_customer_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code", "order_date"])
    return (orders.where(F.col("customer_code").isNotNull() & F.col("order_date").isNotNull())
            .groupBy("customer_code", "order_year").agg(F.count(F.lit(1)).alias("order_count")))


def employees_in_state(spark: SparkSession, tables_dir: str, state: str = "WA") -> DataFrame:
    """Employees whose state, trimmed, equals ``state`` ignoring case."""
    emp = read_table(spark, tables_dir, "employees")
    return (emp.where(F.upper(strip("state")) == state.strip().upper())
            .select("employee_id", "last_name", "first_name", "title", "city", "state", "country"))


def employee_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every employee with their number of orders and their manager's last name."""
    emp = read_table(spark, tables_dir, "employees")
    orders = latest_orders(read_table(spark, tables_dir, "shop_orders"), ["employee_id"])
    counts = orders.groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_count"))
    managers = emp.select(F.col("employee_id").alias("reports_to"), F.col("last_name").alias("manager_last_name"))
    base = emp.select("employee_id", "last_name", "reports_to").join(counts, "employee_id", "left")
    return (join_lookup(base, managers, "reports_to", LOOKUP_BROADCAST_ROWS)
            .select("employee_id", "last_name", F.coalesce("order_count", F.lit(0)).alias("order_count"),
                    "manager_last_name"))


def orphan_order_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order ids referenced by lines but missing from the orders, with distinct line counts."""
    shop_orders, order_details = read_shop(spark, tables_dir)
    known = shop_orders.select("order_id").distinct()
    counts = distinct_lines(order_details).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return counts.join(known, "order_id", "left_anti")


def order_line_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full outer comparison of order ids in orders and in lines."""
    shop_orders, order_details = read_shop(spark, tables_dir)
    known = shop_orders.select("order_id").distinct().withColumn("has_order", F.lit(True))
    counts = distinct_lines(order_details).groupBy("order_id").agg(F.count(F.lit(1)).alias("line_count"))
    return (known.join(counts, "order_id", "full")
            .select("order_id", F.coalesce("has_order", F.lit(False)).alias("has_order"),
                    F.coalesce("line_count", F.lit(0)).cast("bigint").alias("line_count")))


def _customer_years(spark: SparkSession, tables_dir: str, year_a: int, year_b: int) -> DataFrame:
    """Per customer: whether it ordered in ``year_a`` and in ``year_b``.

    Both set operations are answered from one aggregate over the two years,
    instead of two scans followed by an intersect or except.
    """
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code", "order_date"])
    return (orders.where(F.col("customer_code").isNotNull() & F.col("order_year").isin(year_a, year_b))
            .groupBy("customer_code")
            .agg(F.max(F.col("order_year") == year_a).alias("in_a"),
                 F.max(F.col("order_year") == year_b).alias("in_b")))


def repeat_customers(spark: SparkSession, tables_dir: str, year_a: int = 1997, year_b: int = 1998) -> DataFrame:
    """Customers who ordered in both years (a set intersection)."""
    years = _customer_years(spark, tables_dir, year_a, year_b)
    return years.where(F.col("in_a") & F.col("in_b")).select("customer_code")


def lapsed_customers(spark: SparkSession, tables_dir: str, year_a: int = 1997, year_b: int = 1998) -> DataFrame:
    """Customers who ordered in ``year_a`` but not in ``year_b`` (a set difference)."""
    years = _customer_years(spark, tables_dir, year_a, year_b)
    return years.where(F.col("in_a") & ~F.col("in_b")).select("customer_code")


def country_shipper_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per shipping country and shipper (1, 2, 3); missing pairs are 0."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["ship_country", "ship_via"])
    return stat_crosstab(orders.where(F.col("ship_country").isNotNull()), "ship_country", "ship_via", [1, 2, 3])


def country_month_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per country and month over the whole order span, with zeros.

    The span is one aggregate row read on the driver; each country row then
    expands to the months of the span, and the counts are left-joined.
    """
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["ship_country", "order_date"])
    orders = orders.where(F.col("ship_country").isNotNull()).select(
        F.col("ship_country").alias("country"), "order_date", "order_year", "order_month")
    first, last = orders.agg(F.min("order_date"), F.max("order_date")).first()
    countries = orders.select("country").distinct()
    if first is None:
        return spark.createDataFrame([], "country string, order_year int, order_month int, order_count bigint")
    months = F.sequence(F.lit(dt.date(first.year, first.month, 1)), F.lit(dt.date(last.year, last.month, 1)),
                        F.expr("INTERVAL 1 MONTH"))
    grid = (countries.select("country", F.explode(months).alias("m"))
            .select("country", F.year("m").alias("order_year"), F.month("m").alias("order_month")))
    counts = (orders.where(F.col("order_date").isNotNull())
              .groupBy("country", "order_year", "order_month").agg(F.count(F.lit(1)).alias("order_count")))
    return (grid.join(counts, ["country", "order_year", "order_month"], "left")
            .select("country", "order_year", "order_month",
                    F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count")))


def country_customer_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sorted distinct customers of each shipping country.

    The (country, customer) pairs are de-duplicated by a shuffle first, so the
    list for a country is assembled from distinct members only.
    """
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code", "ship_country"])
    pairs = (orders.where(F.col("customer_code").isNotNull() & F.col("ship_country").isNotNull())
             .select(F.col("ship_country").alias("country"), "customer_code").distinct())
    return (pairs.groupBy("country").agg(F.sort_array(F.collect_list("customer_code")).alias("customers"))
            .withColumn("customer_count", F.size("customers").cast("bigint")))


def freight_bands(spark: SparkSession, tables_dir: str, bounds=(100, 200, 300)) -> DataFrame:
    """Band of each order's freight: the first bound it does not exceed; null freight is last."""
    orders = latest_orders(read_table(spark, tables_dir, "shop_orders"), ["freight"])
    b = band("freight", bounds)
    return orders.select("order_id", "freight", b.alias("band"),
                         F.when(b == len(bounds) + 1, 1).otherwise(0).alias("heavy"))


def freight_math(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logs, root, square and hypotenuse of freight and shipper number."""
    orders = latest_orders(read_table(spark, tables_dir, "shop_orders"), ["freight", "ship_via"])
    f, v = F.col("freight"), F.col("ship_via").cast("double")
    return orders.select(
        "order_id",
        F.when(f > 0, F.ln(f)).alias("ln"),
        F.when(f > 0, F.log10(f)).alias("log10"),
        F.when(f + 1 > 0, F.log1p(f)).alias("log1p"),
        F.when(f >= 0, F.sqrt(f)).alias("sqrt"),
        (f * f).alias("squared"),
        F.sqrt(f * f + v * v).alias("hyp"))


def top_freight_orders(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` orders with the highest freight, ties by smaller order id."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code", "freight"])
    top = top_k(orders, [F.desc_nulls_last("freight"), F.asc("order_id")], k)
    return top.select("rank", "order_id", "customer_code", "freight")


def order_stats_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min and max of freight and of the line measures."""
    shop_orders, order_details = read_shop(spark, tables_dir)
    orders = latest_orders(shop_orders, ["freight"])
    lines = distinct_lines(order_details)
    return stat_describe(orders, ["freight"]).unionByName(stat_describe(lines, ["unit_price", "qty", "discount"]))


def quantity_buckets(spark: SparkSession, tables_dir: str, width: int = 10) -> DataFrame:
    """Histogram of line quantities in buckets of ``width``, rounding toward zero."""
    lines = read_table(spark, tables_dir, "order_details").distinct()
    bucket = (F.col("qty") - F.col("qty") % width).cast("int")
    return lines.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("line_count"))


def order_feature_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson, Spearman and covariance of an order's line count against its total."""
    totals = order_totals_of(*read_shop(spark, tables_dir))
    pairs = totals.select(F.col("line_count").cast("double").alias("x"), F.col("total").alias("y"))
    return stat_correlations(pairs, "x", "y")


def order_total_through_origin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least squares through the origin of order total on total quantity, in one pass.

    With Sxx, Sxy, Syy the sums of x*x, x*y and y*y, the slope is Sxy / Sxx and
    the residual sum of squares Syy - 2*slope*Sxy + slope^2*Sxx.
    """
    shop_orders, order_details = read_shop(spark, tables_dir)
    orders = latest_orders(shop_orders, []).select("order_id")
    per_order = (distinct_lines(order_details)
                 .groupBy("order_id")
                 .agg(F.sum("qty").cast("double").alias("x"),
                      F.sum(net_amount().cast(MONEY)).cast("double").alias("y"))
                 .join(orders, "order_id"))
    sums = per_order.agg(F.sum(F.col("x") * F.col("x")).alias("sxx"), F.sum(F.col("x") * F.col("y")).alias("sxy"),
                         F.sum(F.col("y") * F.col("y")).alias("syy"), F.count(F.lit(1)).alias("n"))
    slope = F.try_divide(F.col("sxy"), F.when(F.col("sxx") != 0, F.col("sxx")))
    sse = F.col("syy") - 2 * F.col("slope") * F.col("sxy") + F.col("slope") * F.col("slope") * F.col("sxx")
    mse = F.try_divide(F.when(sse.isNotNull(), F.greatest(sse, F.lit(0.0))), F.col("n").cast("double"))
    return (sums.withColumn("slope", slope)
            .select("slope", mse.alias("mse"), F.sqrt(mse).alias("rmse"), "n"))


def order_interaction_graph(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer-to-employee edges built from orders, with order counts and employee names."""
    emp = read_table(spark, tables_dir, "employees").select("employee_id", F.col("last_name").alias("employee_last_name"))
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["customer_code", "employee_id"])
    edges = (orders.where(F.col("customer_code").isNotNull())
             .groupBy("customer_code", "employee_id").agg(F.count(F.lit(1)).alias("orders")))
    return (join_lookup(edges, emp, "employee_id", LOOKUP_BROADCAST_ROWS)
            .select("customer_code", "employee_id", "employee_last_name", "orders"))


def freight_rank_pairs(spark: SparkSession, tables_dir: str, year_a: int = 1997, year_b: int = 1998) -> DataFrame:
    """The n-th highest freight of one order year beside the n-th highest of another, down to the shorter year's end."""
    orders = clean_orders(read_table(spark, tables_dir, "shop_orders"), ["order_date", "freight"])

    def year(value: int, side: str) -> DataFrame:
        return orders.where(F.col("order_year") == value).select(
            F.col("order_id").alias(f"order_{side}"), F.col("freight").alias(f"freight_{side}"),
            (F.lit(0.0) - F.col("freight")).alias(f"_falling_{side}"))

    pairs = join_positional(year(year_a, "a"), year(year_b, "b"), ["_falling_a", "order_a"], ["_falling_b", "order_b"], "_n")
    return pairs.select((F.col("_n") + 1).cast("bigint").alias("rank"), "order_a", "freight_a", "order_b", "freight_b")


# -- reference SQL (DuckDB) ----------------------------------------------------

ORDERS_BY_CUSTOMER_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT customer_code, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders WHERE customer_code IS NOT NULL
GROUP BY customer_code ORDER BY order_count DESC, customer_code"""

ORDERS_BY_COUNTRY_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT ship_country AS country, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders WHERE ship_country IS NOT NULL
GROUP BY ship_country ORDER BY order_count DESC, country"""

ORDERS_BY_CUSTOMER_YEAR_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT customer_code, order_year, CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM orders_y WHERE customer_code IS NOT NULL AND order_date IS NOT NULL
GROUP BY customer_code, order_year"""

EMPLOYEES_IN_STATE_SQL = f"""
SELECT employee_id, last_name, first_name, title, city, state, country
FROM employees WHERE upper({duck_strip('state')}) = 'WA'"""

EMPLOYEE_ORDER_COUNTS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT e.employee_id, e.last_name,
       CAST((SELECT COUNT(*) FROM orders o WHERE o.employee_id = e.employee_id) AS BIGINT) AS order_count,
       m.last_name AS manager_last_name
FROM employees e LEFT JOIN employees m ON e.reports_to = m.employee_id"""

ORPHAN_ORDER_LINES_SQL = """
SELECT order_id, CAST(COUNT(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM order_details) l
WHERE order_id NOT IN (SELECT order_id FROM shop_orders)
GROUP BY order_id"""

ORDER_LINE_RECONCILE_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM shop_orders),
l AS (SELECT order_id, COUNT(*) AS n FROM (SELECT DISTINCT * FROM order_details) GROUP BY order_id)
SELECT coalesce(o.order_id, l.order_id) AS order_id, o.order_id IS NOT NULL AS has_order,
       CAST(coalesce(l.n, 0) AS BIGINT) AS line_count
FROM o FULL OUTER JOIN l ON o.order_id = l.order_id"""

REPEAT_CUSTOMERS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT customer_code FROM orders_y WHERE customer_code IS NOT NULL AND order_year = 1997
INTERSECT
SELECT customer_code FROM orders_y WHERE customer_code IS NOT NULL AND order_year = 1998"""

LAPSED_CUSTOMERS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT customer_code FROM orders_y WHERE customer_code IS NOT NULL AND order_year = 1997
EXCEPT
SELECT customer_code FROM orders_y WHERE customer_code IS NOT NULL AND order_year = 1998"""

COUNTRY_SHIPPER_CROSSTAB_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT ship_country AS ship_country_ship_via,
       CAST(count_if(ship_via = 1) AS BIGINT) AS "1",
       CAST(count_if(ship_via = 2) AS BIGINT) AS "2",
       CAST(count_if(ship_via = 3) AS BIGINT) AS "3"
FROM orders WHERE ship_country IS NOT NULL GROUP BY ship_country"""

COUNTRY_MONTH_GRID_SQL = "WITH " + CLEAN_ORDERS_SQL + """,
c AS (SELECT DISTINCT ship_country AS country FROM orders WHERE ship_country IS NOT NULL),
span AS (SELECT min(order_date) AS lo, max(order_date) AS hi FROM orders WHERE ship_country IS NOT NULL),
m AS (SELECT unnest(generate_series(date_trunc('month', lo), date_trunc('month', hi), INTERVAL 1 MONTH)) AS d
      FROM span),
n AS (SELECT ship_country AS country, order_year, order_month, COUNT(*) AS k FROM orders_y
      WHERE ship_country IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL)
SELECT c.country, CAST(year(m.d) AS INTEGER) AS order_year, CAST(month(m.d) AS INTEGER) AS order_month,
       CAST(coalesce(n.k, 0) AS BIGINT) AS order_count
FROM c CROSS JOIN m
LEFT JOIN n ON n.country = c.country AND n.order_year = year(m.d) AND n.order_month = month(m.d)"""

COUNTRY_CUSTOMER_LISTS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT ship_country AS country, list_sort(list(DISTINCT customer_code)) AS customers,
       CAST(COUNT(DISTINCT customer_code) AS BIGINT) AS customer_count
FROM orders WHERE ship_country IS NOT NULL AND customer_code IS NOT NULL
GROUP BY ship_country"""

FREIGHT_BANDS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT order_id, freight,
       CAST(CASE WHEN freight <= 100 THEN 1 WHEN freight <= 200 THEN 2 WHEN freight <= 300 THEN 3 ELSE 4 END
            AS INTEGER) AS band,
       CAST(CASE WHEN freight <= 300 THEN 0 ELSE 1 END AS INTEGER) AS heavy
FROM orders"""

FREIGHT_MATH_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT order_id,
       CASE WHEN freight > 0 THEN ln(freight) END AS ln,
       CASE WHEN freight > 0 THEN log10(freight) END AS log10,
       CASE WHEN freight + 1 > 0 THEN ln(1 + freight) END AS log1p,
       CASE WHEN freight >= 0 THEN sqrt(freight) END AS sqrt,
       freight * freight AS squared,
       sqrt(freight * freight + CAST(ship_via AS DOUBLE) * ship_via) AS hyp
FROM orders"""

TOP_FREIGHT_ORDERS_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY freight DESC NULLS LAST, order_id) AS INTEGER) AS rank,
       order_id, customer_code, freight
FROM orders ORDER BY freight DESC NULLS LAST, order_id LIMIT 10"""

ORDER_STATS_DESCRIBE_SQL = "WITH " + CLEAN_ORDERS_SQL + "," + CLEAN_LINES_SQL + """
SELECT 'freight' AS measure, CAST(count(freight) AS BIGINT) AS count, avg(freight) AS mean,
       stddev_samp(freight) AS stddev, CAST(min(freight) AS DOUBLE) AS min, CAST(max(freight) AS DOUBLE) AS max
FROM orders
UNION ALL SELECT 'unit_price', count(unit_price), avg(unit_price), stddev_samp(unit_price), min(unit_price),
       max(unit_price) FROM lines
UNION ALL SELECT 'qty', count(qty), avg(qty), stddev_samp(qty), min(qty), max(qty) FROM lines
UNION ALL SELECT 'discount', count(discount), avg(discount), stddev_samp(discount), min(discount),
       max(discount) FROM lines"""

QUANTITY_BUCKETS_SQL = """
SELECT CAST(qty - (qty % 10) AS INTEGER) AS bucket, CAST(COUNT(*) AS BIGINT) AS line_count
FROM (SELECT DISTINCT * FROM order_details) GROUP BY 1"""

ORDER_FEATURE_CORRELATION_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """,
p AS (SELECT CAST(line_count AS DOUBLE) AS x, CAST(total_exact AS DOUBLE) AS y FROM totals),
r AS (SELECT x, y,
        rank() OVER (ORDER BY x) + (COUNT(*) OVER (PARTITION BY x) - 1) / 2.0 AS rx,
        rank() OVER (ORDER BY y) + (COUNT(*) OVER (PARTITION BY y) - 1) / 2.0 AS ry FROM p)
SELECT CASE WHEN stddev_samp(x) > 0 AND stddev_samp(y) > 0 THEN covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y)) END
         AS pearson,
       CASE WHEN stddev_samp(rx) > 0 AND stddev_samp(ry) > 0
            THEN covar_samp(rx, ry) / (stddev_samp(rx) * stddev_samp(ry)) END AS spearman,
       covar_samp(x, y) AS covariance, CAST(COUNT(*) AS BIGINT) AS n
FROM r"""

ORDER_TOTAL_THROUGH_ORIGIN_SQL = "WITH " + ORDER_TOTALS_CTE_SQL + """,
q AS (SELECT order_id, CAST(SUM(qty) AS DOUBLE) AS x FROM lines GROUP BY order_id),
p AS (SELECT q.x, CAST(t.total_exact AS DOUBLE) AS y FROM totals t JOIN q ON t.order_id = q.order_id),
s AS (SELECT SUM(x * y) / NULLIF(SUM(x * x), 0) AS slope FROM p)
SELECT s.slope, avg((p.y - s.slope * p.x) ^ 2) AS mse, sqrt(avg((p.y - s.slope * p.x) ^ 2)) AS rmse,
       CAST(COUNT(*) AS BIGINT) AS n
FROM p, s GROUP BY s.slope"""

ORDER_INTERACTION_GRAPH_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT o.customer_code, o.employee_id, e.last_name AS employee_last_name, CAST(COUNT(*) AS BIGINT) AS orders
FROM orders o LEFT JOIN employees e ON o.employee_id = e.employee_id
WHERE o.customer_code IS NOT NULL
GROUP BY o.customer_code, o.employee_id, e.last_name"""

FREIGHT_RANK_PAIRS_SQL = "WITH " + CLEAN_ORDERS_SQL + """,
ranked AS (
  SELECT order_id, freight, order_year, row_number() OVER (PARTITION BY order_year ORDER BY freight DESC, order_id) AS rank
  FROM orders_y WHERE order_year IN (1997, 1998)
)
SELECT a.rank, a.order_id AS order_a, a.freight AS freight_a, b.order_id AS order_b, b.freight AS freight_b
FROM ranked a JOIN ranked b ON a.rank = b.rank AND a.order_year = 1997 AND b.order_year = 1998"""

SHIPPING_DELAY_REPORT_SQL = "WITH " + CLEAN_ORDERS_SQL + """
SELECT ship_via, order_year, CAST(COUNT(*) AS BIGINT) AS orders, CAST(COUNT(shipped_date) AS BIGINT) AS shipped,
       CAST(COUNT(*) FILTER (shipped_date > required_date) AS BIGINT) AS late,
       avg(date_diff('day', order_date, shipped_date)) AS mean_days,
       median(date_diff('day', order_date, shipped_date)) AS median_days
FROM orders_y WHERE order_date IS NOT NULL GROUP BY ship_via, order_year"""
