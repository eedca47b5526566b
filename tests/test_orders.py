"""Order-level reports against DuckDB reference SQL, plus their laws."""

import itertools
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tessera.plans import orders
from tests.conftest import assert_matches_sql

REPORTS = [
    (orders.orders_by_customer, orders.ORDERS_BY_CUSTOMER_SQL, True),
    (orders.orders_by_country, orders.ORDERS_BY_COUNTRY_SQL, True),
    (orders.orders_by_customer_year, orders.ORDERS_BY_CUSTOMER_YEAR_SQL, False),
    (orders.employees_in_state, orders.EMPLOYEES_IN_STATE_SQL, False),
    (orders.employee_order_counts, orders.EMPLOYEE_ORDER_COUNTS_SQL, False),
    (orders.orphan_order_lines, orders.ORPHAN_ORDER_LINES_SQL, False),
    (orders.order_line_reconcile, orders.ORDER_LINE_RECONCILE_SQL, False),
    (orders.repeat_customers, orders.REPEAT_CUSTOMERS_SQL, False),
    (orders.lapsed_customers, orders.LAPSED_CUSTOMERS_SQL, False),
    (orders.country_shipper_crosstab, orders.COUNTRY_SHIPPER_CROSSTAB_SQL, False),
    (orders.country_month_grid, orders.COUNTRY_MONTH_GRID_SQL, False),
    (orders.country_customer_lists, orders.COUNTRY_CUSTOMER_LISTS_SQL, False),
    (orders.freight_bands, orders.FREIGHT_BANDS_SQL, False),
    (orders.freight_math, orders.FREIGHT_MATH_SQL, False),
    (orders.top_freight_orders, orders.TOP_FREIGHT_ORDERS_SQL, True),
    (orders.order_stats_describe, orders.ORDER_STATS_DESCRIBE_SQL, False),
    (orders.quantity_buckets, orders.QUANTITY_BUCKETS_SQL, False),
    (orders.order_feature_correlation, orders.ORDER_FEATURE_CORRELATION_SQL, False),
    (orders.order_total_through_origin, orders.ORDER_TOTAL_THROUGH_ORIGIN_SQL, False),
    (orders.order_interaction_graph, orders.ORDER_INTERACTION_GRAPH_SQL, False),
    (orders.shipping_delay_report, orders.SHIPPING_DELAY_REPORT_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), sql, small_dir, ordered=ordered, rel=1e-7)


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered, rel=1e-7)


def test_repeat_and_lapsed_split_year_a_customers(spark, small_dir):
    rep = {r[0] for r in orders.repeat_customers(spark, small_dir).collect()}
    lap = {r[0] for r in orders.lapsed_customers(spark, small_dir).collect()}
    assert not rep & lap
    a = {r[0] for r in orders.orders_by_customer_year(spark, small_dir).where("order_year = 1997").collect()}
    assert rep | lap == a


def test_reconcile_laws(spark, small_dir):
    rec = orders.order_line_reconcile(spark, small_dir)
    assert rec.where("NOT has_order AND line_count = 0").count() == 0
    assert rec.count() == rec.select("order_id").distinct().count()


def test_product_sets_are_sought_among_likely_products_only(spark, scratch, monkeypatch):
    """Each of 40 common products meets another one in one order; only two products are often together."""
    lines = [(k, p) for k in range(400) for p in (k % 20, 100 + k // 20, *([1000, 1001] if k % 7 == 0 else []))]
    spark.createDataFrame([(k,) for k in range(400)], "order_id long").write.parquet(f"{scratch}/shop_orders.parquet")
    spark.createDataFrame(lines, "order_id long, product_id int").write.parquet(f"{scratch}/order_details.parquet")
    mined = []

    class Watched(orders.FPGrowth):
        def fit(self, baskets):
            mined.append(baskets.select(F.explode("items")).count())
            return super().fit(baskets)

    monkeypatch.setattr(orders, "FPGrowth", Watched)
    found = orders.frequent_product_sets(spark, scratch, Fraction(1, 100)).collect()
    assert [(r["products"], r["orders"]) for r in found] == [([1000, 1001], 58)]
    assert mined == [2 * 58]


@pytest.mark.parametrize("buckets", [1, 1 << 18])
def test_product_sets_ignore_odd_lines(spark, scratch, monkeypatch, buckets):
    """Repeated lines, lines without a product or an order and orders without lines change nothing."""
    monkeypatch.setattr(orders, "PAIR_BUCKETS", buckets)
    lines = [(1, 7), (1, 7), (1, 8), (1, 9), (2, 8), (2, 7), (2, None), (3, 9), (4, 8), (4, 9), (99, 7), (99, 9), (None, 8)]
    spark.createDataFrame([(1,), (1,), (2,), (3,), (4,), (5,)], "order_id long").write.parquet(f"{scratch}/shop_orders.parquet")
    spark.createDataFrame(lines, "order_id long, product_id int").write.parquet(f"{scratch}/order_details.parquet")
    got = {tuple(r["products"]): (r["orders"], r["share"], round(r["lift"], 9)) for r in orders.frequent_product_sets(spark, scratch).collect()}
    assert got == {(7, 8): (2, 0.5, round(4 / 3, 9)), (8, 9): (2, 0.5, round(8 / 9, 9))}
    assert orders.frequent_product_sets(spark, scratch, Fraction(3, 4)).count() == 0


@pytest.mark.parametrize("share", [Fraction(1, 1000), Fraction(1, 300)])
def test_product_sets_equal_counting_every_subset(spark, tiny_dir, share):
    known = {r[0] for r in spark.read.parquet(f"{tiny_dir}/shop_orders.parquet").select("order_id").collect()}
    baskets = {}
    for order, product in spark.read.parquet(f"{tiny_dir}/order_details.parquet").select("order_id", "product_id").collect():
        if order in known and product is not None:
            baskets.setdefault(order, set()).add(product)
    counts = {}
    for basket in baskets.values():
        for size in range(1, len(basket) + 1):
            for items in itertools.combinations(sorted(basket), size):
                counts[items] = counts.get(items, 0) + 1
    n = len(baskets)
    want = {s: c for s, c in counts.items() if len(s) > 1 and c >= 2 and c >= share * n}
    got = {tuple(r["products"]): r for r in orders.frequent_product_sets(spark, tiny_dir, share).collect()}
    assert want and {s: r["orders"] for s, r in got.items()} == want
    for items, row in got.items():
        chance = 1.0
        for i in items:
            chance *= counts[i,] / n
        assert row["share"] == pytest.approx(want[items] / n) and row["lift"] == pytest.approx(want[items] / n / chance)
