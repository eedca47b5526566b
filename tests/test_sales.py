"""Sales reports against DuckDB reference SQL, plus their ordering and laws."""

import datetime as dt

import pytest

from tessera.functions.dates import parse_order_date
from tessera.plans import sales
from tests.conftest import assert_matches_sql

REPORTS = [
    (sales.order_totals, sales.ORDER_TOTALS_SQL, False),
    (sales.sales_by_month, sales.SALES_BY_MONTH_SQL, True),
    (sales.sales_by_customer_year, sales.SALES_BY_CUSTOMER_YEAR_SQL, False),
    (sales.avg_order_by_customer_year, sales.AVG_ORDER_BY_CUSTOMER_YEAR_SQL, False),
    (sales.avg_order_by_customer, sales.AVG_ORDER_BY_CUSTOMER_SQL, True),
    (sales.orders_missing_totals, sales.ORDERS_MISSING_TOTALS_SQL, False),
    (sales.customer_spend_sorted, sales.CUSTOMER_SPEND_SORTED_SQL, True),
    (sales.discount_by_country, sales.DISCOUNT_BY_COUNTRY_SQL, True),
]


@pytest.mark.parametrize("job,sql,ordered", REPORTS, ids=[r[0].__name__ for r in REPORTS])
def test_report_matches_sql(spark, small_dir, job, sql, ordered):
    assert_matches_sql(job(spark, small_dir), sql, small_dir, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", REPORTS[:3], ids=[r[0].__name__ for r in REPORTS[:3]])
def test_report_matches_sql_on_odd_rows(spark, odd_dir, job, sql, ordered):
    assert_matches_sql(job(spark, odd_dir), sql, odd_dir, ordered=ordered)


def test_date_shapes(spark):
    rows = [(" 7/4/96 ",), ("1996-7-4",), ("1/2/03",), ("12/31/68",), ("2/30/99",), ("00/00/00",),
            ("n/a",), ("",), (None,), ("13/45/99",), ("2000-2-29",), ("7/4/1996",)]
    got = [r[0] for r in spark.createDataFrame(rows, "s string")
           .select(parse_order_date("s")).collect()]
    assert got == [dt.date(1996, 7, 4), dt.date(1996, 7, 4), dt.date(2003, 1, 2), dt.date(2068, 12, 31),
                   None, None, None, None, None, None, dt.date(2000, 2, 29), None]


def test_totals_and_missing_partition_orders(spark, small_dir):
    totals = sales.order_totals(spark, small_dir).select("order_id")
    missing = sales.orders_missing_totals(spark, small_dir).select("order_id")
    assert totals.intersect(missing).count() == 0
    n_orders = spark.read.parquet(f"{small_dir}/shop_orders.parquet").select("order_id").distinct().count()
    assert totals.count() + missing.count() == n_orders


def test_report_job_writes_all_tables(spark, small_dir, scratch):
    out = f"{scratch}/reports"
    first = sales.sales_reports_job(spark, small_dir, out).count()
    again = sales.sales_reports_job(spark, small_dir, out).count()
    assert first == again == sales.order_totals(spark, small_dir).count()
    for name, sql in [("sales_by_month", sales.SALES_BY_MONTH_SQL),
                      ("avg_order_by_customer", sales.AVG_ORDER_BY_CUSTOMER_SQL)]:
        assert_matches_sql(spark.read.parquet(f"{out}/{name}"), sql, small_dir)


def test_lines_are_combined_before_shuffles(spark, small_dir):
    """Lines are read once; repeats and per-order sums are combined map-side; no Cartesian product."""
    plan = sales.order_totals(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("order_details") == 1
    assert "partial_sum" in plan
    assert "CartesianProduct" not in plan
    assert "BroadcastNestedLoopJoin" not in plan
