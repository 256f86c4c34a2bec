"""Tests that compare sketch-based estimates with exact results."""

import math
from decimal import Decimal

import pytest

from orderloom.operators.enrich import enrich_sales
from orderloom.reports import estimates, queries
from tests.helpers import assert_same_rows, connect_duckdb, orders


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT
            ['country,year', 'country', NULL, 'total'][grouping(country, year) + 1], country, year,
            count(*),
            count(DISTINCT order_id), count(DISTINCT customer_id), count(DISTINCT product_name)
        FROM (SELECT *, year(order_date) AS year FROM raw_orders)
        GROUP BY ROLLUP (country, year)
        HAVING count(*) > 0
    """).fetchall()
    result = queries.approx_distinct_counts(spark, data_dir)
    estimated = {row[:3]: row[3:] for row in result.collect()}
    assert len(estimated) == len(exact)
    for row in exact:
        num_rows, *approx_counts = estimated[row[:3]]
        assert num_rows == row[3]
        assert approx_counts == pytest.approx(row[4:], rel=0.05)


def test_percentile_rank_error_is_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT country, year(order_date), list(quantity * CAST(price AS DECIMAL(23, 2)))
        FROM raw_orders
        GROUP BY ALL
    """).fetchall()
    result = queries.approx_amount_percentiles(spark, data_dir)
    estimated = {row[:2]: row for row in result.collect()}
    assert len(estimated) == len(exact)
    for country, year, amounts in exact:
        row, amounts = estimated[country, year], sorted(
            a for a in amounts if a is not None
        )
        size = len(amounts)
        assert row.num_amounts == size
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            if size == 0:
                assert estimate is None
            else:
                min_rank = max(1, math.floor((quantile - 0.001) * size))
                max_rank = min(size, math.ceil((quantile + 0.001) * size + 1))
                assert amounts[min_rank - 1] <= estimate <= amounts[max_rank - 1]


def test_frequent_products_have_no_false_negatives(spark, data_dir):
    count_sql = (
        "SELECT product_name, count(product_name) FROM raw_orders GROUP BY product_name"
    )
    exact = dict(connect_duckdb(data_dir).sql(count_sql).fetchall())
    total = sum(exact.values())
    estimated = queries.approx_frequent_products(spark, data_dir).collect()
    assert {name for name in exact if exact[name] >= 0.005 * total} <= {
        row[0] for row in estimated
    }
    for name, estimate, total_rows in estimated:
        assert total_rows == total and exact[name] >= 0.004 * total
        assert abs(estimate - exact[name]) <= 0.001 * total


def test_amount_beyond_double_precision_stays_exact(spark):
    large_order = {"quantity": 99_999, "price": "9999999999.99", "country": None}
    result = estimates.approx_amount_percentiles(
        enrich_sales(orders(spark, {}, large_order))
    )
    expected = [("Chile", Decimal("10.00")), (None, Decimal("999989999999000.01"))]
    assert_same_rows(result.select("country", "p50"), expected)
