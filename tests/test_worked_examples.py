"""Test reports and audits against hand-computed results for ties, nulls and boundary values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orderloom.cli.commands import get_named_queries
from tests.datasets import write_folder
from tests.helpers import assert_same_rows, fill_defaults

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)


def january(day):
    return date(2024, 1, day)


def rows(columns, *records):
    return [dict(zip(columns.split(), record, strict=True)) for record in records]


@pytest.fixture
def check(spark, tmp_path):
    """Assert a query's result on the given rows. Expected decimals may be plain numbers."""

    def run(query_name, expected, **tables):
        tables = {
            table: list(fill_defaults(records)) for table, records in tables.items()
        }
        result = get_named_queries()[query_name](spark, write_folder(tmp_path, tables))
        decimal_flags = [dtype.startswith("decimal") for _, dtype in result.dtypes]

        def cast_value(value, is_decimal):
            return Decimal(str(value)) if is_decimal and value is not None else value

        assert_same_rows(
            result, [tuple(map(cast_value, row, decimal_flags)) for row in expected]
        )

    return run


def test_growth_uses_calendar_months_and_requires_positive_baseline(check):
    orders = rows(
        "order_date quantity order_id",
        (date(2023, 1, 5), 2, 1),
        (date(2023, 3, 5), -1, None),
        (date(2023, 12, 31), None, 1),
        (JAN, 3, 1),
        (date(2024, 3, 1), 1, 1),
        (None, 9, 1),
    )
    expected = [
        ("Home", 2023, 1, 1, 20, None, None, None, 20),
        ("Home", 2023, 3, 0, -10, None, None, None, 10),
        ("Home", 2023, 12, 1, None, None, None, None, 10),
        ("Home", 2024, 1, 1, 30, None, 20, 0.5, 30),
        ("Home", 2024, 3, 1, 10, None, -10, None, 40),
    ]
    check("monthly_sales_growth", expected, raw_orders=orders)


def test_rolling_totals_cover_7_and_28_calendar_days(check):
    days = [(1, 1), (7, 2), (8, None), (28, 4), (29, 8)]
    orders = rows(
        "order_date quantity country", *((january(d), n, None) for d, n in days)
    )
    expected = [
        (None, january(1), 1, 10, 10, 10, 10),
        (None, january(7), 1, 20, 30, 30, 30),
        (None, january(8), 1, None, 20, 30, 30),
        (None, january(28), 1, 40, 40, 70, 70),
        (None, january(29), 1, 80, 120, 140, 150),
    ]
    check("daily_sales_trend", expected, raw_orders=[*orders, {"order_date": None}])


def test_weekdays_start_on_sunday_and_null_dates_count_zero_days(check):
    sundays = [(january(7), 1), (january(7), 2), (january(14), 6)]
    orders = rows("order_date quantity", *sundays, (january(6), None), (None, 5))
    expected = [
        ("Chile", 1, 3, 90, 30.0, 2, 45.0),
        ("Chile", 7, 1, None, None, 1, None),
        ("Chile", None, 1, 50, 50.0, 0, None),
    ]
    check("weekday_sales", expected, raw_orders=orders)


def test_size_and_price_buckets_include_lower_bounds(check):
    orders = rows(
        "quantity price", (4, "99.99"), (5, "100"), (9, "499.99"), (10, "500")
    )
    orders += [{"quantity": None, "price": None, "order_date": None}]
    expected = [
        (2024, "Small", 1, 0, 0, 399.96, None, None),
        (2024, "Medium", 0, 2, 0, None, 4999.91, None),
        (2024, "Large", 0, 0, 1, None, None, 5000),
        (None, "Small", 1, 0, 0, None, None, None),
    ]
    check("size_price_matrix", expected, raw_orders=orders)


def test_cube_distinguishes_null_country_from_subtotal(check):
    chile = (1, 10, 10.0, 1)
    null_country = (1, 30, 30.0, 3)
    totals = (2, 40, 20.0, 4)
    expected = [
        ("total", None, None, None, *totals),
        ("year", None, None, 2024, *totals),
        ("category", None, "Home", None, *totals),
        ("category,year", None, "Home", 2024, *totals),
    ]
    for country, metrics in (("Chile", chile), (None, null_country)):
        expected += [
            ("country", country, None, None, *metrics),
            ("country,year", country, None, 2024, *metrics),
            ("country,category", country, "Home", None, *metrics),
            ("country,category,year", country, "Home", 2024, *metrics),
        ]
    check("sales_cube", expected, raw_orders=[{}, {"country": None, "quantity": 3}])


def test_tied_products_rank_in_code_point_order(check):
    sales = [("é", 1), ("b", 1), ("a", 1), ("Z", 1), ("z", 1), ("m", 1), ("m", 1)]
    orders = rows("product_name quantity", *sales, (None, 9), ("A", None))
    expected = [("Chile", 1, "m", 20, 2)]
    expected += [
        ("Chile", rank, name, 10, 1) for rank, name in enumerate("Zabz", start=2)
    ]
    check("top_products_by_country", expected, raw_orders=orders)


def test_percentile_on_exact_rank_boundary_uses_lower_value(check):
    orders = rows(
        "quantity category", *((n, "Home") for n in (3, -1, 2, 7, None)), (None, None)
    )
    expected = [
        ("Home", 4, -10, 20, 30, 70, 70),
        (None, 0, None, None, None, None, None),
    ]
    check("amount_percentiles", expected, raw_orders=orders)


def test_cohorts_count_calendar_months_and_distinct_customers(check):
    orders = [
        (1, january(31)),
        (1, FEB),
        (1, FEB),
        (2, JAN),
        (3, FEB),
        (None, JAN),
        (4, None),
    ]
    expected = [
        (JAN, 0, 2, 2, 1.0, 20),
        (JAN, 1, 1, 2, 0.5, 20),
        (FEB, 0, 1, 1, 1.0, 10),
    ]
    check(
        "cohort_retention", expected, raw_orders=rows("customer_id order_date", *orders)
    )


def test_duplicate_audit_is_null_safe_and_case_sensitive(check):
    duplicates = [(1, None, 2)] * 3
    conflicts = [(2, "Chile", None)] * 2 + [(2, "CHILE", 1)]
    orders = rows(
        "order_id country quantity",
        *duplicates,
        *conflicts,
        (3, "", 1),
        *[(None, "", 1)] * 2,
    )
    expected = [(1, 3, 1, "copy", 40), (2, 3, 2, "conflict", 0)]
    check("duplicate_order_audit", expected, raw_orders=orders)


def test_category_conflicts_break_ties_by_name_and_count_empty_strings(check):
    orders = rows(
        "product_name category quantity",
        *[("Lamp", "home", 3), ("Lamp", "Toys", 1), ("Lamp", None, 1)],
        *[("Pen", "Office", 1), ("Pen", "Office", 1), ("Pen", "", None)],
        *[("Cup", "Home", 1), ("Cup", None, 1)],
    )
    expected = [("Lamp", 2, 2, "Toys", 1, 30), ("Pen", 2, 3, "Office", 1, None)]
    check("category_conflicts", expected, raw_orders=orders)


def test_outliers_start_at_exactly_ten_times_the_lower_median(check):
    prices = ["1", "1.01", "9", "10", "20", "99.99", "100", "100", "0", "-5", None]
    outliers = [(1, "low"), (100, "high"), (100, "high")]
    expected = [
        (1, january(15), "Lamp", 1, price, 10, direction)
        for price, direction in outliers
    ]
    check("price_outliers", expected, raw_orders=[{"price": price} for price in prices])


def test_date_gaps_exclude_surrounding_order_dates(check):
    days = [
        date(2024, 2, 27),
        date(2024, 2, 28),
        date(2024, 2, 28),
        date(2024, 3, 1),
        None,
    ]
    orders = rows(
        "country order_date",
        *(("Chile", day) for day in days),
        (None, JAN),
        (None, FEB),
    )
    leap_day = date(2024, 2, 29)
    expected = [("Chile", leap_day, leap_day, 1), (None, january(2), january(31), 30)]
    check("order_date_gaps", expected, raw_orders=orders)


def test_drift_includes_nulls_and_values_from_either_dataset(check):
    orders = rows("country", ("Chile",), ("Chile",), ("Peru",), (None,))
    feed = rows("country category quantity", ("CHILE", None, 5), (None, None, None))
    expected = [
        (1, "country", 0.75, 1),
        (1, "category", 1.0, 1),
        (1, "order_size", 0.5, 1),
    ]
    expected += [(1, "price_category", 0.0, 0)]
    check("batch_mix_drift", expected, raw_orders=orders, order_feed=feed)


def test_only_orders_dated_before_arrival_date_are_late(check):
    days = [
        None,
        january(16),
        january(15),
        january(14),
        january(13),
        JAN,
        date(2023, 12, 31),
    ]
    feed = [*({"order_date": day} for day in days), {"batch_no": 2}]
    expected = [(1, 7, 1, 1, 4, 2, 15, 10), (2, 1, 0, 0, 0, None, None, None)]
    check("feed_lateness", expected, order_feed=feed)


def test_version_diff_compares_existing_rows_with_highest_change_id_on_ties(check):
    columns = "order_id quantity country"
    orders = rows(
        columns, (1, 1, None), (2, 1, "A"), (2, 1, "A"), (3, 1, None), (3, 2, "A")
    )
    changes = rows(
        columns, (1, 9, "A"), (1, 1, None), (2, 1, "A"), (3, 2, "A"), (4, None, "A")
    )
    expected = [
        (2, "collapsed", 2, None, -10),
        (3, "updated", 2, "quantity,country", -10),
        (4, "inserted", 0, None, 0),
    ]
    check("merge_version_diff", expected, raw_orders=orders, order_changes=changes)


def test_version_history_skips_noop_changes_and_allows_zero_length_intervals(check):
    feb_1, feb_2, feb_3 = (datetime(2024, 2, day) for day in (1, 2, 3))
    updates = [
        (9, feb_1, None),
        (1, feb_2, None),
        (2, feb_3, 5),
        (2, feb_3, 5),
        (3, feb_3, None),
    ]
    changes = [*rows("change_id changed_at quantity", *updates), {"order_id": None}]

    def make_version(quantity, *metadata):
        return 1, january(15), 1, "Lamp", "Home", quantity, 10, "Chile", *metadata

    expected = [
        make_version(None, 1, 9, feb_1, feb_3),
        make_version(5, 2, 2, feb_3, feb_3),
    ]
    expected += [make_version(None, 3, 3, feb_3, None)]
    check("order_version_history", expected, order_changes=changes)


def test_elasticity_uses_only_within_product_price_changes(check):
    lamps = [
        ("Lamp", "Home", "10", 8),
        ("Lamp", "Home", "20", 2),
        ("Lamp", "Home", "30", 0),
    ]
    other_products = [
        ("Sofa", "Home", "900", 50),
        ("Pen", None, "1", 1),
        ("Cup", None, "2", 7),
    ]
    orders = rows("product_name category price quantity", *lamps, *other_products)
    check(
        "price_elasticity",
        [("Home", 3, 2, -2.0), (None, 2, 2, None)],
        raw_orders=orders,
    )


def test_returns_are_unmatched_before_purchase_and_overpaid_above_purchase_price(check):
    orders = rows(
        "product_name order_date quantity price",
        ("Lamp", january(1), -1, "10"),
        ("Lamp", january(2), 8, "10"),
        ("Lamp", january(2), -1, "10"),
        ("Lamp", january(5), -2, "10.01"),
        ("Pen", january(1), -1, "1"),
        ("Cup", january(1), 1, "1"),
    )
    expected = [("Lamp", 8, 4, 0.5, 3, 1, 1, 1.5), ("Pen", 0, 1, None, 1, 1, 0, None)]
    check("product_return_rates", expected, raw_orders=orders)
