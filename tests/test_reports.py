"""Test reports against hand-computed values and check row order, which SQL comparisons ignore."""

from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from orderloom.operators.enrich import enrich_sales
from orderloom.operators.ordering import preview
from orderloom.operators.totals import roll_up, aggregate_sales
from orderloom.quality.profile import category_counts
from orderloom.reports import customers, products, sales
from tests.helpers import assert_same_rows, orders, values

SAMPLE_ORDERS = [
    ("Electronics", 1, "1200.00", "Colombia"),
    ("Electronics", 5, "25.50", "Mexico"),
    ("Furniture", 1, "500.00", "Colombia"),
    ("Electronics", 4, "75.00", "Chile"),
    ("Stationery", 10, "3.99", "Mexico"),
    ("Electronics", 1, "499.99", "Peru"),
    ("Furniture", 2, "100.00", "Chile"),
    ("Electronics", 9, "9.99", "Colombia"),
    ("Electronics", 2, "99.99", "Mexico"),
    ("Stationery", 20, "24.88", "Peru"),
]


@pytest.fixture(scope="module")
def shop(spark):
    columns = ("order_id", "category", "quantity", "price", "country")
    rows = (
        dict(zip(columns, (number, *row)))
        for number, row in enumerate(SAMPLE_ORDERS, start=1)
    )
    return enrich_sales(orders(spark, *rows))


def test_amount_stats(shop):
    expected = (Decimal("39.90"), Decimal("1200.00"), 365.488, Decimal("3654.88"))
    assert_same_rows(sales.amount_stats(shop), [expected])


def test_countries_are_sorted_by_sales_descending(shop):
    assert values(sales.sales_by_country(shop)) == [
        ("Colombia", 3, Decimal("1789.91"), pytest.approx(596.636667)),
        ("Peru", 2, Decimal("997.59"), pytest.approx(498.795)),
        ("Chile", 2, Decimal("500.00"), pytest.approx(250.0)),
        ("Mexico", 3, Decimal("367.38"), pytest.approx(122.46)),
    ]


def test_categories_are_sorted_by_sales_descending(shop):
    assert values(sales.sales_by_category(shop)) == [
        ("Electronics", 6, Decimal("2417.38"), 22),
        ("Furniture", 2, Decimal("700.00"), 3),
        ("Stationery", 2, Decimal("537.50"), 30),
    ]


def test_counts_have_deterministic_order(shop):
    categories_df = category_counts(shop)
    sizes_df = sales.order_size_distribution(shop)
    assert values(categories_df) == [
        ("Electronics", 6),
        ("Furniture", 2),
        ("Stationery", 2),
    ]
    assert values(sizes_df) == [("Large", 2), ("Medium", 2), ("Small", 6)]
    assert values(sales.top_category_share(shop)) == [("Electronics", 6, 0.6)]


def test_previews(shop):
    assert preview(shop, 3).count() == 3
    assert values(sales.largest_orders(shop, 3), "position", "order_id") == [
        (1, 1),
        (2, 3),
        (3, 6),
    ]


def test_mean_uses_non_null_amounts_and_null_sales_sort_last(spark):
    rows = [
        {"country": "A", "price": None},
        {"country": "B", "order_id": None, "price": "-30.00"},
        {"country": "B", "price": "-10.00"},
        {"country": None},
    ]
    assert values(sales.sales_by_country(enrich_sales(orders(spark, *rows)))) == [
        (None, 1, Decimal("10.00"), 10.0),
        ("B", 1, Decimal("-40.00"), -20.0),
        ("A", 1, None, None),
    ]


def test_summary_metrics_include_total_row_for_empty_input(shop):
    empty_df = aggregate_sales(shop.limit(0), "country", "category")
    assert values(sales.summary_metrics(empty_df)) == [
        ("total", None, 0, None, None, None)
    ]


def test_volume_effect_is_rounded_to_cents_only_once(spark):
    old = {"order_date": date(2024, 5, 1)}
    new = {"order_date": date(2025, 5, 1)}
    rows = []
    for category, low_price_units, high_price_units, new_units in [
        ("half up", 1, 1, 3),
        ("half down", 1, 1, 1),
        ("just below half", 500_001, 500_000, 1_000_002),
    ]:
        rows += [
            {**old, "category": category, "quantity": low_price_units, "price": "1.00"},
            {
                **old,
                "category": category,
                "quantity": high_price_units,
                "price": "1.01",
            },
            {**new, "category": category, "quantity": new_units},
        ]
    bridge_df = products.price_volume_bridge(
        enrich_sales(orders(spark, *rows)), 2024, 2025
    )
    assert dict(values(bridge_df, "category", "volume_effect")) == {
        "half up": Decimal("1.01"),
        "half down": Decimal("-1.01"),
        "just below half": Decimal("1.00"),
    }


def test_abc_class_ends_at_cumulative_share_threshold(spark):
    prices = {"a": "80.00", "b": "15.00", "c": "5.00", "refunded": "-1.00"}
    orders_df = orders(
        spark, *({"product_name": name, "price": prices[name]} for name in prices)
    )
    ranked_df = products.product_revenue_pareto(enrich_sales(orders_df)).drop(
        "total_sales"
    )
    assert_same_rows(
        ranked_df, [("a", 1, 0.8, "A"), ("b", 2, 0.95, "B"), ("c", 3, 1.0, "C")]
    )


def test_return_matches_latest_purchase_on_or_before_return_date(spark):
    rows = [
        {"order_id": 1, "order_date": date(2024, 1, 1)},
        {"order_id": 2, "order_date": date(2024, 1, 5)},
        {"order_id": None, "order_date": date(2024, 1, 5)},
        {"order_id": 3, "order_date": date(2024, 1, 20)},
        {"order_id": 10, "order_date": date(2024, 1, 9), "quantity": -1},
        {"order_id": 11, "order_date": date(2024, 1, 20), "quantity": -1},
        {"order_id": 12, "order_date": date(2023, 1, 1), "quantity": -1},
        {"order_id": 13, "customer_id": 2, "quantity": -1},
    ]
    matched_df = customers.return_matching(orders(spark, *rows))
    assert_same_rows(
        matched_df.select("order_id", "purchase_order_id", "days_held"),
        [(10, 2, 4), (11, 3, 0), (12, None, None), (13, None, None)],
    )


ORDER_STRATEGY = st.fixed_dictionaries(
    {
        "order_id": st.none() | st.integers(0, 3),
        "country": st.sampled_from([None, "", "A", "B"]),
        "quantity": st.none() | st.integers(-(2**31), 2**31 - 1),
        "price": st.none() | st.decimals("-9999999999.99", "9999999999.99", places=2),
    }
)


@settings(max_examples=10, deadline=None, database=None)
@given(
    rows=st.lists(ORDER_STRATEGY, min_size=1, max_size=20), partitions=st.integers(1, 5)
)
def test_group_totals_sum_to_grand_total_for_any_partitioning(spark, rows, partitions):
    enriched_df = enrich_sales(orders(spark, *rows).repartition(partitions))
    grand_total = roll_up(aggregate_sales(enriched_df, "country")).first()
    amounts = [
        r["quantity"] * r["price"]
        for r in rows
        if None not in (r["quantity"], r["price"])
    ]
    assert grand_total.num_rows == len(rows)
    assert grand_total.total_sales == (sum(amounts) if amounts else None)
