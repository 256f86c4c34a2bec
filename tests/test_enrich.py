import math
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderloom.functions.orders import Bands
from orderloom.operators.enrich import DERIVED_COLUMNS, enrich_sales
from orderloom.schemas import ORDER_COLUMNS, SchemaError
from tests.helpers import orders, values


def test_order_size_has_inclusive_lower_bounds_and_defaults_to_small(spark):
    expected = {
        **dict.fromkeys([None, -20, 0, 4], "Small"),
        5: "Medium",
        9: "Medium",
        10: "Large",
    }
    enriched = enrich_sales(
        orders(spark, *({"quantity": quantity} for quantity in expected))
    )
    assert dict(values(enriched, "quantity", "order_size")) == expected


def test_price_category_uses_unit_price(spark):
    prices = [None, "-600.00", "99.99", "100.00", "499.99", "500.00"]
    enriched = enrich_sales(
        orders(spark, *({"price": price, "quantity": 50} for price in prices))
    )
    bands = [row.price_category for row in enriched.collect()]
    assert bands == ["Budget", "Budget", "Budget", "Standard", "Standard", "Premium"]


def test_week_starts_on_sunday(spark):
    dates = [
        date(2024, 1, 14),
        date(2024, 1, 20),
        date(2024, 2, 29),
        date(2024, 12, 31),
        None,
    ]
    enriched = enrich_sales(
        orders(spark, *({"order_date": order_date} for order_date in dates))
    )
    assert values(enriched, "year", "month", "day_of_week") == [
        (2024, 1, 1),
        (2024, 1, 7),
        (2024, 2, 5),
        (2024, 12, 3),
        (None, None, None),
    ]


def test_total_amount_is_exact_at_type_limits(spark):
    max_order = {"quantity": 2**31 - 1, "price": "9999999999.99"}
    enriched = enrich_sales(
        orders(spark, max_order, {"quantity": None}, {"price": None})
    )
    amounts = [row.total_amount for row in enriched.collect()]
    assert amounts == [Decimal("21474836469978525163.53"), None, None]


def test_nan_price_is_premium(spark):
    row = enrich_sales(orders(spark, {}).withColumn("price", F.lit(math.nan))).first()
    assert row.price_category == "Premium" and math.isnan(row.total_amount)


def test_derived_columns_are_appended_or_replace_existing_columns_in_place(spark):
    orders_df = orders(spark, {})
    assert enrich_sales(orders_df).columns == [*ORDER_COLUMNS, *DERIVED_COLUMNS]

    extended = orders_df.select(
        F.lit("old").alias("Year"), "*", F.array(F.lit(1)).alias("a.b")
    )
    enriched = enrich_sales(extended)
    assert enriched.columns[0] == "year" and len(enriched.columns) == 16
    assert values(enriched, "year", "`a.b`") == [(2024, [1])]


def test_processing_time_and_bands_are_configurable(spark):
    processed_at = datetime(2030, 5, 1, 8, tzinfo=UTC)
    sizes = Bands("Single", {"Pallet": 100, "Box": 2})
    enriched = enrich_sales(
        orders(spark, {}, {"quantity": 2}, {"quantity": 100}), processed_at, sizes=sizes
    )
    assert [row.order_size for row in enriched.collect()] == ["Single", "Box", "Pallet"]
    assert {row.processed_at.astimezone(UTC) for row in enriched.collect()} == {
        processed_at
    }


@pytest.mark.parametrize("name", ["quantity", "price"])
def test_missing_or_non_numeric_column_raises_schema_error(spark, name):
    orders_df = orders(spark, {})
    with pytest.raises(SchemaError, match=f"missing.*{name}"):
        enrich_sales(orders_df.drop(name))
    with pytest.raises(SchemaError, match=f"{name} must be numeric"):
        enrich_sales(orders_df.withColumn(name, F.col(name).cast("string")))
