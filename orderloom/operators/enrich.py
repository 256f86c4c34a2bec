"""Order enrichment with derived columns. Supports batch and streaming, without a shuffle."""

from datetime import datetime

from pyspark.sql import DataFrame

from orderloom.functions import orders as derive
from orderloom.functions.orders import ORDER_SIZES, PRICE_CATEGORIES, Bands
from orderloom.schemas import require_sales_columns

DERIVED_COLUMNS = (
    "total_amount",
    "year",
    "month",
    "day_of_week",
    "order_size",
    "price_category",
    "processed_at",
)


def enrich_sales(
    orders: DataFrame,
    at: datetime | None = None,
    *,
    sizes: Bands = ORDER_SIZES,
    prices: Bands = PRICE_CATEGORIES,
) -> DataFrame:
    """Add the total amount, date parts, size and price bands and processing time to every order.

    No rows are dropped and other columns pass through. An input column with the same name as a
    derived column is replaced in place, so it is safe to enrich twice.
    """
    require_sales_columns(orders)
    return orders.withColumns(
        {
            "total_amount": derive.total_amount(),
            "year": derive.order_year(),
            "month": derive.order_month(),
            "day_of_week": derive.day_of_week(),
            "order_size": derive.order_size(bands=sizes),
            "price_category": derive.price_category(bands=prices),
            "processed_at": derive.processed_at(at),
        }
    )
