"""Core sales reports. All take enriched orders and use labels exactly as stored.

Each is a single aggregation that does most of its work map-side, before the shuffle, so skew in
country or category adds no extra cost.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like, most_frequent
from orderloom.functions.orders import PRICE_CATEGORIES, Bands
from orderloom.operators.ordering import preview, sort_by_key, sort_by_metric
from orderloom.operators.percentiles import exact_percentiles
from orderloom.operators.totals import (
    avg_order_value,
    aggregate_sales,
    sum_total_columns,
)


def order_details(enriched: DataFrame) -> DataFrame:
    """Return each order with its amount, size band and price band."""
    return enriched.select(
        "order_id",
        "product_name",
        "quantity",
        "price",
        "total_amount",
        "order_size",
        "price_category",
    )


def largest_orders(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return details of the top ``n`` orders by amount, with their rank in ``position``."""
    sort_order = [
        F.desc_nulls_last("total_amount"),
        *map(F.asc_nulls_last, ("order_id", "product_name", "quantity", "price")),
    ]
    top_n = preview(order_details(enriched), n, sort_order)
    # This unpartitioned window only processes the top n rows.
    return top_n.select(
        F.row_number().over(Window.orderBy(*sort_order)).alias("position"), "*"
    )


def amount_stats(enriched: DataFrame) -> DataFrame:
    """Return one row with min, max and average amount and revenue; null if there are no amounts."""
    revenue = F.sum("total_amount")
    return enriched.agg(
        F.min("total_amount").alias("min_amount"),
        F.max("total_amount").alias("max_amount"),
        F.try_divide(revenue.cast("double"), F.count("total_amount")).alias(
            "avg_amount"
        ),
        revenue.alias("total_revenue"),
    )


def amount_percentiles(enriched: DataFrame) -> DataFrame:
    """Compute the exact quartiles, p95 and p99 of the order amount per category."""
    percents = {f"p{percent}": percent for percent in (25, 50, 75, 95, 99)}
    percentiles = exact_percentiles(enriched, ["category"], "total_amount", percents)
    return percentiles.withColumnRenamed("num_values", "num_amounts")


def order_size_distribution(enriched: DataFrame) -> DataFrame:
    """Count the rows in each non-empty size band, sorted by label."""
    return sort_by_key(enriched.groupBy("order_size").count(), ["order_size"])


def sales_by_country(enriched: DataFrame) -> DataFrame:
    """Compute order count, sales and average order value per country, highest sales first."""
    return country_report(aggregate_sales(enriched, "country"))


def country_report(totals: DataFrame) -> DataFrame:
    """Build the ``sales_by_country`` report from pre-aggregated country totals."""
    report = totals.select("country", "num_orders", "total_sales", avg_order_value())
    return sort_by_metric(report, "total_sales", ["country"])


def sales_by_category(enriched: DataFrame) -> DataFrame:
    """Compute order count, sales and units per category, highest sales first."""
    return category_report(aggregate_sales(enriched, "category"))


def category_report(totals: DataFrame) -> DataFrame:
    """Build the ``sales_by_category`` report from pre-aggregated category totals."""
    report = totals.select("category", "num_orders", "total_sales", "total_units")
    return sort_by_metric(report, "total_sales", ["category"])


def top_category_share(orders: DataFrame) -> DataFrame:
    """Return the most frequent category and its share of all rows; no row for empty input."""
    counts = orders.groupBy("category").count()
    return counts.agg(
        most_frequent("category", "count").alias("category"),
        F.max("count").alias("num_orders"),
        (F.max("count") / F.sum("count")).alias("order_share"),
    ).dropna(subset="num_orders")


def summary_metrics(totals: DataFrame) -> DataFrame:
    """Union the per-country, per-category and overall metrics into one DataFrame.

    ``totals`` must be grouped by at least country and category. The ``report`` column identifies
    the aggregation level. The grand total row is present even if there are no orders.
    """

    def summarize(report: str, *keys: str) -> DataFrame:
        return (
            totals.groupBy(*keys)
            .agg(*sum_total_columns(totals))
            .select(
                F.lit(report).alias("report"),
                (F.col(*keys) if keys else F.lit(None).cast("string")).alias("label"),
                F.coalesce("num_orders", F.lit(0)).alias("num_orders"),
                "total_sales",
                avg_order_value(),
                "total_units",
            )
        )

    return (
        summarize("country", "country")
        .union(summarize("category", "category"))
        .union(summarize("total"))
    )


def sales_cube(enriched: DataFrame) -> DataFrame:
    """The figures for every combination of country, category and year, with all subtotals.

    ``grouped_by`` lists the columns that a row is split by, which tells a subtotal from a null
    label. The cube is taken over the finest totals, so no order is handled eight times.
    """
    dimensions = ("country", "category", "year")
    totals = aggregate_sales(enriched, *dimensions)
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in dimensions)
    )
    grouped_by = (
        F.when(grouping_set == "", "total").otherwise(grouping_set).alias("grouped_by")
    )
    cube = totals.cube(*dimensions).agg(grouped_by, *sum_total_columns(totals))
    return cube.select(
        "grouped_by",
        *dimensions,
        "num_orders",
        "total_sales",
        avg_order_value(),
        "total_units",
    )


def size_price_matrix(
    enriched: DataFrame, price_bands: Bands = PRICE_CATEGORIES
) -> DataFrame:
    """Compute row counts and sales per year and size band, pivoted on price band."""
    totals = aggregate_sales(enriched, "year", "order_size", "price_category")
    count_exprs, sales_exprs = [], []
    for label in price_bands.labels:
        in_band = F.col("price_category") == label
        band_rows = F.sum(F.when(in_band, F.col("num_rows")).otherwise(0))
        band_sales = F.sum(F.when(in_band, F.col("total_sales")))
        count_exprs.append(band_rows.alias(f"{label.lower()}_rows"))
        sales_exprs.append(
            cast_like(band_sales, totals, "total_sales").alias(f"{label.lower()}_sales")
        )
    return totals.groupBy("year", "order_size").agg(*count_exprs, *sales_exprs)
