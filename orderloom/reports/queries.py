"""Report entry points that read their input from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.totals import roll_up, aggregate_sales
from orderloom.quality.labels import standardize_labels
from orderloom.reports import customers, estimates, products, sales, trends
from orderloom.sources.inputs import enriched_orders, raw_orders
from orderloom.sources.scratch import materialize


def enrich_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the seven derived columns, without persisting them."""
    return enriched_orders(spark, data_dir)


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its amount, size band and price band."""
    return sales.order_details(enriched_orders(spark, data_dir))


def largest_orders_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten orders by amount."""
    return sales.largest_orders(enriched_orders(spark, data_dir))


def amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum, maximum and average order amount, and total revenue."""
    return sales.amount_stats(enriched_orders(spark, data_dir))


def amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact order amount percentiles per category."""
    return sales.amount_percentiles(enriched_orders(spark, data_dir))


def order_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders in each size band."""
    return sales.order_size_distribution(enriched_orders(spark, data_dir))


def sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, sales and average order value per country."""
    return sales.sales_by_country(enriched_orders(spark, data_dir))


def standardized_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sales_by_country`` with each country's spelling variants merged into one row."""
    totals = materialize(aggregate_sales(enriched_orders(spark, data_dir), "country"))
    standardized = standardize_labels(totals, ["country"], weight="num_rows")
    return sales.country_report(roll_up(standardized, "country"))


def sales_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order count, sales and units per category."""
    return sales.sales_by_category(enriched_orders(spark, data_dir))


def top_category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most ordered category and its share of all orders."""
    return sales.top_category_share(raw_orders(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """The figures by country, category and year, with every subtotal."""
    return sales.sales_cube(enriched_orders(spark, data_dir))


def size_price_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate size bands and price bands for each year."""
    return sales.size_price_matrix(enriched_orders(spark, data_dir))


def monthly_sales_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's monthly sales with prior periods."""
    return trends.monthly_sales_growth(enriched_orders(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per country, with rolling and cumulative totals."""
    return trends.daily_sales_trend(enriched_orders(spark, data_dir))


def weekday_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by country and day of week."""
    return trends.weekday_sales(enriched_orders(spark, data_dir))


def top_products_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling products in each country."""
    return products.top_products_by_country(enriched_orders(spark, data_dir))


def product_revenue_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all products by sales and assign ABC classes."""
    return products.product_revenue_pareto(enriched_orders(spark, data_dir))


def price_volume_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each category's 2024 to 2025 sales change into volume, price and assortment effects."""
    return products.price_volume_bridge(enriched_orders(spark, data_dir), 2024, 2025)


def customer_running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order with its per-customer sequence number and cumulative spend."""
    return customers.customer_running_spend(enriched_orders(spark, data_dir))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers in each monthly acquisition cohort who order in later months."""
    return customers.cohort_retention(enriched_orders(spark, data_dir))


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return to its most likely original purchase."""
    return customers.return_matching(raw_orders(spark, data_dir)).drop("price")


def product_return_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the return rate and number of suspicious refunds per product."""
    return customers.product_return_rates(raw_orders(spark, data_dir))


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated numbers of different orders, customers and products."""
    return estimates.approx_distinct_counts(enriched_orders(spark, data_dir))


def approx_amount_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order amount percentiles per country and year."""
    return estimates.approx_amount_percentiles(enriched_orders(spark, data_dir))


def approx_frequent_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products in at least 0.5% of orders, with approximate counts."""
    return estimates.approx_frequent_products(raw_orders(spark, data_dir))
