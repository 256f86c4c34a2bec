"""Entry points that run the models on a data directory covering 2023 to 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderloom.models import (
    baskets,
    categories,
    customers,
    pricing,
    seasonality,
    unusual,
)
from orderloom.operators.ordering import sort_by_metric
from orderloom.sources.inputs import enriched_orders, order_feed, raw_orders

FIRST_DAY = date(2023, 1, 1)
LAST_DAY = date(2025, 12, 31)
FORECAST_CUTOFF = date(2025, 12, 3)
SCORING_CUTOFF = date(2025, 9, 30)


def seasonal_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each category's yearly level and its month and weekday effects."""
    return seasonality.seasonal_factors(
        enriched_orders(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def daily_sales_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each category's daily orders and sales for the last four weeks of 2025."""
    orders = enriched_orders(spark, data_dir)
    return seasonality.daily_sales_forecast(orders, FIRST_DAY, FORECAST_CUTOFF)


def forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each category's sales forecast against a daily-mean baseline."""
    orders = enriched_orders(spark, data_dir)
    return seasonality.forecast_accuracy(orders, FIRST_DAY, FORECAST_CUTOFF)


def price_tier_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit the three price bands to the transaction prices."""
    return pricing.refit_price_tiers(raw_orders(spark, data_dir))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the price elasticity of demand for each category."""
    return pricing.price_elasticity(raw_orders(spark, data_dir))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sets of two to four products that are frequently bought together."""
    return baskets.frequent_product_sets(raw_orders(spark, data_dir))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of four segments by recency, frequency and spend."""
    return customers.customer_segments(
        enriched_orders(spark, data_dir), FIRST_DAY, LAST_DAY
    )


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each customer's purchase probability for the last quarter of 2025."""
    return customers.repeat_purchase_scores(
        raw_orders(spark, data_dir), FIRST_DAY, SCORING_CUTOFF
    )


def category_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a category for each product name in the order feed."""
    return categories.predict_categories(
        raw_orders(spark, data_dir), order_feed(spark, data_dir)
    )


def fill_missing_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing categories in the order feed with predictions."""
    return categories.fill_categories(
        raw_orders(spark, data_dir), order_feed(spark, data_dir)
    )


def unusual_order_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order in the feed with its anomaly score, most anomalous first."""
    scored = unusual.score_order_anomalies(
        raw_orders(spark, data_dir), order_feed(spark, data_dir)
    )
    return sort_by_metric(scored, "score", ["delivery_id"])
