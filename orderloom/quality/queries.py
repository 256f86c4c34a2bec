"""Query entry points that run the profiles and audits against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.enrich import enrich_sales
from orderloom.quality import audits, drift, labels, profile, rules, sampling
from orderloom.sources.inputs import (
    enriched_orders,
    order_feed,
    raw_orders,
    raw_orders_wide,
)


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe the order schema before and after enrichment."""
    orders = raw_orders(spark, data_dir)
    return profile.schema_report({"source": orders, "enriched": enrich_sales(orders)})


def row_count_date_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and date range of the orders."""
    return profile.row_count_date_range(raw_orders(spark, data_dir))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each column."""
    return profile.null_profile(raw_orders(spark, data_dir))


def category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each category."""
    return profile.category_counts(raw_orders(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each column's null count, distinct count, min, max and mode."""
    return profile.column_profile(raw_orders(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders that violate each of the default validation rules."""
    return rules.quality_report(raw_orders(spark, data_dir), rules.ORDER_RULES)


def duplicate_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate order IDs and the revenue overcounted because of exact duplicates."""
    return audits.duplicate_order_audit(raw_orders(spark, data_dir))


def category_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products assigned to more than one category."""
    return audits.category_conflicts(raw_orders(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders priced at least ten times above or below their product's median."""
    return audits.price_outliers(raw_orders(spark, data_dir))


def order_date_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a country has no orders."""
    return audits.order_date_gaps(raw_orders(spark, data_dir))


def label_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The standard spelling for each spelling of a country, category or product."""
    return labels.label_spellings(raw_orders(spark, data_dir))


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the old and new source schemas."""
    return drift.schema_drift_report(
        raw_orders(spark, data_dir), raw_orders_wide(spark, data_dir)
    )


def batch_mix_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each batch's distribution drift from the source by country, category and band."""
    feed = enrich_sales(order_feed(spark, data_dir))
    return drift.batch_mix_drift(enriched_orders(spark, data_dir), feed)


def feed_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the late-arriving orders in each batch."""
    return drift.feed_lateness(order_feed(spark, data_dir))


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly sample up to 100 orders from each combination of size and price band."""
    return sampling.stratified_sample(enriched_orders(spark, data_dir))
