"""Additive sales totals: the shared metric definitions used by all reports.

Totals can be rolled up to a coarser grain, or updated incrementally by adding and subtracting
other totals, without rescanning the orders. Spark computes only those that a report selects.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like

TOTAL_COLUMNS = ("num_rows", "num_orders", "num_amounts", "total_sales", "total_units")


def total_aggregates() -> list[Column]:
    """Return the aggregate expressions for ``TOTAL_COLUMNS`` over enriched orders.

    ``num_orders`` counts rows with a non-null order id, including duplicates. Sums ignore nulls
    and are null if there are no non-null values.
    """
    return [
        F.count("*").alias("num_rows"),
        F.count("order_id").alias("num_orders"),
        F.count("total_amount").alias("num_amounts"),
        F.sum("total_amount").alias("total_sales"),
        F.sum("quantity").alias("total_units"),
    ]


def aggregate_sales(enriched: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate enriched orders into totals by ``keys``. Null keys form their own group."""
    return enriched.groupBy(*keys).agg(*total_aggregates())


def to_row_totals(enriched: DataFrame, *keys: Column | str) -> DataFrame:
    """Project each order to its own row of totals, without a shuffle."""
    return enriched.select(
        *keys,
        F.lit(1).cast("bigint").alias("num_rows"),
        F.isnotnull("order_id").cast("bigint").alias("num_orders"),
        F.isnotnull("total_amount").cast("bigint").alias("num_amounts"),
        F.col("total_amount").alias("total_sales"),
        F.col("quantity").alias("total_units"),
    )


def sum_total_columns(totals: DataFrame) -> list[Column]:
    """Return sum expressions for the ``TOTAL_COLUMNS`` in ``totals``, preserving their types."""
    available_columns = [name for name in TOTAL_COLUMNS if name in totals.columns]
    return [
        cast_like(F.sum(name), totals, name).alias(name) for name in available_columns
    ]


def roll_up(totals: DataFrame, *keys: Column | str) -> DataFrame:
    """Re-aggregate totals to the coarser grain given by ``keys``."""
    return totals.groupBy(*keys).agg(*sum_total_columns(totals))


def avg_order_value() -> Column:
    """Return the unrounded mean amount for a row of totals, or null if it has no amounts.

    Divides by ``num_amounts``, not ``num_orders``, as rows with a null order id have amounts too.
    """
    mean = F.try_divide(F.col("total_sales").cast("double"), F.col("num_amounts"))
    return mean.alias("avg_order_value")
