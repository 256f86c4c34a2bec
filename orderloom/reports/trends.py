"""Time series sales reports.

Orders are pre-aggregated to one row per group and day or month, so the size of a window partition
is bounded by the number of calendar days, regardless of order volume.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.functions.orders import day_of_week
from orderloom.operators.totals import (
    avg_order_value,
    aggregate_sales,
    sum_total_columns,
)


def monthly_sales_growth(enriched: DataFrame) -> DataFrame:
    """Compute monthly sales per category, with prior-month, prior-year and year-to-date sales.

    Comparisons use calendar months and are null if the earlier month has no orders.
    Year-over-year growth is null unless the same month of the prior year had positive sales.
    """
    monthly = aggregate_sales(
        enriched.dropna(subset="order_date"), "category", "year", "month"
    )
    month_window = Window.partitionBy("category").orderBy(
        F.col("year") * 12 + F.col("month")
    )
    ytd_window = Window.partitionBy("category", "year").orderBy("month")
    ytd_sales = F.sum("total_sales").over(ytd_window)

    def lag_sales(num_months: int) -> Column:
        return F.max("total_sales").over(
            month_window.rangeBetween(-num_months, -num_months)
        )

    prior_year_sales = lag_sales(12)
    growth = (F.col("total_sales") - prior_year_sales).cast(
        "double"
    ) / prior_year_sales.cast("double")
    return monthly.select(
        "category",
        "year",
        "month",
        "num_orders",
        "total_sales",
        lag_sales(1).alias("previous_month_sales"),
        prior_year_sales.alias("previous_year_sales"),
        F.when(prior_year_sales > 0, growth).alias("yearly_growth"),
        cast_like(ytd_sales, monthly, "total_sales").alias("year_to_date_sales"),
    )


def daily_sales_trend(enriched: DataFrame) -> DataFrame:
    """Compute daily, rolling (7 and 28 calendar days) and cumulative sales per country."""
    daily = _daily_totals(enriched.dropna(subset="order_date"))
    day_window = Window.partitionBy("country").orderBy(F.unix_date("order_date"))

    def sum_sales_since(start_offset: int) -> Column:
        sales = F.sum("total_sales").over(
            day_window.rangeBetween(start_offset, Window.currentRow)
        )
        return cast_like(sales, daily, "total_sales")

    return daily.select(
        "country",
        "order_date",
        "num_orders",
        "total_sales",
        sum_sales_since(-6).alias("sales_7d"),
        sum_sales_since(-27).alias("sales_28d"),
        sum_sales_since(Window.unboundedPreceding).alias("sales_to_date"),
    )


def weekday_sales(enriched: DataFrame) -> DataFrame:
    """Aggregate orders and sales by country and weekday, with average sales per day with orders."""
    daily = _daily_totals(enriched)
    weekday_totals = daily.groupBy("country", day_of_week().alias("day_of_week")).agg(
        *sum_total_columns(daily), F.count("order_date").alias("num_days")
    )
    return weekday_totals.select(
        "country",
        "day_of_week",
        "num_orders",
        "total_sales",
        avg_order_value(),
        "num_days",
        F.try_divide(F.col("total_sales").cast("double"), "num_days").alias(
            "sales_per_day"
        ),
    )


def _daily_totals(enriched: DataFrame) -> DataFrame:
    return aggregate_sales(
        enriched, "country", F.to_date("order_date").alias("order_date")
    )
