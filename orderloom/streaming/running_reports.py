"""Streaming aggregations that update report tables as orders arrive.

None uses a watermark, which would drop rows depending on arrival order. The state is one row per
country, per day and category, or per hour, so it does not grow with order volume.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderloom.functions.orders import total_amount
from orderloom.operators.enrich import enrich_sales
from orderloom.operators.totals import avg_order_value, total_aggregates
from orderloom.quality.profile import null_count
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.tables import VersionedTable
from orderloom.streaming.sinks import StreamOptions, start_appending, start_reporting


def start_sales_by_country(
    feed: DataFrame, report: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Maintain order count, sales, average order value and latest ``received_at`` per country."""
    country_sales_df = (
        enrich_sales(feed)
        .groupBy("country")
        .agg(*total_aggregates(), F.max("received_at").alias("last_received_at"))
        .select(
            "country",
            "num_orders",
            "total_sales",
            avg_order_value(),
            "last_received_at",
        )
    )
    return start_reporting(country_sales_df, report, options)


def start_daily_category_sales(
    feed: DataFrame,
    report: VersionedTable,
    set_aside: str,
    options: StreamOptions,
    days_open: int = 7,
) -> list[StreamingQuery]:
    """Maintain sales per day and category, with ``days_open`` days of allowed lateness.

    Rows received after that only count toward their day's ``late_rows``. Lateness is based on each
    row's ``received_at``, so replaying the feed gives the same results. Late rows and rows with a
    null ``order_date`` are quarantined in the ``set_aside`` table with a ``reason``.
    """
    is_late = F.datediff(F.to_date("received_at"), "order_date") > days_open
    daily_sales_df = (
        feed.where("order_date IS NOT NULL")
        .groupBy("order_date", "category")
        .agg(
            F.count(F.when(~is_late, F.col("order_id"))).alias("num_orders"),
            F.sum(F.when(~is_late, total_amount())).alias("total_sales"),
            F.sum(F.when(~is_late, F.col("quantity"))).alias("total_units"),
            F.count_if(is_late).alias("late_rows"),
        )
    )
    reason = F.when(F.isnull("order_date"), "undated").when(is_late, "late")
    rejected_df = feed.withColumn("reason", reason).where("reason IS NOT NULL")
    return [
        start_reporting(daily_sales_df, report, options),
        start_appending(rejected_df, set_aside, options),
    ]


def start_null_monitor(
    feed: DataFrame,
    report: VersionedTable,
    options: StreamOptions,
    alert_percent: int = 10,
) -> StreamingQuery:
    """Maintain null counts for each order column over hourly ``received_at`` windows.

    ``alert`` is set when a column is null in more than ``alert_percent`` of the hour's rows.
    """
    null_counts = (
        F.struct(F.lit(name).alias("column_name"), null_count(name).alias("num_nulls"))
        for name in ORDER_COLUMNS
    )
    hourly_nulls_df = (
        feed.groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(F.count("*").alias("num_rows"), F.array(*null_counts).alias("nulls"))
        .select("hour_start", "num_rows", F.inline("nulls"))
        .select("hour_start", "column_name", "num_rows", "num_nulls")
        .withColumn(
            "alert", F.col("num_nulls") * 100 > F.col("num_rows") * alert_percent
        )
    )
    return start_reporting(hourly_nulls_df, report, options)
