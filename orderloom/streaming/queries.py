"""Entry points for running the streaming jobs on a data directory.

Each run streams the available input into a scratch schema, stops, and returns the output table.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.plans.live_merge import LiveMerge
from orderloom.plans.merge import with_change_tracking
from orderloom.plans.monthly import MONTH_COLUMNS
from orderloom.schemas import ORDER_COLUMNS
from orderloom.sources.inputs import enriched_orders, input_path, parquet_stream
from orderloom.sources.scratch import scratch_folder, scratch_schema
from orderloom.sources.trial_tables import create_scratch_target, scratch_table
from orderloom.streaming import loads, running_reports
from orderloom.streaming.sinks import StreamOptions, await_all


def _read_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return parquet_stream(spark, input_path(data_dir, "order_feed"), schemas.DELIVERY)


def _stream_options(spark: SparkSession) -> StreamOptions:
    return StreamOptions(checkpoints=scratch_folder(spark).path)


def stream_enrich_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich and append the feed as it arrives."""
    target = f"{scratch_schema(spark)}.enriched_deliveries"
    await_all(
        loads.start_enriching(
            _read_feed_stream(spark, data_dir), target, _stream_options(spark)
        )
    )
    return spark.table(target)


def stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest CSV lines as they arrive and quarantine the invalid ones."""
    source = f"{scratch_schema(spark)}.orders"
    lines_df = parquet_stream(
        spark, input_path(data_dir, "order_csv_lines"), schemas.CSV_LINE
    )
    await_all(
        *loads.start_csv_ingest(
            lines_df, source, f"{source}_quarantine", _stream_options(spark)
        )
    )
    return spark.table(source)


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the feed, keeping one row per order."""
    target = scratch_table(spark, partition_by=MONTH_COLUMNS)
    await_all(
        loads.start_deduplicating(
            _read_feed_stream(spark, data_dir), target, _stream_options(spark)
        )
    )
    return target.read().select(*ORDER_COLUMNS, "total_amount")


def stream_merge_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge order changes into the enriched table as they arrive."""
    target = create_scratch_target(
        with_change_tracking(enriched_orders(spark, data_dir))
    )
    changes_df = parquet_stream(
        spark, input_path(data_dir, "order_changes"), schemas.CHANGE
    )
    merge = LiveMerge(target)
    await_all(loads.start_merging(changes_df, merge, _stream_options(spark)))
    merge.settle()
    return target.read().select(*ORDER_COLUMNS, "total_amount", "change_id")


def stream_sales_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the sales-by-country report from the feed."""
    report = scratch_table(spark, "sales_by_country")
    feed = _read_feed_stream(spark, data_dir)
    await_all(
        running_reports.start_sales_by_country(feed, report, _stream_options(spark))
    )
    return report.read()


def stream_daily_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain daily sales per category from the feed, with one week of allowed lateness."""
    report = scratch_table(spark, "daily_category_sales")
    feed = _read_feed_stream(spark, data_dir)
    quarantine = f"{report.name}_set_aside"
    await_all(
        *running_reports.start_daily_category_sales(
            feed, report, quarantine, _stream_options(spark)
        )
    )
    return report.read()


def stream_null_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the feed per hour and flag columns with a high null rate."""
    report = scratch_table(spark, "hourly_nulls")
    await_all(
        running_reports.start_null_monitor(
            _read_feed_stream(spark, data_dir), report, _stream_options(spark)
        )
    )
    return report.read()
