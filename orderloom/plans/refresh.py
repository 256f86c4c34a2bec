"""The full refresh job: read the sales table, profile it, enrich it, report, publish and verify."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.operators.enrich import enrich_sales
from orderloom.operators.ordering import preview, sort_by_key, sort_by_metric
from orderloom.operators.totals import (
    avg_order_value,
    roll_up,
    sum_total_columns,
    total_aggregates,
)
from orderloom.quality.profile import schema_report
from orderloom.reports.sales import category_report, country_report, order_details
from orderloom.sources.catalog import (
    PARQUET,
    is_versioned,
    overwrite_table,
    table_history,
    table_scan,
    verify_table,
)
from orderloom.sources.facts import create_local_df
from orderloom.sources.names import TableName
from orderloom.sources.scratch import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RefreshResult:
    """Run metadata, source and target DataFrames, and named reports from a completed refresh.

    The reports are small, and displaying them does not rescan either table.
    """

    source_table: str
    target_table: str
    source: DataFrame
    target: DataFrame
    source_rows: int
    rows_written: int
    target_rows: int
    started_at: datetime
    finished_at: datetime
    reports: dict[str, DataFrame]


def run_refresh(
    spark: SparkSession,
    source: str,
    target: str,
    *,
    catalog: str | None = None,
    schema: str | None = None,
    at: datetime | None = None,
    table_format: str = PARQUET,
    partition_by: Sequence[str] | None = None,
    run_id: str | None = None,
) -> RefreshResult:
    """Overwrite the data and schema of ``target`` with the enriched rows of ``source``.

    ``catalog`` and ``schema`` qualify table names that omit them. ``at`` sets ``processed_at``
    and defaults to the run's start time. ``run_id`` is recorded in the target's history.
    The target may be new, from an earlier run, or a regular table written by another job.

    The source is scanned twice: once to aggregate the metrics for all reports, and once to write.
    Its rows are not shuffled unless the target is partitioned. The new rows are published only
    if both scans return the same row count, so any failure leaves the target unchanged.
    """
    started_at = datetime.now(UTC)
    source_name = str(TableName.resolve(spark, source, catalog, schema))
    target_name = str(TableName.resolve(spark, target, catalog, schema))
    log.info("refreshing %s from %s", target_name, source_name)

    orders = table_scan(spark, source_name)
    enriched = enrich_sales(orders, at or started_at)
    metrics = _aggregate_report_metrics(orders, started_at)
    # Other target types must work with catalog access alone, so they cannot use scratch storage.
    target_is_versioned = is_versioned(spark, target_name, table_format)
    metrics = materialize(metrics) if target_is_versioned else metrics.persist()
    source_count = metrics.agg(F.sum("num_rows")).first()[0] or 0

    rows_written = overwrite_table(
        enriched,
        target_name,
        table_format,
        partition_by=partition_by,
        expected_rows=source_count,
        run_id=run_id,
    )
    verification = verify_table(spark, target_name, expected_rows=source_count)
    target_df = table_scan(spark, target_name)
    log.info(
        "verified %s: %d rows, %d columns",
        target_name,
        source_count,
        len(target_df.columns),
    )
    reports = {
        "source_preview": preview(orders, 5),
        **_profile_reports(metrics, orders.columns),
        "order_details": preview(order_details(target_df), 10),
        **_sales_reports(metrics),
        "target": verification,
        "schemas": schema_report({"source": orders, "target": target_df}),
        "history": table_history(spark, target_name, 5, table_format),
    }
    return RefreshResult(
        source_table=source_name,
        target_table=target_name,
        source=orders,
        target=target_df,
        source_rows=source_count,
        rows_written=rows_written,
        target_rows=verification.first().num_rows,
        started_at=started_at,
        finished_at=max(started_at, datetime.now(UTC)),
        reports=reports,
    )


def run_summary(result: RefreshResult) -> DataFrame:
    """Return a single-row summary of a refresh."""
    added_columns = [
        name for name in result.target.columns if name not in result.source.columns
    ]
    summary = {
        "source_table string": result.source_table,
        "target_table string": result.target_table,
        "source_rows bigint": result.source_rows,
        "rows_written bigint": result.rows_written,
        "target_rows bigint": result.target_rows,
        "source_columns int": len(result.source.columns),
        "target_columns int": len(result.target.columns),
        "added_columns string": ",".join(added_columns),
        "started_at timestamp": result.started_at,
        "finished_at timestamp": result.finished_at,
    }
    return create_local_df(
        result.target.sparkSession, [list(summary.values())], ", ".join(summary)
    )


def _aggregate_report_metrics(orders: DataFrame, at: datetime) -> DataFrame:
    """Aggregate the metrics for all reports at the finest grain that any of them needs."""
    # Count nulls on the original values: enrichment overwrites columns named like derived ones.
    orders_with_source = orders.withColumn("_source", F.struct("*"))
    null_counts = [
        F.count_if(F.col("_source")[name].isNull()).alias(f"nulls_{i}")
        for i, name in enumerate(orders.columns)
    ]
    return (
        enrich_sales(orders_with_source, at)
        .groupBy("country", "category", "order_size")
        .agg(
            *total_aggregates(),
            *null_counts,
            F.min("order_date").alias("min_order_date"),
            F.max("order_date").alias("max_order_date"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
        )
    )


def _profile_reports(
    metrics: DataFrame, columns: Sequence[str]
) -> dict[str, DataFrame]:
    category_counts = metrics.groupBy("category").agg(F.sum("num_rows").alias("count"))
    null_counts = (f"coalesce(sum(nulls_{i}), 0)" for i in range(len(columns)))
    return {
        "row_count_date_range": metrics.agg(
            F.coalesce(F.sum("num_rows"), F.lit(0)).alias("num_rows"),
            F.min("min_order_date").alias("min_order_date"),
            F.max("max_order_date").alias("max_order_date"),
        ),
        "category_counts": sort_by_metric(category_counts, "count", ["category"]),
        "null_profile": metrics.selectExpr(*null_counts).toDF(*columns),
    }


def _sales_reports(metrics: DataFrame) -> dict[str, DataFrame]:
    overall = metrics.agg(
        F.min("min_amount").alias("min_amount"),
        F.max("max_amount").alias("max_amount"),
        *sum_total_columns(metrics),
    )
    size_counts = metrics.groupBy("order_size").agg(F.sum("num_rows").alias("count"))
    return {
        "amount_stats": overall.select(
            "min_amount",
            "max_amount",
            avg_order_value().alias("avg_amount"),
            F.col("total_sales").alias("total_revenue"),
        ),
        "order_size_distribution": sort_by_key(size_counts, ["order_size"]),
        "sales_by_country": country_report(roll_up(metrics, "country")),
        "sales_by_category": category_report(roll_up(metrics, "category")),
    }
