"""Subcommand handlers. Each handler's docstring is used as its help text."""

import inspect
from argparse import Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom import schemas
from orderloom.models import queries as model_queries
from orderloom.operators.enrich import enrich_sales
from orderloom.plans import queries as job_queries
from orderloom.plans.append import append_batches, append_new_orders
from orderloom.plans.archive import archive_cancelled_orders
from orderloom.plans.audited_merge import batch_audit_report, merge_batches
from orderloom.plans.cleaning import publish_cleaned_orders
from orderloom.plans.compaction import compact_table
from orderloom.plans.country_report import update_country_report
from orderloom.plans.export import export_by_month
from orderloom.plans.gate import run_gated_refresh
from orderloom.plans.ingest import REJECTED_FILES_SUFFIX, csv_ingest, load_valid_lines
from orderloom.plans.live_merge import LiveMerge
from orderloom.plans.merge import merge_changes
from orderloom.plans.monthly import MONTH_COLUMNS, reload_touched_months
from orderloom.plans.refresh import run_refresh, run_summary
from orderloom.plans.star_schema import load_orders
from orderloom.plans.workflow import WorkflowTables, run_workflow
from orderloom.quality import queries as quality_queries
from orderloom.reports import queries as report_queries
from orderloom.sources.catalog import overwrite_table, table_history, table_scan
from orderloom.sources.inputs import parquet_stream
from orderloom.sources.tables import VersionedTable
from orderloom.sources.uploads import read_upload_lines
from orderloom.streaming import loads, running_reports
from orderloom.streaming import queries as stream_queries
from orderloom.streaming.sinks import StreamOptions, await_all

MAX_DISPLAY_ROWS = 50
STREAM_JOBS = (
    "enrich",
    "drop-resends",
    "merge",
    "sales-by-country",
    "null-monitor",
    "daily-sales",
)

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all queries that run on a data directory, keyed by name."""
    modules = (
        report_queries,
        quality_queries,
        model_queries,
        job_queries,
        stream_queries,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _show(title: str, df: DataFrame) -> None:
    print(title.replace("_", " ").capitalize())
    df.show(MAX_DISPLAY_ROWS, truncate=80)


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Profile and enrich the source, overwrite and verify the target, and show the reports."""
    result = run_refresh(
        spark,
        args.source,
        args.target,
        catalog=args.catalog,
        schema=args.schema,
        table_format=args.format,
        partition_by=args.partition_by,
    )
    for title, report_df in {
        **result.reports,
        "run_summary": run_summary(result),
    }.items():
        _show(title, report_df)
        if args.store_reports:
            overwrite_table(report_df, f"{result.target_table}_{title}", args.format)


def gated_refresh(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the target with valid orders, and quarantine invalid ones."""
    target = VersionedTable(spark, args.target)
    orders_df = table_scan(spark, args.source)
    quarantine = target.companion("_quarantine")
    run_gated_refresh(
        orders_df, target, quarantine, max_invalid_share=args.max_invalid_share
    )


def clean(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the target with cleaned and deduplicated source orders."""
    publish_cleaned_orders(
        table_scan(spark, args.source), VersionedTable(spark, args.target)
    )


def star(spark: SparkSession, args: Namespace) -> None:
    """Load source orders into a fact table and its product, country and date dimensions."""
    load_orders(
        table_scan(spark, args.source), VersionedTable(spark, args.facts), args.load_no
    )


def ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the source table with the CSV files in a directory."""
    if args.by_line:
        source = VersionedTable(spark, args.source)
        lines_df = read_upload_lines(spark, args.inbox)
        print(load_valid_lines(lines_df, source, source.companion("_quarantine")))
    else:
        source = csv_ingest(spark, args.inbox, args.source)
        _show("refused_files", source.companion(REJECTED_FILES_SUFFIX).read())


def watch(spark: SparkSession, args: Namespace) -> None:
    """Incrementally append new CSV files from a directory to the source table."""
    source = VersionedTable(spark, args.source)
    options = StreamOptions(args.checkpoints, args.interval)
    quarantine = source.companion("_quarantine")
    await_all(loads.start_watching_inbox(args.inbox, source, quarantine, options))


def workflow(spark: SparkSession, args: Namespace) -> None:
    """Run the workflow from CSV ingestion to sales metrics, resuming any run with the same id."""
    tables = WorkflowTables.in_schema(spark.catalog.currentDatabase())
    metrics_df = run_workflow(spark, args.inbox, tables, args.run_id)
    _show("sales_figures", metrics_df.orderBy(metrics_df.total_sales.desc()))


def append(spark: SparkSession, args: Namespace) -> None:
    """Append the batches of a Parquet feed that are not yet in the target."""
    feed_df = spark.read.parquet(args.feed)
    target = VersionedTable(spark, args.target)
    if args.new_orders_only:
        append_new_orders(feed_df, target)
    else:
        append_batches(feed_df, target, args.feed_name)


def merge(spark: SparkSession, args: Namespace) -> None:
    """Merge change records from Parquet into the target."""
    changes_df = spark.read.parquet(args.changes)
    target = VersionedTable(spark, args.target)
    if args.audited:
        merge_batches(
            changes_df, target, target.companion("_rejected_changes"), args.feed_name
        )
        _show("batches", batch_audit_report(target, args.feed_name))
    else:
        merge_changes(changes_df, target, track=not args.untracked)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Move orders cancelled by change records from the target to <target>_archive."""
    changes_df = spark.read.parquet(args.changes)
    target = VersionedTable(spark, args.target)
    print(
        archive_cancelled_orders(changes_df, target, target.companion("_archive")),
        "rows moved",
    )


def reload_months(spark: SparkSession, args: Namespace) -> None:
    """Append a batch, and recompute the affected months in <target>_by_month."""
    feed_df = spark.read.parquet(args.feed)
    target = VersionedTable(spark, args.target)
    months_df = reload_touched_months(
        feed_df, target, target.companion("_by_month"), args.batch_id
    )
    _show("touched_months", months_df.orderBy(*MONTH_COLUMNS))


def country_report(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the source's stored country report with each new change batch."""
    orders_df = enrich_sales(table_scan(spark, args.source))
    changes_df = spark.read.parquet(args.changes)
    update_country_report(
        orders_df, changes_df, VersionedTable(spark, args.table), args.feed_name
    )


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream incoming orders or change records from a Parquet directory into a table."""
    schema = schemas.CHANGE if args.job == "merge" else schemas.DELIVERY
    stream_df = parquet_stream(spark, args.folder, schema)
    options = StreamOptions(args.checkpoints, args.interval)
    if args.job == "enrich":
        await_all(loads.start_enriching(stream_df, args.table, options))
        return

    table = VersionedTable(
        spark, args.table, MONTH_COLUMNS if args.job == "drop-resends" else None
    )
    match args.job:
        case "drop-resends":
            await_all(loads.start_deduplicating(stream_df, table, options))
        case "merge":
            live_merge = LiveMerge(table)
            await_all(loads.start_merging(stream_df, live_merge, options))
            live_merge.settle()
        case "sales-by-country":
            await_all(running_reports.start_sales_by_country(stream_df, table, options))
        case "null-monitor":
            await_all(running_reports.start_null_monitor(stream_df, table, options))
        case "daily-sales":
            side_output_table = f"{table.name}_set_aside"
            await_all(
                *running_reports.start_daily_category_sales(
                    stream_df, table, side_output_table, options
                )
            )


def history(spark: SparkSession, args: Namespace) -> None:
    """Show the latest writes to the target."""
    _show("history", table_history(spark, args.target, args.last))


def restore(spark: SparkSession, args: Namespace) -> None:
    """Roll back the target's last load, or restore a given version."""
    target = VersionedTable(spark, args.target)
    if args.version is None:
        target.undo_last_load()
    else:
        target.restore(args.version)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the target into fewer files."""
    compact_table(VersionedTable(spark, args.target))


def unused(spark: SparkSession, args: Namespace) -> None:
    """List directories not referenced by the target's latest versions."""
    for directory in VersionedTable(spark, args.target).unused_folders(args.keep):
        print(directory)


def export(spark: SparkSession, args: Namespace) -> None:
    """Export the target to a directory, partitioned by month."""
    months_df = export_by_month(
        table_scan(spark, args.target), args.folder, args.format
    )
    _show("exported_months", months_df.orderBy("year", "month"))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a report, audit, model or trial job on a data directory."""
    result_df = get_named_queries()[args.name](spark, args.data_dir)
    if args.save_as:
        VersionedTable(spark, args.save_as).overwrite(result_df)
    else:
        _show(args.name, result_df)
