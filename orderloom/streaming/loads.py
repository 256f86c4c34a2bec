"""Streaming ingestion jobs. Results do not depend on input order or micro-batch boundaries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from orderloom.operators.enrich import enrich_sales
from orderloom.plans.append import append_unseen_orders, ensure_order_hash_column
from orderloom.plans.live_merge import LiveMerge
from orderloom.sources.csv_lines import find_invalid_lines, parse_valid_rows
from orderloom.sources.tables import VersionedTable
from orderloom.sources.uploads import number_lines, stream_uploads
from orderloom.streaming.sinks import (
    StreamOptions,
    start_appending,
    start_foreach_batch,
)


def start_enriching(
    feed: DataFrame, target: str, options: StreamOptions
) -> StreamingQuery:
    """Enrich each incoming order and append it with its ``delivery_id``."""
    return start_appending(
        enrich_sales(feed.drop("batch_no", "received_at")), target, options
    )


def start_csv_ingest(
    lines_df: DataFrame, source: str, quarantine: str, options: StreamOptions
) -> list[StreamingQuery]:
    """Append valid CSV rows to ``source`` and invalid lines to ``quarantine`` as they arrive."""
    return [
        start_appending(parse_valid_rows(lines_df), source, options),
        start_appending(find_invalid_lines(lines_df), quarantine, options),
    ]


def start_watching_inbox(
    inbox: str,
    source: VersionedTable,
    quarantine: VersionedTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Ingest CSV files from ``inbox`` and quarantine invalid lines. Files must land atomically."""

    def ingest_batch(batch_df: DataFrame, batch_id: str) -> None:
        lines_df = number_lines(batch_df, inbox)
        quarantine.append(find_invalid_lines(lines_df), batch_id=batch_id)
        source.append(
            parse_valid_rows(lines_df).drop(*lines_df.columns), batch_id=batch_id
        )

    return start_foreach_batch(
        stream_uploads(source.spark, inbox), source, ingest_batch, options
    )


def start_deduplicating(
    feed: DataFrame, target: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Append the first occurrence of each order and drop duplicates, however late they arrive.

    No watermark could bound the required state, so the stream is stateless and deduplicates
    against the target table instead. Partition the target by year and month.
    """
    ensure_order_hash_column(feed, target)
    return start_foreach_batch(
        feed,
        target,
        lambda batch_df, _: append_unseen_orders(batch_df, target),
        options,
    )


def start_merging(
    changes_df: DataFrame, merge: LiveMerge, options: StreamOptions
) -> StreamingQuery:
    """Merge incoming changes into the target's live view, keeping the latest change per order."""
    return start_foreach_batch(
        changes_df, merge.target, lambda batch_df, _: merge.add(batch_df), options
    )
