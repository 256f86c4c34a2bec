"""Incremental appends of incoming orders to the enriched table, without rewriting existing data.

The target table is created if it does not exist.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import row_hash
from orderloom.operators.enrich import enrich_sales
from orderloom.operators.ordering import first_per_key
from orderloom.operators.skew import join_lookup, join_null_safe, prefilter
from orderloom.plans.batches import get_pending_batches
from orderloom.plans.merge import to_target_rows, with_change_tracking
from orderloom.schemas import ORDER_COLUMNS, ORDER_HASH
from orderloom.sources.history import Commit
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable

DELIVERY_COLUMNS = ("delivery_id", "batch_no", "received_at")


def append_orders(
    feed: DataFrame, target: VersionedTable, batch_id: str | None = None
) -> Commit:
    """Enrich and append all orders in a feed, dropping the delivery metadata columns."""
    enriched = _enrich_feed(feed)
    if target.latest:
        enriched = to_target_rows(target.read(), with_change_tracking(enriched))
    return target.append(enriched, batch_id=batch_id)


def append_batches(
    feed: DataFrame, target: VersionedTable, feed_name: str = "feed"
) -> None:
    """Append each batch of the feed as a separate table version, in order and exactly once.

    Batches already committed under ``feed_name`` are skipped, so the job is idempotent across
    restarts and replays. A batch with mismatched columns or types is rejected.
    """
    for batch in get_pending_batches(feed, target, feed_name):
        append_orders(batch.rows, target, batch.id)


def append_new_orders(feed: DataFrame, target: VersionedTable) -> Commit:
    """Append the earliest received row for each order id that is not yet in the target.

    Rows with a null order id are dropped, since they could not be deduplicated if redelivered.
    """
    target.create_if_missing(_enrich_feed(feed).schema)
    keyed_orders = feed.where("order_id IS NOT NULL")
    existing_keys = (
        prefilter(target.read(), keyed_orders, ["order_id"])
        .select("order_id")
        .distinct()
    )
    deduplicated = first_per_key(
        keyed_orders, ["order_id"], ["received_at", "delivery_id"]
    )
    return append_orders(
        deduplicated.join(existing_keys, "order_id", "left_anti"), target
    )


def ensure_order_hash_column(feed: DataFrame, target: VersionedTable) -> None:
    """Create the target with an ``order_hash`` column, or rewrite it to backfill a missing one."""
    target.create_if_missing(
        _with_hash(_enrich_feed(feed.select(*ORDER_COLUMNS))).schema
    )
    if ORDER_HASH not in target.columns:
        target.overwrite(_with_hash(target.read()))


def append_unseen_orders(feed: DataFrame, target: VersionedTable) -> Commit:
    """Append the distinct orders that do not match an existing row on all order columns.

    The feed is read once. Stored hashes identify candidate duplicates, and full rows are
    compared only for dates with a hash match.
    """
    ensure_order_hash_column(feed, target)
    orders = materialize(_with_hash(feed.select(*ORDER_COLUMNS).distinct()))
    hash_matches = materialize(find_matching_hashes(orders, target.read()))
    candidates = prefilter(
        _filter_by_order_dates(hash_matches, target.read()), hash_matches, [ORDER_HASH]
    )
    existing = candidates.select(*ORDER_COLUMNS).distinct()
    return append_orders(
        join_null_safe(orders, existing, ORDER_COLUMNS, "left_anti"), target
    )


def find_matching_hashes(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the date and hash of the existing rows whose hash appears in ``orders``."""
    existing_hashes = _filter_by_order_dates(orders, existing).select(
        "order_date", ORDER_HASH
    )
    return join_lookup(
        existing_hashes, orders.select(ORDER_HASH), [ORDER_HASH], "left_semi"
    )


def _filter_by_order_dates(orders: DataFrame, existing: DataFrame) -> DataFrame:
    """Filter ``existing`` to the dates in ``orders``, pruning partitions by month and files by day.

    This is safe because a duplicate has the same order date as its original.
    """
    order_dates = [
        row.order_date for row in orders.select("order_date").distinct().collect()
    ]
    year_month = F.coalesce(F.col("year") * 100 + F.col("month"), F.lit(0))
    months = {day.year * 100 + day.month if day else 0 for day in order_dates}
    matches_null_date = F.isnull("order_date") & F.lit(None in order_dates)
    matches_date = (
        F.col("order_date").isin([day for day in order_dates if day])
        | matches_null_date
    )
    return existing.where(year_month.isin(months) & matches_date)


def _with_hash(orders: DataFrame) -> DataFrame:
    return orders.withColumn(ORDER_HASH, row_hash(ORDER_COLUMNS))


def _enrich_feed(feed: DataFrame) -> DataFrame:
    return enrich_sales(feed.drop(*DELIVERY_COLUMNS))
