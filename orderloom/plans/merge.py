"""Upsert order changes into the enriched table.

A change replaces all rows matching its order id with one row, or is inserted if none match. Its
derived columns are recomputed. Merges are copy-on-write: retained and new rows are committed as
one version, so there is no read overhead and a failed merge leaves the table unchanged. Merges
that use the same ``Backlog`` reuse the rows that none of them affects.

A table with *change tracking* also stores the ``changed_at`` and ``change_id`` of each row's last
change (null if never changed), which allows stale changes to be detected.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import column, row_hash
from orderloom.operators.changes import CHANGE_ORDER, get_latest_changes
from orderloom.operators.enrich import enrich_sales
from orderloom.operators.skew import fits_broadcast, join_lookup, join_wide_rows
from orderloom.schemas import CHANGE, ORDER_COLUMNS, ORDER_HASH, align_to_table_schema
from orderloom.sources.history import Commit, extended
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import StagedLoad, VersionedTable

MERGE_KEYS = ["order_id"]


class DuplicateKeyError(ValueError):
    """Raised when the source rows of a merge contain duplicate keys."""


class Backlog:
    """Changes to apply to a target over several merges, each committing its own version.

    The first merge stages the rows of unaffected orders as one load, which every later version
    reuses. Subsequent merges therefore write only the backlog's orders, regardless of table size.
    """

    def __init__(self, changes: DataFrame, target: VersionedTable):
        self._orders = materialize(changes.select(*MERGE_KEYS).dropna().distinct())
        self._target = target
        self._untouched: StagedLoad | None = None

    def split(
        self, current: DataFrame, updates: DataFrame
    ) -> tuple[StagedLoad, DataFrame]:
        """Split ``current`` into the unaffected load and the rows to upsert ``updates`` into."""
        if not updates.join(self._orders, MERGE_KEYS, "left_anti").isEmpty():
            raise ValueError("the changes hold orders that are not in the backlog")
        if self._is_set_aside(current):
            return self._untouched, self._target.rows_written(self._target.latest)
        key_flags = self._orders.withColumn("_touched", F.lit(True))
        flagged = (join_lookup if fits_broadcast(key_flags) else join_wide_rows)(
            current, key_flags, MERGE_KEYS
        )
        self._untouched = self._target.stage(
            flagged.where("_touched IS NULL").drop("_touched")
        )
        return self._untouched, flagged.where("_touched").drop("_touched")

    def _is_set_aside(self, current: DataFrame) -> bool:
        """Check if the table is the unaffected load plus one more; other writes may change this."""
        unaffected = self._untouched
        loads = self._target.latest.loads
        if unaffected is None or unaffected.rows.columns != current.columns:
            return False
        return loads == extended(extended([], unaffected.number), loads[-1][1])


def upsert(current: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert the materialized ``updates`` into ``current`` using null-safe key matching."""
    updates = align_to_table_schema(updates, current.schema)
    return join_lookup(
        current, updates.select(*map(column, keys)), keys, "left_anti"
    ).union(updates)


def merge_table(
    updates: DataFrame, target: VersionedTable, keys: Sequence[str]
) -> Commit:
    """Upsert ``updates``, whose keys must be unique, into any table, creating it if missing."""
    updates = materialize(updates)
    key_counts = updates.groupBy(*map(column, keys)).agg(F.count("*").alias("_rows"))
    if num_duplicate_keys := key_counts.where(F.col("_rows") > 1).count():
        raise DuplicateKeyError(
            f"{num_duplicate_keys} value(s) of {', '.join(keys)} occur more than once"
        )
    merged = upsert(target.read(), updates, keys) if target.latest else updates
    return target.overwrite(merged, operation="merge")


def merge_changes(
    changes: DataFrame,
    target: VersionedTable,
    *,
    track: bool = False,
    backlog: Backlog | None = None,
) -> Commit:
    """Merge the latest change per order into the target as one new version.

    ``track`` permanently enables change tracking, which makes merges idempotent and independent
    of arrival order. Without tracking, each merge overrides earlier ones. If the changes belong
    to a ``backlog`` for this target, pass it to avoid rewriting unaffected orders.
    """
    current = target.read()
    latest_changes = get_latest_changes(changes)
    if tracks_changes(current):
        latest_changes = filter_newer_changes(latest_changes, current)
    elif track:
        current = with_change_tracking(current)
    updates = to_target_rows(current, materialize(latest_changes))
    unaffected, affected = (
        backlog.split(current, updates) if backlog else (None, current)
    )
    return target.overwrite(
        upsert(affected, updates, MERGE_KEYS), operation="merge", keeping=unaffected
    )


def to_target_rows(target_df: DataFrame, changes: DataFrame) -> DataFrame:
    """Convert changes to enriched order rows with the same metadata columns as the target."""
    enriched = enrich_sales(changes.drop("batch_no"))
    if ORDER_HASH in target_df.columns:
        enriched = enriched.withColumn(ORDER_HASH, row_hash(ORDER_COLUMNS))
    return enriched if tracks_changes(target_df) else enriched.drop(*CHANGE_ORDER)


def tracks_changes(df: DataFrame) -> bool:
    """Return whether the DataFrame has the change tracking columns."""
    return set(CHANGE_ORDER) <= set(df.columns)


def with_change_tracking(orders: DataFrame) -> DataFrame:
    """Add null change tracking columns to orders that have never been changed."""
    return orders.withColumns(
        {name: F.lit(None).cast(CHANGE[name].dataType) for name in CHANGE_ORDER}
    )


def enable_change_tracking(target: VersionedTable) -> None:
    """Rewrite the table with the change tracking columns if they are missing."""
    if not tracks_changes(target.read()):
        target.overwrite(with_change_tracking(target.read()))


def filter_newer_changes(latest_changes: DataFrame, current: DataFrame) -> DataFrame:
    """Given one change per order, keep those newer than the rows of a change-tracked table."""
    # Parquet statistics let this scan skip files that contain no changed orders.
    change_seq = F.struct(*CHANGE_ORDER)
    applied = current.where("change_id IS NOT NULL").select(
        "order_id", change_seq.alias("applied")
    )
    return (
        latest_changes.join(applied, "order_id", "left")
        .where(F.isnull("applied") | (change_seq > F.col("applied")))
        .drop("applied")
    )
