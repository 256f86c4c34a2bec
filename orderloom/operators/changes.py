"""Order change records: latest change per order, key validation, merge diffs and version history.

Each change is a full snapshot of the updated order. Changes are ordered by
``changed_at`` and then ``change_id``, never by arrival time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.functions.orders import total_amount
from orderloom.operators.ordering import last_per_key
from orderloom.operators.skew import prefilter
from orderloom.operators.sliced_window import SlicedWindow
from orderloom.schemas import ORDER_COLUMNS

CHANGE_ORDER = ("changed_at", "change_id")


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each order, ignoring changes with a null order id."""
    return last_per_key(changes.dropna(subset="order_id"), ["order_id"], CHANGE_ORDER)


def validate_change_keys(changes: DataFrame) -> DataFrame:
    """Return one row per change, with a ``reason`` if its key is null or duplicated in its batch.

    The reason is ``missing_order_id``, ``repeated_order_id``, or null for a valid change.
    """
    unique_key_changes = (
        changes.groupBy("batch_no", "order_id")
        .agg(
            F.min("change_id").alias("change_id"),
            F.max("change_id").alias("last_change_id"),
        )
        .where("change_id = last_change_id")
        .select("change_id", F.lit(True).alias("is_sole"))
    )
    reason = F.when(F.isnull("order_id"), "missing_order_id").when(
        F.isnull("is_sole"), "repeated_order_id"
    )
    # Join back on the unique change_id to avoid skew from frequently changed orders.
    validated = changes.dropDuplicates(["change_id"]).join(
        unique_key_changes, "change_id", "left"
    )
    return validated.select(*changes.columns, reason.alias("reason"))


def order_version_history(changes: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per order version and its validity period.

    A change starts a new version unless it is a no-op, so duplicate changes are also
    dropped. ``valid_to`` is the start of the next version, or null for the current version.
    """
    window = SlicedWindow(["order_id"], CHANGE_ORDER)
    keyed_changes = changes.dropna(subset="order_id").select(
        *ORDER_COLUMNS, *CHANGE_ORDER
    )
    order_struct = F.struct(*ORDER_COLUMNS)
    versions = (
        window.with_previous(
            window.slice_heavy(keyed_changes, copies_matter=False),
            "previous",
            order_struct,
        )
        .where(~order_struct.eqNullSafe(F.col("previous")))
        .withColumn("versions", F.lit(1).cast("bigint"))
    )
    numbered_versions = window.with_sums(versions, "versions")
    return window.with_next(numbered_versions, "valid_to", F.col("changed_at")).select(
        *ORDER_COLUMNS,
        F.col("versions_so_far").alias("version_no"),
        "change_id",
        F.col("changed_at").alias("valid_from"),
        "valid_to",
    )


def merge_version_diff(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the diff from merging ``changes`` into ``orders``, with one row per affected order.

    ``change_type`` is ``inserted`` for a new order, ``updated`` if any of its old rows differs
    from the new one, and ``collapsed`` if it is only deduplicated. ``revenue_change`` treats a
    null amount as 0.
    """
    value_columns = [name for name in ORDER_COLUMNS if name != "order_id"]
    old_stats = _aggregate_value_ranges(
        prefilter(orders, changes, ["order_id"]), value_columns
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(_any_differs(name), name) for name in value_columns)
    )
    change_type = (
        F.when(F.isnull("old_rows"), "inserted")
        .when(F.col("differing") != "", "updated")
        .when(F.col("old_rows") > 1, "collapsed")
    )
    revenue_change = F.coalesce(total_amount(), F.lit(0)) - F.coalesce(
        "old_amount", F.lit(0)
    )
    return (
        get_latest_changes(changes)
        .join(old_stats, "order_id", "left")
        .withColumn("differing", changed_columns)
        .withColumn("change_type", change_type)
        .dropna(subset="change_type")
        .select(
            "order_id",
            "change_type",
            F.coalesce("old_rows", F.lit(0)).alias("old_rows"),
            F.when(F.col("change_type") == "updated", F.col("differing")).alias(
                "changed_columns"
            ),
            cast_like(revenue_change, old_stats, "old_amount").alias("revenue_change"),
        )
    )


def _aggregate_value_ranges(orders: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Aggregate to one row per order id, with totals and each column's min, max and non-null count."""
    value_ranges = [
        F.struct(
            F.min(name).alias("least"),
            F.max(name).alias("greatest"),
            F.count(name).alias("filled"),
        ).alias(f"old_{name}")
        for name in columns
    ]
    return orders.groupBy("order_id").agg(
        F.count("*").alias("old_rows"),
        F.sum(total_amount()).alias("old_amount"),
        *value_ranges,
    )


def _any_differs(name: str) -> Column:
    new_value = F.col(name)
    old_stats = F.col(f"old_{name}")
    partly_null = old_stats["filled"].between(1, F.col("old_rows") - 1)
    return (
        partly_null
        | ~new_value.eqNullSafe(old_stats["least"])
        | ~new_value.eqNullSafe(old_stats["greatest"])
    )
