"""Incrementally maintain a country report from order changes, without a full recompute.

Each applied change adds two kinds of entry to a journal: a reversal of the order's previous
state, and its new state. The report for a batch is the previous report plus that batch's
journal entries.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderloom.operators.changes import CHANGE_ORDER
from orderloom.operators.enrich import enrich_sales
from orderloom.operators.ordering import last_per_key
from orderloom.operators.skew import prefilter
from orderloom.operators.totals import (
    TOTAL_COLUMNS,
    to_row_totals,
    avg_order_value,
    roll_up,
    aggregate_sales,
)
from orderloom.plans.batches import filter_by_batches, get_pending_batches
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable


def update_country_report(
    enriched: DataFrame,
    changes: DataFrame,
    report: VersionedTable,
    feed_name: str = "changes",
) -> None:
    """Append a snapshot of per-country totals to ``report`` for each pending batch of changes.

    ``enriched`` holds the orders before any change; their totals form the initial snapshot, with
    a null ``batch_no``. The journal is stored in ``<report>_journal``. All pending batches share
    a single pass over the orders. Replaying a batch is idempotent, even after an interrupted run.
    """
    if not report.latest:
        report.append(_snapshot(aggregate_sales(enriched, "country"), None))
    batches = get_pending_batches(changes, report, feed_name)
    if not batches:
        return
    journal = report.companion("_journal")
    existing_entries = journal.read() if journal.latest else None
    journal.append(
        _build_journal_entries(
            enriched, existing_entries, filter_by_batches(changes, batches)
        )
    )

    deltas = materialize(
        roll_up(filter_by_batches(journal.read(), batches), "batch_no", "country")
    )
    for batch in batches:
        previous_totals = report.rows_written(report.last_load()).select(
            *deltas.columns
        )
        updated_totals = roll_up(
            previous_totals.union(filter_by_batches(deltas, [batch])), "country"
        )
        report.append(_snapshot(updated_totals, batch.number), batch_id=batch.id)


def _snapshot(totals: DataFrame, batch_no: int | None) -> DataFrame:
    """Build a snapshot of countries with rows. ``total_sales`` is null if no amounts remain."""
    return (
        totals.where("num_rows > 0")
        .withColumn(
            "total_sales", F.when(F.col("num_amounts") > 0, F.col("total_sales"))
        )
        .select(F.lit(batch_no).cast("int").alias("batch_no"), "*", avg_order_value())
    )


def _build_journal_entries(
    enriched: DataFrame, existing_entries: DataFrame | None, changes: DataFrame
) -> DataFrame:
    """Build journal entries for changes newer than all prior changes to the same order.

    Each order's states are sequenced: its original rows, its existing journal entries, and its
    latest change in each new batch. Only the new states have a ``batch_no``. Regardless of an
    order's row count, its window partition has at most one row per country and one per batch.
    """
    keyed_changes = changes.where("order_id IS NOT NULL")
    latest_changes = enrich_sales(
        last_per_key(keyed_changes, ["order_id", "batch_no"], CHANGE_ORDER)
    )
    change_seq = F.struct(*CHANGE_ORDER).alias("change")
    original_totals = aggregate_sales(
        prefilter(enriched, keyed_changes, ["order_id"]), "order_id", "country"
    )
    states = to_row_totals(
        latest_changes, "batch_no", "order_id", change_seq, "country"
    ).unionByName(original_totals, allowMissingColumns=True)
    if existing_entries is not None:
        prior_states = (
            prefilter(existing_entries, keyed_changes, ["order_id"])
            .where("num_rows > 0")
            .drop("batch_no")
        )
        states = states.unionByName(prior_states, allowMissingColumns=True)

    order_window = Window.partitionBy("order_id")
    history_window = order_window.orderBy("batch_no", "change")
    max_prior_change = F.max("change").over(
        history_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    replaced_in = F.when(
        F.isnull("change"), F.min_by("batch_no", "change").over(order_window)
    ).otherwise(F.lead("batch_no").over(history_window))
    entries = F.array(
        F.struct(F.col("batch_no").alias("posted_in"), F.lit(1).alias("sign")),
        F.struct(F.col("replaced_in").alias("posted_in"), F.lit(-1).alias("sign")),
    )
    signed_totals = (
        F.when(F.col("sign") > 0, F.col(c)).otherwise(-F.col(c)).alias(c)
        for c in TOTAL_COLUMNS
    )
    return (
        states.withColumn("newest_before", max_prior_change)
        .where("newest_before IS NULL OR change > newest_before")
        .withColumn("replaced_in", replaced_in)
        .select("*", F.inline(entries))
        .where("posted_in IS NOT NULL")
        .select(
            F.col("posted_in").alias("batch_no"),
            "order_id",
            "change",
            "country",
            *signed_totals
        )
    )
