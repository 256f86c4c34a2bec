"""Tests for compaction, archiving, cleaning and star schema loads."""

from datetime import date
from operator import itemgetter

import pytest

from orderloom import settings
from orderloom.operators.enrich import enrich_sales
from orderloom.plans import queries
from orderloom.plans.archive import archive_cancelled_orders
from orderloom.plans.audited_merge import merge_batches
from orderloom.plans.cleaning import clean_orders
from orderloom.plans.compaction import compact_table, describe_version
from orderloom.plans.merge import Backlog, merge_changes
from orderloom.plans.monthly import MONTH_COLUMNS
from orderloom.plans.star_schema import DIMENSIONS, load_orders
from orderloom.quality.reconcile import VerificationError
from orderloom.sources.inputs import order_feed, raw_orders
from orderloom.sources.tables import VersionedTable
from tests.datasets import make_edge_case_tables
from tests.helpers import assert_same_rows, changes, orders, stopping_before, values


def test_compaction_preserves_all_versions(spark, awkward_dir):
    tables = make_edge_case_tables()
    states = [("overwrite", tables["raw_orders"])]
    for batch_no in sorted({row["batch_no"] for row in tables["order_feed"]}):
        batch_rows = [
            row for row in tables["order_feed"] if row["batch_no"] == batch_no
        ]
        states.append(("append", states[-1][1] + batch_rows))
    sorted_changes = sorted(
        tables["order_changes"], key=itemgetter("changed_at", "change_id")
    )
    for batch_no in sorted({row["batch_no"] for row in sorted_changes}):
        latest = {
            row["order_id"]: row
            for row in sorted_changes
            if row["batch_no"] <= batch_no
        }
        latest.pop(None, None)
        unchanged = [row for row in states[-1][1] if row.get("order_id") not in latest]
        states.append(("merge", unchanged + list(latest.values())))
    states.append(("compact", states[-1][1]))

    def sum_revenue(rows):
        return sum((row.get("quantity") or 0) * (row.get("price") or 0) for row in rows)

    actual = sorted(values(queries.compact_merged_table(spark, awkward_dir)))
    expected = [
        (n, name, len(rows), sum_revenue(rows)) for n, (name, rows) in enumerate(states)
    ]
    assert [row[:4] for row in actual] == expected and actual[-1][4] == 1 <= actual[-2][
        4
    ]


def test_only_first_merge_rewrites_unchanged_orders(spark, table, monkeypatch):
    orders_df = enrich_sales(orders(spark, *({"order_id": n} for n in range(100))))
    changes_df = changes(
        spark, *({"order_id": n, "batch_no": n, "quantity": 2} for n in (1, 2, 3))
    )
    for name in ("target", "audited"):
        table(name).overwrite(orders_df)
    monkeypatch.setattr(queries, "_target_with_batches", lambda *_: table())
    monkeypatch.setattr(queries, "order_changes", lambda *_: changes_df)
    versions = values(
        queries.compact_merged_table(spark, ""), "num_rows", "total_revenue"
    )
    assert sorted(versions) == [
        (100, revenue) for revenue in (1000, 1010, 1020, 1030, 1030)
    ]
    merge_batches(changes_df, table("audited"), table("rejects"))
    for name in ("target", "audited"):
        writes = map(table(name).write_at, (1, 2, 3))
        row_counts = [(write.rows_written, write.table_rows) for write in writes]
        assert row_counts == [(100, 100), (3, 100), (3, 100)]


@pytest.mark.parametrize("broadcast_bytes", [0, 64, 2**20])
def test_backlog_merges_handle_interleaved_writes(
    spark, table, configure, broadcast_bytes
):
    configure({settings.BROADCAST_BYTES: str(broadcast_bytes)})
    target = table(partition_by=MONTH_COLUMNS)
    target.overwrite(
        enrich_sales(orders(spark, *({"order_id": n} for n in (1, 1, 2, 4, 4, None))))
    )
    changes_df = changes(
        spark, *({"order_id": key, "quantity": 5} for key in (1, 2, 3, None))
    )
    backlog = Backlog(changes_df, target)
    merge_changes(
        changes_df.where("order_id = 1 OR order_id IS NULL"), target, backlog=backlog
    )
    target.append(enrich_sales(orders(spark, {"order_id": 2}, {"order_id": 6})))
    for key in (3, 2):
        merge_changes(changes_df.where(f"order_id = {key}"), target, backlog=backlog)
    with pytest.raises(ValueError, match="not in the backlog"):
        merge_changes(changes(spark, {"order_id": 4}), target, backlog=backlog)
    common = [(1, 5), (4, 1), (4, 1), (None, 1)]
    for version, extra in ((1, [(2, 1)]), (None, [(2, 5), (3, 5), (6, 1)])):
        assert_same_rows(
            target.read(version).select("order_id", "quantity"), common + extra
        )


def test_compaction_that_alters_data_is_not_published(spark, table, monkeypatch):
    for _ in range(2):
        table().append(enrich_sales(orders(spark, {})))
    stage = VersionedTable.stage
    with monkeypatch.context() as patch, pytest.raises(VerificationError):
        patch.setattr(
            VersionedTable, "stage", lambda self, df, **_: stage(self, df.replace(1, 2))
        )
        compact_table(table())
    assert compact_table(table()).version == 2
    assert [describe_version(table(), n).first().num_files for n in (1, 2)] == [2, 1]


def test_archiving_recovers_from_interruption_with_interleaved_writes(
    spark, table, monkeypatch
):
    table().overwrite(
        enrich_sales(orders(spark, *({"order_id": n} for n in (1, 1, 2, 3, None))))
    )
    updates = [(1, 0), (2, 0), (2, 4), (None, 0), (9, 0)]
    changes_df = changes(
        spark, *({"order_id": key, "quantity": units} for key, units in updates)
    )
    with stopping_before(monkeypatch, "target", version=1):
        archive_cancelled_orders(changes_df, table(), table("archive"))
    table().append(enrich_sales(orders(spark, {"order_id": 9})))
    row_counts = [
        archive_cancelled_orders(changes_df, table(), table("archive"))
        for _ in range(2)
    ]
    assert row_counts == [3, 0] and table().latest.operation == "delete"
    assert_same_rows(table().read().select("order_id"), [(2,), (3,), (None,)])
    archived_df = table("archive").read().select("order_id", "cancelled_by")
    assert_same_rows(archived_df, [(1, 1), (1, 1), (9, 5)])


def test_cleaning_deduplicates_repaired_rows_and_is_idempotent(spark):
    invalid = {"order_id": None, "order_date": date(2099, 12, 31), "country": "\xa0"}
    cleaned_df = clean_orders(
        orders(spark, {}, {}, {"country": "CHILE "}, invalid, invalid)
    )
    actual = cleaned_df.select(
        "order_id", "order_date", "country", "source_rows", "repaired_rows"
    )
    nulled_row = (None, None, None, 1, 1)
    assert_same_rows(
        actual, [(1, date(2024, 1, 15), "Chile", 3, 1), nulled_row, nulled_row]
    )
    assert (
        values(clean_orders(cleaned_df), "source_rows", "repaired_rows") == [(1, 0)] * 3
    )


def test_star_schema_preserves_orders_with_one_surrogate_key_per_member(
    spark, awkward_dir
):
    star_df = queries.load_star_schema(spark, awkward_dir)
    columns = star_df.columns[4:]
    rows = star_df.collect()
    for load_no, read_source in ((1, raw_orders), (2, order_feed)):
        loaded_rows = [row[4:] for row in rows if row.load_no == load_no]
        assert_same_rows(
            loaded_rows, enrich_sales(read_source(spark, awkward_dir)).select(columns)
        )
    for dimension in DIMENSIONS:
        pairs = {
            (row[dimension.key], tuple(row[c] for c in dimension.columns))
            for row in rows
        }
        assert len(pairs) == len(dict(pairs)) == len({member for _, member in pairs})


def test_surrogate_keys_are_stable_across_interrupted_and_repeated_loads(
    spark, table, monkeypatch
):
    load_orders(orders(spark, {"country": "Peru"}), table(), 1)
    batch_df = orders(
        spark, {"country": "Peru"}, {"country": "Chile"}, {"country": None}
    )
    with stopping_before(monkeypatch, "target", version=1):
        load_orders(batch_df, table(), 2)
    for _ in range(2):
        load_orders(batch_df, table(), 2)
    assert_same_rows(
        table("target_country").read(), [(1, "Peru"), (2, None), (3, "Chile")]
    )
    fact_df = table().read().select("load_no", "country_key")
    assert_same_rows(fact_df, [(1, 1), (2, 1), (2, 2), (2, 3)])
