import json
import random
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from orderloom import settings
from orderloom.operators.enrich import enrich_sales
from orderloom.plans.compaction import compact_table
from orderloom.plans.merge import DuplicateKeyError, merge_table
from orderloom.quality.reconcile import VerificationError
from orderloom.schemas import ORDER, SchemaError
from orderloom.sources import catalog
from orderloom.sources.catalog import table_history, table_scan, verify_table
from orderloom.sources.folders import Folder
from orderloom.sources.history import ConcurrentWriteError
from orderloom.sources.names import TableName
from orderloom.sources.tables import VersionedTable
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    with_failing_column,
    orders,
    physical_plan,
    values,
)


def make_orders_with_ids(spark, *order_ids, **overrides):
    return orders(
        spark, *({"order_id": order_id, **overrides} for order_id in order_ids)
    )


def merge(target, rows):
    return merge_table(rows, target, ["order_id"])


def collect_order_ids(rows):
    return sorted(row.order_id for row in rows.collect())


def test_table_names_are_qualified_from_arguments_or_session(spark):
    assert str(TableName.resolve(spark, "t")) == "spark_catalog.default.t"
    assert str(TableName.resolve(spark, "t", "c", "s")) == "c.s.t"
    assert str(TableName.resolve(spark, "x.t", "c", "s")) == "c.x.t"
    assert TableName.resolve(spark, "`my-cat`.x.t", "c", "s").sql == "`my-cat`.`x`.`t`"
    with pytest.raises(ValueError, match="not a table name"):
        TableName.resolve(spark, "a.b.c.d")


def test_overwrite_replaces_data_and_schema_and_records_history(spark, schema, table):
    target = table()
    target.overwrite(make_orders_with_ids(spark, 1, 2))
    target.overwrite(
        make_orders_with_ids(spark, 3).drop("country").withColumn("price", F.lit(1.5))
    )
    assert dict(spark.table(f"{schema}.target").dtypes)["price"] == "double"
    assert values(
        verify_table(spark, f"{schema}.target"), "num_rows", "num_columns"
    ) == [(1, 7)]
    target.overwrite(make_orders_with_ids(spark))
    assert target.read().isEmpty() and collect_order_ids(target.read(version=0)) == [
        1,
        2,
    ]

    history = table_history(spark, f"{schema}.target", n=2)
    assert values(history, "version", "table_rows", "num_columns") == [
        (2, 0, 8),
        (1, 1, 7),
    ]
    latest_ts, previous_ts = (row.written_at for row in history.collect())
    assert (
        previous_ts
        <= latest_ts
        == target.latest.written_at.astimezone().replace(tzinfo=None)
    )


def test_nested_types_and_special_column_names_round_trip(spark, table):
    df = make_orders_with_ids(spark, 1).withColumns(
        {
            "a.b": F.struct(F.lit("x").alias("city")),
            "it's {odd}": F.array(F.lit(None), F.lit("")),
            "tags": F.create_map(F.lit("k"), F.lit(1)),
        }
    )
    target = table()
    target.overwrite(df)
    merge(target, df)
    assert (
        target.read().columns == df.columns and target.read().collect() == df.collect()
    )


@pytest.mark.parametrize(
    "write",
    [VersionedTable.overwrite, VersionedTable.append, merge],
    ids=["overwrite", "append", "merge"],
)
def test_failed_write_leaves_table_unchanged_and_can_be_retried(spark, table, write):
    table().overwrite(make_orders_with_ids(spark, 1))
    with pytest.raises(Exception, match="disk on fire"):
        write(table(), with_failing_column(make_orders_with_ids(spark, 2, 3)))
    assert collect_order_ids(table().read()) == [1] and table().history().count() == 1
    assert write(table(), make_orders_with_ids(spark, 2, 3)).version == 1
    assert collect_order_ids(table().read())[-2:] == [2, 3]


def test_recovers_from_crash_between_commit_and_view_update(
    spark, schema, table, monkeypatch
):
    target = table()
    target.overwrite(make_orders_with_ids(spark, 1))

    def simulate_crash(**_options):
        raise SimulatedCrash

    monkeypatch.setattr(target, "_define_view", simulate_crash)
    with pytest.raises(SimulatedCrash):
        target.append(make_orders_with_ids(spark, 2), batch_id="b")
    assert collect_order_ids(spark.table(f"{schema}.target")) == [1]
    table().append(make_orders_with_ids(spark, 2), batch_id="b")
    assert collect_order_ids(spark.table(f"{schema}.target")) == [1, 2]


def test_table_is_recovered_after_catalog_entries_are_dropped(spark, schema, table):
    target = table(partition_by=["year"])
    target.overwrite(enrich_sales(make_orders_with_ids(spark, 1, 2)))
    merge(target, enrich_sales(make_orders_with_ids(spark, 2, 3, order_date=None)))
    spark.sql(f"DROP VIEW {schema}.target")
    for backing_table in spark.catalog.listTables(schema, "target__*"):
        spark.sql(f"DROP TABLE {schema}.{backing_table.name}")
    recovered_df = table_scan(spark, f"spark_catalog.{schema}.target")
    assert_same_rows(
        recovered_df.select("order_id", "year"), [(1, 2024), (2, None), (3, None)]
    )


def test_writes_enforce_schema_but_ignore_column_order(spark, table):
    target = table()
    df = make_orders_with_ids(spark, 1)
    target.create_if_missing(ORDER)
    mismatched_dfs = [
        df.drop("country"),
        enrich_sales(df),
        df.withColumn("price", F.lit(1.0)),
    ]
    for mismatched_df in mismatched_dfs:
        with pytest.raises(SchemaError):
            target.append(mismatched_df)
        with pytest.raises(SchemaError):
            target.overwrite(mismatched_df, replace_schema=False)
    with pytest.raises(SchemaError):
        target.append(target.stage(mismatched_dfs[0]))
    target.append(df.select(df.columns[::-1]))
    assert_same_rows(target.read(), df)


def test_merges_replace_earlier_rows_only(spark, table):
    target = table()
    target.overwrite(make_orders_with_ids(spark, 1, 1, 2, 2, None, price="1.00"))
    merge(target, make_orders_with_ids(spark, 1, 3, None, price="2.00"))
    target.append(make_orders_with_ids(spark, 1, 4, price="3.00"))
    merge(target, make_orders_with_ids(spark, 3, 4, price="4.00"))
    prices = [(2, 1), (2, 1), (1, 2), (None, 2), (1, 3), (3, 4), (4, 4)]
    expected = [(order_id, Decimal(price)) for order_id, price in prices]
    assert_same_rows(target.read().select("order_id", "price"), expected)

    assert target.latest.table_rows == 7
    assert "Join" not in physical_plan(target.read())


def test_merge_rejects_duplicate_keys_and_schema_mismatch(spark, table):
    target = table()
    merge(target, make_orders_with_ids(spark, 1))
    with pytest.raises(DuplicateKeyError):
        merge(target, make_orders_with_ids(spark, 2, 2))
    with pytest.raises(SchemaError):
        merge(target, make_orders_with_ids(spark, 2).drop("country"))
    assert collect_order_ids(target.read()) == [1]


@pytest.mark.parametrize("limit", [100, 64 * 2**20])
def test_merge_commits_one_version_with_row_count_at_any_size(
    spark, table, configure, limit
):
    configure({settings.BROADCAST_BYTES: str(limit)})
    target = table()
    target.overwrite(make_orders_with_ids(spark, *range(30)))
    merge(target, make_orders_with_ids(spark, *range(20, 50)))
    history = values(target.history(), "version", "operation", "table_rows")
    assert history == [(1, "merge", 50), (0, "overwrite", 30)]
    target.restore(target.latest.version - 1)
    assert collect_order_ids(target.read()) == list(range(30))


def test_table_open_and_batch_lookup_avoid_full_history_scan(spark, table, monkeypatch):
    table().append(make_orders_with_ids(spark, 1), batch_id="first")
    history_dir = Path(table().name.location(spark).removeprefix("file:"), "history")
    entry = json.loads((history_dir / "0000000000.json").read_text())
    for version in range(1, 10_000):
        overrides = {"version": version, "batch_id": None, "in_effect": [[0, version]]}
        (history_dir / f"{version:010d}.json").write_text(json.dumps(entry | overrides))

    read_calls, read_text = [], Folder.read_text
    monkeypatch.setattr(
        Folder, "read_text", lambda *args: read_calls.append(args) or read_text(*args)
    )
    target = table()
    assert (target.latest.version, target.write_of("first").version) == (9999, 0)
    assert target.write_of("second") is None and len(read_calls) == 2
    assert len(target.history(last=5).inputFiles()) == 5


@pytest.mark.parametrize("seed", [1, 2])
def test_random_write_sequence_matches_in_memory_model(spark, table, configure, seed):
    configure(
        {settings.BROADCAST_BYTES: str(20 * seed), settings.SKEW_THRESHOLD_ROWS: "2"}
    )
    rng = random.Random(seed)
    target = table()
    states = [[]]
    target.create_if_missing(ORDER)
    for step in range(14):
        keys = rng.sample([None, 1, 2, 3], 2)
        df = make_orders_with_ids(spark, *keys, quantity=step)
        new_rows = [(key, step) for key in keys]
        action = rng.choice(["append", "append", "merge", "merge", "merge", "undo"])
        if action == "merge":
            merge(target, df)
            states.append([row for row in states[-1] if row[0] not in keys] + new_rows)
        elif action == "undo" and len(states) > 1:
            target.undo_last_load()
            states.pop()
        else:
            target.append(df)
            states.append(states[-1] + new_rows)
        if step % 5 == 4:
            compact_table(target)
        assert_same_rows(target.read().select("order_id", "quantity"), states[-1])


def test_consecutive_appends_collapse_into_one_load_range(spark, table):
    target = table()
    for order_id in range(3):
        target.append(
            make_orders_with_ids(spark, order_id), batch_id=f"batch {order_id}"
        )
    assert target.latest.loads == [[0, 2]]
    compact_table(target)
    assert collect_order_ids(target.read()) == [0, 1, 2] and table().write_of("batch 1")


def test_overwrite_delegates_to_transactional_table_format(spark, schema, monkeypatch):
    # Use ORC in place of Delta Lake, which may not be available in the test environment.
    monkeypatch.setattr(catalog, "DELTA", "orc")
    name = f"{schema}.target"
    catalog.overwrite_table(make_orders_with_ids(spark, 1), name, "orc")
    assert (
        catalog.overwrite_table(
            enrich_sales(make_orders_with_ids(spark, 2, 3)), name, "orc"
        )
        == 2
    )
    assert spark.catalog.getTable(name).tableType == "MANAGED"
    with pytest.raises(ValueError, match="table_format"):
        catalog.overwrite_table(make_orders_with_ids(spark, 1), name, "csv")


def test_restore_reverts_data_and_schema_as_new_version(spark, table):
    target = table()
    target.overwrite(make_orders_with_ids(spark, 1))
    target.overwrite(enrich_sales(make_orders_with_ids(spark, 2, 3)))
    snapshot_df = target.read()
    restored = table().restore(0)
    assert (restored.version, restored.operation, restored.table_rows) == (
        2,
        "restore",
        1,
    )
    assert_same_rows(target.read(), make_orders_with_ids(spark, 1))
    assert collect_order_ids(snapshot_df) == [2, 3]
    with pytest.raises(LookupError):
        table().restore(9)


def test_conflicting_concurrent_write_is_rejected(spark, table):
    first_writer, second_writer = table(), table()
    stale_load = first_writer.stage(make_orders_with_ids(spark, 3))
    first_writer.overwrite(make_orders_with_ids(spark, 1))
    with pytest.raises(ConcurrentWriteError):
        second_writer.overwrite(make_orders_with_ids(spark, 2))
    with pytest.raises(ConcurrentWriteError):
        first_writer.overwrite(stale_load)
    assert collect_order_ids(table().read()) == [1]


def test_existing_unversioned_table_is_never_replaced(spark, schema, table):
    make_orders_with_ids(spark, 1).write.saveAsTable(f"{schema}.target")
    with pytest.raises(ValueError, match="refusing"):
        table()
    with pytest.raises(VerificationError):
        verify_table(spark, f"{schema}.target", expected_rows=2)


def test_unused_folders_excludes_retained_versions_and_staged_loads(spark, table):
    target = table()
    first_write = target.overwrite(make_orders_with_ids(spark, 1))
    target.overwrite(make_orders_with_ids(spark, 2))
    target.append(make_orders_with_ids(spark, 3))
    target.stage(make_orders_with_ids(spark, 4))
    assert target.unused_folders(keep_versions=3) == []
    (unused_folder,) = target.unused_folders(keep_versions=1)
    assert unused_folder.endswith(f"={first_write.loads[0][0]}")
