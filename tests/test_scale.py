"""Scalability tests for scan pruning, shuffle counts and data skew."""

import random
import re
from datetime import date
from itertools import accumulate
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql import functions as F

from orderloom import settings
from orderloom.operators.skew import (
    HeavyKeys,
    fits_broadcast,
    join_lookup,
    join_wide_rows,
    prefilter,
)
from orderloom.operators.sliced_window import SlicedWindow
from orderloom.plans.append import append_unseen_orders, find_matching_hashes
from orderloom.plans.merge import upsert
from orderloom.plans.monthly import MONTH_COLUMNS
from orderloom.plans.queries import merge_version_diff
from orderloom.quality.queries import duplicate_order_audit
from orderloom.reports import customers, queries
from orderloom.sources import scratch
from orderloom.sources.csv_lines import parse_valid_rows
from orderloom.sources.inputs import enriched_orders, order_csv_lines
from tests.helpers import assert_same_rows, deliveries, physical_plan


def largest_task_share(df):
    partition_sizes = [
        row[1] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_enrichment_runs_in_one_codegen_stage(spark, sample_dir):
    plan = physical_plan(enriched_orders(spark, sample_dir))
    assert (
        plan.startswith("*(1) Project")
        and "Exchange" not in plan
        and "Python" not in plan
    )


@pytest.mark.parametrize(
    ("query", "needed"),
    [
        (queries.sales_by_country, ["order_id", "quantity", "price", "country"]),
        (queries.sales_by_category, ["order_id", "category", "quantity", "price"]),
        (queries.order_size_distribution, ["quantity"]),
        (queries.size_price_matrix, ["order_date", "quantity", "price"]),
    ],
)
def test_reports_scan_once_with_column_pruning(spark, sample_dir, query, needed):
    (scanned,) = re.findall(
        r"FileScan parquet \[(.*?)\]", physical_plan(query(spark, sample_dir))
    )
    assert re.findall(r"(\w+)#", scanned) == needed


def test_date_range_filter_is_pushed_down(spark, sample_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    plan = physical_plan(queries.price_volume_bridge(spark, sample_dir))
    assert "GreaterThanOrEqual(order_date,2024-01-01)" in plan


def test_duplicate_lookup_prunes_month_partitions(spark, table):
    january = {"order_date": date(2024, 1, 15)}
    march = {"order_date": date(2024, 3, 1)}
    target = table(partition_by=MONTH_COLUMNS)
    append_unseen_orders(deliveries(spark, january, march), target)
    # Corrupt the March file so that the test fails if its partition is read.
    (file_uri,) = target.read().where("month = 3").select(F.input_file_name()).first()
    Path(unquote(urlparse(file_uri).path)).write_bytes(b"not Parquet")
    assert append_unseen_orders(deliveries(spark, january), target).rows_written == 0


def test_duplicate_lookup_reads_only_date_and_hash_columns(spark, table, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    target = table(partition_by=MONTH_COLUMNS)
    append_unseen_orders(deliveries(spark, {}), target)
    plan = physical_plan(
        find_matching_hashes(scratch.materialize(target.read()), target.read())
    )
    (scan,) = re.findall("FileScan.*target__loads.*", plan)
    assert scan.endswith("struct<order_date:date,order_hash:bigint>")
    assert "EqualTo(order_date,2024-01-15)" in scan


def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir):
    plan = physical_plan(queries.top_products_by_country(spark, sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)
    assert "Exchange" not in physical_plan(
        queries.largest_orders_preview(spark, sample_dir)
    )


def test_running_spend_without_skew_uses_one_shuffle_and_one_sort(spark, sample_dir):
    plan = physical_plan(queries.customer_running_spend(spark, sample_dir))
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


def test_csv_lines_are_parsed_only_once(spark, sample_dir):
    plan = physical_plan(parse_valid_rows(order_csv_lines(spark, sample_dir)))
    assert plan.count("from_csv") == plan.count("regexp_extract_all") == 1
    assert "Exchange" not in plan


def test_broadcast_size_estimate_includes_string_length(spark, configure):
    configure({settings.BROADCAST_BYTES: "1000"})
    assert fits_broadcast(spark.range(10).withColumn("name", F.lit("short")))
    assert not fits_broadcast(spark.range(10).withColumn("name", F.lit("long" * 50)))


@pytest.mark.parametrize("hot_key", [0, None])
def test_non_broadcast_lookup_join_distributes_hot_key(spark, as_if_large, hot_key):
    key = (
        F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    df = spark.range(0, 4000, numPartitions=40).select(key)
    joined = join_lookup(df, df.groupBy("key").count(), ["key"], "inner")
    broadcasts = re.findall("BroadcastHashJoin.*", physical_plan(joined))
    assert all(
        "[_slot#" in join for join in broadcasts
    ), "only the list of heavy keys is broadcast"
    assert_same_rows(joined.groupBy("count").count(), [(1, 2000), (2000, 2000)])
    assert largest_task_share(joined) < 0.25


@pytest.mark.parametrize("hot_key", [0, None])
def test_large_upsert_avoids_hot_key_skew(spark, as_if_large, hot_key):
    key = (
        F.when(F.col("id") % 2 == 0, F.lit(hot_key)).otherwise(F.col("id")).alias("key")
    )
    current = spark.range(0, 4000, numPartitions=40).select(key)
    merged = upsert(current, spark.range(1, 1001).toDF("key"), ["key"])
    assert merged.count() == 4500 and largest_task_share(merged) < 0.2
    assert upsert(merged, spark.range(1).select(key), ["key"]).count() == 2501


@pytest.mark.parametrize("filter_bytes", [0, 256, 2**20])
@pytest.mark.parametrize("how", ["left", "inner"])
def test_wide_row_join_is_correct_for_any_prefilter_size(
    spark, as_if_large, configure, filter_bytes, how
):
    configure({settings.BROADCAST_BYTES: str(filter_bytes)})
    df = spark.range(0, 1200, numPartitions=12).selectExpr(
        "if(id % 2 = 0, NULL, id) AS key"
    )
    lookup = df.where("key < 100 OR key IS NULL").groupBy("key").count()
    joined = join_wide_rows(df, scratch.materialize(lookup), ["key"], how)
    matched = [(None, 600)] * 600 + [(key, 1) for key in range(1, 100, 2)]
    unmatched = [(key, None) for key in range(101, 1200, 2) if how == "left"]
    assert_same_rows(joined, matched + unmatched)
    assert largest_task_share(joined.where("key IS NULL")) < 0.5


def test_split_handles_any_number_of_hot_keys(spark, as_if_large):
    df = spark.range(13_000).selectExpr("if(id < 12000, id % 1200, id) AS key")
    regular_df, skewed_df = HeavyKeys.find(df, ["key"]).split(df)
    assert (
        regular_df.where("key < 1200").isEmpty()
        and regular_df.count() + skewed_df.count() == 13_000
    )
    assert regular_df.count() > 990


@pytest.mark.parametrize(
    ("limit", "join"), [(3200, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_prefilter_works_for_any_number_of_keys(
    spark, as_if_large, configure, limit, join
):
    configure({settings.BROADCAST_BYTES: str(limit)})
    filtered_df = prefilter(
        spark.range(5000), spark.range(9000).selectExpr("id % 500 AS id"), ["id"]
    )
    assert join in physical_plan(filtered_df)
    assert filtered_df.where("id < 500").count() == 500 and filtered_df.count() < 700


@pytest.mark.parametrize("query", [merge_version_diff, duplicate_order_audit])
def test_orders_are_filtered_before_a_wide_aggregate(
    spark, awkward_dir, as_if_large, query
):
    plan = physical_plan(query(spark, awkward_dir))
    assert re.search(
        r"(?s)partial_sum\(\(cast\(quantity.*SortMergeJoin[^\n]*LeftSemi", plan
    )


def test_sliced_window_matches_python_reference(spark, as_if_large):
    rng = random.Random(4)
    sizes = {None: 300, "hot": 500, "small": 3, "single": 1}
    groups = {
        key: [rng.randrange(-9, 10) for _ in range(size)] for key, size in sizes.items()
    }
    rows = [
        (key, *step) for key, amounts in groups.items() for step in enumerate(amounts)
    ]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "key string, step int, amount bigint")

    window = SlicedWindow(["key"], ["step"])
    result = window.with_sums(window.slice_heavy(df), "amount")
    result = window.with_previous(result, "before", F.col("amount"))
    result = window.with_next(result, "after", F.col("amount"))
    result = result.select(
        "key", "step", "amount_overall", "amount_so_far", "before", "after"
    )
    expected = []
    for key, amounts in groups.items():
        window_values = zip(accumulate(amounts), [None, *amounts], [*amounts[1:], None])
        expected += [
            (key, step, sum(amounts), *values)
            for step, values in enumerate(window_values)
        ]
    assert_same_rows(result, expected)
    assert largest_task_share(result.where("amount_so_far IS NOT NULL")) < 0.4


@pytest.mark.parametrize(
    "order_id", ["id", "7"], ids=["different orders", "copies of one order"]
)
def test_running_spend_distributes_skewed_customer_across_tasks(
    spark, as_if_large, order_id
):
    df = spark.range(0, 4000, numPartitions=40).selectExpr(
        "1 AS customer_id",
        "DATE '2024-01-15' AS order_date",
        f"{order_id} AS order_id",
        "1.00 AS total_amount",
    )
    spend_df = customers.customer_running_spend(scratch.materialize(df))
    assert spend_df.agg(F.count("*"), F.max("spend_to_date")).first() == (4000, 4000)
    assert largest_task_share(spend_df.where("order_no > 0")) < 0.3


def test_slicing_and_salting_are_deterministic_after_shuffle_output_loss(
    spark, awkward_dir, as_if_large
):
    spend_df = queries.customer_running_spend(spark, awkward_dir)
    rows_before = spend_df.collect()
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert_same_rows(spend_df.collect(), rows_before)


def test_scratch_folder_is_under_checkpoint_dir(spark):
    folder = scratch.scratch_folder(spark)
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert checkpoint_dir in folder.path


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    outer_folder = scratch.scratch_folder(spark)
    with scratch.scratch_scope():
        scoped_folder = scratch.scratch_folder(spark)
        for folder in (outer_folder, scoped_folder):
            folder.write_text("note", "in use")
    assert (outer_folder.names(), scoped_folder.names()) == (["note"], [])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.scratch_folder(SimpleNamespace(conf={}, sparkContext=context))
