import math
from collections import Counter
from datetime import date
from statistics import median_low, quantiles

import pytest
from pyspark.sql import functions as F

from orderloom.operators.enrich import enrich_sales
from orderloom.quality import labels, profile, queries, sampling
from orderloom.quality.reconcile import reconcile
from orderloom.quality.rules import UniqueKeyRule, quality_report, with_failed_rules
from orderloom.sources.inputs import enriched_orders
from tests.datasets import ACUTE, TABLE_SCHEMAS, NO_BREAK_SPACE, make_edge_case_tables
from tests.helpers import assert_same_rows, orders, values


def test_profiles_handle_nested_types_and_special_column_names(spark):
    df = spark.range(2).select(
        F.when(F.col("id") == 0, math.nan).alias("a.b"),
        F.array().cast("array<int>").alias("two `words`"),
        F.create_map(F.lit("k"), "id").alias("count"),
    )
    null_counts_df = profile.null_profile(df)
    assert null_counts_df.first().asDict() == {"a.b": 1, "two `words`": 0, "count": 0}
    assert_same_rows(
        profile.column_profile(df).select("column_name", "num_distinct", "top_value"),
        [("a.b", 1, "NaN"), ("two `words`", 1, "[]"), ("count", 2, '{"k":0}')],
    )


def test_row_count_and_date_range(spark):
    df = orders(spark, {"order_date": None}, {"order_date": date(1970, 1, 1)}, {})
    assert values(profile.row_count(df)) == [(3,)]
    assert values(profile.date_range(df)) == [(date(1970, 1, 1), date(2024, 1, 15))]


def test_schema_report_handles_empty_input(spark, empty_dir):
    report = queries.schema_report(spark, empty_dir).collect()
    assert Counter(row.stage for row in report) == {"source": 8, "enriched": 15}
    assert tuple(report[6]) == ("source", 7, "price", "decimal(12,2)", True)
    assert tuple(report[16]) == ("enriched", 9, "total_amount", "decimal(23,2)", True)
    non_nullable_columns = [row.column_name for row in report if not row.nullable]
    assert non_nullable_columns == ["order_size", "price_category", "processed_at"]


def test_schema_drift(spark, awkward_dir):
    tables = make_edge_case_tables()
    drift_df = queries.schema_drift_report(spark, awkward_dir)
    report = {row.column_name: row for row in drift_df.collect()}
    assert {
        name: row.status for name, row in report.items() if row.status != "same"
    } == {
        "customer_id": "dropped",
        **dict.fromkeys(["order_date", "price"], "retyped"),
        **dict.fromkeys(["processed_at", "ship_to", "coupons", "remark"], "added"),
    }
    assert (report["price"].old_type, report["price"].new_type) == (
        "decimal(12,2)",
        "double",
    )
    for name, row in report.items():
        for num_nulls, table in (
            (row.old_nulls, "raw_orders"),
            (row.new_nulls, "raw_orders_wide"),
        ):
            column = [
                order[name]
                for order in tables[table]
                if name in TABLE_SCHEMAS[table].names
            ]
            assert num_nulls == (column.count(None) if column else None)


def test_custom_quality_rules(spark):
    df = orders(spark, {"quantity": 900}, {"quantity": None}, {"customer_id": 2})
    rules = {
        "huge": F.col("quantity") > 100,
        "again": UniqueKeyRule("customer_id"),
        "never": "false",
    }
    assert_same_rows(
        quality_report(df, rules),
        [("huge", 1, 3, 1 / 3), ("again", 2, 3, 2 / 3), ("never", 0, 3, 0.0)],
    )
    flagged_df = with_failed_rules(df, rules)
    assert flagged_df.columns == [*df.columns, "failed_rules"]
    assert_same_rows(
        flagged_df.select("failed_rules"), [("huge,again",), ("again",), (None,)]
    )


def test_labels_normalize_case_unicode_form_and_outer_whitespace_but_keep_accents(
    spark,
):
    variants = ["Perú", "Perú", "PERÚ", f"Peru{ACUTE}", f"{NO_BREAK_SPACE}perú\t"]
    others = ["Peru", "Pe rú", None]
    df = orders(spark, *({"country": country} for country in variants + others))
    standardized = labels.standardize_labels(df)
    assert standardized.columns == df.columns
    assert Counter(row.country for row in standardized.collect()) == Counter(
        ["Perú"] * 5 + others
    )


def test_reconcile_detects_differences_missed_by_counts_and_sums(spark):
    old = [{"country": "same", "order_id": number} for number in (1, 2, 2)]
    new = old[::-1]
    old += [{"country": "other copies", "order_id": number} for number in (1, 1, 2)]
    new += [{"country": "other copies", "order_id": number} for number in (1, 2, 2)]
    old += [{"country": "moved text", "product_name": "x", "category": None}]
    new += [
        {"country": "moved text", "product_name": None, "category": "x"},
        {"country": None},
    ]
    diff_df = reconcile(
        *(enrich_sales(orders(spark, *rows)) for rows in (old, new)), ["country"]
    )
    assert values(diff_df.where("is_same"), "country") == [("same",)]
    assert values(diff_df.where("old_rows != new_rows"), "country", "old_rows") == [
        (None, 0)
    ]


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir", "empty_dir"])
def test_stratified_sample_has_expected_size_and_is_subset_of_input(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    sample_df = queries.stratified_review_sample(spark, data_dir)
    population = (
        enriched_orders(spark, data_dir).select(sample_df.columns[:-1]).collect()
    )
    sample_rows = sample_df.collect()
    assert Counter(row[:-1] for row in sample_rows) <= Counter(map(tuple, population))

    for stratum, size in Counter(row[-2:] for row in population).items():
        stratum_sample = [row for row in sample_rows if row[-3:-1] == stratum]
        assert [row.stratum_rows for row in stratum_sample] == [size] * min(size, 100)
        if size >= 1000:
            q1, _, q3 = quantiles(
                order_date_ordinals(r for r in population if r[-2:] == stratum)
            )
            assert q1 <= median_low(order_date_ordinals(stratum_sample)) <= q3


def order_date_ordinals(rows):
    return [row.order_date.toordinal() for row in rows if row.order_date]


def test_duplicate_rows_are_sampled_individually(spark):
    df = enrich_sales(orders(spark, *[{"order_id": 1}, {"order_id": 2}] * 1000))
    sample_counts = Counter(
        row.order_id for row in sampling.stratified_sample(df).collect()
    )
    assert sample_counts.total() == 100 and 30 <= sample_counts[1] <= 70
