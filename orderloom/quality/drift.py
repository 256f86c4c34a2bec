"""Checks for schema drift, distribution drift and late-arriving data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.functions.orders import total_amount
from orderloom.operators.skew import join_null_safe
from orderloom.quality.profile import null_count

MIX_DIMENSIONS = ("country", "category", "order_size", "price_category")


def schema_drift_report(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row per column in either schema, with its old and new type and null count.

    ``status`` is ``added``, ``dropped``, ``retyped`` or ``same``. Column order is ignored.
    """
    status = (
        F.when(F.isnull("old_type"), "added")
        .when(F.isnull("new_type"), "dropped")
        .when(F.col("old_type") != F.col("new_type"), "retyped")
        .otherwise("same")
    )
    joined = _describe_columns(old, "old").join(
        _describe_columns(new, "new"), "column_name", "full"
    )
    return joined.select(
        "column_name",
        status.alias("status"),
        "old_type",
        "new_type",
        "old_nulls",
        "new_nulls",
    )


def _describe_columns(df: DataFrame, prefix: str) -> DataFrame:
    entries = (
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(field.dataType.simpleString()).alias(f"{prefix}_type"),
            null_count(field.name).alias(f"{prefix}_nulls"),
        )
        for field in df.schema
    )
    return df.agg(F.array(*entries).alias("entries")).select(F.inline("entries"))


def batch_mix_drift(
    baseline: DataFrame, feed: DataFrame, dimensions: Sequence[str] = MIX_DIMENSIONS
) -> DataFrame:
    """Measure each batch's distribution drift from the baseline. Both inputs must be enriched.

    ``distance`` is the total variation distance: 0 for identical distributions and 1 for
    disjoint ones. ``new_values`` counts the distinct values missing from the baseline.
    """
    baseline_counts = _value_counts(baseline, dimensions).withColumnRenamed(
        "count", "known"
    )
    batch_counts = _value_counts(feed, dimensions, "batch_no").withColumnRenamed(
        "count", "seen"
    )
    totals = join_null_safe(
        batch_counts.groupBy("batch_no", "dimension").agg(
            F.sum("seen").alias("all_seen")
        ),
        baseline_counts.groupBy("dimension").agg(F.sum("known").alias("all_known")),
        ["dimension"],
        "left",
    )
    baseline_share = F.coalesce(F.col("known") / F.col("all_known"), F.lit(0))
    abs_diff_sum = F.sum(F.abs(F.col("seen") / F.col("all_seen") - baseline_share))
    # The left join drops values that occur only in the baseline. Their combined share is
    # 1 minus the baseline share of the matched values.
    unmatched_share = 1 - F.coalesce(F.sum("known"), F.lit(0)) / F.max("all_known")
    distance = F.least(
        (abs_diff_sum + F.coalesce(unmatched_share, F.lit(0))) / 2, F.lit(1)
    )
    joined = join_null_safe(
        batch_counts, baseline_counts, ["dimension", "value"], "left"
    )
    return (
        join_null_safe(joined, totals, ["batch_no", "dimension"], "inner")
        .groupBy("batch_no", "dimension")
        .agg(
            distance.alias("distance"),
            F.count_if(F.isnull("known")).alias("new_values"),
        )
    )


def _value_counts(
    enriched: DataFrame, dimensions: Sequence[str], *keys: str
) -> DataFrame:
    combination_counts = enriched.groupBy(*keys, *dimensions).count()
    return (
        combination_counts.unpivot(
            [*keys, "count"], list(dimensions), "dimension", "value"
        )
        .groupBy(*keys, "dimension", "value")
        .agg(F.sum("count").alias("count"))
    )


def feed_lateness(feed: DataFrame) -> DataFrame:
    """Summarize each batch's arrival delays and its late-arriving sales for prior months.

    The delay is the number of days from ``order_date`` to ``received_at``. Both percentiles are
    exact and cover late rows only. The window runs over one row per batch and delay value.
    """
    received_date = F.to_date("received_at")
    in_earlier_month = F.col("order_date") < F.trunc(received_date, "month")
    delays = feed.groupBy(
        "batch_no", F.datediff(received_date, "order_date").alias("delay")
    ).agg(
        F.count("*").alias("count"),
        F.sum(F.when(in_earlier_month, total_amount())).alias("sales"),
    )
    delay = F.col("delay")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    def delay_percentile(percent: int) -> Column:
        reaches_percentile = F.col("late_so_far") * 100 >= F.col("all_late") * percent
        return F.min(F.when((delay > 0) & reaches_percentile, delay))

    batch_window = Window.partitionBy("batch_no")
    late_count = count_rows_where(delay > 0)
    return (
        delays.withColumn("late_so_far", late_count.over(batch_window.orderBy("delay")))
        .withColumn("all_late", late_count.over(batch_window))
        .groupBy("batch_no")
        .agg(
            F.sum("count").alias("num_rows"),
            count_rows_where(delay.isNull()).alias("num_undated"),
            count_rows_where(delay < 0).alias("num_early"),
            late_count.alias("num_late"),
            delay_percentile(50).alias("median_delay_days"),
            delay_percentile(95).alias("p95_delay_days"),
            cast_like(F.sum("sales"), delays, "sales").alias("earlier_month_sales"),
        )
    )
