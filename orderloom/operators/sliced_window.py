"""Skew-aware ordered windows for groups of any size.

A regular window sorts each group in a single task. Here a skewed group is range-partitioned
into consecutive slices. The window runs within each slice, and a summary with one row per
skewed group and slice propagates sums and lag/lead values across slice boundaries. Slices are
ranges of a single sort order, so the summary has at most as many rows as there are skewed
groups plus shuffle partitions, which makes it safe to broadcast.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderloom.functions.columns import cast_like
from orderloom.operators.skew import HeavyKeys, join_null_safe
from orderloom.sources.scratch import materialize

IS_SLICED = "_is_sliced"
SLICE = "_slice"


class SlicedWindow:
    """A window partitioned by ``partition_by`` and ordered by ``order_by`` ascending.

    Prepare the input with ``slice_heavy`` or ``slice_all``, then add columns with the ``with_``
    methods. Rows that tie on ``order_by`` share a slice, so pre-aggregate large sets of ties.
    """

    def __init__(self, partition_by: Sequence[str], order_by: Sequence[Column | str]):
        self._keys = list(partition_by)
        self._order = list(order_by)
        self._slice_keys = [*self._keys, IS_SLICED, SLICE]
        self._inside_slice = Window.partitionBy(*self._slice_keys).orderBy(*self._order)
        self._over_slices = Window.partitionBy(*self._keys, IS_SLICED).orderBy(SLICE)

    def slice_all(self, df: DataFrame) -> DataFrame:
        """Range-partition every group into slices. Use for data with only one or a few groups."""
        partitioned = df.repartitionByRange(*self._keys, *self._order)
        # Spark resamples the range boundaries on each evaluation; materialize to keep them stable.
        return materialize(
            partitioned.withColumns(
                {IS_SLICED: F.lit(True), SLICE: F.spark_partition_id()}
            )
        )

    def slice_heavy(self, df: DataFrame, *, copies_matter: bool = True) -> DataFrame:
        """Range-partition only the skewed groups into slices.

        If no group is skewed, the optimizer reduces the subsequent steps to a regular window. If
        ``copies_matter`` is false, identical rows in skewed groups are deduplicated.
        """
        unsliced_columns = {IS_SLICED: F.lit(False), SLICE: F.lit(0)}
        hot_keys = HeavyKeys.find(df, self._keys)
        if hot_keys is None:
            return df.withColumns(unsliced_columns)
        unskewed, skewed = hot_keys.split(df)
        sliced = self.slice_all(skewed if copies_matter else skewed.distinct())
        return unskewed.withColumns(unsliced_columns).unionByName(sliced)

    def with_sums(self, sliced: DataFrame, *columns: str) -> DataFrame:
        """Add the running total ``<name>_so_far`` and the group total ``<name>_overall``.

        The running total includes the current row. The input columns must not contain nulls.
        """
        start = Window.unboundedPreceding
        end = Window.unboundedFollowing
        summary = self._per_slice(
            sliced, *(F.sum(name).alias(name) for name in columns)
        )
        sums, temp_columns = {}, []
        for name in columns:
            total = F.sum(name)
            offset_column = f"_earlier_{name}"
            overall_column = f"_overall_{name}"
            summary = summary.withColumns(
                {
                    offset_column: total.over(self._over_slices.rowsBetween(start, -1)),
                    overall_column: total.over(
                        self._over_slices.rowsBetween(start, end)
                    ),
                }
            )
            running_total = total.over(self._inside_slice.rowsBetween(start, 0))
            slice_total = total.over(self._inside_slice.rowsBetween(start, end))
            sums[f"{name}_so_far"] = cast_like(
                running_total + F.coalesce(offset_column, F.lit(0)), sliced, name
            )
            sums[f"{name}_overall"] = cast_like(
                F.coalesce(overall_column, slice_total), sliced, name
            )
            temp_columns += [offset_column, overall_column]
        return (
            self._join(sliced, summary.drop(*columns))
            .withColumns(sums)
            .drop(*temp_columns)
        )

    def with_previous(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the lag of ``value``, or null for a group's first row. ``value`` must be non-null."""
        return self._with_neighbour(sliced, name, value, F.lag, F.max_by)

    def with_next(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the lead of ``value``, or null for a group's last row. ``value`` must be non-null."""
        return self._with_neighbour(sliced, name, value, F.lead, F.min_by)

    def with_latest(self, sliced: DataFrame, name: str, value: Column) -> DataFrame:
        """Forward-fill: add the last non-null ``value`` up to and including the current row.

        Values may be large, so the slice boundary values are joined without a broadcast hint.
        """
        start = Window.unboundedPreceding
        sort_key = F.when(value.isNotNull(), F.struct(*self._order))
        boundaries = self._per_slice(sliced, F.max_by(value, sort_key).alias("_edge"))
        last_before_slice = F.last("_edge", ignorenulls=True).over(
            self._over_slices.rowsBetween(start, -1)
        )
        last_in_slice = F.last(value, ignorenulls=True).over(
            self._inside_slice.rowsBetween(start, 0)
        )
        df = sliced.withColumn(name, last_in_slice)
        df = join_null_safe(
            df,
            boundaries.withColumn("_edge", last_before_slice),
            self._slice_keys,
            "left",
        )
        return df.withColumn(name, F.coalesce(name, "_edge")).drop("_edge")

    def _with_neighbour(
        self,
        sliced: DataFrame,
        name: str,
        value: Column,
        offset_func: Callable[[Column | str], Column],
        boundary_agg: Callable[[Column, Column], Column],
    ) -> DataFrame:
        boundaries = self._per_slice(
            sliced, boundary_agg(value, F.struct(*self._order)).alias("_edge")
        )
        summary = boundaries.withColumn(
            "_edge", offset_func("_edge").over(self._over_slices)
        )
        adjacent_value = F.coalesce(
            offset_func(value).over(self._inside_slice), "_edge"
        )
        return (
            self._join(sliced, summary).withColumn(name, adjacent_value).drop("_edge")
        )

    def _per_slice(self, sliced: DataFrame, *aggregates: Column) -> DataFrame:
        return sliced.where(IS_SLICED).groupBy(*self._slice_keys).agg(*aggregates)

    def _join(self, sliced: DataFrame, summary: DataFrame) -> DataFrame:
        return join_null_safe(sliced, F.broadcast(summary), self._slice_keys, "left")
