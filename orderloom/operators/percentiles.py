"""Exact percentiles computed without collecting a group's values in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.sliced_window import SlicedWindow
from orderloom.sources.scratch import materialize


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    percentiles: Mapping[str, int],
) -> DataFrame:
    """Return one row per group, with ``num_values`` and a column for each of ``percentiles``.

    Uses the nearest-rank method over non-null values, so every percentile is a value that
    occurs in the data. Percentiles are null for a group with only null values.

    Equal values are pre-aggregated before the shuffle, and groups that still have too many
    distinct values are range-partitioned into slices.
    """
    histogram = materialize(
        df.groupBy(*keys, value_column).agg(F.count(value_column).alias("count"))
    )
    window = SlicedWindow(keys, [value_column])
    cumulative_counts = window.with_sums(window.slice_heavy(histogram), "count")
    scaled_rank = F.col("count_so_far") * 100
    total_count = F.col("count_overall")
    return cumulative_counts.groupBy(*keys).agg(
        F.sum("count").alias("num_values"),
        *(
            F.min(
                F.when(scaled_rank >= total_count * percent, F.col(value_column))
            ).alias(name)
            for name, percent in percentiles.items()
        ),
    )
