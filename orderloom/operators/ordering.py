"""Sorting, previews and deduplication by key."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.functions.columns import column


def sort_by_metric(report: DataFrame, metric: str, keys: Sequence[str]) -> DataFrame:
    """Sort by ``metric`` descending, nulls last; ``keys`` break ties for a deterministic order."""
    return report.orderBy(F.desc(metric), *keys)


def sort_by_key(report: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sort by ``keys`` ascending, nulls first."""
    return report.orderBy(*keys)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Return ``n`` arbitrary rows, or the first ``n`` by ``order_by``, without a full sort."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by`` ascending."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by`` ascending."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    # Partial aggregation lets every task reduce a hot key to one row before the shuffle.
    value_struct = F.struct(*(column(name) for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(value_struct, F.struct(*order_by)).alias("chosen")
    )
    return deduplicated.select(*keys, "chosen.*").select(*map(column, df.columns))
