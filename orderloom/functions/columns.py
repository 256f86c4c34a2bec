"""Helpers for columns whose names or types are only known at run time."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quote(name: str) -> str:
    """Quote a name as a SQL identifier, so dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Return the top-level column with exactly this name."""
    return F.col(quote(name))


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as the built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def cast_like(value: Column, df: DataFrame, name: str) -> Column:
    """Cast to the type of ``df[name]``, so re-aggregating decimal sums does not widen precision."""
    return value.cast(df.schema[name].dataType)


def row_hash(column_names: Sequence[str]) -> Column:
    """Compute a 64-bit hash of the given columns."""
    # xxhash64 skips nulls, so pair each value with a null flag to preserve its position.
    return F.xxhash64(
        *(
            expr
            for name in column_names
            for expr in (column(name).isNull(), column(name))
        )
    )


def most_frequent(value: Column | str, count: Column | str) -> Column:
    """Aggregate to the value with the highest count, breaking ties in ascending order, nulls first."""
    return F.min_by(value, F.struct(-as_column(count), as_column(value)))
