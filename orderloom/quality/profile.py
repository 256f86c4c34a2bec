"""Data profiling for arbitrary tables: row counts, schemas, nulls, date ranges and value stats."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructField

from orderloom.functions.columns import column, most_frequent
from orderloom.operators.ordering import sort_by_metric
from orderloom.sources.facts import create_local_df


def row_count(rows: DataFrame) -> DataFrame:
    """Return the row count as a single-row DataFrame."""
    return rows.agg(F.count("*").alias("num_rows"))


def date_range(rows: DataFrame, name: str = "order_date") -> DataFrame:
    """Return a single row with a column's min and max, or nulls if it has no values."""
    return row_count_date_range(rows, name).drop("num_rows")


def row_count_date_range(rows: DataFrame, name: str = "order_date") -> DataFrame:
    """Compute ``row_count`` and ``date_range`` in a single pass."""
    return rows.agg(
        F.count("*").alias("num_rows"),
        F.min(column(name)).alias(f"min_{name}"),
        F.max(column(name)).alias(f"max_{name}"),
    )


def null_count(name: str) -> Column:
    """Return an aggregate that counts a column's nulls. NaN and empty values are not null."""
    return F.count_if(column(name).isNull())


def null_profile(rows: DataFrame) -> DataFrame:
    """Return a single row of per-column null counts, keeping the input column names."""
    return rows.agg(*(null_count(name).alias(name) for name in rows.columns))


def category_counts(orders: DataFrame) -> DataFrame:
    """Count the rows per category, sorted by descending count."""
    return sort_by_metric(orders.groupBy("category").count(), "count", ["category"])


def schema_report(stages: Mapping[str, DataFrame]) -> DataFrame:
    """List the position, name, type and nullability of the columns at each named stage.

    No data is scanned.
    """
    columns = [
        (stage, position, field.name, field.dataType.simpleString(), field.nullable)
        for stage, df in stages.items()
        for position, field in enumerate(df.schema, start=1)
    ]
    return create_local_df(
        next(iter(stages.values())).sparkSession,
        columns,
        "stage string, position int, column_name string, data_type string, nullable boolean",
    )


def column_profile(rows: DataFrame) -> DataFrame:
    """Return one row per column with its null count, exact distinct count, min, max and mode.

    Values are compared in their native type and reported as strings; nested types are serialized
    to JSON first. Each column gets its own scan, so a columnar table is still read only once.
    """
    return reduce(
        DataFrame.union, (_profile_column(rows, field) for field in rows.schema)
    )


def _profile_column(rows: DataFrame, field: StructField) -> DataFrame:
    value = column(field.name)
    if not isinstance(field.dataType, AtomicType):
        value = F.to_json(value)
    is_null = F.isnull("value")
    non_null_count = F.when(is_null, 0).otherwise(F.col("count"))
    return (
        rows.groupBy(value.alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            F.coalesce(F.sum(F.when(is_null, F.col("count"))), F.lit(0)).alias(
                "num_nulls"
            ),
            F.count("value").alias("num_distinct"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            most_frequent("value", non_null_count).cast("string").alias("top_value"),
            F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
        )
    )
