"""Read, write and verify catalog tables by name (``[[catalog.]schema.]table``).

New tables are created as a Parquet-backed ``VersionedTable``; existing plain tables stay plain.
On a cluster with Delta Lake, an overwrite can use the Delta format instead, which delegates
atomicity and history to Delta.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.quality.reconcile import VerificationError
from orderloom.schemas import align_to_table_schema
from orderloom.sources.facts import create_local_df
from orderloom.sources.folders import Folder
from orderloom.sources.names import TableName
from orderloom.sources.ordinary_tables import (
    is_plain_table,
    read_write_log,
    stage_and_swap,
)
from orderloom.sources.tables import VersionedTable

PARQUET, DELTA = "parquet", "delta"


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Read all rows and columns of a table or view."""
    quoted_name = TableName.resolve(spark, name).sql
    if spark.catalog.tableExists(quoted_name):
        return spark.table(quoted_name)
    return VersionedTable(spark, name).read()


def register_parquet(spark: SparkSession, name: str, path: str) -> None:
    """Register existing Parquet data as an external table, without copying it."""
    quoted_name = TableName.resolve(spark, name).sql
    spark.catalog.createTable(
        quoted_name, path=Folder(spark, path).path, source="parquet"
    )


def overwrite_table(
    rows: DataFrame,
    name: str,
    table_format: str = PARQUET,
    *,
    replace_schema: bool = True,
    partition_by: Sequence[str] | None = None,
    expected_rows: int | None = None,
    run_id: str | None = None,
) -> int:
    """Create or overwrite a table, optionally replacing its schema, and return the row count.

    A Parquet table is left unchanged if ``expected_rows`` is set and the row count differs.
    """
    spark = rows.sparkSession
    if table_format == DELTA:
        quoted_name = TableName.resolve(spark, name).sql
        writer = rows.write.option("overwriteSchema", replace_schema)
        writer.saveAsTable(quoted_name, DELTA, "overwrite", partition_by or None)
        return spark.table(quoted_name).count()
    if table_format != PARQUET:
        raise ValueError(
            f"table_format must be {PARQUET} or {DELTA}, not {table_format!r}"
        )

    def validate_row_count(num_rows: int) -> None:
        if expected_rows not in (None, num_rows):
            raise VerificationError(
                f"wrote {num_rows} rows for {name}, not {expected_rows}"
            )

    if not is_versioned(spark, name):
        rows = (
            rows
            if replace_schema
            else align_to_table_schema(rows, table_scan(spark, name).schema)
        )
        return stage_and_swap(
            rows,
            TableName.resolve(spark, name),
            validate_row_count,
            partition_by,
            run_id,
        )
    table = VersionedTable(spark, name, partition_by)
    staged_load = table.stage(rows, keep_layout=not replace_schema)
    validate_row_count(staged_load.num_rows)
    return table.overwrite(staged_load, batch_id=run_id).rows_written


def is_versioned(spark: SparkSession, name: str, table_format: str = PARQUET) -> bool:
    """Return whether writes use ``VersionedTable``, the only table type that needs file access."""
    return table_format == PARQUET and not is_plain_table(
        spark, TableName.resolve(spark, name)
    )


def verify_table(
    spark: SparkSession, name: str, expected_rows: int | None = None
) -> DataFrame:
    """Return a table's row and column counts; raise if ``expected_rows`` is set and differs."""
    df = table_scan(spark, name)
    num_rows = df.count()
    if expected_rows not in (None, num_rows):
        raise VerificationError(
            f"{name} has {num_rows} rows, but should have {expected_rows}"
        )
    stats = (name, num_rows, len(df.columns))
    return create_local_df(
        spark, [stats], "table_name string, num_rows bigint, num_columns int"
    )


def table_history(
    spark: SparkSession, name: str, n: int = 5, table_format: str = PARQUET
) -> DataFrame:
    """Return the latest ``n`` writes to a table, newest first."""
    if table_format == DELTA:
        return spark.sql(
            f"DESCRIBE HISTORY {TableName.resolve(spark, name).sql} LIMIT {n:d}"
        )
    if not is_versioned(spark, name):
        return read_write_log(spark, TableName.resolve(spark, name)).limit(n)
    return VersionedTable(spark, name).history(last=n)
