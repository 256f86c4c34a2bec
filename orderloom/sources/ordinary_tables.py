"""Overwrite a plain catalog table, such as one created by another tool.

The table stays a plain table for its readers. Only catalog operations are used, so this also works
in a serverless session. New data is written to a staging table, validated, and swapped in with two
renames. The old data is backed up in ``<name>__before_<id>`` until its owner drops it, and each
overwrite is logged in ``<name>__writes``.
"""

from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.sources.facts import create_local_df
from orderloom.sources.names import TableName

_WRITE_LOG_SUFFIX = "__writes"
_WRITE_LOG_COLUMNS = """
    version bigint, written_at timestamp, operation string, table_rows bigint, num_columns int,
    batch_id string, old_rows_in string
"""


def is_plain_table(spark: SparkSession, name: TableName) -> bool:
    """Return whether ``name`` is a table rather than a view, or was before an interrupted swap."""
    if table_type := _get_table_type(spark, name):
        return table_type != "VIEW"
    return spark.catalog.tableExists(name.with_suffix(_WRITE_LOG_SUFFIX).sql)


def stage_and_swap(
    df: DataFrame,
    name: TableName,
    validate_row_count: Callable[[int], None],
    partition_by: Sequence[str] | None = None,
    run_id: str | None = None,
) -> int:
    """Replace the data and schema and return the row count, unless ``validate_row_count`` raises."""
    spark = df.sparkSession
    attempt_id = uuid4().hex[:8]
    staging, backup = (
        name.with_suffix(f"__{role}_{attempt_id}") for role in ("staged", "before")
    )
    # Keep external tables external: renaming a managed table could collide with their location.
    options = (
        {"path": staging.location(spark)}
        if _get_table_type(spark, name) == "EXTERNAL"
        else {}
    )
    df.write.saveAsTable(staging.sql, partitionBy=partition_by or None, **options)
    num_rows = spark.table(staging.sql).count()
    validate_row_count(num_rows)

    if spark.catalog.tableExists(name.sql):
        spark.sql(f"ALTER TABLE {name.sql} RENAME TO {backup.in_catalog}")
    spark.sql(f"ALTER TABLE {staging.sql} RENAME TO {name.in_catalog}")
    version = read_write_log(spark, name).count()
    now = datetime.now(UTC)
    entry = (version, now, "overwrite", num_rows, len(df.columns), run_id, str(backup))
    writer = create_local_df(spark, [entry], _WRITE_LOG_COLUMNS).write.mode("append")
    writer.saveAsTable(name.with_suffix(_WRITE_LOG_SUFFIX).sql)
    return num_rows


def read_write_log(spark: SparkSession, name: TableName) -> DataFrame:
    """Return the overwrite history of a plain table, newest first."""
    log_table = name.with_suffix(_WRITE_LOG_SUFFIX).sql
    if not spark.catalog.tableExists(log_table):
        return create_local_df(spark, [], _WRITE_LOG_COLUMNS)
    return spark.table(log_table).orderBy(F.desc("version"))


def _get_table_type(spark: SparkSession, name: TableName) -> str | None:
    exists = spark.catalog.tableExists(name.sql)
    return spark.catalog.getTable(name.sql).tableType if exists else None
