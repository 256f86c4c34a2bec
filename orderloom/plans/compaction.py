"""Small-file compaction for versioned tables."""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.quality.reconcile import require_same_rows
from orderloom.sources.history import Commit
from orderloom.sources.tables import VersionedTable


def compact_table(target: VersionedTable, rows_per_file: int = 5_000_000) -> Commit:
    """Rewrite the table into fewer files as a new version, leaving earlier versions unchanged.

    The staged rows are verified against the originals before commit, so a failure changes nothing.
    """
    existing = target.read()
    num_files = _with_file_name(existing).select("file_name").distinct().count()
    num_partitions = min(num_files, ceil(target.latest.table_rows / rows_per_file))
    staged = target.stage(existing.coalesce(max(1, num_partitions)), keep_layout=True)
    require_same_rows(existing, staged.rows)
    return target.overwrite(staged, operation="compact")


def describe_version(target: VersionedTable, version: int) -> DataFrame:
    """Scan a table version and return one row with its row count, revenue and data file count."""
    return _with_file_name(target.read(version)).agg(
        F.lit(version).cast("bigint").alias("version"),
        F.lit(target.write_at(version).operation).alias("operation"),
        F.count("*").alias("num_rows"),
        F.sum("total_amount").alias("total_revenue"),
        F.count_distinct("file_name").alias("num_files"),
    )


def _with_file_name(df: DataFrame) -> DataFrame:
    return df.withColumn("file_name", F.input_file_name())
