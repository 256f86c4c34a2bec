"""Scratch tables for running a job on real data without modifying a real target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.sources.scratch import scratch_schema
from orderloom.sources.tables import VersionedTable

TARGET = "enriched_orders"


def scratch_table(
    spark: SparkSession, name: str = TARGET, partition_by: Sequence[str] = ()
) -> VersionedTable:
    """Return a table with no commits in a new scratch schema."""
    return VersionedTable(spark, f"{scratch_schema(spark)}.{name}", partition_by)


def create_scratch_target(enriched_df: DataFrame) -> VersionedTable:
    """Create a scratch table with the given orders as its first version."""
    target = scratch_table(enriched_df.sparkSession)
    target.overwrite(enriched_df)
    return target
