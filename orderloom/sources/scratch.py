"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``.

What is stored there outlives the loss of an executor, and lasts until the application ends.
"""

import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from orderloom.functions.columns import column
from orderloom.sources.folders import Folder, TemporaryFolder
from orderloom.sources.names import sql_string_literal

_SCOPED_TEMP_FOLDERS: ContextVar[list[TemporaryFolder]] = ContextVar("made_in_scope")


def scratch_folder(spark: SparkSession) -> Folder:
    """Return a new, empty temporary folder accessible to all executors."""
    folder = TemporaryFolder(spark, _shared_root(spark))
    _SCOPED_TEMP_FOLDERS.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove scratch folders created inside the block on exit. Intended for long-running jobs."""
    temp_folders: list[TemporaryFolder] = []
    token = _SCOPED_TEMP_FOLDERS.set(temp_folders)
    try:
        yield
    finally:
        _SCOPED_TEMP_FOLDERS.reset(token)
        for folder in temp_folders:
            folder.remove()


def scratch_schema(spark: SparkSession) -> str:
    """Create a catalog schema for trial runs in a new scratch folder and return its name."""
    name = f"orderloom_scratch_{uuid4().hex[:12]}"
    spark.sql(
        f"CREATE SCHEMA {name} LOCATION {sql_string_literal(scratch_folder(spark).path)}"
    )
    return name


def materialize(df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Evaluate ``df`` once by writing it to scratch storage and reading it back.

    This truncates the lineage like ``checkpoint()``. Using Parquet also gives the planner size
    statistics and enables column and partition pruning downstream.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark).path}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*map(column, df.columns))


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="orderloom-"))
    return sc.getCheckpointDir()
