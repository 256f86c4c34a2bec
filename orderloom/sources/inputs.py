"""Readers for input tables, each a Parquet file or folder at ``<data_dir>/<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom import schemas
from orderloom.operators.enrich import enrich_sales
from orderloom.sources.folders import Folder


def input_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the data directory."""
    return f"{data_dir}/{table}.parquet"


def raw_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders with their stored schema."""
    return spark.read.parquet(input_path(data_dir, "raw_orders"))


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders and add derived columns. Spark prunes any that are unused."""
    return enrich_sales(raw_orders(spark, data_dir))


def raw_orders_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the source orders exported with a newer schema."""
    return spark.read.parquet(input_path(data_dir, "raw_orders_wide"))


def order_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read new orders, delivered in numbered batches."""
    return spark.read.schema(schemas.DELIVERY).parquet(
        input_path(data_dir, "order_feed")
    )


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read order corrections, delivered in numbered batches."""
    return spark.read.schema(schemas.CHANGE).parquet(
        input_path(data_dir, "order_changes")
    )


def order_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived CSV uploads, stored as one row per line."""
    return spark.read.schema(schemas.CSV_LINE).parquet(
        input_path(data_dir, "order_csv_lines")
    )


def parquet_stream(
    spark: SparkSession, path: str, schema: StructType, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream with an explicit schema.

    Any backlog is processed in micro-batches of at most ``files_per_batch`` files.
    """
    if Folder(spark, path).is_file():
        # The streaming file source rejects a plain file path but accepts a glob that matches it.
        path = f"{path[:-1]}[{path[-1]}]"
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(path)
