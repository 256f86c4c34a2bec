"""Build small DataFrames from values already available on the driver."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, which needs no Spark job or Python worker."""
    schema, rows = StructType.fromDDL(ddl), list(rows)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)
