"""Export DataFrames to files for consumers without catalog access.

The target folder exposes one published export in a numbered subfolder. Spark, Hive and Arrow ignore
names that start with an underscore, so a new export is staged and verified under such a name.
Publishing then adds the prefix to the previous export and removes it from the new one. Nothing in
the folder is ever deleted.
"""

import json
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.functions.columns import column
from orderloom.quality.reconcile import require_same_rows
from orderloom.sources.folders import Folder

# Formats that preserve all data types and distinguish null from an empty string.
FORMATS = ("parquet", "orc")
MANIFEST = "_export.json"


def write_export(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = ("year", "month"),
    file_format: str = "parquet",
) -> str:
    """Replace the published export in a folder and return the path to the new data.

    Rows with null partition values go to a separate partition. ``df`` is evaluated a second time
    to verify the files, so it must not depend on the current time.
    """
    if file_format not in FORMATS:
        raise ValueError(f"file_format must be one of {FORMATS}, not {file_format!r}")
    folder = Folder(df.sparkSession, path)
    matches = (re.fullmatch(r"_?export-(\d+)", name) for name in folder.names())
    name = f"export-{max((int(match[1]) for match in matches if match), default=0) + 1:06d}"
    staging = folder / f"_{name}"
    # Rebalance to write few files per partition while splitting large partitions across tasks.
    rebalanced = df.hint("rebalance", *partition_by)
    rebalanced.write.format(file_format).partitionBy(*partition_by).save(
        f"{staging.path}/rows"
    )
    manifest = {"format": file_format, "schema": df.schema.jsonValue()}
    staging.write_text(MANIFEST, json.dumps(manifest))
    require_same_rows(df, _read(df.sparkSession, staging))
    for previous in _list_published_exports(folder):
        folder.rename(previous, f"_{previous}")
    folder.rename(f"_{name}", name)
    return f"{folder.path}/{name}/rows"


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the current export in a folder, using the schema it was written with."""
    folder = Folder(spark, path)
    if not (published := _list_published_exports(folder)):
        raise FileNotFoundError(f"no finished export in {path}")
    return _read(spark, folder / published[-1])


def _list_published_exports(folder: Folder) -> list[str]:
    names = (name for name in folder.names() if re.fullmatch(r"export-\d+", name))
    return [name for name in names if (folder / name).has(MANIFEST)]


def _read(spark: SparkSession, export: Folder) -> DataFrame:
    manifest = json.loads(export.read_text(MANIFEST))
    schema = StructType.fromJson(manifest["schema"])
    df = (
        spark.read.format(manifest["format"]).schema(schema).load(f"{export.path}/rows")
    )
    return df.select(*map(column, schema.names))
