"""Read a folder of uploaded text files as numbered lines.

Lines end with LF or CRLF. Any other carriage return is preserved as part of the line, since it may
appear inside a quoted field.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderloom.operators.skew import join_lookup
from orderloom.sources.folders import Folder
from orderloom.sources.scratch import materialize

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}


def read_upload_lines(spark: SparkSession, inbox: str) -> DataFrame:
    """Read all files under ``inbox`` into ``file_id``, ``path``, ``line_no`` and ``line_text``.

    ``file_id`` identifies the upload: either a file directly in the inbox, or a subfolder of part
    files, each with its own header. Lines are numbered from 1 in each file.
    """
    return number_lines(
        _with_file_metadata(spark.read.text(inbox, **_READ_OPTIONS)), inbox
    )


def stream_uploads(
    spark: SparkSession, inbox: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Stream lines from files arriving in ``inbox``. Pass each micro-batch to ``number_lines``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(reader.text(inbox, **_READ_OPTIONS))


def number_lines(raw_lines_df: DataFrame, inbox: str) -> DataFrame:
    """Assign per-file line numbers. The input must come directly from a scan of whole files.

    Large files are read in splits. Lines get consecutive IDs within a split, and cumulative line
    counts convert those to line numbers, so no file is sorted or shuffled into a single task.
    """
    split_keys = ["path", "split_start"]
    # Materialize, because Spark would split the files differently if the executor count changed.
    lines_df = materialize(
        raw_lines_df.withColumn("row_id", F.monotonically_increasing_id())
    )
    cumulative_lines = F.sum("num_lines").over(
        Window.partitionBy("path").orderBy("split_start")
    )
    split_offsets_df = (
        lines_df.groupBy(split_keys)
        .agg(F.count("*").alias("num_lines"), F.max("row_id").alias("last_row_id"))
        .select(
            *split_keys,
            _upload_name(Folder(lines_df.sparkSession, inbox)).alias("file_id"),
            (cumulative_lines - F.col("last_row_id")).alias("shift"),
        )
    )
    return join_lookup(
        lines_df, materialize(split_offsets_df), split_keys, "inner"
    ).select(
        "file_id",
        "path",
        (F.col("row_id") + F.col("shift")).alias("line_no"),
        "line_text",
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    line = F.col("value")
    line = F.when(
        line.endswith("\r"), F.substring(line, 1, F.length(line) - 1)
    ).otherwise(line)
    return text_df.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        line.alias("line_text"),
    )


def _upload_name(inbox: Folder) -> Column:
    """Extract the first segment of ``path`` relative to the inbox."""
    segments = F.split(F.parse_url("path", F.lit("PATH")), "/")
    # Escape "+" so it is not decoded as a space: it is literal in a path, unlike in a query string.
    return F.url_decode(
        F.replace(segments[inbox.depth() + 1], F.lit("+"), F.lit("%2B"))
    )
