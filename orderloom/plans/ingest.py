"""Load uploaded CSV files into the typed source table, validating per file or per line."""

import logging
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.operators.skew import join_lookup
from orderloom.quality.reconcile import VerificationError
from orderloom.schemas import ORDER
from orderloom.sources.csv_lines import is_skipped, parse_lines
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable
from orderloom.sources.uploads import read_upload_lines

log = logging.getLogger(__name__)

REJECTED_FILES_SUFFIX = "_refused_files"


@dataclass(frozen=True)
class LineCounts:
    """Line counts for an upload, by status."""

    loaded: int
    quarantined: int
    skipped: int


def csv_ingest(
    spark: SparkSession, input_dir: str, table_name: str, schema: StructType = ORDER
) -> VersionedTable:
    """Overwrite a table from a directory of CSV files, accepting or rejecting each file in full.

    Rejected files are listed in the table ``<table_name>_refused_files``.
    """
    source = VersionedTable(spark, table_name)
    rejected_files = source.companion(REJECTED_FILES_SUFFIX)
    load_valid_files(
        read_upload_lines(spark, input_dir), source, rejected_files, schema
    )
    return source


def load_valid_files(
    lines: DataFrame,
    source: VersionedTable,
    rejected_files: VersionedTable,
    schema: StructType = ORDER,
) -> None:
    """Overwrite ``source`` with the rows of files that have no invalid lines.

    ``rejected_files`` gets one row per rejected file, with its invalid line count and first error.
    """
    valid_rows, invalid_lines, _ = _split_lines_by_status(lines, schema)
    first_error = F.min(F.struct("line_no", "reason"))
    commit = rejected_files.overwrite(
        invalid_lines.groupBy("file_id").agg(
            F.count("*").alias("num_bad_lines"),
            first_error["line_no"].alias("first_bad_line_no"),
            first_error["reason"].alias("first_reason"),
        )
    )
    if commit.rows_written:
        log.warning(
            "refused %d file(s); see %s", commit.rows_written, rejected_files.name
        )
    accepted_rows = join_lookup(
        valid_rows, rejected_files.read().select("file_id"), ["file_id"], "left_anti"
    )
    source.overwrite(
        accepted_rows.drop(*lines.columns),
        details={"refused_files": commit.rows_written},
    )


def load_valid_lines(
    lines: DataFrame,
    source: VersionedTable,
    quarantine: VersionedTable,
    schema: StructType = ORDER,
    *,
    run_id: str | None = None,
) -> LineCounts:
    """Overwrite ``source`` with the valid lines and ``quarantine`` with the invalid ones.

    Neither table changes unless the line counts reconcile. The source is published last, so
    ``run_id`` appears in its history only once the whole load is complete.
    """
    valid_rows, invalid_lines, skipped_lines = _split_lines_by_status(lines, schema)
    staged_valid = source.stage(valid_rows.drop(*lines.columns))
    staged_invalid = quarantine.stage(invalid_lines)
    counts = LineCounts(
        staged_valid.num_rows, staged_invalid.num_rows, skipped_lines.count()
    )
    num_lines = lines.count()
    if counts.loaded + counts.quarantined + counts.skipped != num_lines:
        raise VerificationError(f"{counts} does not add up to {num_lines} lines")
    quarantine.overwrite(staged_invalid, batch_id=run_id)
    source.overwrite(staged_valid, batch_id=run_id, details=asdict(counts))
    return counts


def _split_lines_by_status(
    lines: DataFrame, schema: StructType
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Parse and materialize the lines once, then split them into valid, invalid and skipped."""
    status_col = (
        F.when(is_skipped(), "skipped")
        .when(F.isnull("reason"), "good")
        .otherwise("bad")
    )
    parsed = parse_lines(lines, schema).withColumns(
        {
            "_outcome": status_col,
            "line_text": F.when(F.isnotnull("reason"), F.col("line_text")),
        }
    )
    materialized = materialize(parsed, partition_by=["_outcome"])
    statuses = ("good", "bad", "skipped")
    valid, invalid, skipped = (
        materialized.where(F.col("_outcome") == status).drop("_outcome")
        for status in statuses
    )
    return valid.drop("line_text", "reason"), invalid.drop(*schema.names), skipped
