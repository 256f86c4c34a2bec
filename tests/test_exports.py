import pytest
from pyspark.sql import functions as F

from orderloom.quality.reconcile import VerificationError
from orderloom.sources.exports import FORMATS, read_export, write_export
from orderloom.sources.inputs import enriched_orders
from orderloom.sources.scratch import materialize
from tests.helpers import assert_same_rows, with_failing_column


@pytest.mark.parametrize("file_format", FORMATS)
def test_export_round_trip_preserves_schema_and_rows(
    spark, awkward_dir, tmp_path, file_format
):
    enriched = materialize(enriched_orders(spark, awkward_dir))
    export_dir = tmp_path / "export-000001" / "rows"
    assert (
        write_export(enriched, str(tmp_path), file_format=file_format)
        == f"file:{export_dir}"
    )
    assert (export_dir / "year=2024" / "month=2").is_dir()
    exported = read_export(spark, str(tmp_path))
    assert exported.dtypes == enriched.dtypes
    assert_same_rows(exported, enriched)
    write_export(enriched, str(tmp_path), file_format=file_format)
    assert spark.read.load(str(tmp_path), file_format).count() == enriched.count()


def test_only_successful_export_replaces_previous_export(spark, awkward_dir, tmp_path):
    enriched = materialize(enriched_orders(spark, awkward_dir))
    path = str(tmp_path)
    (tmp_path / "notes.txt").write_text("not part of any export")
    with pytest.raises(FileNotFoundError):
        read_export(spark, path)
    write_export(enriched, path)
    with pytest.raises(Exception, match="disk on fire"):
        write_export(with_failing_column(enriched), path)
    with pytest.raises(VerificationError):
        write_export(enriched.withColumn("processed_at", F.current_timestamp()), path)
    assert read_export(spark, path).count() == enriched.count()
    write_export(enriched.limit(3), path)
    assert read_export(spark, path).count() == 3
    all_files_df = spark.read.parquet(
        path, recursiveFileLookup=True, pathGlobFilter="*.parquet"
    )
    assert all_files_df.count() == 3
    assert (tmp_path / "notes.txt").read_text() == "not part of any export"
