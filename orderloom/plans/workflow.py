"""End-to-end workflow, from uploaded CSV files to business metrics."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from orderloom.operators.totals import aggregate_sales
from orderloom.plans.ingest import load_valid_lines
from orderloom.plans.refresh import run_refresh
from orderloom.reports.sales import summary_metrics
from orderloom.sources.catalog import table_scan
from orderloom.sources.scratch import materialize
from orderloom.sources.tables import VersionedTable
from orderloom.sources.uploads import read_upload_lines

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WorkflowTables:
    """The names of the tables that the workflow writes."""

    source: str
    quarantine: str
    enriched: str
    figures: str

    @classmethod
    def in_schema(cls, schema: str) -> "WorkflowTables":
        """Return the default table names, qualified with ``schema`` or ``catalog.schema``."""
        return cls(
            source=f"{schema}.orders",
            quarantine=f"{schema}.orders_quarantine",
            enriched=f"{schema}.enriched_orders",
            figures=f"{schema}.sales_figures",
        )


def run_workflow(
    spark: SparkSession, input_dir: str, tables: WorkflowTables, run_id: str
) -> DataFrame:
    """Ingest the uploads, refresh the enriched table, then write and return the summary metrics.

    Each task ends by publishing a table under ``run_id``, so rerunning with the same id resumes
    at the first incomplete task. A new id runs all tasks.
    """

    def ingest(source: VersionedTable) -> None:
        quarantine = VersionedTable(spark, tables.quarantine)
        load_valid_lines(
            read_upload_lines(spark, input_dir), source, quarantine, run_id=run_id
        )

    def refresh(enriched: VersionedTable) -> None:
        run_refresh(spark, tables.source, str(enriched.name), run_id=run_id)

    def report(metrics: VersionedTable) -> None:
        totals = aggregate_sales(
            table_scan(spark, tables.enriched), "country", "category"
        )
        metrics.overwrite(summary_metrics(materialize(totals)), batch_id=run_id)

    task_outputs = {
        ingest: tables.source,
        refresh: tables.enriched,
        report: tables.figures,
    }
    for task, table_name in task_outputs.items():
        output = VersionedTable(spark, table_name)
        if output.write_of(run_id):
            log.info("run %s: %s is already done", run_id, task.__name__)
        else:
            task(output)
    return table_scan(spark, tables.figures)
