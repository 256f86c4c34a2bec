"""Streaming table sinks with exactly-once semantics across restarts."""

from collections.abc import Callable
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderloom.sources.folders import Folder
from orderloom.sources.names import TableName
from orderloom.sources.scratch import scratch_scope
from orderloom.sources.tables import VersionedTable


@dataclass(frozen=True)
class StreamOptions:
    """Runtime options for a job's streaming queries.

    ``checkpoints`` is a shared folder with one subfolder per output table. Without a trigger
    ``interval`` such as ``"1 minute"``, a query processes all available data and then stops.
    ``state_partitions`` is sized for the small state of the running reports, where a cluster's
    usual shuffle partition count would create thousands of near-empty state files per micro-batch.
    """

    checkpoints: str
    interval: str | None = None
    state_partitions: int = 4


def start_appending(
    rows: DataFrame, table: str, options: StreamOptions
) -> StreamingQuery:
    """Append a stream to a Parquet table exactly once, using Spark's file sink.

    As with any Parquet table, a session that has read it sees new rows after ``REFRESH TABLE``.
    """
    spark = rows.sparkSession
    name = TableName.resolve(spark, table)
    folder = Folder(spark, name.location(spark)).create()
    return (
        _build_stream_writer(rows, name, options)
        .option("path", folder.path)
        .toTable(name.sql, "parquet")
    )


def start_reporting(
    agg_df: DataFrame, report: VersionedTable, options: StreamOptions
) -> StreamingQuery:
    """Overwrite a small table with a streaming aggregation's full result on each micro-batch."""

    def overwrite_report(rows: DataFrame, _batch_id: str) -> None:
        # Write replayed micro-batches too, because Spark must execute them to rebuild its state.
        report.overwrite(rows)

    report.create_if_missing(agg_df.schema)
    agg_df = _with_isolated_session(agg_df, options.state_partitions)
    return start_foreach_batch(
        agg_df, report, overwrite_report, options, output_mode="complete"
    )


def start_foreach_batch(
    rows: DataFrame,
    table: VersionedTable,
    batch_handler: Callable[[DataFrame, str], object],
    options: StreamOptions,
    output_mode: str = "append",
) -> StreamingQuery:
    """Write each micro-batch to the table by calling ``batch_handler(batch_df, batch_id)``.

    The handler must be idempotent: Spark replays an interrupted micro-batch with the same ID.
    """

    def write_batch(batch_df: DataFrame, batch_no: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with scratch_scope():
            batch_handler(batch_df, f"stream-{query_id}/{batch_no}")

    writer = _build_stream_writer(rows, table.name, options).outputMode(output_mode)
    return writer.foreachBatch(write_batch).start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def _build_stream_writer(
    rows: DataFrame, output: TableName, options: StreamOptions
) -> DataStreamWriter:
    writer = rows.writeStream.queryName(str(output))
    writer = writer.option("checkpointLocation", f"{options.checkpoints}/{output}")
    if options.interval:
        return writer.trigger(processingTime=options.interval)
    return writer.trigger(availableNow=True)


def _with_isolated_session(stream_df: DataFrame, shuffle_partitions: int) -> DataFrame:
    """Bind the stream to a new session to set shuffle partitions without affecting the caller."""
    caller_session = stream_df.sparkSession
    isolated_session = stream_df.sparkSession.newSession()
    for key, value in (
        caller_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        isolated_session.conf.set(key, value)
    isolated_session.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    view_name = f"orderloom_{uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{isolated_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        caller_session.catalog.dropGlobalTempView(view_name)
