"""Versioned catalog tables with atomic writes on plain Parquet.

A failed ``saveAsTable`` overwrite destroys the old table, and a failed append can leave a partial
batch. Jobs therefore publish using the data warehouse load number pattern:

1. The rows are inserted into a backing table as a new partition, called a load.
2. A commit is recorded in the table's history.
3. The published view, which selects the committed loads, is redefined.

Readers use ``spark.table(name)``, get a plain scan, and never see an uncommitted load. Each commit
creates exactly one version. Loads are never modified or deleted, so earlier versions stay
readable. A table supports one writer at a time.
"""

import logging
from collections.abc import Mapping, Sequence
from contextlib import suppress
from dataclasses import dataclass, replace
from datetime import UTC, datetime
from functools import cached_property, reduce
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderloom.functions.columns import quote
from orderloom.schemas import SchemaError, align_to_table_schema
from orderloom.sources.folders import Folder
from orderloom.sources.history import (
    ConcurrentWriteError,
    History,
    TableLayout,
    Ranges,
    Commit,
    extended,
    in_ranges_sql,
)
from orderloom.sources.names import TableName, sql_string_literal

log = logging.getLogger(__name__)

# Partition column of the backing tables; not exposed by the published view.
LOAD_COLUMN = "orderloom_load"


@dataclass(frozen=True)
class StagedLoad:
    """A load that is written but not yet published, so that a job can validate it first."""

    number: int
    version: int
    layout: TableLayout
    rows: DataFrame

    @cached_property
    def num_rows(self) -> int:
        """The number of rows actually written, read from the Parquet footers."""
        return self.rows.count()


class VersionedTable:
    """A versioned table, identified by a one- to three-part name.

    ``partition_by`` takes effect on the next overwrite; it defaults to the current partitioning.
    """

    def __init__(
        self, spark: SparkSession, name: str, partition_by: Sequence[str] | None = None
    ):
        self.spark = spark
        self.name = TableName.resolve(spark, name)
        self._partition_by = partition_by
        self._folder = Folder(spark, self.name.location(spark))
        self._history = History(spark, self._folder / "history")
        if self.latest:
            self._define_view()
        elif spark.catalog.tableExists(self.name.sql):
            raise ValueError(
                f"{self.name} exists but has no write history; refusing to replace it"
            )

    @property
    def latest(self) -> Commit | None:
        """The latest commit, or None if the table has never been written."""
        return self._history.latest

    @property
    def columns(self) -> list[str]:
        """The column names, or an empty list if the table has never been written."""
        return self.latest.layout.schema.names if self.latest else []

    def companion(self, suffix: str) -> "VersionedTable":
        """Return the table in the same schema with ``suffix`` appended to this table's name."""
        return VersionedTable(self.spark, str(self.name.with_suffix(suffix)))

    def history(
        self, last: int | None = None, only_in_effect: bool = False
    ) -> DataFrame:
        """Return all or the ``last`` N commits, newest first, optionally excluding reverted ones."""
        predicate = (
            in_ranges_sql("version", self.latest.in_effect)
            if only_in_effect
            else "true"
        )
        return self._history.read(last).where(predicate).orderBy(F.desc("version"))

    def write_at(self, version: int) -> Commit:
        """Return the commit that created ``version``."""
        return self._history.at(version)

    def write_of(self, batch_id: str | None) -> Commit | None:
        """Return the commit for a batch, or None if it was never loaded or was reverted."""
        return self._history.of_batch(batch_id) if batch_id else None

    def last_load(self) -> Commit | None:
        """Return the latest commit that changed data and has not been reverted."""
        ranges = reversed(self.latest.in_effect if self.latest else [])
        versions = (
            version for first, last in ranges for version in range(last, first - 1, -1)
        )
        commits = map(self.write_at, versions)
        return next(
            (commit for commit in commits if commit.operation != "compact"), None
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot of the current or given version. Later writes do not affect it."""
        if version is None:
            return self.spark.table(self.name.sql)
        commit = self.write_at(version)
        return self._read(commit.layout, commit.loads)

    def rows_written(self, commit: Commit) -> DataFrame:
        """Return the rows written by one overwrite or append, excluding any retained loads."""
        return self._read(commit.layout, extended([], commit.loads[-1][1]))

    def stage(self, df: DataFrame, *, keep_layout: bool = False) -> StagedLoad:
        """Write ``df`` as a load for the next version without publishing it.

        With ``keep_layout``, which appends require, ``df`` must have the table's columns and
        types, in any order.
        """
        partition_by = list(self._partition_by or [])
        if self.latest and (keep_layout or self._partition_by is None):
            partition_by = self.latest.layout.partition_by
        if self.latest and keep_layout:
            df = align_to_table_schema(df, self.latest.layout.schema)
        layout = TableLayout(df.schema.toNullable().toDDL(), partition_by)
        load_number = self._claim_load()
        self._insert(df, layout, load_number)
        return StagedLoad(
            load_number,
            self._next_version,
            layout,
            self._read(layout, extended([], load_number)),
        )

    def create_if_missing(self, schema: StructType) -> None:
        """Publish an empty table, unless the table has been written before."""
        if not self.latest:
            layout = TableLayout(
                schema.toNullable().toDDL(), list(self._partition_by or [])
            )
            self._publish(
                self._entry("create", layout, [], rows_written=0, table_rows=0)
            )

    def overwrite(
        self,
        data: DataFrame | StagedLoad,
        *,
        replace_schema: bool = True,
        operation: str = "overwrite",
        batch_id: str | None = None,
        details: Mapping[str, object] | None = None,
        keeping: StagedLoad | None = None,
    ) -> Commit:
        """Create the table or replace all its rows and, with ``replace_schema``, its schema.

        Jobs that derive ``data`` from the current rows set ``operation`` to label the commit.
        The new version also includes ``keeping``, a load with the same layout that was staged
        before ``data``. Several versions can share that load, so its rows are written only once.
        """
        load = self._as_load(data, keep_layout=not replace_schema)
        staged_loads = [keeping, load] if keeping else [load]
        if keeping and keeping.layout != load.layout:
            raise SchemaError(
                f"the kept load of {self.name} has another layout than the new one"
            )
        if keeping and keeping.number >= load.number:
            raise ValueError(
                f"the kept load of {self.name} must be staged before the new one"
            )
        load_ranges = reduce(extended, (staged.number for staged in staged_loads), [])
        rows_written = sum(
            staged.num_rows for staged in staged_loads if staged.version == load.version
        )
        table_rows = sum(staged.num_rows for staged in staged_loads)
        commit = self._entry(
            operation,
            load.layout,
            load_ranges,
            rows_written,
            table_rows,
            batch_id,
            details,
        )
        return self._publish(commit)

    def append(
        self,
        data: DataFrame | StagedLoad,
        *,
        batch_id: str | None = None,
        details: Mapping[str, object] | None = None,
    ) -> Commit:
        """Append rows. If the batch is already loaded, skip it and return its existing commit."""
        if existing_commit := self.write_of(batch_id):
            return existing_commit
        load = self._as_load(data, keep_layout=True)
        load_ranges = extended(self.latest.loads if self.latest else [], load.number)
        table_rows = load.num_rows + (self.latest.table_rows if self.latest else 0)
        commit = self._entry(
            "append",
            load.layout,
            load_ranges,
            load.num_rows,
            table_rows,
            batch_id,
            details,
        )
        return self._publish(commit)

    def restore(self, version: int) -> Commit:
        """Republish an earlier version as a new version. This is a metadata-only operation."""
        source_commit = self.write_at(version)
        commit = self._entry(
            "restore",
            source_commit.layout,
            source_commit.loads,
            0,
            source_commit.table_rows,
        )
        return self._publish(
            replace(commit, restored_version=version, in_effect=source_commit.in_effect)
        )

    def undo_last_load(self) -> Commit:
        """Restore the version before ``last_load``."""
        last_commit = self.last_load()
        if last_commit is None or last_commit.version == 0:
            raise LookupError(f"{self.name} has no earlier version to go back to")
        return self.restore(last_commit.version - 1)

    def unused_folders(self, keep_versions: int = 5) -> list[str]:
        """List load folders unreferenced by the latest versions, for a retention job to delete."""
        retained_versions = range(self._next_version)[-max(1, keep_versions) :]
        load_ranges = [
            load_range
            for version in retained_versions
            for load_range in self.write_at(version).loads
        ]
        max_load_number = max((last for _, last in load_ranges), default=-1)
        data_folder = self._folder / "data"
        return [
            f"{data_folder.path}/{layout_name}/{name}"
            for layout_name in data_folder.names()
            for name in (data_folder / layout_name).names()
            if name.startswith(f"{LOAD_COLUMN}=")
            and (load_number := int(name.removeprefix(f"{LOAD_COLUMN}=")))
            < max_load_number
            and not any(first <= load_number <= last for first, last in load_ranges)
        ]

    @property
    def _next_version(self) -> int:
        return self.latest.version + 1 if self.latest else 0

    def _claim_load(self) -> int:
        """Reserve the next load number. It is never reused, even if this attempt fails."""
        claims_folder = self._folder / "claims"
        for load_number in count(claims_folder.count_numbered("{}")):
            with suppress(FileExistsError):
                claims_folder.write_text(str(load_number), "")
                return load_number

    def _as_load(self, data: DataFrame | StagedLoad, keep_layout: bool) -> StagedLoad:
        if isinstance(data, DataFrame):
            return self.stage(data, keep_layout=keep_layout)
        if data.version != self._next_version:
            raise ConcurrentWriteError(
                f"{self.name} was written after this load was staged"
            )
        if keep_layout and self.latest and data.layout != self.latest.layout:
            raise SchemaError(f"the load was not staged in the layout of {self.name}")
        return data

    def _insert(self, df: DataFrame, layout: TableLayout, load_number: int) -> None:
        partition_by = layout.partition_by
        if partition_by:
            # Rebalance to avoid small files while letting Spark split large partitions across tasks.
            df = df.hint("rebalance", *partition_by)
        ordered_columns = [
            name for name in df.columns if name not in partition_by
        ] + partition_by
        partition_spec = ", ".join(
            [f"{LOAD_COLUMN} = {load_number}", *map(quote, partition_by)]
        )
        df.sparkSession.sql(
            f"INSERT INTO {self._backing_table(layout)} PARTITION ({partition_spec}) TABLE {{rows}}",
            rows=df.selectExpr(*map(quote, ordered_columns)),
        )

    def _backing_table(self, layout: TableLayout) -> str:
        """Return the name of the layout's backing table, registering it in the catalog if needed."""
        name = self.name.with_suffix(f"__loads_{layout.name}").sql
        if not self.spark.catalog.tableExists(name):
            folder = (self._folder / "data" / layout.name).create()
            partition_by = ", ".join([LOAD_COLUMN, *map(quote, layout.partition_by)])
            self.spark.sql(
                f"CREATE TABLE {name} ({layout.ddl}, {LOAD_COLUMN} BIGINT) USING parquet "
                f"PARTITIONED BY ({partition_by}) LOCATION {sql_string_literal(folder.path)}"
            )
            if folder.names():
                self.spark.catalog.recoverPartitions(name)
        return name

    def _entry(
        self,
        operation: str,
        layout: TableLayout,
        load_ranges: Ranges,
        rows_written: int,
        table_rows: int,
        batch_id: str | None = None,
        details: Mapping[str, object] | None = None,
    ) -> Commit:
        now = datetime.now(UTC)
        return Commit(
            version=self._next_version,
            written_at=max(now, self.latest.written_at) if self.latest else now,
            operation=operation,
            rows_written=rows_written,
            table_rows=table_rows,
            num_columns=len(layout.schema),
            batch_id=batch_id,
            restored_version=None,
            details={
                key: str(value)
                for key, value in (details or {}).items()
                if value is not None
            },
            layout=layout,
            loads=load_ranges,
            in_effect=extended(
                self.latest.in_effect if self.latest else [], self._next_version
            ),
        )

    def _publish(self, commit: Commit) -> Commit:
        self._history.add(commit)
        self._define_view(just_written=True)
        log.info("%s version %d: %s", self.name, commit.version, commit.operation)
        return commit

    def _define_view(self, just_written: bool = False) -> None:
        """Point the published view at the latest commit.

        This also recovers from a crash between committing and publishing, and re-registers the
        table in a catalog that does not persist across sessions.
        """
        view = self.name.sql
        query = self._select(self.latest.layout, self.latest.loads)
        properties_clause = (
            f"TBLPROPERTIES ('orderloom.version' = '{self.latest.version}')"
        )
        if not self.spark.catalog.tableExists(view):
            self.spark.sql(f"CREATE VIEW {view} {properties_clause} AS {query}")
        elif just_written or self._version_of_view() < self.latest.version:
            self.spark.sql(f"ALTER VIEW {view} AS {query}")
            self.spark.sql(f"ALTER VIEW {view} SET {properties_clause}")

    def _version_of_view(self) -> int:
        properties = dict(
            self.spark.sql(f"SHOW TBLPROPERTIES {self.name.sql}").collect()
        )
        return int(properties["orderloom.version"])

    def _read(self, layout: TableLayout, load_ranges: Ranges) -> DataFrame:
        return self.spark.sql(self._select(layout, load_ranges))

    def _select(self, layout: TableLayout, load_ranges: Ranges) -> str:
        select_list = ", ".join(map(quote, layout.schema.names))
        return f"SELECT {select_list} FROM {self._backing_table(layout)} WHERE {in_ranges_sql(LOAD_COLUMN, load_ranges)}"
