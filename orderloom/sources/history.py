"""Table commit history: an audit log with one small JSON file per successful write.

Opening the log, appending to it and looking up a batch each read a fixed number of entries,
regardless of the log's length.
"""

import json
from dataclasses import asdict, dataclass
from datetime import datetime
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderloom.sources.folders import Folder

HISTORY_COLUMNS = """
    version bigint, written_at timestamp, operation string, rows_written bigint,
    table_rows bigint, num_columns int, batch_id string, restored_version bigint,
    details map<string, string>
"""

_ENTRY_FILE_TEMPLATE = "{:010d}.json"

# Sorted integers as inclusive [first, last] ranges, which stay compact over any number of appends.
Ranges = list[list[int]]


def extended(runs: Ranges, number: int) -> Ranges:
    """Return the ranges with ``number`` added. It must be greater than all existing values."""
    if runs and runs[-1][1] == number - 1:
        return [*runs[:-1], [runs[-1][0], number]]
    return [*runs, [number, number]]


def in_ranges_sql(col_name: str, runs: Ranges) -> str:
    """Build a SQL predicate that checks whether a column falls within any of the ranges."""
    return (
        " OR ".join(
            f"{col_name} >= {first} AND {col_name} <= {last}" for first, last in runs
        )
        or "false"
    )


class ConcurrentWriteError(RuntimeError):
    """Raised when a new table version was committed while this write was being prepared."""


@dataclass(frozen=True)
class TableLayout:
    """The schema and partition columns of a table."""

    ddl: str
    partition_by: list[str]

    @property
    def schema(self) -> StructType:
        """The schema exposed to readers."""
        return StructType.fromDDL(self.ddl)

    @property
    def name(self) -> str:
        """A short hash identifying the layout, since each layout has its own backing table."""
        return sha256(f"{self.ddl} {self.partition_by}".encode()).hexdigest()[:12]


@dataclass(frozen=True)
class Commit:
    """A single entry in the commit log.

    ``batch_id`` identifies the input so that a job can detect batches it has already loaded, and
    ``details`` holds job-specific metadata. ``loads`` lists the loads that make up the table after
    this commit. ``in_effect`` lists the versions not rolled back by a restore, excluding the
    restore commits themselves.
    """

    version: int
    written_at: datetime
    operation: str
    rows_written: int
    table_rows: int
    num_columns: int
    batch_id: str | None
    restored_version: int | None
    details: dict[str, str]
    layout: TableLayout
    loads: Ranges
    in_effect: Ranges


class History:
    """The commit log of a table, stored in a folder alongside its data."""

    def __init__(self, spark: SparkSession, folder: Folder):
        self._spark = spark
        self._folder = folder
        num_commits = folder.count_numbered(_ENTRY_FILE_TEMPLATE)
        self.latest: Commit | None = self.at(num_commits - 1) if num_commits else None

    def read(self, limit: int | None = None) -> DataFrame:
        """Read all log entries as stored, or only the latest ``limit`` entries."""
        paths = [self._folder.path]
        if limit is not None:
            versions = range(self.latest.version if self.latest else -1, -1, -1)[:limit]
            paths = [
                f"{self._folder.path}/{_ENTRY_FILE_TEMPLATE.format(version)}"
                for version in versions
            ]
        return self._spark.read.schema(HISTORY_COLUMNS).json(paths)

    def at(self, version: int) -> Commit:
        """Return the commit for the given version."""
        if not self._folder.has(_ENTRY_FILE_TEMPLATE.format(version)):
            raise LookupError(f"no version {version} in {self._folder.path}")
        entry = json.loads(self._folder.read_text(_ENTRY_FILE_TEMPLATE.format(version)))
        entry["written_at"] = datetime.fromisoformat(entry["written_at"])
        entry["layout"] = TableLayout(**entry["layout"])
        return Commit(**entry)

    def of_batch(self, batch_id: str) -> Commit | None:
        """Return the latest commit for ``batch_id`` that has not been rolled back, if any."""
        active_ranges = self.latest.in_effect if self.latest else []
        attempts = (
            int(name) for name in self._attempts(batch_id).names() if name.isdigit()
        )
        for version in sorted(attempts, reverse=True):
            if any(first <= version <= last for first, last in active_ranges):
                if (commit := self.at(version)).batch_id == batch_id:
                    return commit
        return None

    def add(self, commit: Commit) -> None:
        """Append an entry to the log. This is the commit point of the write."""
        if commit.batch_id:
            (self._attempts(commit.batch_id) / str(commit.version)).create()
        entry = json.dumps(asdict(commit), default=datetime.isoformat)
        try:
            self._folder.write_text(_ENTRY_FILE_TEMPLATE.format(commit.version), entry)
        except FileExistsError as error:
            raise ConcurrentWriteError(f"another job has written {error}") from error
        self.latest = commit

    def _attempts(self, batch_id: str) -> Folder:
        """Return the index folder listing the versions that a batch attempted to commit."""
        return self._folder / f"_batches/{sha256(batch_id.encode()).hexdigest()}"
