"""Data lake with a roster table and six position tables, on any Hadoop-compatible file system."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from gridlake.session import run_concurrently
from gridlake.sinks.partitioned import PartitionedTable
from gridlake.sinks.updates import UpdateLog
from gridlake.storage import list_names, materialize, make_scratch_path, touch
from gridlake.tables.positions import POSITION_TABLES
from gridlake.tables.roster import ROSTER, ROSTER_SCHEMA

Tables = Mapping[str, DataFrame]

POSITION_SCHEMAS = {table.name: table.schema for table in POSITION_TABLES}
POSITION_TABLE_NAMES = tuple(POSITION_SCHEMAS)
TABLE_NAMES = (ROSTER, *POSITION_TABLE_NAMES)
TEAM_AND_GAME = ["team", "game_id"]

_COMPLETE_MARKER = "_COMPLETE"


class IncompleteTableError(RuntimeError):
    """Raised when a table is missing, partially written, or only a trial build."""


class CompletionRecord(NamedTuple):
    """The build run, input version and trial row limit (if any) of a completed table."""

    run: int = 1
    input_version: str = "unknown"
    row_limit: int | None = None


@dataclass(frozen=True)
class Lake:
    """Tables stored at ``<root>/<table>/<table>.parquet``, with an optional row limit per file."""

    spark: SparkSession
    root: str
    max_rows_per_file: int | None = None

    def table(self, name: str) -> PartitionedTable:
        """Return a table handle. The roster is partitioned by team, the rest by team and game."""
        if name == ROSTER:
            layout = ROSTER_SCHEMA, ["team"], ["nfl_id"]
        else:
            layout = POSITION_SCHEMAS[name], TEAM_AND_GAME, ["play_id", "nfl_id"]
        path = f"{self.root}/{name}/{name}.parquet"
        return PartitionedTable(self.spark, path, *layout, self.max_rows_per_file)

    def completion(self, name: str) -> CompletionRecord | None:
        """Return the completion record, or None if the table is missing or partially written."""
        markers = list_names(self.spark, self.table(name).path, f"{_COMPLETE_MARKER}-*")
        if not markers:
            return None
        _, run, input_version, *row_limit = markers[0].split("-")
        return CompletionRecord(int(run), input_version, *map(int, row_limit))

    def write(
        self,
        name: str,
        rows: DataFrame,
        completion: CompletionRecord = CompletionRecord(),
    ) -> None:
        """Overwrite a table, then write its completion marker.

        The marker is stored in the table directory, so the next overwrite removes it as it starts.
        """
        table = self.table(name)
        table.overwrite(rows)
        self._log(name).restart(rows)
        marker = "-".join(
            str(part) for part in (_COMPLETE_MARKER, *completion) if part is not None
        )
        touch(self.spark, f"{table.path}/{marker}")

    def write_all(
        self, tables: Tables, completion: CompletionRecord = CompletionRecord()
    ) -> None:
        """Overwrite multiple tables concurrently."""
        run_concurrently(
            self.spark, lambda item: self.write(*item, completion), tables.items()
        )

    def read(self, name: str) -> DataFrame:
        """Read a table, raising :class:`IncompleteTableError` rather than return partial data."""
        return self._settled_table(name).read()

    def read_all(self, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
        """Read multiple tables by name, listing their directories concurrently."""
        return dict(
            run_concurrently(self.spark, lambda name: (name, self.read(name)), names)
        )

    def scan_all(
        self, names: Iterable[str] = TABLE_NAMES, columns: Sequence[str] = ()
    ) -> dict[str, DataFrame]:
        """Read tables for a full scan, optionally selecting whichever of ``columns`` each has.

        See :meth:`PartitionedTable.scan`. Every action on a result reopens all of its files.
        """

        def scan_table(name: str) -> tuple[str, DataFrame]:
            table = self._settled_table(name)
            return name, table.scan(
                [column for column in columns if column in table.schema]
            )

        return dict(run_concurrently(self.spark, scan_table, names))

    def copy_all(self, names: Iterable[str] = TABLE_NAMES) -> dict[str, DataFrame]:
        """Materialize compacted copies of the tables in scratch storage for repeated scans."""
        tables = self.scan_all(names)
        copies = run_concurrently(
            self.spark, lambda name: materialize(tables[name], name), tables
        )
        return dict(zip(tables, copies, strict=True))

    def replace_partitions(self, tables: Tables, scopes: Tables) -> None:
        """Replace the partitions matching each table's scope, keyed by game or by team and game."""

        def update_table(name: str) -> None:
            update_logs[name].replace(tables[name], scopes[name])

        update_logs = {name: self.update_log(name) for name in tables}
        if any(self.completion(name).row_limit is not None for name in tables):
            raise IncompleteTableError(
                f"{self.root} holds a trial build; build it in full first"
            )
        run_concurrently(self.spark, update_table, tables)

    def create_views(self, whole_tables: bool = False) -> None:
        """Register each of the seven tables as a temporary view with the same name.

        With ``whole_tables``, the views use :meth:`scan_all`, which suits queries that do not
        filter by team or game.
        """
        for name, df in (self.scan_all() if whole_tables else self.read_all()).items():
            df.createOrReplaceTempView(name)

    def sql(self, statement: str, whole_tables: bool = False) -> DataFrame:
        """Run a SQL statement against the current table contents; see :meth:`create_views`."""
        self.create_views(whole_tables)
        return self.spark.sql(statement)

    def update_log(self, name: str) -> UpdateLog:
        """Return the log used to apply or recover in-place updates of a completed table."""
        if self.completion(name) is None:
            raise IncompleteTableError(
                f"{name} has not been completely written to {self.root}"
            )
        return self._log(name)

    def _settled_table(self, name: str) -> PartitionedTable:
        if not self.update_log(name).is_settled():
            raise IncompleteTableError(
                f"an update of {name} in {self.root} has not finished"
            )
        return self.table(name)

    def _log(self, name: str) -> UpdateLog:
        return UpdateLog(self.table(name), f"{self.root}/_updates/{name}")


def create_scratch_lake(
    spark: SparkSession, max_rows_per_file: int | None = None
) -> Lake:
    """Create an empty temporary lake that lasts for the lifetime of the application."""
    return Lake(spark, make_scratch_path(spark, "lake"), max_rows_per_file)
