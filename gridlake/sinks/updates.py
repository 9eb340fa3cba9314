"""Crash-safe partition replacement that never loses or duplicates rows."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gridlake.operators.reduce import union_all
from gridlake.sinks.partitioned import PartitionedTable
from gridlake.sinks.versions import VersionedTable, create_empty_df
from gridlake.sources.schemas import to_ddl
from gridlake.storage import list_names, touch

_SETTLED_MARKER = "_SETTLED-"
_UNTOUCHED, _IN_SCOPE, _FILLED = range(3)


@dataclass(frozen=True)
class UpdateLog:
    """Write-ahead log at ``path`` holding a table's partition manifest and latest staged rows.

    An update stages its rows and commits a new manifest before modifying the table. Until the
    manifest is marked as settled, the update may be partially applied; :meth:`recover` finishes it.
    """

    table: PartitionedTable
    path: str

    def is_settled(self) -> bool:
        """Return whether the latest update has been fully applied to the table."""
        marker = self._latest_marker()
        return marker is None or bool(list_names(self.table.spark, self.path, marker))

    def restart(self, df: DataFrame) -> None:
        """Reset the manifest after the entire table has been overwritten with ``df``."""
        self._lists.commit_next(
            self._partitions_of(df).withColumn("vacated", lit(False))
        )
        self._settle()

    def replace(self, df: DataFrame, scope_df: DataFrame) -> None:
        """Replace the partitions matching ``scope_df`` with the corresponding rows of ``df``.

        ``scope_df`` contains some or all of the partition columns, and ``df`` may be derived from
        the table itself. Other partitions are neither modified nor listed.
        """
        self.recover()
        self._keep(df.join(scope_df, scope_df.columns, "left_semi"))
        live_partitions = self._live_partitions()
        partitions_by_status = {
            _UNTOUCHED: live_partitions,
            _IN_SCOPE: live_partitions.join(scope_df, scope_df.columns, "left_semi"),
            _FILLED: self._kept_rows().select(*live_partitions.columns),
        }
        self._lists.commit_next(
            union_all(
                partitions.withColumn("fate", lit(status))
                for status, partitions in partitions_by_status.items()
            )
            .groupBy(*live_partitions.columns)
            .agg((F.max("fate") == _IN_SCOPE).alias("vacated"))
        )
        self.recover()

    def recover(self) -> None:
        """Apply the latest update if it is still pending."""
        if not self.is_settled():
            self.table.overwrite_partitions(self._kept_rows())
            self.table.empty_partitions(self._lists.latest().filter("vacated"))
            self._settle()

    def shrink(self) -> None:
        """Apply any pending update, then clear the staged rows to reclaim space."""
        self.recover()
        self._keep(create_empty_df(self.table.spark, self.table.schema))

    @property
    def _lists(self) -> VersionedTable:
        partition_schema = {
            name: self.table.schema[name] for name in self.table.partition_by
        }
        return VersionedTable(
            self.table.spark, self.path, {**partition_schema, "vacated": "boolean"}
        )

    def _latest_marker(self) -> str | None:
        versions = self._lists.numbers()
        return f"{_SETTLED_MARKER}{versions[-1]}" if versions else None

    def _settle(self) -> None:
        touch(self.table.spark, f"{self.path}/{self._latest_marker()}")

    def _partitions_of(self, df: DataFrame) -> DataFrame:
        return df.select(*self.table.partition_by).distinct()

    def _live_partitions(self) -> DataFrame:
        """Return the live partitions from the latest manifest.

        Falls back to a one-time table scan if the table was copied without its log.
        """
        if not self._lists.numbers():
            return self._partitions_of(self.table.read())
        return self._lists.latest().filter(~col("vacated")).drop("vacated")

    def _keep(self, df: DataFrame) -> None:
        df.select(*self.table.schema).write.parquet(
            f"{self.path}/rows", mode="overwrite"
        )

    def _kept_rows(self) -> DataFrame:
        return self.table.spark.read.schema(to_ddl(self.table.schema)).parquet(
            f"{self.path}/rows"
        )
