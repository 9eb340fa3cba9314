"""Versioned tables that commit each write to a new directory, so readers never see partial data."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from gridlake.operators.reduce import last_per_key
from gridlake.sources.schemas import Schema, to_ddl
from gridlake.storage import list_names, touch

_COMMIT_MARKER = "_COMMITTED-"


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return spark.range(0).select(
        *(lit(None).cast(sql_type).alias(name) for name, sql_type in schema.items())
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as one Parquet directory per version under ``path``.

    A version becomes visible once its commit marker exists. Cleanup of old versions is left to
    the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: Schema

    def numbers(self) -> list[int]:
        """Return the committed version numbers in ascending order."""
        markers = list_names(self.spark, self.path, f"{_COMMIT_MARKER}*")
        return sorted(int(marker.removeprefix(_COMMIT_MARKER)) for marker in markers)

    def commit(self, version: int, df: DataFrame) -> None:
        """Write and commit a version, overwriting any output from an interrupted attempt."""
        df.select(*self.schema).write.parquet(self._folder(version), mode="overwrite")
        touch(self.spark, f"{self.path}/{_COMMIT_MARKER}{version}")

    def commit_next(self, df: DataFrame) -> None:
        """Commit ``df`` as the next version."""
        self.commit(max(self.numbers(), default=-1) + 1, df)

    def read(self, versions: Sequence[int]) -> DataFrame:
        """Read the union of the given versions."""
        if not versions:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            *map(self._folder, versions)
        )

    def latest(self) -> DataFrame:
        """Read the latest version, or return an empty DataFrame if none has been committed."""
        return self.read(self.numbers()[-1:])

    def _folder(self, version: int) -> str:
        return f"{self.path}/version-{version}"


class UpsertTable:
    """A sink for update-mode streams that keeps the latest row per key.

    Each batch writes only its changed rows, so its cost does not grow with the table. Every
    ``snapshot_every`` batches, a full snapshot is written instead to bound the merge-on-read cost.
    Files are sorted by key, so key filters can skip most files or pages.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[str],
        snapshot_every: int = 32,
    ):
        storage_schema = {**schema, "_batch": "bigint"}
        self._snapshots = VersionedTable(spark, f"{path}/snapshots", storage_schema)
        self._changes = VersionedTable(spark, f"{path}/changes", storage_schema)
        self._key = key
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Idempotently upsert a batch, which must contain at most one row per key."""
        snapshot_versions, change_versions = self._versions()
        if batch_id <= max(snapshot_versions + change_versions, default=-1):
            # A stateful stream only commits its state once the batch has been fully consumed.
            df.write.format("noop").mode("append").save()
            return
        batch_df = df.withColumn("_batch", lit(batch_id).cast("bigint"))
        if len(change_versions) + 1 < self._snapshot_every:
            self._changes.commit(batch_id, batch_df.sortWithinPartitions(*self._key))
        else:
            merged_df = self._latest(self._stored().unionByName(batch_df))
            self._snapshots.commit(batch_id, merged_df.sortWithinPartitions(*self._key))

    def read(self, as_of: float = inf) -> DataFrame:
        """Read the table as of batch ``as_of``, defaulting to the latest committed batch."""
        return self._latest(self._stored(as_of)).drop("_batch")

    def changed_by(self, batch_id: int) -> DataFrame:
        """Return the rows upserted by the given batch."""
        table = (
            self._snapshots if batch_id in self._snapshots.numbers() else self._changes
        )
        return table.read([batch_id]).filter(col("_batch") == batch_id).drop("_batch")

    def _versions(self, as_of: float = inf) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and later change versions up to ``as_of``."""
        snapshot_versions = [
            version for version in self._snapshots.numbers() if version <= as_of
        ][-1:]
        base_version = max(snapshot_versions, default=-1)
        return snapshot_versions, [
            version
            for version in self._changes.numbers()
            if base_version < version <= as_of
        ]

    def _stored(self, as_of: float = inf) -> DataFrame:
        snapshot_versions, change_versions = self._versions(as_of)
        return self._snapshots.read(snapshot_versions).unionByName(
            self._changes.read(change_versions)
        )

    def _latest(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self._key, ["_batch"])
