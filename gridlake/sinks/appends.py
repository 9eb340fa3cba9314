"""Append-only tables with idempotent writes that are safe to retry after a crash."""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from gridlake.operators.joins import build_range_filter
from gridlake.operators.reduce import last_per_key
from gridlake.sources.schemas import Schema, to_ddl
from gridlake.storage import make_folder, materialize

# Approximate maximum rows (incoming plus existing) that one task joins or sorts for writing.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class AppendOnlyTable:
    """A Parquet table that deduplicates appends against its existing rows, with no separate state.

    With a ``key`` (ideally starting with an integer column), the first row written per key is kept.
    Without one, each row is stored as many times as its highest count in any single append.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Read the table. Returns an empty DataFrame before the first append."""
        return self.spark.read.schema(to_ddl(self.schema)).parquet(
            make_folder(self.spark, self.path)
        )

    def append_new(self, rows: DataFrame) -> None:
        """Append the ``rows`` not already stored, sorted by key so later appends can skip data."""
        rows = rows.select(*self.schema)
        new_rows = self._unseen_keys(rows) if self.key else rows.exceptAll(self.read())
        new_rows.write.parquet(self.path, mode="append")

    def _unseen_keys(self, rows: DataFrame) -> DataFrame:
        """Return one row for each key not yet in the table, sorted by key.

        Spark plans by byte size, and keys are so small on disk that it would broadcast millions of
        them or assign them to one task. The join's partition count is therefore based on row count.
        """
        incoming = materialize(last_per_key(rows, self.key), "arriving")
        existing = self.read()
        if self.schema[self.key[0]] in ("int", "bigint"):
            existing = existing.filter(build_range_filter(incoming, self.key[0]))
        incoming_count = incoming.count()
        join_key = struct(*self.key).alias("_key")
        num_partitions = max(
            ceil((incoming_count + existing.count()) / ROWS_PER_TASK),
            self.spark.sparkContext.defaultParallelism,
        )
        # Wrapping the key columns in a struct makes the join null-safe.
        existing_keys = (
            existing.select(join_key).repartition(num_partitions, "_key").hint("merge")
        )
        return (
            incoming.select("*", join_key)
            .repartition(num_partitions, "_key")
            .join(existing_keys, "_key", "left_anti")
            .drop("_key")
            .repartitionByRange(max(1, ceil(incoming_count / ROWS_PER_TASK)), *self.key)
            .sortWithinPartitions(*self.key)
        )
