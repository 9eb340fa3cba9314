"""Incremental ingestion of landing files into Parquet source tables, parsing each file once."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, count, lit, struct, to_json

from gridlake.operators.reduce import union_all
from gridlake.session import run_concurrently
from gridlake.sinks.appends import AppendOnlyTable
from gridlake.sinks.versions import VersionedTable
from gridlake.sources.ingest import (
    BUILD_REQUIRED_COLUMNS,
    PRIMARY_KEYS,
    Dialect,
    all_not_null,
    read_landing_table,
)
from gridlake.sources.landing import Landing
from gridlake.sources.schemas import GAMES, SOURCE_SCHEMAS
from gridlake.sources.season import Season, Source
from gridlake.storage import materialize, make_scratch_path, short_lived_scratch

# Columns that downstream jobs require to be non-null.
STORE_REQUIRED_COLUMNS = {
    **BUILD_REQUIRED_COLUMNS,
    "tracking": [*BUILD_REQUIRED_COLUMNS["tracking"], "frame_time"],
    "games": list(GAMES),
}

_GAME_TABLES = ("tracking", "games", "plays")


@dataclass(frozen=True)
class SourceStore:
    """The tables listed in ``required``, stored at ``<folder>/<table>.parquet`` for all jobs.

    Records with a null in any of their table's ``required`` columns are quarantined; see
    :meth:`rejected`. Files are ingested in numbered runs. A run commits by writing its file
    manifest last, and all earlier steps are idempotent.
    """

    spark: SparkSession
    folder: str
    required: Mapping[str, Sequence[str]]

    @property
    def season(self) -> Season:
        """A ``Season`` backed by the currently stored tables."""
        return Season(
            lambda name: self._table(name).read().select(*SOURCE_SCHEMAS[name])
        )

    def runs(self) -> list[int]:
        """Return the IDs of committed ingestion runs, starting at 1."""
        return self._files.numbers()

    def games(self, run_ids: Sequence[int]) -> DataFrame:
        """Return each ``run`` and ``game_id`` with a valid tracking, play or game record."""
        return self._games.read(run_ids)

    def rejected(self) -> DataFrame:
        """Return the ``table_name``, ``file_path`` and JSON ``record`` of all rejected records."""
        return self._rejects.read(self.runs())

    def take(
        self,
        landing: Landing,
        dialect: Dialect = Dialect(),
        delivered_at: datetime | None = None,
    ) -> None:
        """Ingest the files whose paths no previous run has processed.

        New frames are stamped with ``delivered_at``, which defaults to their ``frame_time`` to suit
        backfills. Existing frames, games, plays and players are not updated.
        """
        run_id = max(self.runs(), default=0) + 1
        patterns = [
            pattern for name in self.required for pattern in dialect.patterns(name)
        ]
        with short_lived_scratch(self.spark):
            all_files = landing.files(*patterns)
            new_files = materialize(
                all_files.exceptAll(self._files.read(self.runs())), "new-files"
            )
            if new_files.isEmpty():
                return
            batch = landing.only(new_files)
            delivery_time = coalesce(lit(delivered_at), "frame_time")

            def ingest_table(name: str) -> tuple[str, DataFrame]:
                records = materialize(dialect.read(batch, name), name)
                valid_df = records.filter(self._is_complete(name))
                output_df = (
                    valid_df.withColumn("delivered_at", delivery_time)
                    if name == "tracking"
                    else valid_df
                )
                self._table(name).append_new(output_df)
                return name, records

            self._record(
                run_id, dict(run_concurrently(self.spark, ingest_table, self.required))
            )
            self._files.commit(run_id, new_files)

    def _record(self, run_id: int, records: Mapping[str, DataFrame]) -> None:
        rejects = (
            df.filter(~self._is_complete(name)).select(
                lit(name).alias("table_name"),
                "file_path",
                to_json(struct(*df.drop("file_path").columns)).alias("record"),
            )
            for name, df in records.items()
        )
        self._rejects.commit(run_id, union_all(rejects))
        games = (
            records[name].filter(self._is_complete(name)).select("game_id")
            for name in _GAME_TABLES
        )
        self._games.commit(
            run_id, union_all(games).distinct().withColumn("run", lit(run_id))
        )

    def _is_complete(self, name: str) -> Column:
        return all_not_null(self.required[name])

    def _table(self, name: str) -> AppendOnlyTable:
        # Without a primary key, file_path separates source duplicates from a failed run's rows.
        lineage_cols = {} if name in PRIMARY_KEYS else {"file_path": "string"}
        path = f"{self.folder}/{name}.parquet"
        return AppendOnlyTable(
            self.spark,
            path,
            {**SOURCE_SCHEMAS[name], **lineage_cols},
            PRIMARY_KEYS.get(name, ()),
        )

    @property
    def _files(self) -> VersionedTable:
        return VersionedTable(
            self.spark, f"{self.folder}/_runs/files", {"file_path": "string"}
        )

    @property
    def _games(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/_runs/games",
            {"run": "int", "game_id": "bigint"},
        )

    @property
    def _rejects(self) -> VersionedTable:
        schema = dict.fromkeys(["table_name", "file_path", "record"], "string")
        return VersionedTable(self.spark, f"{self.folder}/_runs/rejected", schema)


def convert_landing_files(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Ingest new landing files into the eight source tables and return each table's row count.

    Tables are written to ``output_dir``, which defaults to a scratch path and can be used as the
    input of any job that reads source tables.
    """
    store = SourceStore(
        spark, output_dir or make_scratch_path(spark, "tables"), STORE_REQUIRED_COLUMNS
    )
    store.take(read_landing_table(spark, source), Dialect(csv_bios=True))
    return union_all(
        store.season.table(name).agg(
            lit(name).alias("table_name"), count("*").alias("row_count")
        )
        for name in STORE_REQUIRED_COLUMNS
    )
