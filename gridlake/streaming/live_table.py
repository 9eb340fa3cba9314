"""Persist a streaming aggregation to a table using upserts.

Tracking rows can arrive months late and must not be dropped, so the streams set no watermark and
their state never expires. State is kept per track or per play rather than per frame, and in RocksDB
rather than on the heap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from gridlake.session import overridden_settings
from gridlake.sinks.versions import UpsertTable

_STATE_STORE = "spark.sql.streaming.stateStore"
_STATE_DEFAULTS = {
    f"{_STATE_STORE}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
}


class LiveTable:
    """Upserts each micro-batch of ``agg_df`` by ``key`` into a table under ``path``.

    The checkpoint is stored there too, so a new instance on the same path resumes with exactly-once
    semantics. ``finish`` transforms the stored rows into the final result at read time.
    """

    def __init__(
        self,
        agg_df: DataFrame,
        key: Sequence[str],
        path: str,
        finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    ):
        self._aggregate = agg_df
        self._path = path
        self._finish = finish
        self._table = UpsertTable(agg_df.sparkSession, path, dict(agg_df.dtypes), key)

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the stream with the given trigger, such as ``processingTime="1 minute"``."""
        spark = self._aggregate.sparkSession
        settings = {
            name: spark.conf.get(name, None) or default
            for name, default in _STATE_DEFAULTS.items()
        }
        with overridden_settings(spark, settings):
            return (
                self._aggregate.writeStream.outputMode("update")
                .option("checkpointLocation", f"{self._path}/checkpoint")
                .foreachBatch(self.store_batch)
                .trigger(**trigger)
                .start()
            )

    def store_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the rows changed by a micro-batch. Spark retries the last batch after a crash."""
        self._table.upsert(batch_df, batch_id)

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""
        return self._finish(self._table.read())
