"""Replay historical data through a streaming job to test it or compute a past season's result."""

from collections.abc import Callable, Iterable, Sequence
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, unix_seconds, zeroifnull
from pyspark.sql.streaming import StreamingQuery

from gridlake.session import overridden_settings
from gridlake.sources.season import Season
from gridlake.storage import make_scratch_path

REPLAY_BATCHES = 3

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


class StreamingJob(Protocol):
    """Interface for a streaming job that persists its result."""

    def start(self, **trigger: bool | str) -> StreamingQuery:
        """Start the stream, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the result as of the last completed batch."""


def run_available_now(job: StreamingJob) -> None:
    """Run ``job`` until it has processed all available data."""
    job.start(availableNow=True).awaitTermination()


def replay_batches(
    writers: Iterable[DataFrameWriter], feed_path: str, job: StreamingJob
) -> DataFrame:
    """Append each batch to ``feed_path``, rerun ``job`` after each, and return the final result."""
    for writer in writers:
        writer.save(feed_path, mode="append")
        run_available_now(job)
    return job.read()


def delivery_period(tracking: DataFrame, num_batches: int) -> Column:
    """Bucket ``delivered_at`` into ``num_batches`` equal-width intervals, numbered from 0."""
    delivered_ts = unix_seconds("delivered_at")
    bounds = zeroifnull(F.min(delivered_ts)), zeroifnull(F.max(delivered_ts))
    min_ts, max_ts = tracking.agg(*bounds).first()
    return floor((delivered_ts - min_ts) * num_batches / (max_ts - min_ts + 1))


def replay_tracking(
    season: Season,
    columns: Sequence[str],
    make_job: Callable[[DataFrame, str], StreamingJob],
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay ``columns`` of all tracking data through a job in delivery order, using scratch space.

    ``make_job`` receives the streaming DataFrame and the output path for the job's table.
    """
    spark = season.tracking.sparkSession
    frames = season.tracking.select(*columns)
    feed_path = make_scratch_path(spark, "feed")
    output_path = make_scratch_path(spark, "live")
    batch_col = delivery_period(season.tracking, num_batches).alias("batch")
    season.tracking.select(*columns, batch_col).write.parquet(
        feed_path, partitionBy="batch"
    )

    def make_replay_job(num_delivered: int) -> StreamingJob:
        """Create the job on a stream limited to the first ``num_delivered`` feed partitions."""
        input_glob = f"{feed_path}/batch={{{','.join(map(str, range(num_delivered)))}}}/*.parquet"
        return make_job(
            spark.readStream.schema(frames.schema).parquet(input_glob), output_path
        )

    # Unlike shuffle partitions, state partitions are never coalesced, so use fewer on small inputs.
    parallelism = max(
        spark.sparkContext.defaultParallelism, frames.rdd.getNumPartitions()
    )
    num_partitions = min(parallelism, int(spark.conf.get(_SHUFFLE_PARTITIONS)))
    with overridden_settings(spark, {_SHUFFLE_PARTITIONS: str(num_partitions)}):
        for job in map(make_replay_job, range(1, num_batches + 1)):
            run_available_now(job)
    return job.read()
