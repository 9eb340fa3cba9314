"""Shuffle partition sizing by row count, to keep per-task sorts in memory as the data grows."""

from math import ceil

from pyspark.sql import DataFrame


def estimate_task_count(df: DataFrame, rows_per_task: int) -> int:
    """Return a task count that uses every core and limits each task to about ``rows_per_task``.

    This triggers a count, so ``df`` should be cheap to count, such as a materialized table.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return max(parallelism, ceil(df.count() / rows_per_task))
