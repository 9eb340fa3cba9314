"""Global row numbering and ranking without moving all data to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    asc,
    col,
    desc_nulls_last,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from gridlake.storage import materialize

# monotonically_increasing_id stores the row index in these low bits and the partition ID above.
_INDEX_BITS = 33


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global, 1-based row number sorted by ``order_by``, which should have no ties.

    An unpartitioned window runs in a single task. This range-partitions and sorts the data instead,
    then adds a cumulative offset to each partition. Only partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(output_col, monotonically_increasing_id()),
        "sorted",
    )
    partition_id = shiftright(output_col, _INDEX_BITS).cast("int")
    row_index = col(output_col).bitwiseAND((1 << _INDEX_BITS) - 1)
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    preceding_sizes = (
        partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))
    )
    offsets = lit(list(accumulate(preceding_sizes, initial=1)))
    return sorted_df.withColumn(output_col, offsets[partition_id] + row_index)


def with_rank(
    df: DataFrame, metric: str, tiebreaker: str, top: int | None = None
) -> DataFrame:
    """Add a unique, 1-based ``rank`` by ``metric`` (descending, nulls last), then ``tiebreaker``.

    If ``top`` is set, only that many top-ranked rows are returned.
    """
    order_by = [desc_nulls_last(metric), asc(tiebreaker)]
    rows_to_rank = df if top is None else df.orderBy(*order_by).limit(top)
    return with_row_number(rows_to_rank, order_by, "rank")
