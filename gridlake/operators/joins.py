"""Helpers for skewed and highly selective joins."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, lit, shiftright

_MAX_RANGES = 64


def skew_join_aggregate(
    df: DataFrame, aggregated_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a DataFrame aggregated by the same ``key``, splitting skewed partitions.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle,
    but an aggregate is already partitioned by the join key. The rebalance hint adds that shuffle.
    """
    return df.join(aggregated_df.hint("rebalance"), list(key), how)


def build_range_filter(keys_df: DataFrame, key_col: str) -> Column:
    """Build a predicate that matches every value of the integer column ``key_col`` in ``keys_df``.

    It may match a few other values too. The number of ranges is bounded, so the predicate is pushed
    down to the scan and prunes partitions and row groups that a join with ``keys_df`` would read.
    Values are bucketed by their leading bits, so an outlier does not widen any range.
    """
    value = col(key_col).cast("bigint")
    shifts = range(0, 64, 4)
    counts = keys_df.agg(
        *(approx_count_distinct(shiftright(value, bits), 0.2) for bits in shifts)
    )
    valid_shifts = (
        bits
        for bits, count in zip(shifts, counts.first(), strict=True)
        if count <= _MAX_RANGES
    )
    ranges = keys_df.groupBy(shiftright(value, next(valid_shifts))).agg(
        F.min(key_col), F.max(key_col)
    )
    predicates = (col(key_col).between(low, high) for _, low, high in ranges.collect())
    return reduce(or_, predicates, lit(False))
