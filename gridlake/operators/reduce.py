"""Helpers to deduplicate by key and union DataFrames."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def _pick_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    other_cols = [name for name in rows.columns if name not in (*key, *order_by)]
    deduplicated = rows.groupBy(*key).agg(
        agg_fn(struct(*order_by, *other_cols)).alias("_picked")
    )
    return deduplicated.select(*key, "_picked.*").select(*rows.columns)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the first row per key, sorted by ``order_by``. Null keys are grouped like any other.

    The remaining columns break ties, so the result is deterministic. Using an aggregate instead of
    a window reduces a hot key to one row per task before the shuffle.
    """
    return _pick_per_key(F.min, rows, key, order_by)


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str] = ()
) -> DataFrame:
    """Return the last row per key, sorted by ``order_by``; see :func:`first_per_key`."""
    return _pick_per_key(F.max, rows, key, order_by)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
