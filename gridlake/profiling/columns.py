"""Column profiling: data types, null counts and distinct counts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    lit,
    stack,
    unix_date,
    unix_micros,
    when,
)

from gridlake.operators.reduce import union_all
from gridlake.sources.schemas import LAKE_INPUTS
from gridlake.sources.season import Source, read_season

PROFILED_TABLES = (*LAKE_INPUTS, "season_roster", "play_by_play")

_VALUE_TYPES = ("bigint", "double", "string")


def _slots(column: Column, data_type: str) -> list[Column]:
    """Return one column per value type, all null except for the cheapest lossless type."""
    if data_type == "timestamp":
        target_type, value = "bigint", unix_micros(column)
    elif data_type == "date":
        target_type, value = "bigint", unix_date(column)
    elif data_type in ("int", "bigint"):
        target_type, value = "bigint", column
    elif data_type in ("float", "double"):
        target_type, value = "double", column
    else:
        target_type, value = "string", column
    return [
        (value if dtype == target_type else lit(None)).cast(dtype)
        for dtype in _VALUE_TYPES
    ]


def profile(df: DataFrame) -> DataFrame:
    """Return one row per column with its type and exact counts. Null counts as one distinct value.

    Columns are unpivoted to long format so they can all be profiled with one scan and one shuffle.
    """
    stack_args = [
        expr
        for index, (name, data_type) in enumerate(df.dtypes)
        for expr in (lit(index), *_slots(df[name], data_type))
    ]
    is_null = col("bigint").isNull() & col("double").isNull() & col("string").isNull()
    counts = (
        df.select(
            stack(lit(len(df.columns)), *stack_args).alias("index", *_VALUE_TYPES)
        )
        .groupBy("index", *_VALUE_TYPES)
        .count()
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count"))).alias("null_count"),
            count("*").alias("distinct_count"),
        )
    )
    type_map = create_map(
        *(lit(text) for name_and_type in df.dtypes for text in name_and_type)
    )
    schema_df = df.sparkSession.tvf.posexplode(type_map).toDF(
        "index", "column_name", "data_type"
    )
    return schema_df.join(counts, "index", "left").drop("index").fillna(0)


def profile_columns(spark: SparkSession, source: Source) -> DataFrame:
    """Profile all columns of the source tables."""
    season = read_season(spark, source)
    return union_all(
        profile(season.table(name)).select(lit(name).alias("table_name"), "*")
        for name in PROFILED_TABLES
    )
