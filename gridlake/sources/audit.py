"""Validate incoming CSV files, since the readers silently convert malformed data to nulls."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_size,
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    size,
    struct,
    when,
)

from gridlake.sources.csv_files import LAKE_FEEDS, CsvFeed, split_fields
from gridlake.sources.ingest import read_landing_table
from gridlake.sources.landing import Landing, file_name_matches
from gridlake.sources.season import Source
from gridlake.storage import materialize, make_scratch_path

TOO_FEW_FIELDS = "too_few_fields"
TOO_MANY_FIELDS = "too_many_fields"


def _validate_lines(landing: Landing, feeds: Sequence[CsvFeed]) -> DataFrame:
    """Return the feeds' lines with header validation results and any quarantine ``reason``."""
    expected_cols = coalesce(
        *(
            when(file_name_matches(feed.pattern), lit(feed.header_names))
            for feed in feeds
        )
    )

    def validate_header(header_line: Column) -> Column:
        actual_cols = coalesce(split_fields(header_line), array().cast("array<string>"))
        return struct(
            size(actual_cols).alias("width"),
            size(array_except(expected_cols, actual_cols)).alias("missing"),
            size(
                F.filter(actual_cols, lambda name: ~array_contains(expected_cols, name))
            ).alias("extra"),
        )

    field_count = col("width")
    expected_count = col("header.width")
    reason = when(field_count < expected_count, TOO_FEW_FIELDS).when(
        field_count > expected_count, TOO_MANY_FIELDS
    )
    return (
        landing.lines(validate_header, *(feed.pattern for feed in feeds))
        .withColumn("width", array_size(split_fields(col("line"))))
        .withColumn("reason", reason)
    )


def audit_files(
    landing: Landing, quarantine_path: str, feeds: Sequence[CsvFeed] = LAKE_FEEDS
) -> DataFrame:
    """Report header and field count errors per file, and quarantine malformed lines for repair.

    The quarantine is a Parquet table of ``file_path``, ``reason`` and the raw ``line``.
    A file passes if it has data, all expected columns and no malformed lines.
    """
    is_data = col("line").isNotNull()
    reason = col("reason")
    # In a single pass, keep each malformed line and aggregate the rest into per-file counts.
    line_counts_df = materialize(
        _validate_lines(landing, feeds)
        .withColumns(
            {"is_data": is_data, "line": when(reason.isNotNull(), col("line"))}
        )
        .withColumn("copy", when(reason.isNotNull(), monotonically_increasing_id()))
        .groupBy("file_path", "header", "is_data", "reason", "line", "copy")
        .count(),
        "audited-lines",
    )
    malformed_df = line_counts_df.filter(reason.isNotNull()).select(
        "file_path", "reason", "line"
    )
    malformed_df.write.parquet(quarantine_path, mode="overwrite")

    def count_lines(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    error_count = col("short_lines") + col("long_lines") + col("missing_columns")
    return (
        line_counts_df.groupBy("file_path")
        .agg(
            count_lines(col("is_data")).alias("data_lines"),
            count_lines(reason == TOO_FEW_FIELDS).alias("short_lines"),
            count_lines(reason == TOO_MANY_FIELDS).alias("long_lines"),
            F.max("header.missing").alias("missing_columns"),
            F.max("header.extra").alias("extra_columns"),
        )
        .withColumn("passed", (col("data_lines") > 0) & (error_count == 0))
    )


def audit_landing_files(
    spark: SparkSession, source: Source, quarantine_path: str | None = None
) -> DataFrame:
    """Audit the CSV files in the landing table. The quarantine defaults to a scratch path."""
    landing = read_landing_table(spark, source)
    return audit_files(
        landing, quarantine_path or make_scratch_path(spark, "quarantine")
    )
