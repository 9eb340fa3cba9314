"""Change data capture (CDC) between two lake snapshots, for keeping a replica in sync."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from gridlake.football import TRACK_KEY
from gridlake.operators.reduce import union_all
from gridlake.plans.refresh import get_season_as_of, get_lookback_cutoff
from gridlake.plans.staging import stage_lake
from gridlake.plans.summaries import stacked
from gridlake.session import run_concurrently
from gridlake.sinks.lake import Lake, Tables, create_scratch_lake
from gridlake.sources.season import Source, read_season
from gridlake.storage import materialize, make_scratch_path

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"

_DIFF_KEY = ["table_name", *TRACK_KEY]


def _get_key_columns(table: DataFrame) -> list[str]:
    """Return the table's key columns: game, play and player, or just player for the roster."""
    return [name for name in TRACK_KEY if name in table.columns]


def _find_changed_columns(deltas: DataFrame, value_cols: list[str]) -> DataFrame:
    """For each key, list the columns whose values or value counts differ between snapshots."""
    as_strings = deltas.select(
        "key", "surplus", *(col(c).cast("string") for c in value_cols)
    )
    return (
        as_strings.unpivot(["key", "surplus"], value_cols, "column", "value")
        .groupBy("key", "column", "value")
        .agg(F.sum("surplus").alias("surplus"))
        .filter(col("surplus") != 0)
        .groupBy("key")
        .agg(
            array_join(sort_array(collect_set("column")), ",").alias("changed_columns")
        )
    )


def compare_tables(old: Tables, new: Tables) -> DataFrame:
    """Return the ``change`` type, row counts and changed columns for each changed key per table.

    A key's rows are compared as a multiset: order is ignored and duplicates count. The comparison
    is null-safe.
    """

    def count_rows(sign: int) -> Column:
        return count_if(col("sign") == sign)

    combined = union_all(
        stacked(tables).withColumn("sign", lit(sign))
        for sign, tables in ((-1, old), (1, new))
    )
    value_cols = [name for name in combined.columns if name not in (*_DIFF_KEY, "sign")]
    keyed = combined.withColumn("key", struct(*_DIFF_KEY))
    net_counts = keyed.groupBy("key", *value_cols).agg(F.sum("sign").alias("surplus"))
    deltas = materialize(net_counts.filter(col("surplus") != 0), "surplus")
    change_type = (
        when(count_rows(-1) == 0, INSERT)
        .when(count_rows(1) == 0, DELETE)
        .otherwise(UPDATE)
    )
    changed_cols = when(col("change") == UPDATE, coalesce("changed_columns", lit("")))
    changes = materialize(
        keyed.join(deltas, "key", "left_semi")
        .groupBy("key")
        .agg(
            change_type.alias("change"),
            count_rows(-1).alias("old_rows"),
            count_rows(1).alias("new_rows"),
        ),
        "changed-keys",
    )
    updates = deltas.join(changes.filter(col("change") == UPDATE), "key", "left_semi")
    return changes.join(
        _find_changed_columns(updates, value_cols), "key", "left"
    ).select(
        "key.*", "change", "old_rows", "new_rows", changed_cols.alias("changed_columns")
    )


def export_changes(old: Lake, new: Lake, output_dir: str) -> DataFrame:
    """Write each table's change set to ``<output_dir>/<table>.parquet``.

    A change set has the table's columns plus ``change``. It contains the full new rows for inserts
    and updates, and only the key for deletes. Returns the result of :func:`compare_tables`.
    """
    tables = new.copy_all()
    changes = materialize(compare_tables(old.copy_all(), tables), "changes")

    def export_table(name: str) -> None:
        key = _get_key_columns(tables[name])
        changed_keys = changes.filter(col("table_name") == name).select(*key, "change")
        change_set = changed_keys.join(tables[name], key, "left").select(
            *tables[name].columns, "change"
        )
        change_set.write.parquet(f"{output_dir}/{name}.parquet")

    run_concurrently(new.spark, export_table, tables)
    return changes


def apply_changes(table: DataFrame, change_set: DataFrame) -> DataFrame:
    """Apply a change set to a table's previous snapshot and return the new snapshot."""
    unchanged = table.join(change_set, _get_key_columns(table), "left_anti")
    upserts = change_set.filter(col("change") != DELETE).drop("change")
    return unchanged.unionByName(upserts).select(*table.columns)


def export_lake_changes(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Export the changes from data delivered in the lookback window, by default to scratch."""
    season = read_season(spark, source)
    old = create_scratch_lake(spark)
    new = create_scratch_lake(spark)
    old.write_all(stage_lake(get_season_as_of(season, get_lookback_cutoff(season))))
    new.write_all(stage_lake(season))
    return export_changes(
        old, new, output_dir or make_scratch_path(spark, "change-sets")
    )
