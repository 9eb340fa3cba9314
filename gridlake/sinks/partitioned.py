"""Read and write Parquet tables with Hive-style partitioning."""

from collections.abc import Sequence
from dataclasses import dataclass
from io import BytesIO

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gridlake.operators.joins import skew_join_aggregate
from gridlake.operators.numbering import with_row_number
from gridlake.sinks import mounted
from gridlake.sinks.versions import create_empty_df
from gridlake.sources.schemas import Schema, to_ddl, omit_columns
from gridlake.storage import list_names, materialize, mounted_path, touch, write_bytes

# Approximate limit on the rows one task writes to one partition when max_rows_per_file is set.
ROWS_PER_TASK = 1_000_000

# Skip .crc files on mounted file systems, since Parquet pages have their own checksums.
_WITHOUT_CHECKSUM_FILES = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}
_WITHOUT_SUCCESS_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table at ``path``, partitioned by ``partition_by`` and sorted within partitions.

    Range partitioning samples the input before writing, so the input should be cheap to recompute.
    """

    spark: SparkSession
    path: str
    schema: Schema
    partition_by: Sequence[str]
    sort_by: Sequence[str]
    max_rows_per_file: int | None = None

    def read(self) -> DataFrame:
        """Read the table with its declared schema and column order, even if it is empty."""
        df = self.spark.read.schema(to_ddl(self.schema)).parquet(self.path)
        return self._as_filed(df).select(*self.schema)

    def scan(self, columns: Sequence[str] = ()) -> DataFrame:
        """Scan the table, optionally selecting ``columns``, which may include ``file_path``.

        Intended for full table scans. On a mounted file system the executors list the files, so
        the listing is never collected on the driver, but there is no partition pruning.
        """
        columns, root = list(columns or self.schema), mounted_path(
            self.spark, self.path
        )
        if root is None:
            return (
                self.read()
                .withColumn("file_path", col("_metadata.file_path"))
                .select(columns)
            )
        data_schema = omit_columns(self.schema, self.partition_by)
        # At least one data column must be read, even if only the row count is needed.
        read_cols = [name for name in data_schema if name in columns] or list(
            data_schema
        )[:1]
        df = mounted.read_files(
            mounted.list_files(self.spark, root, list(self.partition_by)),
            StructType.fromDDL(to_ddl({name: data_schema[name] for name in read_cols})),
        )
        partition_casts = {
            name: col(name).cast(self.schema[name]) for name in self.partition_by
        }
        return self._as_filed(df.withColumns(partition_casts)).select(columns)

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the entire table."""
        root = mounted_path(self.spark, self.path)
        sorted_df = self._arrange(rows)
        if root is None:
            self._save(sorted_df, "static")
            return
        self._save(
            create_empty_df(self.spark, self.schema),
            "static",
            **_WITHOUT_SUCCESS_MARKER,
        )
        mounted.write_files(
            sorted_df, root, list(self.partition_by), self.max_rows_per_file
        )
        touch(self.spark, f"{self.path}/_SUCCESS")

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Overwrite the partitions present in ``rows``, leaving all others untouched."""
        root = mounted_path(self.spark, self.path)
        remaining_df = (
            rows if root is None else self._overwrite_single_files(rows, root)
        )
        if not remaining_df.isEmpty():
            self._save(
                self._arrange(remaining_df), "dynamic", **_WITHOUT_CHECKSUM_FILES
            )

    def empty_partitions(self, partitions: DataFrame) -> None:
        """Truncate ``partitions`` by replacing their data files with valid, empty Parquet files.

        Spark's dynamic overwrite only affects partitions that receive rows. Directories are kept.
        """
        data_schema = create_empty_df(
            self.spark, omit_columns(self.schema, self.partition_by)
        ).schema
        empty_file = BytesIO()
        pq.write_table(to_arrow_schema(data_schema).empty_table(), empty_file)
        for partition in partitions.select(*self.partition_by).toLocalIterator():
            partition_dir = f"{self.path}/{mounted.folder_of(partition.asDict())}"
            for file_name in list_names(self.spark, partition_dir, "part-*"):
                write_bytes(
                    self.spark, f"{partition_dir}/{file_name}", empty_file.getvalue()
                )

    def file_sizes(self) -> DataFrame:
        """Return each non-empty file's partition values, ``file_path`` and row count (``rows``)."""
        return (
            self.scan([*self.partition_by, "file_path"])
            .groupBy(*self.partition_by, "file_path")
            .agg(count("*").alias("rows"))
        )

    def _as_filed(self, rows: DataFrame) -> DataFrame:
        """Replace null partition values with empty strings.

        Partition values are never null, but Spark stores empty strings in the null partition.
        """
        return rows.fillna("", subset=list(self.partition_by))

    def _overwrite_single_files(self, rows: DataFrame, root: str) -> DataFrame:
        """Overwrite partitions that have and need at most one file, and return the remaining rows.

        Only Spark's own overwrite can delete files from a partition.
        """
        partition_cols = list(self.partition_by)
        rows = self._as_filed(rows.select(*self.schema))
        max_rows = min(self.max_rows_per_file or ROWS_PER_TASK, ROWS_PER_TASK)
        small_partitions = (
            rows.groupBy(partition_cols)
            .count()
            .where(col("count") <= max_rows)
            .select(partition_cols)
        )
        replaceable_partitions = materialize(
            mounted.filter_replaceable_partitions(small_partitions, root),
            "single-files",
        )
        repartitioned_df = rows.join(
            replaceable_partitions, partition_cols, "left_semi"
        ).repartition(self._tasks(rows), *partition_cols)
        sorted_df = repartitioned_df.select(*self.schema).sortWithinPartitions(
            *partition_cols, *self.sort_by
        )
        mounted.write_files(sorted_df, root, partition_cols, in_place=True)
        return rows.join(replaceable_partitions, partition_cols, "left_anti")

    def _save(self, df: DataFrame, overwrite_mode: str, **options: str) -> None:
        (
            df.write.options(partitionOverwriteMode=overwrite_mode, **options)
            .option("maxRecordsPerFile", self.max_rows_per_file or 0)
            .parquet(self.path, mode="overwrite", partitionBy=list(self.partition_by))
        )

    def _tasks(self, rows: DataFrame) -> int:
        return max(
            rows.rdd.getNumPartitions(), self.spark.sparkContext.defaultParallelism
        )

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Range-partition and sort the rows so that write tasks are evenly sized.

        Hash partitioning would send a skewed table partition to one task; range partitioning
        splits it. The task count is explicit because opening each file takes time, so many small
        partitions also need many tasks, which adaptive query execution would coalesce by size.
        """
        num_tasks = self._tasks(rows)
        rows = self._as_filed(rows.select(*self.schema))
        range_cols = self.sort_by
        # Break ties on the remaining columns so a retried task writes the same rows to each file.
        sort_cols = dict.fromkeys([*self.partition_by, *self.sort_by, *self.schema])
        if self.max_rows_per_file:
            rows = self._with_whole_file_shares(rows, self.max_rows_per_file)
            range_cols = ["_share"]
        return (
            rows.repartitionByRange(num_tasks, *self.partition_by, *range_cols)
            .select(*self.schema)
            .sortWithinPartitions(*sort_cols)
        )

    def _with_whole_file_shares(self, rows: DataFrame, rows_per_file: int) -> DataFrame:
        """Assign rows to file-aligned splits, so only a partition's last file can be undersized."""
        partition_cols = list(self.partition_by)
        rows_per_split = rows_per_file * max(1, ROWS_PER_TASK // rows_per_file)
        numbered_df = with_row_number(rows, [*partition_cols, *self.sort_by], "_number")
        numbered_df = numbered_df.withColumn("_folder", struct(*partition_cols))
        offsets_df = numbered_df.groupBy("_folder").agg(
            F.min("_number").alias("_start")
        )
        split_index = floor((col("_number") - col("_start")) / rows_per_split)
        return skew_join_aggregate(numbered_df, offsets_df, ["_folder"]).withColumn(
            "_share", split_index
        )
