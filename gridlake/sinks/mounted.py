"""Write and scan many small Parquet files on a file system mounted on every executor.

Without its native library, Hadoop spawns a process for every local file and directory it creates,
and Spark lists all files before reading any. For tables with small partitions, this overhead far
exceeds the actual I/O. Here Spark only distributes rows and paths, and tasks do the I/O with Arrow.
"""

import os
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice, pairwise
from operator import itemgetter
from urllib.parse import unquote
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Characters Spark escapes in partition paths, and its placeholder for null or empty values.
_ESCAPED_CHARS_PATTERN = r"""[\x01-\x1f\x7f"#%'*/:=?\\{\[\]^]"""
_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_BATCH_ROWS = 4096
_ROW_GROUP_ROWS = 250_000
# Below this many rows per file, dictionary encoding costs time and saves no space.
_DICTIONARY_ROWS = 64


def folder_of(partition: Mapping[str, object]) -> str:
    """Return a partition's Hive-style directory path, relative to the table root."""

    def escape_value(value: object) -> str:
        text = "" if value is None else str(value)
        return (
            re.sub(_ESCAPED_CHARS_PATTERN, lambda match: f"%{ord(match[0]):02X}", text)
            or _HIVE_DEFAULT_PARTITION
        )

    return "/".join(
        f"{name}={escape_value(value)}" for name, value in partition.items()
    )


def _parse_partition_value(folder_name: str) -> str | None:
    raw_value = folder_name.partition("=")[2]
    return None if raw_value == _HIVE_DEFAULT_PARTITION else unquote(raw_value)


def _list_visible_paths(folder: str) -> list[str]:
    """List the paths in ``folder``, excluding those Spark treats as hidden."""
    return [
        f"{folder}/{name}"
        for name in os.listdir(folder)
        if not name.startswith(("_", "."))
    ]


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch], partition_by: Sequence[str], rows_per_file: int
) -> Iterator[tuple[tuple[str, int], pa.RecordBatch]]:
    """Split partition-sorted batches into chunks keyed by output directory and file number."""
    current_dir, file_number, capacity = None, 0, 0
    for batch in batches:
        run_ends = (
            pc.run_end_encode(batch[name]).run_ends.to_pylist() for name in partition_by
        )
        boundaries = sorted({0}.union(*run_ends))
        partitions = (
            batch.select(partition_by)
            .take(pa.array(boundaries[:-1], pa.int32()))
            .to_pylist()
        )
        data_batch = batch.drop_columns(partition_by)
        for partition_dir, (start, end) in zip(
            map(folder_of, partitions), pairwise(boundaries), strict=True
        ):
            while start < end:
                if partition_dir != current_dir or not capacity:
                    current_dir = partition_dir
                    file_number = file_number + 1
                    capacity = rows_per_file
                chunk = data_batch.slice(start, min(capacity, end - start))
                start = start + chunk.num_rows
                capacity = capacity - chunk.num_rows
                yield (current_dir, file_number), chunk


def _write_file(path: str, chunks: Iterator[pa.RecordBatch]) -> None:
    row_group = list(islice(chunks, 2))
    options = {
        "store_schema": False,
        "write_page_checksum": True,
        "use_dictionary": sum(map(len, row_group)) >= _DICTIONARY_ROWS,
    }
    with (
        pa.output_stream(path, compression=None, buffer_size=1 << 16) as stream,
        pq.ParquetWriter(stream, row_group[0].schema, **options) as writer,
    ):
        for chunk in chunks:
            if sum(map(len, row_group)) >= _ROW_GROUP_ROWS:
                writer.write_table(pa.Table.from_batches(row_group))
                row_group = []
            row_group.append(chunk)
        writer.write_table(pa.Table.from_batches(row_group))


def write_files(
    rows: DataFrame,
    root: str,
    partition_by: Sequence[str],
    rows_per_file: int | None = None,
    in_place: bool = False,
) -> None:
    """Write ``rows`` under ``root``. Each task's rows must already be sorted by ``partition_by``.

    Each file is written to a temporary path and renamed atomically; task retries reuse the final
    names. With ``in_place`` (single-file partitions only), the existing file is overwritten.
    """
    write_id = uuid4().hex[:12]

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = TaskContext.get()
        chunks_by_file = groupby(
            _split_batches_by_file(batches, partition_by, rows_per_file or sys.maxsize),
            itemgetter(0),
        )
        for (partition_dir, file_number), chunks in chunks_by_file:
            output_dir = f"{root}/{partition_dir}"
            os.makedirs(output_dir, exist_ok=True)
            file_name = f"part-{context.partitionId():05}-{write_id}-{file_number:05}.snappy.parquet"
            temp_path = f"{output_dir}/.{file_name}.{context.taskAttemptId()}"
            _write_file(temp_path, (chunk for _, chunk in chunks))
            [path] = (in_place and _list_visible_paths(output_dir)) or [
                f"{output_dir}/{file_name}"
            ]
            os.replace(temp_path, path)
        yield from ()

    rows.mapInArrow(write_batches, "nothing int").collect()


def filter_replaceable_partitions(partitions: DataFrame, root: str) -> DataFrame:
    """Return the ``partitions`` safe to overwrite in place: at most one file, no checksum file."""

    def is_replaceable(folder: str) -> bool:
        file_names = os.listdir(folder) if os.path.isdir(folder) else []
        return len(file_names) <= 1

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = [
                is_replaceable(f"{root}/{folder_of(partition)}")
                for partition in batch.to_pylist()
            ]
            yield batch.filter(pa.array(mask, pa.bool_()))

    return partitions.mapInArrow(filter_batches, partitions.schema)


def list_files(
    spark: SparkSession, root: str, partition_by: Sequence[str]
) -> DataFrame:
    """List data files on the executors, returning string partition values and ``file_path``."""
    columns = [*partition_by, "file_path"]
    depth = len(partition_by)

    def walk_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for folder in batch["folder"].to_pylist():
                paths = [folder]
                for _ in partition_by:
                    paths = [
                        entry for path in paths for entry in _list_visible_paths(path)
                    ]
                path_parts = [path.split("/")[-depth - 1 : -1] for path in paths]
                partition_values = [
                    [_parse_partition_value(parts[level]) for parts in path_parts]
                    for level in range(depth)
                ]
                arrays = [
                    pa.array(values, pa.string())
                    for values in (*partition_values, paths)
                ]
                yield pa.record_batch(arrays, columns)

    num_tasks = spark.sparkContext.defaultParallelism
    top_level_dirs = pa.table(
        {
            "folder": pa.array(
                filter(os.path.isdir, _list_visible_paths(root)), pa.string()
            )
        }
    )
    return (
        spark.createDataFrame(top_level_dirs)
        .mapInArrow(walk_partitions, ", ".join(f"{name} string" for name in columns))
        .repartition(max(2, num_tasks), "file_path")
    )


def read_files(files_df: DataFrame, columns: StructType) -> DataFrame:
    """Read ``columns`` from each ``file_path`` and append the columns of ``files_df``."""
    target_schema = to_arrow_schema(columns)

    def concat_with_metadata(
        chunks: list[tuple[int, pa.RecordBatch]], file_batch: pa.RecordBatch
    ) -> pa.RecordBatch:
        file_indices, data_batches = zip(*chunks, strict=True)
        file_metadata = file_batch.take(
            np.repeat(file_indices, [batch.num_rows for batch in data_batches])
        )
        arrays = [*pa.concat_batches(data_batches).columns, *file_metadata.columns]
        return pa.record_batch(arrays, [*target_schema.names, *file_batch.schema.names])

    def align_schema(chunk: pa.RecordBatch) -> pa.RecordBatch:
        """Resolve columns by name and fill missing ones with nulls, as Spark does."""
        if chunk.schema.equals(target_schema):
            return chunk
        columns_by_name = dict(zip(chunk.schema.names, chunk.columns, strict=True))
        nulls = pa.nulls(chunk.num_rows)
        arrays = [
            columns_by_name.get(field.name, nulls).cast(field.type)
            for field in target_schema
        ]
        return pa.record_batch(arrays, schema=target_schema)

    def read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_batch in batches:
            chunks, row_count = [], 0
            for file_index, path in enumerate(file_batch["file_path"].to_pylist()):
                with pa.OSFile(path) as stream:
                    parquet_file = pq.ParquetFile(
                        stream, pre_buffer=False, page_checksum_verification=True
                    )
                    for chunk in parquet_file.iter_batches(
                        _BATCH_ROWS, columns=target_schema.names, use_threads=False
                    ):
                        chunks.append((file_index, align_schema(chunk)))
                        row_count += chunk.num_rows
                        if row_count >= _BATCH_ROWS:
                            yield concat_with_metadata(chunks, file_batch)
                            chunks, row_count = [], 0
            if chunks:
                yield concat_with_metadata(chunks, file_batch)

    return files_df.mapInArrow(read_batches, StructType([*columns, *files_df.schema]))
