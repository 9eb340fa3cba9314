"""Hadoop file system helpers and scratch storage shared by all executors."""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_block_scratch: ContextVar[str | None] = ContextVar("block_scratch", default=None)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its file system scheme."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def mounted_path(spark: SparkSession, path: str) -> str | None:
    """Return the local OS path for ``path``, or None if it is only accessible through Hadoop."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


def make_folder(spark: SparkSession, path: str) -> str:
    """Create the folder ``path`` if it does not exist, and return ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    return path


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names directly under ``folder`` that match a glob, or ``[]`` if it is missing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    glob_filter = spark._jvm.org.apache.hadoop.fs.GlobFilter(pattern)
    return sorted(
        entry.getPath().getName() for entry in fs.listStatus(hadoop_path, glob_filter)
    )


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file. It cannot be partially written, so it is safe to use as a marker."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path).close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to ``path``. Intended for small files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path)) as stream:
        stream.write(content)


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return f"file:{tempfile.gettempdir()}"


@cache
def _get_app_scratch_folder(shared_folder: str, application_id: str) -> str:
    return f"{shared_folder.rstrip('/')}/gridlake-{application_id}-{uuid4().hex[:8]}"


def make_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Generate a unique scratch path in the cluster's shared folder.

    The path is under a per-application folder that is deleted when the application exits.
    With ``lasting``, it outlives any enclosing :func:`short_lived_scratch` block.
    """
    root = _get_app_scratch_folder(
        _get_shared_folder(spark), spark.sparkContext.applicationId
    )
    fs, hadoop_path = _get_fs_and_path(spark, root)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
    folder = root if lasting else _block_scratch.get() or root
    return f"{folder}/{label}-{uuid4().hex[:12]}"


def _delete_scratch_path(spark: SparkSession, scratch_path: str) -> None:
    """Recursively delete a path generated by :func:`make_scratch_path` in this run."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_path)
    fs.delete(hadoop_path, True)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch folder and delete it on exit, so recurring work does not leak files."""
    folder = make_folder(spark, make_scratch_path(spark, "block"))
    token = _block_scratch.set(folder)
    try:
        yield
    finally:
        _block_scratch.reset(token)
        _delete_scratch_path(spark, folder)


def _store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    rows.write.partitionBy(*partition_by).parquet(path)
    materialized = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return materialized.select(*rows.columns) if partition_by else materialized


def materialize(
    rows: DataFrame, label: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and read it back.

    This truncates the lineage and tolerates executor loss. Unlike a checkpoint, the table is
    columnar and has accurate size statistics, which Spark needs to choose join strategies.
    """
    return _store(rows, make_scratch_path(rows.sparkSession, label), partition_by)


def materialize_result(
    spark: SparkSession, label: str, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate scratch tables."""
    path = make_scratch_path(spark, label)
    with short_lived_scratch(spark):
        return _store(compute(), path)


class IterationState:
    """Stores an iterative algorithm's state in a scratch table, keeping only the latest version."""

    def __init__(self, label: str):
        self._label = label
        self._path: str | None = None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous version, which ``rows`` may depend on."""
        spark = rows.sparkSession
        previous_path, self._path = self._path, make_scratch_path(spark, self._label)
        materialized = _store(rows, self._path)
        if previous_path:
            _delete_scratch_path(spark, previous_path)
        return materialized
