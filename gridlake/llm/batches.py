"""Run NumPy code on executors, processing text in small chunks to limit memory use."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8

import gridlake
from gridlake.llm.arrays import counts_to_offsets, is_run_start
from gridlake.storage import make_scratch_path, write_bytes

Batches = Iterator[pa.RecordBatch]

# Intermediate arrays are tens of times larger than the input text, plus a per-row overhead.
CHUNK_BYTES = 1 << 19
_ROW_BYTES = 256

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Each running task holds several off-heap copies of a batch, so Spark's 64 MB default is costly.
_BATCH_BYTES = 4 << 20

_shipped_app_ids: set[str] = set()


def _ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors that do not have it installed."""
    sc = spark.sparkContext
    package_dir = Path(gridlake.__file__).parent
    if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    path = f"{make_scratch_path(spark, package_dir.name, lasting=True)}.zip"
    write_bytes(spark, path, buffer.getvalue())
    sc.addPyFile(path)
    _shipped_app_ids.add(sc.applicationId)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and lower the Arrow batch size unless already configured."""
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, _BATCH_BYTES)


def sanitize_text(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def iter_text_chunks(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[slice, pa.StringArray]]:
    """Yield (row slice, texts) chunks of about ``size`` bytes, without splitting any text."""
    offsets = counts_to_offsets(pc.binary_length(texts).to_numpy() + _ROW_BYTES)[:-1]
    for start, end in pairwise(
        [*np.flatnonzero(is_run_start(offsets // size)).tolist(), len(texts)]
    ):
        yield slice(start, end), texts[start:end].cast(pa.string())
    # Workers are reused across tasks, and Arrow's pool would otherwise retain its peak allocation.
    pa.default_memory_pool().release_unused()


def apply_text_udf(
    kernel: Callable[[pa.StringArray], pa.Array], return_type: str, column: str = "text"
) -> Column:
    """Apply ``kernel`` to a column as an Arrow UDF producing one ``return_type`` value per text.

    Only that column is serialized to Python, after cleaning with :func:`sanitize_text`.
    """
    _prepare_session(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for _, chunk in iter_text_chunks(texts)])

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a downstream filter.
    return arrow_udf(apply, return_type).asNondeterministic()(sanitize_text(column))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Call ``mapInArrow`` after making this package available on the executors."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)
