"""Read raw source files from a landing folder or a table of file contents.

Both landing zone types implement the same interface, so they can share parsers.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Protocol
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql.functions import (
    array_remove,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    row_number,
    split,
    struct,
    substr,
    substring_index,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from gridlake.functions.text import is_full_match
from gridlake.operators.reduce import union_all
from gridlake.storage import materialize

HeaderSummary = Callable[[Column], Column]

_BYTE_ORDER_MARK = "\ufeff"


class Landing(Protocol):
    """Interface for reading source files by file name pattern, with ``*`` as the wildcard."""

    def files(self, *patterns: str) -> DataFrame:
        """Return the ``file_path`` of each matching file, including empty files."""

    def only(self, files: DataFrame) -> "Landing":
        """Restrict the landing zone to each ``file_path`` in ``files``, which must be non-empty."""

    def documents(self, pattern: str) -> DataFrame:
        """Return each file's ``file_path`` and full ``content``, without the byte-order mark."""

    def lines(self, parse_header: HeaderSummary, *patterns: str) -> DataFrame:
        """Return ``file_path``, ``header`` and ``line`` for each non-empty line after the header.

        ``header`` is ``parse_header`` applied to the first line, computed once per file. Each file
        also gets one row with a null ``line``, so empty and header-only files still appear.
        """


def file_name_matches(*patterns: str) -> Column:
    """Check whether the base name of ``file_path`` matches any of ``patterns``."""
    regex = "|".join(
        "[^/]*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return is_full_match(substring_index("file_path", "/", -1), regex)


def _strip_bom(col_name: str) -> Column:
    text = col(col_name)
    return when(text.startswith(_BYTE_ORDER_MARK), substr(text, lit(2))).otherwise(text)


@dataclass(frozen=True)
class LandingTable:
    """Landing zone for small files, each stored as one row of ``file_path`` and ``content``."""

    table: DataFrame

    def files(self, *patterns: str) -> DataFrame:
        """See :meth:`Landing.files`."""
        return self.table.filter(file_name_matches(*patterns)).select("file_path")

    def only(self, files: DataFrame) -> "LandingTable":
        """See :meth:`Landing.only`."""
        return LandingTable(self.table.join(files, "file_path", "left_semi"))

    def documents(self, *patterns: str) -> DataFrame:
        """See :meth:`Landing.documents`."""
        matched = self.table.filter(file_name_matches(*patterns))
        return matched.select("file_path", _strip_bom("content").alias("content"))

    def lines(self, parse_header: HeaderSummary, *patterns: str) -> DataFrame:
        """See :meth:`Landing.lines`. No shuffle is needed because each row contains its header."""
        lines = array_remove(split("content", r"\r?\n"), "")
        return (
            self.documents(*patterns)
            .select("file_path", lines.alias("lines"))
            .withColumn("header", parse_header(get("lines", 0)))
            .select(
                "file_path", "header", posexplode_outer("lines").alias("index", "text")
            )
            .select(
                "file_path", "header", when(col("index") > 0, col("text")).alias("line")
            )
        )


@dataclass(frozen=True)
class LandingFolder:
    """Landing zone for files of any size. Reads ``folder`` recursively, or ``chosen`` if set."""

    spark: SparkSession
    folder: str
    chosen: Sequence[str] = ()

    def files(self, *patterns: str) -> DataFrame:
        """See :meth:`Landing.files`. Uses the file listing Spark builds for any scan."""
        input_files = (
            _with_glob_filter(self.spark.read, patterns).text(self._paths).inputFiles()
        )
        paths = pa.array(
            [path.replace(":///", ":/", 1) for path in input_files], pa.string()
        )
        return self.spark.createDataFrame(pa.table({"file_path": paths}))

    def only(self, files: DataFrame) -> "LandingFolder":
        """See :meth:`Landing.only`."""
        paths = (unquote(row.file_path) for row in files.collect())
        return replace(
            self, chosen=[re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
        )

    def documents(self, pattern: str) -> DataFrame:
        """See :meth:`Landing.documents`."""
        files = _with_glob_filter(self.spark.read, [pattern]).text(
            self._paths, wholetext=True
        )
        return files.select("_metadata.file_path", _strip_bom("value").alias("content"))

    def lines(self, parse_header: HeaderSummary, *patterns: str) -> DataFrame:
        """See :meth:`Landing.lines`."""
        raw_lines = scan_lines(self.spark.read, self._paths, *patterns)
        return attach_headers(raw_lines, parse_header, self.files(*patterns))

    @property
    def _paths(self) -> list[str]:
        return list(self.chosen or [self.folder])


def _with_glob_filter(
    reader: DataFrameReader | DataStreamReader, patterns: Sequence[str]
):
    return reader.options(
        recursiveFileLookup=True, pathGlobFilter="{" + ",".join(patterns) + "}"
    )


def scan_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str], *patterns: str
) -> DataFrame:
    """Read non-empty lines from ``paths`` recursively. Large files are split across tasks."""
    return (
        _with_glob_filter(reader, patterns)
        .text(paths, lineSep="\n")
        .select(
            "_metadata.file_path",
            "_metadata.file_block_start",
            regexp_replace("value", r"\r\z", "").alias("text"),
        )
        .filter(col("text") != "")
    )


def attach_headers(
    raw_lines: DataFrame, parse_header: HeaderSummary, files: DataFrame | None = None
) -> DataFrame:
    """Convert :func:`scan_lines` output to the :meth:`Landing.lines` format for all ``files``.

    A task reading a split from the middle of a file never sees its header, so headers are extracted
    in a first pass. Materializing them gives Spark the size statistics to decide on a broadcast
    join. If the header line repeats, as in concatenated files, all but one copy count as data.
    """
    headers = (
        raw_lines.withColumn("sequence", monotonically_increasing_id())
        .groupBy("file_path")
        .agg(min_by("text", struct("file_block_start", "sequence")).alias("first_text"))
    )
    headers = headers if files is None else files.join(headers, "file_path", "full")
    headers = materialize(
        headers.withColumn("header", parse_header(col("first_text"))), "headers"
    )
    lines = raw_lines.join(headers, "file_path").withColumnRenamed("text", "line")
    is_header = col("line") == col("first_text")
    row_num = row_number().over(
        Window.partitionBy("file_path").orderBy("file_block_start")
    )
    parts = (
        headers.withColumn("line", lit(None).cast("string")),
        lines.filter(~is_header),
        lines.filter(is_header).withColumn("copy", row_num).filter(col("copy") > 1),
    )
    return union_all(part.select("file_path", "header", "line") for part in parts)
