"""Storage-independent access to a season's source tables."""

from collections.abc import Callable, Iterable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, xxhash64

from gridlake.sources.schemas import LAKE_INPUTS, SOURCE_SCHEMAS, to_ddl


def with_side(tracking: DataFrame) -> DataFrame:
    """Rename the feed's ``team`` column (home, away) to ``side``, reserving ``team`` for clubs."""
    return tracking.withColumnRenamed("team", "side")


class Season:
    """Source tables by name. Tables load lazily, so a job only requires the ones it uses."""

    def __init__(self, load_table: Callable[[str], DataFrame]):
        self._open_table = cache(load_table)

    def table(self, name: str) -> DataFrame:
        """Return a source table with its original column names."""
        return self._open_table(name)

    def replacing(self, **overrides: DataFrame) -> "Season":
        """Return a copy of this season with the given tables replaced."""
        return Season(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    @property
    def tracking(self) -> DataFrame:
        """Frame-level player and ball tracking; see :func:`with_side`."""
        return with_side(self.table("tracking"))

    @property
    def games(self) -> DataFrame:
        """The game schedule."""
        return self.table("games")

    @property
    def plays(self) -> DataFrame:
        """The situation and result of each passing play."""
        return self.table("plays")

    @property
    def players(self) -> DataFrame:
        """Height, weight, birth date and college of the season's players."""
        return self.table("players")

    @property
    def bios(self) -> DataFrame:
        """Scraped biographies of current and former players."""
        return self.table("bios")

    @property
    def season_roster(self) -> DataFrame:
        """The roster from the secondary source, which uses its own player IDs."""
        return self.table("season_roster")

    @property
    def play_by_play(self) -> DataFrame:
        """Play-by-play data from the secondary source, covering all play types."""
        return self.table("play_by_play")

    @property
    def teams(self) -> DataFrame:
        """Each team's abbreviation and full name."""
        return self.table("teams")


# Job input: a folder with one <table>.parquet file or folder per table, or a Season.
Source = str | Season


def read_season(spark: SparkSession, source: Source) -> Season:
    """Load a season from a Parquet folder, or return ``source`` if it is already a Season."""
    if isinstance(source, Season):
        return source

    def load_table(name: str) -> DataFrame:
        return spark.read.schema(to_ddl(SOURCE_SCHEMAS[name])).parquet(
            f"{source}/{name}.parquet"
        )

    return Season(load_table)


def input_version(
    spark: SparkSession, folder: str, tables: Iterable[str] = LAKE_INPUTS
) -> str:
    """Hash the input files' paths, sizes and modification times without reading their contents."""
    paths = [f"{folder}/{name}.parquet" for name in tables]
    files = spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
    digest = bit_xor(xxhash64("path", "length", "modificationTime"))
    return files.agg(F.hex(digest)).first()[0] or "empty"
