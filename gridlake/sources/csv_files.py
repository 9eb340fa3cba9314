"""Read CSV files, resolving columns by name from each file's own header.

Spark's CSV reader applies a schema by position or uses one file's header for all files, so it
would silently misread a weekly file with reordered columns.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    explode,
    get,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from gridlake.functions.attributes import parse_date
from gridlake.functions.text import camel_case, is_full_match
from gridlake.sources import schemas
from gridlake.sources.landing import Landing

# Strings that represent null in the source files.
MISSING_MARKERS = ("", "NA")

# Matches a comma and the next field. Possessive quantifiers prevent backtracking on long fields.
_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_PART_PATTERN = r'\A"((?:[^"]++|"")*+)"?'
_NUMBER_PATTERN = r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *"
_ISO_TIME_PATTERN = r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?"
_ISO_ZONE_PATTERN = r"(Z|[+-]\d\d(:?\d\d)?)"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. An unclosed quote extends to the end of the line."""

    def unquote(field: Column) -> Column:
        unescaped = replace(
            regexp_replace(field, _QUOTED_PART_PATTERN, "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), unescaped).otherwise(field)

    quoted_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN), 1)
    return when(line.contains('"'), transform(quoted_fields, unquote)).otherwise(
        split(line, ",")
    )


def parse_value(text: Column, sql_type: str) -> Column:
    """Parse ``text`` as ``sql_type``, returning null if it is invalid.

    Stricter than a cast, which accepts ``12d`` as a double or ``2023`` as a date.
    """
    if sql_type == "double":
        return when(is_full_match(text, _NUMBER_PATTERN), text.try_cast("double"))
    if sql_type == "date":
        return parse_date(text, ["yyyy-MM-dd"])
    if sql_type == "timestamp":
        text_with_tz = when(
            is_full_match(text, _ISO_TIME_PATTERN + _ISO_ZONE_PATTERN), text
        ).when(is_full_match(text, _ISO_TIME_PATTERN), concat(text, lit("Z")))
        return text_with_tz.try_cast("timestamp_ltz")
    return when(~text.isin(*MISSING_MARKERS), text.try_cast(sql_type))


@dataclass(frozen=True)
class CsvFeed:
    """A CSV feed definition: file name pattern, schema and header naming convention."""

    pattern: str
    schema: schemas.Schema
    spelling: Callable[[str], str] = camel_case
    ignore_case: bool = False

    @property
    def header_names(self) -> list[str]:
        """The column names as they appear in the CSV header."""
        return [self.spelling(name) for name in self.schema]

    def locate_columns(self, header_line: Column) -> Column:
        """Return the header index of each schema column, or -1 if the column is missing."""

        def normalize_case(text: Column) -> Column:
            return lower(text) if self.ignore_case else text

        header_fields = split_fields(normalize_case(header_line))
        return transform(
            lit(self.header_names),
            lambda name: (array_position(header_fields, normalize_case(name)) - 1).cast(
                "int"
            ),
        )

    def parse(self, lines_df: DataFrame) -> DataFrame:
        """Parse lines into typed rows, using the ``header`` indices from :meth:`locate_columns`."""
        # The explode blocks predicate pushdown, which would re-split the line for every filter.
        fields = explode(array(split_fields(col("line"))))
        return (
            lines_df.filter(col("line").isNotNull())
            .select("file_path", "header", fields.alias("fields"))
            .select(
                "file_path",
                *(
                    parse_value(get("fields", col("header")[index]), sql_type).alias(
                        name
                    )
                    for index, (name, sql_type) in enumerate(self.schema.items())
                ),
            )
        )

    def read(self, landing: Landing) -> DataFrame:
        """Read the feed's files into a DataFrame with ``file_path`` and one row per data line.

        A value is null if its column is missing, its line is truncated, it matches a null marker
        or it fails to parse. Unknown columns and extra fields are ignored.
        """
        return self.parse(landing.lines(self.locate_columns, self.pattern))


TRACKING_FEED = CsvFeed(
    "week*.csv", schemas.omit_columns(schemas.TRACKING, ["delivered_at"])
)
GAMES_FEED = CsvFeed("games.csv", schemas.GAMES)
PLAYS_FEED = CsvFeed("plays.csv", schemas.PLAYS)
PLAYERS_FEED = CsvFeed("players.csv", schemas.PLAYERS)
LAKE_FEEDS = (TRACKING_FEED, GAMES_FEED, PLAYS_FEED, PLAYERS_FEED)

BIOS_FEED = CsvFeed("Basic_Stats.csv", schemas.BIOS, str.title)
SEASON_ROSTER_FEED = CsvFeed("*roster*.csv", schemas.SEASON_ROSTER, str.lower)
PLAY_BY_PLAY_FEED = CsvFeed("*pbp*.csv", schemas.PLAY_BY_PLAY, str.lower)
TEAMS_FEED = CsvFeed("teams.csv", schemas.TEAMS, str.lower)
