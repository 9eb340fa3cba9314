"""Reference readers built on Python's CSV and JSON parsers, used to verify the Spark readers."""

import csv
import json
import math
import re
from collections.abc import Iterator, Mapping
from datetime import UTC, date, datetime
from fnmatch import fnmatchcase

from gridlake.sources import schemas
from gridlake.sources.csv_files import (
    GAMES_FEED,
    PLAYERS_FEED,
    PLAYS_FEED,
    TRACKING_FEED,
    CsvFeed,
)


def filter_files_by_name(
    files: Mapping[str, str], pattern: str
) -> Iterator[tuple[str, str]]:
    """Return (path, content) pairs for files whose name matches the glob pattern."""
    return (
        item
        for item in files.items()
        if fnmatchcase(item[0].rpartition("/")[2], pattern)
    )


def parse_header_and_lines(content: str) -> tuple[list[str], list[list[str]]]:
    """Parse CSV content into header fields and data rows, skipping empty lines."""
    rows = [next(csv.reader([line])) for line in re.split(r"\r?\n", content) if line]
    return (rows[0] if rows else []), rows[1:]


def _parse_timestamp(text: str) -> datetime:
    if not re.match(r".{10}T\d\d:\d\d:\d\d", text):
        raise ValueError(text)
    parsed = datetime.fromisoformat(text)
    return parsed.astimezone(UTC) if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _parse_value(text: str | None, sql_type: str) -> object:
    parsers = {
        "bigint": int,
        "int": int,
        "double": lambda value: float(value) if math.isfinite(float(value)) else None,
        "string": str,
        "date": date.fromisoformat,
        "timestamp": _parse_timestamp,
    }
    try:
        return None if text in (None, "", "NA") else parsers[sql_type](text)
    except ValueError:
        return None


def read_csv(files: Mapping[str, str], feed: CsvFeed) -> list[dict]:
    """Read a feed's CSV files into records cast to the feed's schema."""
    records = []
    for path, content in filter_files_by_name(files, feed.pattern):
        header, rows = parse_header_and_lines(content)
        for fields in rows:
            raw_record = dict(zip(header, fields, strict=False))
            values = map(
                _parse_value,
                map(raw_record.get, feed.header_names),
                feed.schema.values(),
            )
            records.append(
                {"file_path": path, **dict(zip(feed.schema, values, strict=True))}
            )
    return records


def read_bios(files: Mapping[str, str]) -> list[dict]:
    """Read records from the biography JSON files, skipping malformed documents."""
    records = []
    for path, content in filter_files_by_name(files, "Basic_Stats.json"):
        try:
            document = json.loads(content)
        except ValueError:
            continue
        objects = document if isinstance(document, list) else [document]
        if all(isinstance(obj, dict) for obj in objects):
            records += [
                {
                    "file_path": path,
                    **{name: obj.get(name.title()) for name in schemas.BIOS},
                }
                for obj in objects
            ]
    return records


def read_tables(files: Mapping[str, str]) -> dict[str, list[dict]]:
    """Read the lake's five source tables, dropping incomplete and duplicate-key CSV records."""

    def read_deduplicated(
        feed: CsvFeed, key_columns: list[str], required_columns: list[str]
    ) -> list[dict]:
        records = (
            r for r in read_csv(files, feed) if None not in map(r.get, required_columns)
        )
        return list(
            {tuple(map(record.get, key_columns)): record for record in records}.values()
        )

    play_key = ["game_id", "play_id"]
    frame_key = [*play_key, "frame_id"]
    team_columns = ["home_team_abbr", "visitor_team_abbr"]
    return {
        "tracking": read_deduplicated(TRACKING_FEED, [*frame_key, "nfl_id"], frame_key),
        "games": read_deduplicated(GAMES_FEED, ["game_id"], ["game_id", *team_columns]),
        "plays": read_deduplicated(PLAYS_FEED, play_key, play_key),
        "players": read_deduplicated(PLAYERS_FEED, ["nfl_id"], ["nfl_id"]),
        "bios": read_bios(files),
    }
