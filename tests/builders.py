"""Test data builders for small source tables and files."""

from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridlake.sources.schemas import SOURCE_SCHEMAS

KICKOFF = datetime(2023, 9, 10, 17, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of source table ``name``; missing columns are null."""
    columns = {
        column: _ARROW_TYPES[sql_type]
        for column, sql_type in SOURCE_SCHEMAS[name].items()
    }
    return pa.Table.from_pylist(list(rows), pa.schema(columns))


def write_season(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write all source tables to ``folder`` as Parquet; omitted tables are written empty."""
    for name in SOURCE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_files(folder: Path, files: Mapping[str, str]) -> str:
    """Write UTF-8 text files under ``folder`` without newline translation."""
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


def make_landing_rows(files: Mapping[str, str]) -> list[dict]:
    """Convert a path-to-content mapping to ``landing_files`` rows."""
    return [{"file_path": path, "content": content} for path, content in files.items()]


def after_kickoff(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after kickoff."""
    return KICKOFF + timedelta(seconds=seconds)


def make_frame(nfl_id: int | None = 1, frame_id: int = 1, **columns: object) -> dict:
    """Build a tracking row, defaulting to the home side in play 1 of game 1."""
    return {
        "game_id": 1,
        "play_id": 1,
        "nfl_id": nfl_id,
        "frame_id": frame_id,
        "frame_time": after_kickoff(frame_id / 2),
        "team": "home",
        "delivered_at": KICKOFF + timedelta(hours=13),
        **columns,
    }


def make_game(
    game_id: int = 1, week: int = 1, home: str = "AAA", visitor: str = "BBB"
) -> dict:
    """Build a row of the ``games`` table."""
    return {
        "game_id": game_id,
        "game_date": date(2023, 9, 3) + timedelta(weeks=week),
        "home_team_abbr": home,
        "visitor_team_abbr": visitor,
        "week": week,
    }


def make_play(
    play_id: int = 1, pass_result: str | None = "C", **columns: object
) -> dict:
    """Build a passing play row, defaulting to game 1."""
    return {
        "game_id": 1,
        "play_id": play_id,
        "play_type": "play_type_pass",
        "pass_result": pass_result,
        **columns,
    }
