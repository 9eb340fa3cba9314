"""Test raw file ingestion from landing tables and folders against plain Python parsers."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring_index

from gridlake import sources
from gridlake.plans.conversion import STORE_REQUIRED_COLUMNS, convert_landing_files
from gridlake.session import overridden_settings
from gridlake.sources.audit import audit_files
from gridlake.sources.csv_files import (
    GAMES_FEED,
    LAKE_FEEDS,
    PLAY_BY_PLAY_FEED,
    PLAYERS_FEED,
    PLAYS_FEED,
    TRACKING_FEED,
)
from gridlake.sources.ingest import read_landing_table
from gridlake.sources.json_files import read_bio_documents
from gridlake.sources.landing import LandingFolder
from tests import odd_season, plain_readers
from tests.builders import make_landing_rows, write_files
from tests.comparison import assert_rows_equal, collect_rows


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(data_dir):
    return dict(collect_rows(pq.read_table(f"{data_dir}/landing_files.parquet")))


@pytest.fixture
def odd_folder(spark, tmp_path):
    return LandingFolder(spark, write_files(tmp_path / "files", odd_season.FILES))


def assert_records(df, records):
    assert_rows_equal(df, [[record[name] for name in df.columns] for record in records])


@pytest.mark.parametrize(
    ("job", "feed"),
    [
        (sources.ingest_tracking_files, TRACKING_FEED),
        (sources.ingest_game_files, GAMES_FEED),
        (sources.ingest_play_files, PLAYS_FEED),
        (sources.ingest_player_files, PLAYERS_FEED),
    ],
)
def test_csv_ingestion_matches_reference_parser(spark, data_dir, files, job, feed):
    assert_records(job(spark, data_dir), plain_readers.read_csv(files, feed))


def test_conversion_keeps_one_complete_record_per_key(spark, data_dir, files):
    tables = plain_readers.read_tables(files)
    expected = [
        (name, sum(None not in map(row.get, columns) for row in tables.get(name, [])))
        for name, columns in STORE_REQUIRED_COLUMNS.items()
    ]
    assert_rows_equal(convert_landing_files(spark, data_dir), expected)


def test_bio_ingestion_matches_reference_parser(spark, data_dir, files):
    def add_key_parts(record):
        key = record["player_id"]
        slug, id_text, *_ = [*([] if key is None else key.split("/")), None, None]
        return record | {"name_slug": slug, "id_text": id_text}

    expected = map(add_key_parts, plain_readers.read_bios(files))
    assert_records(sources.ingest_bio_documents(spark, data_dir), expected)


def test_audit_counts_malformed_lines_and_header_mismatches(spark, data_dir, files):
    expected = []
    for feed in LAKE_FEEDS:
        for path, content in plain_readers.filter_files_by_name(files, feed.pattern):
            header, lines = plain_readers.parse_header_and_lines(content)
            num_short = sum(len(fields) < len(header) for fields in lines)
            num_long = sum(len(fields) > len(header) for fields in lines)
            num_missing = sum(name not in header for name in feed.header_names)
            num_extra = sum(name not in feed.header_names for name in header)
            passed = bool(lines) and num_short + num_long + num_missing == 0
            expected.append(
                (path, len(lines), num_short, num_long, num_missing, num_extra, passed)
            )
    assert_rows_equal(sources.audit_landing_files(spark, data_dir), expected)


def test_malformed_lines_are_quarantined_unchanged(
    spark, odd_dir, odd_folder, tmp_path
):
    *_, long_line, short_line, blank_line, truncated_line = odd_season.FILES[
        "late/week3.csv"
    ].split("\r\n")
    expected = [("too_many_fields", long_line)]
    expected += [
        ("too_few_fields", line) for line in (short_line, blank_line, truncated_line)
    ]
    for landing in (read_landing_table(spark, odd_dir), odd_folder):
        audit_files(landing, str(tmp_path / "quarantine"))
        quarantine = pq.read_table(tmp_path / "quarantine")
        assert_rows_equal(quarantine.select(["reason", "line"]), expected)
        assert all(
            path.endswith("late/week3.csv")
            for path in quarantine["file_path"].to_pylist()
        )


def test_landing_folder_reads_files_split_across_partitions(spark, odd_folder):
    with overridden_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        frames_df = TRACKING_FEED.read(odd_folder).drop("file_path")
        assert_records(
            frames_df, plain_readers.read_csv(odd_season.FILES, TRACKING_FEED)
        )
    bios_df = read_bio_documents(odd_folder).drop("file_path")
    assert_records(bios_df, plain_readers.read_bios(odd_season.FILES))


def test_landing_folder_and_table_match_on_boms_repeated_headers_and_empty_files(
    spark, season_of, tmp_path
):
    files = {
        "a/games.csv": "\ufeffgameId,week\n1,2\ngameId,week\n3,4\n",
        "b/games.csv": "",
        "c/games.csv": "\n\r\n",
        "Basic_Stats.json": '\ufeff{"Player_Id": "al/1"}',
    }
    table = read_landing_table(spark, season_of(landing_files=make_landing_rows(files)))
    for landing in (
        table,
        LandingFolder(spark, write_files(tmp_path / "raw é", files)),
    ):
        games_df = GAMES_FEED.read(landing).select("game_id", "week")
        assert_rows_equal(games_df, [(1, 2), (None, None), (3, 4)])
        assert_rows_equal(read_bio_documents(landing).select("player_id"), [("al/1",)])
        audit_df = audit_files(landing, str(tmp_path / "quarantine"))
        assert_rows_equal(
            audit_df.select(
                substring_index("file_path", "/", -2), "data_lines", "missing_columns"
            ),
            [("a/games.csv", 3, 3), ("b/games.csv", 0, 5), ("c/games.csv", 0, 5)],
        )


def test_play_by_play_columns_are_mapped_by_source_header_names(spark, tmp_path):
    content = 'yards_gained,desc,play_id,game_id,passer_player_id\n-3,"a, b",2,1,00-7\nNA,,3,1,\n'
    landing = LandingFolder(spark, write_files(tmp_path, {"reg_pbp_2023.csv": content}))
    assert_rows_equal(
        PLAY_BY_PLAY_FEED.read(landing).drop("file_path"),
        [(1, 2, None, None, "00-7", None, -3), (1, 3, None, None, None, None, None)],
    )
