"""End-to-end CLI tests, from raw file ingestion to SQL query results."""

import pyarrow.parquet as pq

from gridlake.cli import main
from tests.builders import write_files
from tests.comparison import assert_rows_equal


def test_row_limited_build_from_raw_files_is_queryable(spark, small_files, tmp_path):
    lake_dir = str(tmp_path / "lake")
    result_dir = str(tmp_path / "answer")
    options = ["--raw-files", "--row-limit", "5", "--max-rows-per-file", "2"]
    assert main(["build", small_files, lake_dir, *options]) == 0
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in tmp_path.rglob("team=*/**/part-*")
        )
        == 2
    )

    query = """
        SELECT nfl_id, display_name, count(*) AS plays
        FROM qb_stats LEFT JOIN roster USING (nfl_id) GROUP BY ALL
    """
    assert main(["sql", lake_dir, query, "--output", result_dir]) == 0
    assert_rows_equal(pq.read_table(result_dir), [(1, "Al Ash", 4), (6, None, 1)])

    ranking_dir = str(tmp_path / "ranking")
    assert (
        main(
            [
                "rank",
                lake_dir,
                "--questions",
                "blocking_tight_ends",
                "--output",
                ranking_dir,
            ]
        )
        == 0
    )
    assert_rows_equal(
        pq.read_table(ranking_dir), [("blocking_tight_ends", 1, 3, "Cy Cedar", 1.0)]
    )


def test_failures_are_logged_and_return_nonzero_exit_code(
    spark, small_dir, tmp_path, caplog
):
    assert main(["build", small_dir, str(tmp_path), "--max-lost", "0"]) == 1
    assert "roster.birth_date_lost" in caplog.text
    assert main(["sql", str(tmp_path), "SELECT * FROM roster"]) == 1
    assert "has not been completely written" in caplog.text
    assert main(["build", str(tmp_path / "nowhere"), str(tmp_path)]) == 1
    assert "Path does not exist" in caplog.text


def test_converted_files_can_be_used_as_job_input(spark, tmp_path, capsys):
    files = {
        "Basic_Stats.csv": "Current_Status,Player_Id,Current_Team\nActive,alash/1,Anvils\n",
        "season_roster.csv": "gsis_id,full_player_name,team\n00-7,Al Ash,AAA\n00-8,Al Ash,BBB\n",
        "teams.csv": "team_abbr,team_name\nAAA,Anvils\n",
    }
    tables_dir = str(tmp_path / "tables")
    assert main(["convert", write_files(tmp_path / "raw", files), tables_dir]) == 0
    assert main(["run", tables_dir, "link_rosters_by_name"]) == 0
    stdout = capsys.readouterr().out
    assert "00-7" in stdout and "00-8" not in stdout
