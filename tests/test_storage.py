"""Test the storage location and cleanup of intermediate tables."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from gridlake.session import overridden_settings, run_concurrently
from gridlake.storage import (
    SHARED_FOLDER_SETTING,
    IterationState,
    materialize,
    materialize_result,
    make_scratch_path,
    short_lived_scratch,
)

ALLOW_CORE_OVERRIDES_CONF = {
    "spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"
}


@pytest.fixture
def session(spark):
    isolated_session = spark.newSession()
    with overridden_settings(isolated_session, ALLOW_CORE_OVERRIDES_CONF):
        yield isolated_session


def test_intermediate_tables_are_written_to_shared_folder(session, tmp_path):
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    materialized_df = materialize(session.range(3), "numbers")
    assert materialized_df.count() == 3
    assert all(str(tmp_path) in path for path in materialized_df.inputFiles())


def test_scratch_context_deletes_only_tables_created_inside_it(session, tmp_path):
    session.conf.set(SHARED_FOLDER_SETTING, str(tmp_path))
    outer_df = materialize(session.range(3), "kept")
    with short_lived_scratch(session):
        run_concurrently(
            session, lambda label: materialize(outer_df, label), ["passing"]
        )
        assert list(tmp_path.rglob("passing-*"))
    assert not list(tmp_path.rglob("passing-*"))
    assert outer_df.count() == 3


def test_shared_folder_is_required_except_in_local_mode(session, monkeypatch):
    session.conf.set(SHARED_FOLDER_SETTING, "")
    monkeypatch.setattr(session.sparkContext, "getCheckpointDir", lambda: None)
    assert make_scratch_path(session, "numbers").startswith("file:")
    monkeypatch.setattr(session.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        make_scratch_path(session, "numbers")


def test_iterations_and_jobs_delete_obsolete_intermediate_files(spark):
    def check_files_exist(files):
        return [Path(urlparse(file).path).exists() for file in files]

    state = IterationState("state")
    first_df = state.store(spark.range(3).coalesce(1))
    intermediate_files = first_df.inputFiles()
    second_df = state.store(first_df.selectExpr("id + 1 AS id"))

    def compute():
        step_df = materialize(second_df, "step")
        intermediate_files.extend(step_df.inputFiles())
        return step_df

    result_df = materialize_result(spark, "result", compute)
    assert check_files_exist(intermediate_files) == [False, False]
    assert sorted(row.id for row in result_df.collect()) == [1, 2, 3]
