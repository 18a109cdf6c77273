from pathlib import Path
from urllib.parse import urlparse

import pytest

from mastmeter.session import run_concurrently, session_settings
from mastmeter.sources.scratch import Steps, materialize, temporary_scratch


def get_input_files(df):
    return [Path(urlparse(path).path) for path in df.inputFiles()]


def test_intermediate_tables_are_deleted_on_context_exit(spark):
    with Steps(spark, "test") as steps:
        written_files = get_input_files(steps.save(spark.range(3)))
        assert written_files and all(path.exists() for path in written_files)
    assert not any(path.exists() for path in written_files)


def test_temporary_scratch_deletes_only_files_created_in_its_scope(spark):
    existing_files = get_input_files(materialize(spark.range(3), "test"))
    with temporary_scratch(spark):
        temp_files = get_input_files(materialize(spark.range(3), "test"))
    assert temp_files and not any(path.exists() for path in temp_files)
    assert all(path.exists() for path in existing_files)


def test_session_settings_are_restored_on_context_exit(spark):
    with session_settings(
        spark, {"spark.sql.shuffle.partitions": "3", "spark.example.unset": "2"}
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") != "3"
    assert spark.conf.get("spark.example.unset", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
