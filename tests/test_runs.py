"""Whole runs: their order, their retries and their restarts. The failures are made up for the tests."""

from datetime import date
from unittest.mock import Mock

import pytest

from starmart.errors import MalformedInput, NoInputFiles
from starmart.operators.star import FACT, MARTS, STAGING
from starmart.plans.runs import PipelineRun, run_daily, run_from_rows
from starmart.plans.warehouse import TEST_RESULTS, Warehouse
from starmart.sources.files import Folder
from tests.odd_data import generate_raw_rows
from tests.support import HEADER, bag, make_csv_line, make_deliveries, make_raw_df


class SimulatedCrash(BaseException):
    """Simulates a killed process by bypassing the run's error handling, so no failure is recorded."""


def snapshot_tables(warehouse):
    return {name: bag(warehouse.read(name)) for name in (STAGING, *MARTS, TEST_RESULTS)}


@pytest.fixture
def run(spark, tmp_path):
    return PipelineRun(Warehouse(spark, str(tmp_path)), "monday", retry_delay_seconds=0)


@pytest.fixture(scope="module")
def raw(spark):
    return make_raw_df(spark, generate_raw_rows(40, seed=7))


@pytest.fixture(scope="module")
def unbroken(raw, tmp_path_factory):
    return run_from_rows(raw, str(tmp_path_factory.mktemp("unbroken")))


def test_failed_step_is_retried_twice(run):
    assert run.step("flaky", Mock(side_effect=[OSError(), OSError(), 42])) == 42
    failing_step = Mock(side_effect=OSError("disk full"))
    with pytest.raises(OSError):
        run.step("broken", failing_step)
    assert failing_step.call_count == 3
    assert run.outcome("broken") == {
        "status": "failed",
        "attempts": 3,
        "error": "disk full",
    }
    assert run.outcome("run") == {"status": "failed", "failed_step": "broken"}


def test_malformed_input_is_not_retried(run):
    load_step = Mock(side_effect=MalformedInput())
    with pytest.raises(MalformedInput):
        run.step("load", load_step)
    assert load_step.call_count == 1


@pytest.mark.parametrize("stopped_in", [STAGING, FACT, TEST_RESULTS])
def test_restart_resumes_crashed_run_and_skips_completed_steps(
    raw, unbroken, tmp_path, monkeypatch, stopped_in
):
    original_publish = Folder.publish

    def publish_or_crash(folder, draft, name):
        if folder.path.endswith(stopped_in):
            raise SimulatedCrash
        original_publish(folder, draft, name)

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(Folder, "publish", publish_or_crash)
        run_from_rows(raw, str(tmp_path), "monday")
    warehouse = Warehouse(raw.sparkSession, str(tmp_path))
    assert (
        list((tmp_path / stopped_in).rglob("*.parquet"))
        and not warehouse.table(stopped_in).exists()
    )
    assert not warehouse.table(TEST_RESULTS).exists()

    resumed_run = run_from_rows(raw, str(tmp_path), "monday")
    assert (resumed_run.load, resumed_run.mart_rows) == (
        unbroken.load,
        unbroken.mart_rows,
    )
    assert snapshot_tables(warehouse) == snapshot_tables(unbroken.warehouse)
    rewritten_tables = [
        name
        for name in (STAGING, *MARTS, TEST_RESULTS)
        if warehouse.table(name).superseded_folders()
    ]
    assert rewritten_tables == [stopped_in]


def test_daily_runs_accumulate_rows_and_failed_quality_check_fails_run(spark, tmp_path):
    source = make_deliveries(
        spark,
        ("2021-02-08.csv", HEADER, [make_csv_line()]),
        ("2021-02-09.csv", HEADER, [make_csv_line("")]),
    )
    first_run = run_daily(
        source, [date(2021, 2, 7), date(2021, 2, 8)], str(tmp_path), "monday"
    )
    assert (
        first_run.verdict.passed
        and PipelineRun(first_run.warehouse, "monday").outcome("run")["status"]
        == "done"
    )

    second_run = run_daily(source, [date(2021, 2, 9)], str(tmp_path), "tuesday")
    assert (
        not second_run.verdict.passed
        and PipelineRun(second_run.warehouse, "tuesday").outcome("run")["status"]
        == "failed"
    )
    assert second_run.warehouse.read(FACT).count() == 2


def test_run_without_input_files_fails_before_building_marts(spark, tmp_path):
    with pytest.raises(NoInputFiles):
        run_daily(
            make_deliveries(spark, ("2021-02-08.csv", "foo,bar", [])),
            None,
            str(tmp_path),
        )
    assert not (tmp_path / FACT).exists()
