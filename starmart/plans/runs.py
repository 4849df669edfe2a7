"""End-to-end pipeline runs (extract, load, build and test) that can be restarted at any point.

Scheduling is left to an external scheduler, which should pass a ``run_id`` such as the scheduled date. Rerunning with
the same ID skips completed steps.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from dataclasses import asdict, dataclass
from datetime import date
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame

from starmart.errors import DataError
from starmart.operators.star import MARTS
from starmart.parallel import run_in_parallel
from starmart.plans.extract import land_days
from starmart.plans.load import LoadReport
from starmart.plans.testing import Verdict
from starmart.plans.warehouse import TEST_RESULTS, Warehouse
from starmart.sources.deliveries import Deliveries
from starmart.sources.files import Folder

logger = logging.getLogger(__name__)

LANDING_FOLDER = "landing"
MAX_RETRIES = 2


@dataclass(frozen=True)
class RunResult:
    """Result of a completed run. Failed validation marks the run as failed but does not roll back its tables."""

    warehouse: Warehouse
    load: LoadReport
    mart_rows: dict[str, int]
    verdict: Verdict


class PipelineRun:
    """The steps of one run. Each records its outcome in ``_runs/<run_id>/<step>.json`` under the warehouse."""

    def __init__(
        self,
        warehouse: Warehouse,
        run_id: str | None = None,
        retry_delay_seconds: float = 5,
    ):
        self.warehouse = warehouse
        self.journal = Folder(
            warehouse.spark, warehouse.folder / f"_runs/{run_id or uuid4().hex}"
        )
        self.retry_delay_seconds = retry_delay_seconds

    def outcome(self, step: str) -> dict[str, Any]:
        """Return the status record for a step, or for the whole run if ``step`` is ``"run"``."""
        return self.journal.read_json(f"{step}.json", {"status": "not started"})

    def step(self, name: str, step_fn: Callable[[], Any]) -> Any:
        """Run a step unless it has already completed, and return its result, which must be JSON-serializable.

        A step is marked done only after its tables are fully written. Failures other than ``DataError`` are retried.
        """
        if (record := self.outcome(name))["status"] == "done":
            logger.info("step %s is already done", name)
            return record["result"]
        for attempt in range(1, MAX_RETRIES + 2):
            try:
                result = step_fn()
            except Exception as error:
                self._record(name, status="failed", attempts=attempt, error=str(error))
                if attempt > MAX_RETRIES or isinstance(error, DataError):
                    self._record("run", status="failed", failed_step=name)
                    raise
                logger.warning(
                    "step %s failed and will be tried again: %s", name, error
                )
                time.sleep(self.retry_delay_seconds)
            else:
                self._record(name, status="done", attempts=attempt, result=result)
                return result

    def extract(
        self, source: Deliveries, days: Iterable[date] | None, folder: str
    ) -> dict[str, str]:
        """Extract the given days' files to the landing folder and return each file's status."""
        return self.step(
            "extract",
            lambda: {
                day.file_name: day.status for day in land_days(source, days, folder)
            },
        )

    def load_folder(
        self, folder: str, strict: bool = False, incremental: bool = False
    ) -> LoadReport:
        return LoadReport(
            **self.step(
                "load",
                lambda: asdict(self.warehouse.load_folder(folder, strict, incremental)),
            )
        )

    def load_rows(self, raw_df: DataFrame) -> LoadReport:
        return LoadReport(
            **self.step("load", lambda: asdict(self.warehouse.load_rows(raw_df)))
        )

    def build(
        self, marts: Iterable[str] = MARTS, incremental: bool = False
    ) -> dict[str, int]:
        """Build or refresh each mart as a separate step and return the row counts."""
        build_fn = (
            self.warehouse.refresh_mart if incremental else self.warehouse.build_mart
        )
        steps = {
            name: partial(self.step, name, partial(build_fn, name)) for name in marts
        }
        return dict(zip(steps, run_in_parallel(self.warehouse.spark, *steps.values())))

    def test(self) -> Verdict:
        """Run the standard data quality tests and set the run status from the result."""
        n_failed = self.step("test", lambda: self.warehouse.test().n_failed)
        self._record(
            "run", status="failed" if n_failed else "done", failed_tests=n_failed
        )
        return Verdict(self.warehouse.read(TEST_RESULTS), n_failed)

    def _record(self, step: str, **record: Any) -> None:
        self.journal.publish_json(f"{step}.json", record)


def run_daily(
    source: Deliveries,
    days: Iterable[date] | None,
    target: str,
    run_id: str | None = None,
    strict: bool = False,
    incremental: bool = False,
    period: str | None = None,
    keep_versions: int = 1,
) -> RunResult:
    """Extract the given days (or all delivered days), reload all landed files, then rebuild and test the marts.

    An ``incremental`` run produces the same tables, but parses only new files and refreshes the marts incrementally.
    Its load report covers only those files. Every run ends with ``Warehouse.maintain``.
    """
    warehouse = Warehouse(source.files.sparkSession, target, period)
    run = PipelineRun(warehouse, run_id)
    run.extract(source, days, warehouse.folder / LANDING_FOLDER)
    load_report = run.load_folder(
        warehouse.folder / LANDING_FOLDER, strict, incremental
    )
    mart_row_counts = run.build(incremental=incremental)
    validation_result = run.test()
    warehouse.maintain(keep_versions)
    return RunResult(warehouse, load_report, mart_row_counts, validation_result)


def run_from_rows(
    raw_df: DataFrame, target: str, run_id: str | None = None
) -> RunResult:
    """Load raw rows that are already typed, then rebuild and test the marts."""
    warehouse = Warehouse(raw_df.sparkSession, target)
    run = PipelineRun(warehouse, run_id)
    load_report = run.load_rows(raw_df)
    mart_row_counts = run.build()
    return RunResult(warehouse, load_report, mart_row_counts, run.test())
