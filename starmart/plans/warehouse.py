"""The warehouse: the star schema tables stored under one root folder."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.errors import AmountOutOfRange
from starmart.incremental.marts import STORED_MARTS, StoredMart
from starmart.incremental.staging import StagingLines
from starmart.operators.quality import STANDARD_RULES, QualityRule
from starmart.operators.staging import facts_from_raw
from starmart.operators.star import (
    FACT,
    MARTS,
    STAGED,
    STAGING,
    register_views,
    run_sql,
    build_staging_models,
)
from starmart.parallel import run_in_parallel
from starmart.plans.load import (
    LoadReport,
    load_folder,
    load_rows,
    remove_from_quarantine,
)
from starmart.plans.testing import Verdict, run_rule_table, run_rules
from starmart.schemas import LINE_AMOUNT_TYPE
from starmart.sources.files import Folder
from starmart.sources.scratch import scratch_scope
from starmart.sources.tables import Table

logger = logging.getLogger(__name__)

QUARANTINE = "malformed_lines"
TEST_RESULTS = "test_results"
DECLARED_TEST_RESULTS = "declared_test_results"


class Warehouse:
    """Manages the stored staging table and four marts. The staged lines are a view because they need no shuffle.

    The staging and fact tables are partitioned by ``period``, which defaults to the existing partitioning, or to month
    in a new warehouse. Use ``"day"`` once a day's lines fill several files. A full load may change the period.
    """

    def __init__(self, spark: SparkSession, root: str, period: str | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.staging = StagingLines(spark, self.folder / STAGING, period)

    def table(self, name: str) -> Table:
        return Table(self.spark, self.folder / name)

    def mart(self, name: str) -> StoredMart:
        return STORED_MARTS[name](self.table(name), self.staging.table)

    def read(self, name: str) -> DataFrame:
        """Read a model or other stored table by name. Date filters on lines and facts prune partitions."""
        if name in (STAGING, STAGED):
            return build_staging_models(self.staging.numbered())[name]
        return self.mart(name).read() if name in MARTS else self.table(name).read()

    def facts_between(self, start_date: date, end_date: date) -> DataFrame:
        """Return the facts in an inclusive date range, pruning partitions at any partition granularity."""
        table = self.table(FACT)
        candidates = sorted(
            period for period in table.partitions() if period <= str(end_date)
        )
        first_partition = max(
            (period for period in candidates if period <= str(start_date)), default=""
        )
        return table.read(
            [period for period in candidates if period >= first_partition]
        ).filter(F.col("date_day").between(start_date, end_date))

    def models(self, marts: Iterable[str] = MARTS) -> dict[str, DataFrame]:
        """Return the staging table, the staged lines and the given marts, which must already be built."""
        return build_staging_models(self.staging.numbered()) | {
            name: self.read(name) for name in marts
        }

    def load_folder(
        self, folder: str, strict: bool = False, incremental: bool = False
    ) -> LoadReport:
        """Overwrite the staging table from a folder of daily files, or add only new files if ``incremental``."""
        return load_folder(
            folder, self.staging, self.table(QUARANTINE), strict, incremental
        )

    def load_rows(self, raw_df: DataFrame) -> LoadReport:
        """Overwrite the staging table from raw rows. To merge a batch instead, use ``staging.apply``."""
        return load_rows(raw_df, self.staging)

    def build_mart(self, name: str) -> int:
        """Rebuild one mart from the staging table and return its row count."""
        with self._naming_huge_amounts():
            return self.mart(name).build()

    def refresh_mart(self, name: str) -> int:
        """Incrementally refresh one mart from staging table changes and return its row count."""
        with self._naming_huge_amounts():
            self.mart(name).refresh()
        return self.table(name).read().count()

    def build_facts_from(self, raw_df: DataFrame) -> int:
        """Overwrite the fact table directly from raw rows, bypassing staging, and return its row count."""
        table = self.table(FACT).with_layout(self.staging.table.layout)
        with scratch_scope(self.spark):
            return table.replace(
                facts_from_raw(raw_df, by_time=True), clustered=True
            ).n_rows

    def build_marts(self, names: Collection[str] = MARTS) -> dict[str, int]:
        """Rebuild the marts and return their row counts."""
        return dict(
            zip(
                names,
                run_in_parallel(
                    self.spark, *(partial(self.build_mart, name) for name in names)
                ),
            )
        )

    def refresh_marts(self, names: Collection[str] = MARTS) -> dict[str, int]:
        """Incrementally refresh the marts and return their row counts."""
        return dict(
            zip(
                names,
                run_in_parallel(
                    self.spark, *(partial(self.refresh_mart, name) for name in names)
                ),
            )
        )

    def withdraw(self, file_names: Collection[str]) -> dict[str, int]:
        """Roll back the load of the given files in all tables and return the marts' row counts.

        The source files are not deleted. Replace or remove them before the next load, or they will be ingested again.
        """
        remove_from_quarantine(self.table(QUARANTINE), file_names)
        self.staging.withdraw(file_names)
        return self.refresh_marts()

    def maintain(self, keep_versions: int = 1, max_folders: int = 8) -> list[str]:
        """Compact small files and vacuum superseded ones, retaining ``keep_versions`` versions of each table.

        Table contents are unchanged, and only files written by this process are deleted. Returns the superseded
        folders from earlier runs, for a retention job to delete.
        """
        current_marts = [name for name in MARTS if self.mart(name).is_current()]
        if self.staging.table.compact(max_folders):
            # The fact table mirrors the staging table's folders, so refreshing also compacts it.
            self.refresh_marts(current_marts)
        self.table(QUARANTINE).compact(max_folders)
        table_names = (STAGING, *MARTS, QUARANTINE, TEST_RESULTS, DECLARED_TEST_RESULTS)
        superseded = [
            folder
            for name in table_names
            for folder in self.table(name).reclaim(keep_versions)
        ]
        if superseded:
            logger.info(
                "%d superseded folders of earlier runs may be removed from %s",
                len(superseded),
                self.folder.path,
            )
        return superseded

    def test(self, rules: Iterable[QualityRule] = STANDARD_RULES) -> Verdict:
        """Run data quality tests on the stored models and save the results. Failures do not roll back the tables."""
        return run_rules(self.models(), self.table(TEST_RESULTS), rules)

    def test_declared(self, rules_df: DataFrame) -> Verdict:
        """Validate the staged lines and the marts against a rule table and save the results."""
        star_models = {
            name: model for name, model in self.models().items() if name != STAGING
        }
        return run_rule_table(star_models, rules_df, self.table(DECLARED_TEST_RESULTS))

    def sql(self, query: str) -> DataFrame:
        """Run a SQL query against the models built so far."""
        return run_sql(
            self.models(name for name in MARTS if self.table(name).exists()), query
        )

    def preview(self, name: str, n_rows: int = 10) -> DataFrame:
        """Return up to ``n_rows`` arbitrary rows from a table."""
        return self.read(name).limit(n_rows)

    @contextmanager
    def _naming_huge_amounts(self) -> Iterator[None]:
        """Re-raise a numeric overflow as ``AmountOutOfRange``, identifying the file to fix or roll back."""
        try:
            yield
        except Exception as error:
            if "NUMERIC_VALUE_OUT_OF_RANGE" not in str(error):
                raise
            is_overflow = (
                F.try_multiply("quantity", "unit_price")
                .try_cast(LINE_AMOUNT_TYPE)
                .isNull()
            )
            overflow_df = self.staging.read().filter(
                is_overflow & F.isnotnull("quantity") & F.isnotnull("unit_price")
            )
            line = overflow_df.orderBy("source_file", "invoice_no").first()
            message = f"an amount of invoice {line.invoice_no} in {line.source_file} does not fit {LINE_AMOUNT_TYPE}"
            raise AmountOutOfRange(message) from error


def build_warehouse(
    raw_df: DataFrame, target: str, period: str | None = None
) -> Warehouse:
    """Load raw rows, build the full star schema under ``target``, and register its models as views."""
    warehouse = Warehouse(raw_df.sparkSession, target, period)
    warehouse.load_rows(raw_df)
    warehouse.build_marts()
    register_views(warehouse.models())
    return warehouse
