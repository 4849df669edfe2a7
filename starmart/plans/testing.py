"""Run data quality tests, store their results, and block files that fail validation."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from dataclasses import asdict, dataclass, fields

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.errors import QualityFailure
from starmart.functions.aggregates import total
from starmart.functions.lines import all_not_null, any_null, order_line_id
from starmart.operators.cleaning import group_by_checkout, normalize_lines
from starmart.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    STANDARD_RULES,
    UNIQUE,
    QualityRule,
    count_failures,
)
from starmart.operators.skew import Groups
from starmart.operators.staging import get_line_seq_order, with_line_seq
from starmart.operators.star import Models
from starmart.parallel import run_in_parallel
from starmart.schemas import LINE_COLUMNS, REQUIRED_COLUMNS
from starmart.sources.inputs import create_report_df
from starmart.sources.scratch import materialize, new_workspace, scratch_scope
from starmart.sources.tables import Table

logger = logging.getLogger(__name__)

_RESULT_SCHEMA = (
    "model_name string, column_name string, test_kind string, parent_model string, parent_column string, "
    "skip_cancellations boolean, failures bigint"
)


@dataclass(frozen=True)
class Verdict:
    """Result of a set of data quality tests. All tests are run, and ``report`` has one row per test."""

    report: DataFrame
    n_failed: int

    @property
    def passed(self) -> bool:
        return self.n_failed == 0

    def raise_if_failed(self) -> None:
        """Raise ``QualityFailure`` to stop downstream steps unless all tests passed."""
        if not self.passed:
            raise QualityFailure(f"{self.n_failed} data tests did not pass")


def run_rules(
    models: Models, results: Table, rules: Iterable[QualityRule] = STANDARD_RULES
) -> Verdict:
    """Run the rules against the models and overwrite ``results`` with each rule's failure count and status."""
    with scratch_scope(results.spark):
        failure_counts = count_failures(models, rules)
    results.replace(
        _build_results_df(results, failure_counts).withColumn("status", _status_expr())
    )
    return _build_validation_result(
        results.read(), sum(count != 0 for count in failure_counts.values()), results
    )


def run_rule_table(models: Models, rules_df: DataFrame, results: Table) -> Verdict:
    """Run the tests defined in a rule table and store ``failures`` and ``status`` for each ``rule_id``.

    A rule that cannot run gets the status ``error`` without affecting the others. Only distinct rules on existing
    columns are collected to build the query, so their number is bounded by the model schemas, not the table size.
    """

    def column_exists(model_name_col: str, column_name_col: str) -> Column:
        condition = F.lit(False)
        for name, df in models.items():
            condition |= (F.col(model_name_col) == name) & F.col(column_name_col).isin(
                df.columns
            )
        return condition

    has_parent = F.col("test_kind") == RELATIONSHIPS
    rules_df = rules_df.withColumns(
        {
            name: F.when(has_parent, F.col(name))
            for name in ("parent_model", "parent_column")
        }
    )
    rule_cols = [field.name for field in fields(QualityRule)]
    candidates_df = rules_df.filter(
        column_exists("model_name", "column_name")
        & (
            F.col("test_kind").isin(NOT_NULL, UNIQUE)
            | column_exists("parent_model", "parent_column")
        )
    )
    with scratch_scope(results.spark):
        failure_counts = count_failures(
            models,
            (
                QualityRule(*row)
                for row in candidates_df.select(*rule_cols).distinct().collect()
            ),
        )

    rule_key = F.struct(*rule_cols).alias("rule")
    counts_df = _build_results_df(results, failure_counts).select(rule_key, "failures")
    report_df = rules_df.select("rule_id", rule_key).join(
        F.broadcast(counts_df), "rule", "left"
    )
    results.replace(
        report_df.select("rule_id", "failures", _status_expr().alias("status"))
    )
    return _build_validation_result(
        results.read(), results.read().filter("status <> 'pass'").count(), results
    )


def release_valid_files(raw_df: DataFrame, released: Table, blocked: Table) -> Verdict:
    """Clean, add surrogate keys to and validate each file independently, releasing it only if all its lines pass.

    A file fails if it has a null in a required column or a duplicate surrogate key. Its lines are then written to
    ``blocked`` for inspection. ``released`` has the staging table schema, so marts can be built on it. The returned
    report has one row per file.
    """

    def clean_and_number_lines(
        group_df: DataFrame, checkout_stats: Groups
    ) -> DataFrame:
        return with_line_seq(
            normalize_lines(group_df.distinct()),
            checkout_stats,
            get_line_seq_order(),
            "source_file",
        )

    spark = raw_df.sparkSession
    input_df = raw_df.select(*LINE_COLUMNS, "source_file")
    file_stats = Groups.measure(input_df, ["source_file"])
    with new_workspace(spark) as workspace:
        lines_df = materialize(
            group_by_checkout(input_df).apply(input_df, clean_and_number_lines),
            workspace,
        )
        keyed_df = lines_df.withColumn("order_line_id", order_line_id())
        report_df = materialize(_validate_by_file(keyed_df))
        blocked_files_df = report_df.filter(~F.col("released")).select("source_file")
        _, _, n_blocked_files = run_in_parallel(
            spark,
            lambda: released.replace(
                file_stats.lookup(lines_df, blocked_files_df, "left_anti")
            ),
            lambda: blocked.replace(
                file_stats.lookup(keyed_df, blocked_files_df, "left_semi")
            ),
            blocked_files_df.count,
        )

    released_counts_df = (
        released.read().groupBy("source_file").agg(F.count("*").alias("n_released"))
    )
    return _build_validation_result(
        report_df.join(released_counts_df, "source_file", "left").fillna(
            0, ["n_released"]
        ),
        n_blocked_files,
        blocked,
    )


def _validate_by_file(keyed_df: DataFrame) -> DataFrame:
    per_key_df = keyed_df.groupBy("source_file", "order_line_id").agg(
        F.count("*").alias("n"),
        F.count_if(any_null(*REQUIRED_COLUMNS)).alias("incomplete"),
    )
    per_file_df = per_key_df.groupBy("source_file").agg(
        total("n").alias("n_lines"),
        total("incomplete").alias("n_incomplete"),
        F.count_if(all_not_null("order_line_id") & (F.col("n") > 1)).alias(
            "n_repeated_keys"
        ),
    )
    return per_file_df.withColumn(
        "released", F.col("n_incomplete") + F.col("n_repeated_keys") == 0
    )


def _build_results_df(
    results: Table, failure_counts: dict[QualityRule, int | None]
) -> DataFrame:
    records = [
        {**asdict(rule), "failures": count} for rule, count in failure_counts.items()
    ]
    return create_report_df(results.spark, records, _RESULT_SCHEMA).coalesce(1)


def _status_expr() -> Column:
    return (
        F.when(F.isnull("failures"), "error")
        .when(F.col("failures") == 0, "pass")
        .otherwise("fail")
    )


def _build_validation_result(
    report_df: DataFrame, n_failed: int, details: Table
) -> Verdict:
    if n_failed:
        logger.warning(
            "%d data tests did not pass; see %s", n_failed, details.folder.path
        )
    return Verdict(report_df, n_failed)
