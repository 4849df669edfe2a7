"""Tests for declarative data quality rules, their results and the release gate."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from starmart.errors import QualityFailure
from starmart.operators.audits import reconcile
from starmart.operators.quality import (
    NOT_NULL,
    RELATIONSHIPS,
    STANDARD_RULES,
    UNIQUE,
    QualityRule,
    count_failures,
    get_failing_rows,
)
from starmart.operators.staging import facts_from_raw
from starmart.operators.star import FACT
from starmart.plans.testing import release_valid_files
from starmart.plans.warehouse import TEST_RESULTS, build_warehouse
from starmart.queries.warehouse import run_statistics
from starmart.sources.inputs import read_input
from starmart.sources.tables import Table
from tests.support import bag, make_raw_row, make_raw_df

VALID_LINES = [
    make_raw_row("1"),
    make_raw_row("1", quantity=2),
    make_raw_row("2", customer_id=None),
    make_raw_row("C3", "ONLY CANCELLED", quantity=-1),
]
KEY_COLLISION_LINES = [make_raw_row("10", "1A"), make_raw_row("101", "A")]


@pytest.fixture(scope="module")
def faulty(spark, tmp_path_factory):
    raw = make_raw_df(
        spark,
        [
            *VALID_LINES,
            *KEY_COLLISION_LINES,
            make_raw_row("4", time=None),
            make_raw_row("C5", "ONLY CANCELLED", quantity=None),
        ],
    )
    return build_warehouse(raw, str(tmp_path_factory.mktemp("faulty")))


def test_standard_rule_counts_by_kind():
    assert Counter(rule.test_kind for rule in set(STANDARD_RULES)) == {
        NOT_NULL: 12,
        UNIQUE: 4,
        RELATIONSHIPS: 3,
    }


def test_guests_and_cancellation_only_products_pass(spark, tmp_path):
    result = build_warehouse(make_raw_df(spark, VALID_LINES), str(tmp_path)).test()
    result.raise_if_failed()
    assert bag(result.report, "failures", "status") == {(0, "pass"): 19}


def test_failed_checks_raise_and_preserve_tables_and_report(faulty):
    with pytest.raises(QualityFailure):
        faulty.test().raise_if_failed()
    failed_df = faulty.read(TEST_RESULTS).filter("status = 'fail'")
    assert set(
        bag(failed_df, "model_name", "column_name", "test_kind", "failures")
    ) == {
        ("stage_lines", "order_line_id", NOT_NULL, 1),
        ("stage_lines", "invoice_date", NOT_NULL, 1),
        ("stage_lines", "quantity", NOT_NULL, 1),
        (FACT, "order_line_id", NOT_NULL, 1),
        (FACT, "order_line_id", UNIQUE, 1),
        (FACT, "date_day", NOT_NULL, 1),
    }
    assert faulty.read(FACT).count() == 8


def test_failing_rows_match_failure_counts(faulty):
    expected = {
        QualityRule(FACT, "quantity", NOT_NULL): 1,
        QualityRule(FACT, "quantity", NOT_NULL, skip_cancellations=True): 0,
        QualityRule(FACT, "stock_code", UNIQUE): 2,
        QualityRule(FACT, "stock_code", RELATIONSHIPS, "dim_products", "stock_code"): 2,
        QualityRule(
            FACT,
            "stock_code",
            RELATIONSHIPS,
            FACT,
            "invoice_no",
            skip_cancellations=True,
        ): 6,
    }
    models = faulty.models()
    assert count_failures(models, expected) == expected
    assert {
        rule: get_failing_rows(models, rule).count() for rule in expected
    } == expected


def test_rule_that_cannot_run_fails_validation(spark, faulty, odd_rows_data):
    rules_df = read_input(spark, odd_rows_data, "quality_rules").filter(
        "model_name IN ('dim_depots', 'dim_products')"
    )
    result = faulty.test_declared(rules_df)
    assert not result.passed
    assert bag(result.report, "failures", "status") == {
        (0, "pass"): 2,
        (None, "error"): 1,
    }


def test_file_release_is_all_or_nothing(spark, tmp_path):
    files = {
        "sound.csv": VALID_LINES * 2,
        "clashing.csv": [*VALID_LINES, *KEY_COLLISION_LINES],
        "incomplete.csv": [make_raw_row("1"), make_raw_row(None)],
    }
    raw = make_raw_df(
        spark,
        [{**row, "source_file": name} for name, rows in files.items() for row in rows],
    )
    released = Table(spark, f"{tmp_path}/released")
    blocked = Table(spark, f"{tmp_path}/blocked")
    assert release_valid_files(raw, released, blocked).n_failed == 2
    assert bag(released.read(), "source_file") == {("sound.csv",): 4}
    assert bag(blocked.read(), "source_file") == {
        ("clashing.csv",): 6,
        ("incomplete.csv",): 2,
    }


def test_reconciliation_detects_missing_fact_row(spark):
    raw = make_raw_df(
        spark,
        [
            make_raw_row("1"),
            make_raw_row("1"),
            make_raw_row("2", time="2020-04-01"),
            make_raw_row("3", time="2020-04-02"),
        ],
    )
    reconciliation_df = reconcile(raw, facts_from_raw(raw).filter("invoice_no <> '3'"))
    assert set(
        bag(reconciliation_df, "n_raw", "n_duplicates", "n_facts", "balanced")
    ) == {(2, 1, 1, True), (2, 0, 1, False)}


def test_run_statistics_are_stored_as_json(spark, small_data, tmp_path):
    stats = run_statistics(spark, small_data, str(tmp_path)).first()
    stored = json.loads(
        (tmp_path / "run_statistics.json").read_text(), parse_float=Decimal
    )
    assert stored == stats.asDict()
