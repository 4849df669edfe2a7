"""Tests that incremental tables match a full rebuild regardless of batching, replays or interruptions."""

import pytest
from pyspark.sql import functions as F

from starmart.incremental import dimensions
from starmart.incremental.base import INITIAL_LOAD
from starmart.incremental.dimensions import CustomerDimension, ProductDimension
from starmart.incremental.facts import AccumulatedFacts, UpsertedFacts, UpsertReport
from starmart.incremental.lines import CleanLines, RawFiles
from starmart.incremental.links import CancellationLinks
from starmart.incremental.staging import MergeReport, StagingLines
from starmart.incremental.totals import DailyTotals, HourlyTotals
from starmart.operators.cleaning import CLEAN_COLUMNS, clean_lines, get_distinct_lines
from starmart.operators.dimensions import dim_customers, dim_products
from starmart.operators.returns import match_cancellations
from starmart.operators.revenue import compute_hourly_totals
from starmart.operators.staging import facts_from_raw
from starmart.sources.files import Folder
from tests.odd_data import generate_raw_rows
from tests.support import parse_timestamp, bag, make_raw_row, make_raw_df


def _daily_totals(raw):
    by_day = (
        get_distinct_lines(raw)
        .filter("invoice_date IS NOT NULL")
        .groupBy(F.to_date("invoice_date").alias("date_day"))
    )
    return by_day.agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
    )


REBUILDS = {
    StagingLines: lambda raw: clean_lines(raw).select(*CLEAN_COLUMNS),
    CleanLines: lambda raw: clean_lines(raw).drop("source_file", "n_copies"),
    AccumulatedFacts: facts_from_raw,
    CustomerDimension: dim_customers,
    ProductDimension: lambda raw: dim_products(get_distinct_lines(raw)),
    DailyTotals: _daily_totals,
    HourlyTotals: lambda raw: compute_hourly_totals(get_distinct_lines(raw)),
    CancellationLinks: match_cancellations,
}


def apply_with_crash_and_replay(table, batch_no, raw, monkeypatch):
    """Simulate a crash just before the batch commits, retry it, then replay it to check idempotency."""
    original_publish = Folder.publish

    def publish_or_fail(folder, temp_path, name):
        if folder.path == table.table.folder.path:
            raise InterruptedError("made up for the test")
        original_publish(folder, temp_path, name)

    rows_before = bag(table.read())
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "publish", publish_or_fail)
        table.apply(batch_no, raw)
    assert bag(table.read()) == rows_before
    assert table.apply(batch_no, raw) == table.apply(batch_no, raw)


@pytest.mark.parametrize("kind", REBUILDS)
def test_incremental_batches_match_full_rebuild(spark, tmp_path, monkeypatch, kind):
    rows = generate_raw_rows(600, seed=11)
    table = kind(spark, str(tmp_path))
    table.apply(INITIAL_LOAD, make_raw_df(spark, rows[:200]))
    apply_with_crash_and_replay(
        table, 0, make_raw_df(spark, rows[150:400]), monkeypatch
    )
    table.apply(1, make_raw_df(spark, []))
    table.apply(2, make_raw_df(spark, rows[400:] + rows[:20]))
    rebuilt_df = REBUILDS[kind](make_raw_df(spark, rows))
    assert bag(table.read(), *rebuilt_df.columns) == bag(rebuilt_df)


@pytest.mark.parametrize(
    "kind",
    [
        StagingLines,
        CleanLines,
        AccumulatedFacts,
        UpsertedFacts,
        DailyTotals,
        HourlyTotals,
    ],
)
def test_batch_does_not_rewrite_unaffected_partitions(spark, tmp_path, kind):
    table = kind(spark, str(tmp_path))
    table.apply(
        INITIAL_LOAD,
        make_raw_df(
            spark, [make_raw_row("1", time="2020-01-15"), make_raw_row("2", quantity=5)]
        ),
    )
    (january_file,) = (
        file for file in table.read().inputFiles() if "part=2020-01" in file
    )
    table.apply(
        1,
        make_raw_df(
            spark,
            [
                make_raw_row("2", quantity=4),
                make_raw_row("2", quantity=5, source_file="2020-01-01.csv"),
            ],
        ),
    )
    assert january_file in table.read().inputFiles()


def test_batch_appends_only_affected_customers_until_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(dimensions, "MAX_APPENDS", 2)
    table = CustomerDimension(spark, str(tmp_path))

    def make_orders(invoice_no, n_customers):
        return make_raw_df(
            spark, [make_raw_row(invoice_no, customer_id=i) for i in range(n_customers)]
        )

    table.apply(INITIAL_LOAD, make_orders("1", 100))
    files_before = set(table.read().inputFiles())
    assert table.apply(1, make_orders("2", 15)).n_rows == 15
    assert files_before < set(table.read().inputFiles())
    table.apply(2, make_orders("3", 1))
    assert table.table.read().count() == 100
    assert bag(table.read(), "n_orders") == {(1,): 85, (2,): 14, (3,): 1}


def test_merge_reports_added_and_skipped_rows(spark, tmp_path):
    table = StagingLines(spark, str(tmp_path))
    assert table.apply(
        INITIAL_LOAD, make_raw_df(spark, [make_raw_row("1"), make_raw_row("1")])
    ) == MergeReport(1, 1)
    batch = [
        make_raw_row("1", source_file="2020-01-01.csv"),
        make_raw_row("1", description="JUG "),
        make_raw_row("2"),
        make_raw_row("2"),
    ]
    assert table.apply(1, make_raw_df(spark, batch)) == MergeReport(
        n_added=2, n_skipped=2
    )


def test_resent_file_replaces_only_its_previous_version(spark, tmp_path, monkeypatch):
    table = RawFiles(spark, str(tmp_path))
    table.apply(
        INITIAL_LOAD,
        make_raw_df(
            spark,
            [
                make_raw_row("1"),
                make_raw_row("2"),
                make_raw_row("3", source_file="other.csv"),
            ],
        ),
    )
    apply_with_crash_and_replay(
        table,
        1,
        make_raw_df(spark, [make_raw_row("2"), make_raw_row("2")]),
        monkeypatch,
    )
    assert bag(table.read(), "invoice_no", "batch_no") == {("2", 1): 2, ("3", 0): 1}


def test_upsert_replaces_by_key_and_quarantines_null_key_rows(
    spark, tmp_path, monkeypatch
):
    table = UpsertedFacts(spark, str(tmp_path))
    table.apply(
        INITIAL_LOAD,
        make_raw_df(
            spark,
            [
                make_raw_row("1"),
                make_raw_row("10", "1A"),
                make_raw_row("101", "A"),
                make_raw_row(None),
            ],
        ),
    )
    batch = [
        make_raw_row("101", "A", quantity=8),
        make_raw_row("2"),
        make_raw_row("3", time=None),
    ]
    apply_with_crash_and_replay(table, 1, make_raw_df(spark, batch), monkeypatch)
    assert bag(table.read(), "invoice_no", "quantity", "batch_no") == {
        ("1", 1, 0): 1,
        ("101", 8, 1): 1,
        ("2", 1, 1): 1,
    }
    assert bag(table.unkeyed.read(), "invoice_no", "batch_no") == {
        (None, 0): 1,
        ("3", 1): 1,
    }
    assert (table.report(INITIAL_LOAD), table.report(1)) == (
        UpsertReport(2, 0),
        UpsertReport(1, 1),
    )


def test_link_is_updated_when_late_arriving_sale_is_better_match(spark, tmp_path):
    table = CancellationLinks(spark, str(tmp_path))
    arrivals = [
        (make_raw_row("C9", quantity=-1, time="2020-05-20"), None),
        (make_raw_row("2", time="2020-03-10"), parse_timestamp("2020-03-10")),
        (make_raw_row("1", time="2020-03-01"), parse_timestamp("2020-03-10")),
        (make_raw_row("3", time="2020-04-30"), parse_timestamp("2020-04-30")),
    ]
    for batch_no, (row, expected_sale_date) in enumerate(arrivals):
        table.apply(batch_no, make_raw_df(spark, [row]))
        assert bag(table.read(), "sale_date") == {(expected_sale_date,): 1}


def test_batch_skips_rewrite_when_existing_links_are_unchanged(spark, tmp_path):
    table = CancellationLinks(spark, str(tmp_path))
    table.apply(
        0,
        make_raw_df(
            spark,
            [
                make_raw_row("2", time="2020-05-10"),
                make_raw_row("C9", quantity=-1, time="2020-05-20"),
            ],
        ),
    )
    files_before = set(table.read().inputFiles())
    batch = [
        make_raw_row("1", time="2020-05-01"),
        make_raw_row("C10", quantity=-1, time="2020-05-21"),
    ]
    assert table.apply(1, make_raw_df(spark, batch)).n_rows == 1
    assert files_before < set(table.read().inputFiles())
    assert bag(table.read(), "invoice_no", "sale_invoice_no") == {
        ("C9", "2"): 1,
        ("C10", "2"): 1,
    }
