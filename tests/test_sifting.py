"""Of many lines, only those that may repeat are shuffled. The lines are made up for the tests."""

from datetime import date, timedelta
from random import Random

import pytest

from starmart.incremental.staging import StagingLines
from starmart.operators.cleaning import get_distinct_lines, drop_duplicate_lines
from starmart.queries.catalog import get_query_functions
from starmart.settings import MAX_BROADCAST_KEYS, TASK_ROWS
from tests.costs import cost_of
from tests.support import bag, make_raw_row, make_raw_df, write_data_folder

N_LINES = 20_000

# Shuffle budget that fits one hash per line, but not the full lines.
HASH_BYTES = 16 * N_LINES

# Limits at which duplicate hashes are broadcast, go into a Bloom filter, or are too many for either, respectively.
KEY_LIMITS = [1000, 2, 0]


def make_lines_with_duplicates(n_lines):
    """Build invoices of 20 products each, followed by duplicates, near-duplicates and lines with hash collisions."""
    randrange = Random(0).randrange
    return [
        *(
            make_raw_row(
                f"N{i // 20}-",
                f"P{i % 20}",
                randrange(10**6),
                price=str(randrange(10**6)),
            )
            for i in range(n_lines)
        ),
        *[make_raw_row("often")] * 60,
        *(
            make_raw_row("resent", source_file=name)
            for name in ("b.csv", "a.csv", "c.csv", "a.csv")
        ),
        *(make_raw_row("padded", description=text) for text in ("JUG", " JUG", None)),
        *(
            make_raw_row(None, None, time=None, price=price)
            for price in ("1", "1", None)
        ),
        make_raw_row("X", None),
        make_raw_row(None, "X"),
    ]


@pytest.fixture(scope="module")
def varied_data(tmp_path_factory):
    base_rule = {
        "model_name": "fact_order_lines",
        "test_kind": "unique",
        "skip_cancellations": False,
    }
    rules = [
        base_rule | {"rule_id": i, "column_name": name}
        for i, name in enumerate(["order_line_id", "stock_code"])
    ]
    folder = tmp_path_factory.mktemp("varied")
    return write_data_folder(
        folder, invoice_lines=make_lines_with_duplicates(N_LINES), quality_rules=rules
    )


@pytest.fixture
def sifting_spark(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.name, N_LINES // 8)
    return session


def test_resumed_run_shuffles_hashes_instead_of_lines(
    spark, sifting_spark, varied_data
):
    query = get_query_functions()["resume_stopped_run"]
    with cost_of(spark) as cost:
        totals = bag(query(sifting_spark, varied_data))
    assert cost.shuffled_bytes < 2 * HASH_BYTES
    assert totals == bag(query(spark, varied_data))


@pytest.mark.parametrize("max_keys", KEY_LIMITS)
def test_prefiltered_load_matches_baseline_load(
    spark, small_task_spark, tmp_path, max_keys
):
    small_task_spark.conf.set(MAX_BROADCAST_KEYS.name, max_keys)
    rows = make_lines_with_duplicates(500)
    baseline = StagingLines(spark, f"{tmp_path}/whole")
    prefiltered = StagingLines(small_task_spark, f"{tmp_path}/sifted")
    assert prefiltered.replace(make_raw_df(small_task_spark, rows)) == baseline.replace(
        make_raw_df(spark, rows)
    )
    assert prefiltered.table.read().schema == baseline.table.read().schema
    assert bag(prefiltered.table.read()) == bag(baseline.table.read())


def test_load_spanning_many_day_partitions_writes_few_files(small_task_spark, tmp_path):
    n_days = 50
    rows = [
        make_raw_row(str(i), time=str(date(2020, 1, 1) + timedelta(i % n_days)))
        for i in range(20 * n_days)
    ]
    StagingLines(small_task_spark, str(tmp_path), "day").replace(
        make_raw_df(small_task_spark, rows).coalesce(4)
    )
    assert n_days <= len(list(tmp_path.rglob("*.parquet"))) < 3 * n_days


def test_declared_checks_shuffle_hashes_instead_of_lines(
    spark, sifting_spark, varied_data
):
    with cost_of(spark) as cost:
        report = bag(
            get_query_functions()["run_declared_checks"](sifting_spark, varied_data)
        )
    assert report == {(0, 0, "pass"): 1, (1, 21, "fail"): 1}
    assert cost.shuffled_bytes < 2 * HASH_BYTES


@pytest.mark.parametrize("max_keys", KEY_LIMITS)
def test_prefiltered_deduplication_matches_full_deduplication(
    small_task_spark, max_keys
):
    small_task_spark.conf.set(MAX_BROADCAST_KEYS.name, max_keys)
    raw_df = make_raw_df(small_task_spark, make_lines_with_duplicates(500))
    assert bag(get_distinct_lines(raw_df)) == bag(drop_duplicate_lines(raw_df))


REPORTS = [
    "daily_volume_anomalies",
    "dim_products",
    "run_statistics",
    "fiscal_holiday_revenue",
    "product_abc_classes",
    "product_return_rates",
]


@pytest.mark.parametrize("name", REPORTS)
def test_report_shuffles_hashes_instead_of_lines(
    spark, sifting_spark, varied_data, name
):
    query = get_query_functions()[name]
    with cost_of(spark) as cost:
        report = bag(query(sifting_spark, varied_data))
    assert cost.shuffled_bytes < HASH_BYTES
    assert report == bag(query(spark, varied_data))
