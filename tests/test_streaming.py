"""Streams over several micro-batches, stops and restarts. The failures and broken lines are made up for the tests."""

import os
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from starmart.incremental.dimensions import CustomerDimension
from starmart.incremental.totals import HourlyTotals
from starmart.queries import returns, streams, warehouse
from starmart.sources.inputs import stream_input
from starmart.sources.scratch import get_shared_folder
from starmart.streaming.ingest import IngestedRows, ingest_new_files
from starmart.streaming.monitor import FileCounts, null_counts_by_file
from starmart.streaming.runner import run_available_now, start_stream
from tests.odd_data import generate_raw_rows
from tests.support import (
    bag,
    make_csv_line,
    run_duckdb_query,
    make_raw_row,
    make_raw_df,
    write_csv,
    write_data_folder,
    write_parquet,
)

ROWS = generate_raw_rows(300, seed=21)


@pytest.fixture(scope="module")
def all_at_once(tmp_path_factory):
    return write_data_folder(tmp_path_factory.mktemp("whole"), invoice_lines=ROWS)


def write_input_file(data_dir, rows, days_old=0):
    folder = data_dir / "invoice_lines.parquet"
    folder.mkdir(exist_ok=True)
    file = folder / f"{len(list(folder.iterdir()))}.parquet"
    write_parquet(file, rows)
    os.utime(file, (time.time() - days_old * 86_400,) * 2)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (
            streams.stream_clean_lines,
            f"SELECT * EXCLUDE source_file FROM ({warehouse.CLEAN_LINES_SQL})",
        ),
        (streams.stream_dim_customers, warehouse.DIM_CUSTOMERS_SQL),
        (streams.stream_fact_order_lines, warehouse.FACT_ORDER_LINES_SQL),
        (streams.stream_match_cancellations, returns.CANCELLATION_LINKS_SQL),
        (streams.stream_hourly_revenue, streams.HOURLY_REVENUE_SQL),
        (streams.stream_quality_counts, streams.NULL_COUNTS_SQL),
    ],
    ids=lambda param: getattr(param, "__name__", "sql"),
)
def test_restarted_stream_ingests_new_files_regardless_of_modification_time(
    spark, tmp_path, all_at_once, query, sql
):
    for rows, days_old in ((ROWS[150:], 0), (ROWS[:150], 30)):
        write_input_file(tmp_path, rows, days_old)
        query(spark, str(tmp_path), f"{tmp_path}/target")
    expected = run_duckdb_query(all_at_once, sql)
    assert bag(
        query(spark, str(tmp_path), f"{tmp_path}/target"), *expected.column_names
    ) == bag(expected)


@pytest.mark.parametrize(
    ("kind", "prepare", "sql"),
    [
        (HourlyTotals, lambda df: df, streams.HOURLY_REVENUE_SQL),
        (FileCounts, null_counts_by_file, streams.NULL_COUNTS_SQL),
    ],
    ids=["hourly totals", "file counts"],
)
def test_batch_replay_after_failure_before_checkpoint_commit_is_idempotent(
    spark, tmp_path, all_at_once, kind, prepare, sql
):
    class FailingSink(kind):
        def apply(self, batch_no, batch_df):
            super().apply(batch_no, batch_df)
            if batch_no.number == 1:
                raise InterruptedError

    for start in (0, 100, 200):
        write_input_file(tmp_path, ROWS[start : start + 100])
    stream_df = prepare(
        stream_input(spark, str(tmp_path), "invoice_lines", max_files_per_batch=1)
    )
    target = f"{tmp_path}/target"
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        run_available_now(stream_df, FailingSink(spark, target), target)
    assert bag(run_available_now(stream_df, kind(spark, target), target)) == bag(
        run_duckdb_query(all_at_once, sql)
    )


def test_stream_after_scheduled_batches_does_not_lose_rows(spark, tmp_path):
    target = f"{tmp_path}/target"
    CustomerDimension(spark, target).apply(
        0, make_raw_df(spark, [make_raw_row("1", customer_id=1)])
    )
    write_input_file(tmp_path, [make_raw_row("2", customer_id=2)])
    assert set(
        bag(streams.stream_dim_customers(spark, str(tmp_path), target), "customer_id")
    ) == {("1",), ("2",)}


def test_skewed_micro_batch_cleans_up_scratch_folders(cramped_spark, tmp_path):
    scratch_dir = Path(
        get_shared_folder(cramped_spark).removeprefix("file:"), "starmart"
    )
    scratch_before = set(scratch_dir.glob("_work-*"))
    write_input_file(tmp_path, [make_raw_row(quantity=n) for n in range(50)])
    assert (
        streams.stream_fact_order_lines(
            cramped_spark, str(tmp_path), f"{tmp_path}/target"
        ).count()
        == 50
    )
    assert set(scratch_dir.glob("_work-*")) == scratch_before


def test_stream_limits_retained_table_versions(spark, tmp_path):
    for invoice_no in range(6):
        write_input_file(tmp_path, [make_raw_row(str(invoice_no))])
    stream_df = stream_input(
        spark, str(tmp_path), "invoice_lines", max_files_per_batch=1
    )
    target = f"{tmp_path}/target"
    counts = FileCounts(spark, target)
    assert (
        run_available_now(null_counts_by_file(stream_df), counts, target).first().n_rows
        == 6
    )
    assert len(counts.table.folder.names()) == 4


def test_stream_compacts_deduplication_state_and_still_drops_duplicates(
    spark, tmp_path
):
    for invoice_no in (0, 1, 2, 3, 4, 0):
        write_input_file(tmp_path, [make_raw_row(str(invoice_no))])
    stream_df = stream_input(
        spark, str(tmp_path), "invoice_lines", max_files_per_batch=1
    )
    target = f"{tmp_path}/target"
    totals = HourlyTotals(spark, target)
    start_stream(
        stream_df, totals, target, keep_versions=0, max_folders=2
    ).awaitTermination()
    assert totals.read().first().n_lines == 5
    assert len(totals.lines.table.folder.names()) <= 2


def test_each_daily_file_is_ingested_exactly_once(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    target = f"{tmp_path}/target"
    landing_dir.mkdir()

    def ingest_and_count():
        return bag(ingest_new_files(spark, str(landing_dir), target), "source_file")

    assert ingest_and_count() == {}
    write_csv(
        landing_dir, "2021-02-09.csv", make_csv_line(), make_csv_line(), "cut short"
    )
    assert ingest_and_count() == {("2021-02-09.csv",): 2}
    write_csv(landing_dir, "2021-02-08.csv", make_csv_line())
    write_csv(landing_dir, "2021-02-10.csv", make_csv_line(), header="foo,bar")
    assert (
        ingest_and_count()
        == ingest_and_count()
        == {("2021-02-09.csv",): 2, ("2021-02-08.csv",): 1}
    )
    assert bag(IngestedRows(spark, target).malformed.read()) == {
        ("2021-02-09.csv", 4, "fields", "cut short"): 1,
        ("2021-02-10.csv", 1, "header", "foo,bar"): 1,
    }
