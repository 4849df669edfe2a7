"""Tests that results and metrics are unchanged when lost shuffle files trigger stage retries."""

from starmart.plans.runs import run_from_rows
from starmart.queries import warehouse
from starmart.sources.inputs import invoice_lines
from tests.faults import losing_shuffle_files
from tests.support import bag, run_duckdb_query


def test_run_with_hot_keys_writes_and_counts_each_line_exactly_once(
    cramped_spark, odd_rows_data, tmp_path
):
    raw = invoice_lines(cramped_spark, odd_rows_data)
    with losing_shuffle_files(cramped_spark):
        run = run_from_rows(raw, str(tmp_path))
    expected = run_duckdb_query(odd_rows_data, warehouse.FACT_ORDER_LINES_SQL)
    assert bag(run.warehouse.read("fact_order_lines")) == bag(expected)
    assert (run.load.n_rows_raw, run.load.n_rows_loaded) == (raw.count(), len(expected))
    assert run.mart_rows == {
        name: run.warehouse.read(name).count() for name in run.mart_rows
    }
