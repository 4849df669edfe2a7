"""Tests that approximate queries stay within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from starmart.operators.sketches import sample_invoices
from starmart.queries import estimates
from starmart.sources.inputs import invoice_lines
from tests.support import bag, run_duckdb_query, to_records


@pytest.fixture(params=["medium_data", "odd_rows_data", "empty_data"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def index_by_key(result):
    """Map the first two columns of each row to its remaining values."""
    return {row[:2]: row[2:] for row in bag(result)}


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = index_by_key(
        run_duckdb_query(data_dir, estimates.EXACT_DISTINCT_COUNTS_SQL)
    )
    estimated = index_by_key(estimates.approx_distinct_counts(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for period, counts in exact.items():
        for count, estimate in zip(counts, estimated[period]):
            assert abs(estimate - count) <= max(0.05 * count, min(count, 1))


def test_quantiles_are_input_values_within_rank_tolerance(spark, data_dir):
    exact = index_by_key(run_duckdb_query(data_dir, estimates.SORTED_AMOUNTS_SQL))
    estimated = index_by_key(estimates.approx_amount_quantiles(spark, data_dir))
    assert estimated.keys() == exact.keys()
    for group, (values,) in exact.items():
        n_values, *quantiles = estimated[group]
        assert n_values == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(values, quantile) + 1
            max_rank = bisect_right(values, quantile)
            tolerance = 0.005 * n_values + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * n_values
                <= max_rank + tolerance
            )


def test_reports_all_heavy_hitters_and_no_infrequent_keys(spark, data_dir):
    exact = index_by_key(run_duckdb_query(data_dir, estimates.ROWS_PER_KEY_SQL))
    reported = index_by_key(estimates.approx_heavy_keys(spark, data_dir))
    n_rows = invoice_lines(spark, data_dir).count()
    assert {
        key for key, (count,) in exact.items() if count >= 0.01 * n_rows
    } <= reported.keys()
    for key, (estimate,) in reported.items():
        assert exact[key][0] >= 0.005 * n_rows >= abs(estimate - exact[key][0])


def test_sample_contains_whole_invoices_and_is_independent_of_other_rows(
    spark, medium_data
):
    raw = invoice_lines(spark, medium_data)
    sample_df = estimates.sample_whole_invoices(spark, medium_data)
    sampled_invoices = {row["invoice_no"] for row in to_records(sample_df)}
    row_counts = bag(raw)
    n_invoices = len({row[0] for row in row_counts} - {None})
    assert (
        None not in sampled_invoices
        and abs(len(sampled_invoices) - 0.05 * n_invoices) <= math.sqrt(n_invoices) + 1
    )
    assert bag(sample_df) == {
        row: count for row, count in row_counts.items() if row[0] in sampled_invoices
    }
    assert bag(sample_invoices(raw.filter("quantity > 3").repartition(5))) == bag(
        sample_df.filter("quantity > 3")
    )
