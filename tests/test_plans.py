"""Tests for physical plan properties that determine performance at scale."""

import re

import pytest

from starmart.operators import statistics
from starmart.queries import arrivals, quality, revenue, warehouse
from starmart.sources.inputs import invoice_lines
from tests.support import get_physical_plan


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (arrivals.select_file_days, "In(source_file"),
        (quality.check_not_null_rows, "IsNull(invoice_no)"),
        (quality.check_product_orphans, "StringStartsWith(invoice_no,C)"),
    ],
)
def test_filter_is_pushed_down_to_scan(spark, small_data, query, pushed):
    assert any(
        pushed in filters
        for filters in re.findall(
            r"PushedFilters: .*", get_physical_plan(query(spark, small_data))
        )
    )


@pytest.mark.parametrize("query", [warehouse.stage_lines, revenue.invoice_totals])
def test_deduplication_and_next_step_share_one_shuffle(spark, small_data, query):
    assert get_physical_plan(query(spark, small_data)).count("Exchange") == 1


def test_dim_date_query_prunes_scan_to_one_column(spark, small_data):
    plan = get_physical_plan(
        warehouse.warehouse_sql_query(spark, small_data, "SELECT * FROM dim_date")
    )
    assert re.findall(r"ReadSchema: struct<(.*)>", plan) == [
        "invoice_date:timestamp_ntz"
    ]


def test_null_key_check_does_not_compute_hash(spark, small_data):
    query = "SELECT count_if(order_line_id IS NULL) FROM stage_lines"
    assert "md5" not in get_physical_plan(
        warehouse.warehouse_sql_query(spark, small_data, query)
    )


@pytest.mark.parametrize(
    "figures", [statistics.run_statistics, statistics.column_profile]
)
def test_statistics_use_two_file_scans(spark, small_data, figures):
    assert (
        get_physical_plan(figures(invoice_lines(spark, small_data))).count("FileScan")
        == 2
    )
