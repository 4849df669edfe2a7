"""Tests that compare the built-in queries with their reference SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.java_gateway import ensure_callback_server_started
from pyspark.sql.pandas.types import from_arrow_schema

from starmart.errors import NoInputFiles
from starmart.queries import (
    arrivals,
    customers,
    files,
    increments,
    products,
    quality,
    returns,
    revenue,
    streams,
    upkeep,
    warehouse,
)
from starmart.queries.catalog import get_query_functions
from tests.support import bag, run_duckdb_query, get_physical_plan

SQL_BY_QUERY = {
    warehouse.daily_warehouse_run: warehouse.DAILY_RUN_SQL,
    warehouse.build_star_schema: warehouse.MODEL_SIZES_SQL,
    warehouse.resume_stopped_run: warehouse.FACT_TOTALS_BY_DAY_SQL,
    warehouse.run_statistics: warehouse.RUN_STATISTICS_SQL,
    warehouse.clean_lines: warehouse.CLEAN_LINES_SQL,
    warehouse.stage_lines: warehouse.STAGE_LINES_SQL,
    warehouse.dim_customers: warehouse.DIM_CUSTOMERS_SQL,
    warehouse.dim_products: warehouse.DIM_PRODUCTS_SQL,
    warehouse.dim_date: warehouse.DIM_DATE_SQL,
    warehouse.fact_order_lines: warehouse.FACT_ORDER_LINES_SQL,
    warehouse.fiscal_holiday_calendar: warehouse.FISCAL_HOLIDAY_CALENDAR_SQL,
    warehouse.star_join_lines: warehouse.STAR_JOIN_SQL,
    warehouse.warehouse_sql_query: warehouse.TRADE_BY_WEEKDAY_AND_HOUR_SQL,
    upkeep.incremental_daily_run: upkeep.INCREMENTAL_RUNS_SQL,
    upkeep.withdraw_day_files: upkeep.WITHDRAWAL_CHANGES_SQL,
    upkeep.publish_warehouse: upkeep.PUBLISHED_PROFILE_SQL,
    files.check_file_headers: files.FILE_HEADERS_SQL,
    files.extract_day_range: files.LANDED_RANGE_SQL,
    files.extract_listed_days: files.LANDED_LIST_SQL,
    files.extract_with_overwrite: files.OVERWRITTEN_FILES_SQL,
    files.scan_day_files: files.SCANNED_ROWS_SQL,
    files.load_staging_table: files.LOADED_LINES_SQL,
    files.quarantine_malformed_lines: files.MALFORMED_LINES_SQL,
    files.strict_load_verdicts: files.STRICT_VERDICTS_SQL,
    files.union_files_by_name: files.ALIGNED_ROWS_SQL,
    quality.quality_test_report: quality.TEST_REPORT_SQL,
    quality.run_declared_checks: quality.DECLARED_CHECKS_SQL,
    quality.quality_gated_release: quality.RELEASED_FILES_SQL,
    quality.check_not_null_rows: quality.INCOMPLETE_LINES_SQL,
    quality.fill_missing_values: quality.FILLED_LINES_SQL,
    quality.check_unique_line_key: quality.REPEATED_KEYS_SQL,
    quality.check_product_orphans: quality.PRODUCT_ORPHANS_SQL,
    quality.check_incoming_orphans: quality.INCOMING_ORPHANS_SQL,
    quality.inconsistent_invoices: quality.INCONSISTENT_INVOICES_SQL,
    quality.price_outliers: quality.PRICE_OUTLIERS_SQL,
    quality.reconcile_raw_to_fact: quality.RECONCILIATION_SQL,
    quality.duplicates_by_file: quality.DUPLICATES_BY_FILE_SQL,
    quality.column_profile: quality.COLUMN_PROFILE_SQL,
    arrivals.select_file_days: arrivals.ROWS_OF_DAYS_SQL,
    arrivals.day_coverage: arrivals.DAY_COVERAGE_SQL,
    arrivals.late_arrival_report: arrivals.LATE_ARRIVALS_SQL,
    arrivals.daily_volume_anomalies: arrivals.VOLUME_ANOMALIES_SQL,
    arrivals.backfill_run_history: arrivals.RUN_HISTORY_SQL,
    arrivals.resent_file_changes: arrivals.RESENT_FILE_CHANGES_SQL,
    arrivals.shifted_line_keys: arrivals.SHIFTED_KEYS_SQL,
    increments.merge_staging_increment: increments.MERGED_LINES_SQL,
    increments.replace_resent_days: increments.LAST_FILE_VERSIONS_SQL,
    increments.upsert_fact_lines: increments.UPSERTED_FACTS_SQL,
    increments.merge_dim_customers: increments.MERGED_CUSTOMERS_SQL,
    increments.merge_dim_products: increments.MERGED_PRODUCTS_SQL,
    increments.refresh_daily_revenue: increments.REFRESHED_TOTALS_SQL,
    streams.stream_ingest_day_files: streams.INGESTED_FILES_SQL,
    streams.stream_clean_lines: warehouse.CLEAN_LINES_SQL,
    streams.stream_hourly_revenue: streams.HOURLY_REVENUE_SQL,
    streams.stream_dim_customers: warehouse.DIM_CUSTOMERS_SQL,
    streams.stream_fact_order_lines: warehouse.FACT_ORDER_LINES_SQL,
    streams.stream_match_cancellations: returns.CANCELLATION_LINKS_SQL,
    streams.stream_quality_counts: streams.NULL_COUNTS_SQL,
    revenue.daily_revenue: revenue.DAILY_REVENUE_SQL,
    revenue.weekly_product_revenue: revenue.WEEKLY_PRODUCT_REVENUE_SQL,
    revenue.country_month_rollup: revenue.COUNTRY_MONTH_ROLLUP_SQL,
    revenue.fiscal_holiday_revenue: revenue.FISCAL_HOLIDAY_REVENUE_SQL,
    revenue.top_products_by_country: revenue.TOP_PRODUCTS_SQL,
    revenue.invoice_totals: revenue.INVOICE_TOTALS_SQL,
    revenue.guest_revenue_share: revenue.GUEST_REVENUE_SHARE_SQL,
    revenue.product_abc_classes: revenue.ABC_CLASSES_SQL,
    returns.match_cancellations: returns.CANCELLATION_LINKS_SQL,
    returns.allocate_returned_units: returns.RETURN_ALLOCATIONS_SQL,
    returns.product_return_rates: returns.RETURN_RATES_SQL,
    returns.revenue_net_of_returns: returns.NET_REVENUE_SQL,
    customers.customer_country_history: customers.COUNTRY_HISTORY_SQL,
    customers.customer_rfm_scores: customers.RFM_SCORES_SQL,
    customers.cohort_retention: customers.COHORT_RETENTION_SQL,
    products.product_description_history: products.DESCRIPTION_HISTORY_SQL,
    products.description_variants: products.DESCRIPTION_VARIANTS_SQL,
    products.product_code_families: products.CODE_FAMILIES_SQL,
    products.basket_pairs: products.BASKET_PAIRS_SQL,
    products.frequent_product_sets: products.FREQUENT_SETS_SQL,
}

# Session and data directory fixture names for each test scenario.
SETTINGS = {
    "usual rows": ("spark", "small_data"),
    "odd rows": ("spark", "odd_rows_data"),
    "odd rows, plans for huge data": ("cramped_spark", "odd_rows_data"),
    "no rows": ("spark", "empty_data"),
}

FILE_BASED_QUERIES = (
    warehouse.daily_warehouse_run,
    upkeep.incremental_daily_run,
    files.load_staging_table,
    files.scan_day_files,
)


def _schema_string(table):
    return from_arrow_schema(table.schema, prefer_timestamp_ntz=True).simpleString()


def _run_in_isolated_session(spark, query, data_dir):
    """Return the query's result and physical plan, using a new session to avoid temp view name collisions."""
    session = spark.newSession()
    for name, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(name, value)
    df = query(session, data_dir)
    return df.toArrow(), get_physical_plan(df)


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Yield futures keyed by selected test case. Cases run concurrently because small Spark jobs mostly wait."""
    ensure_callback_server_started(spark.sparkContext._gateway)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool, futures = ThreadPoolExecutor(6), {}
    for case in cases:
        session, data_dir = map(request.getfixturevalue, SETTINGS[case["setting"]])
        futures[case["query"], case["setting"]] = pool.submit(
            _run_in_isolated_session, session, case["query"], data_dir
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("setting", SETTINGS)
@pytest.mark.parametrize(
    "query", get_query_functions().values(), ids=get_query_functions()
)
def test_query_avoids_slow_operators_and_matches_reference_sql(
    request, outcomes, query, setting
):
    if setting == "no rows" and query in FILE_BASED_QUERIES:
        assert isinstance(outcomes[query, setting].exception(), NoInputFiles)
        return
    result, plan = outcomes[query, setting].result()
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
    if query in SQL_BY_QUERY:
        expected = run_duckdb_query(
            request.getfixturevalue(SETTINGS[setting][1]), SQL_BY_QUERY[query]
        )
        assert _schema_string(result) == _schema_string(expected)
        assert bag(result) == bag(expected)


def test_preview_shows_ten_fact_rows(spark, odd_rows_data):
    preview_rows = bag(warehouse.preview_fact_table(spark, odd_rows_data))
    assert preview_rows.total() == 10
    assert preview_rows <= bag(
        run_duckdb_query(odd_rows_data, warehouse.FACT_ORDER_LINES_SQL)
    )
