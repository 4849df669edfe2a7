"""Test report queries on small inputs with hand-calculated results, mostly covering boundary cases.

The default line is one JUG (product A) at 2.50, sold to customer 7 in Northland on Monday, 2 March 2020.
"""

from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from hashlib import md5

import pytest

from starmart.queries import (
    arrivals,
    customers,
    files,
    products,
    quality,
    returns,
    revenue,
    warehouse,
)
from tests.support import (
    HEADER,
    make_delivery_tables,
    make_raw_row,
    to_records,
    write_data_folder,
)


def normalize_value(value):
    """Convert dates and timestamps to ISO date strings, decimals and floats to rounded floats, and lists to tuples."""
    if isinstance(value, date):
        return str(value)[:10]
    if isinstance(value, Decimal | float):
        return round(float(value), 4)
    return tuple(value) if isinstance(value, list) else value


@pytest.fixture
def check(spark, tmp_path):
    """Return a helper that runs a query on the given tables and compares the selected columns, ignoring row order."""

    def assert_query_result(query, lines, columns, expected, where="true", **tables):
        result_df = query(
            spark, write_data_folder(tmp_path, invoice_lines=lines, **tables)
        ).filter(where)
        actual = Counter(
            tuple(normalize_value(row[name]) for name in columns.split())
            for row in to_records(result_df)
        )
        assert actual == Counter(expected)

    return assert_query_result


def make_holiday(day, name="Feast"):
    return {
        "holiday_date": date.fromisoformat(day),
        "country": "Northland",
        "holiday_name": name,
    }


def test_cancellation_is_attributed_to_original_sale_month(check):
    lines = [
        make_raw_row("1", quantity=4, time="2020-01-20"),
        make_raw_row("C2", quantity=-1, time="2020-02-03"),
    ]
    lines.append(make_raw_row("C3", "B", quantity=-2, time="2020-02-03"))
    expected = [("2020-01-01", 10, 7.5), ("2020-02-01", -7.5, -5)]
    check(
        returns.revenue_net_of_returns,
        lines,
        "month_start net_as_booked net_by_sale",
        expected,
    )


def test_cheaper_incoming_line_changes_only_subsequent_surrogate_keys(check):
    old_key, new_key = (
        md5(f"1001A2020-03-02 09:00:00{seq}".encode()).hexdigest() for seq in (2, 3)
    )
    incoming = [
        make_raw_row(price="2", batch_no=1),
        make_raw_row(price="1", batch_no=1),
    ]
    columns = "unit_price old_order_line_id new_order_line_id"
    lines = [make_raw_row(price="1"), make_raw_row(price="3")]
    check(
        arrivals.shifted_line_keys,
        lines,
        columns,
        [(3, old_key, new_key)],
        incoming_lines=incoming,
    )


def test_missing_values_are_filled_only_where_other_rows_agree(check):
    lines = [
        make_raw_row("1", time=None, price=None, country=None),
        make_raw_row("1", "B"),
        make_raw_row("1", "C", country="Southland"),
    ]
    lines += [
        make_raw_row("2", price="3"),
        make_raw_row("3", price="3"),
        make_raw_row("4", price="9"),
    ]
    expected = [("2020-03-02", 3, None, ("invoice_date", "unit_price"))]
    check(
        quality.fill_missing_values,
        lines,
        "invoice_date unit_price country filled_columns",
        expected,
    )


def test_not_null_check_reports_line_once_per_null_column(check):
    lines = [
        make_raw_row(None, quantity=None, source_file=name)
        for name in ("b.csv", "a.csv")
    ] + [make_raw_row("", customer_id=None)]
    expected = [(name, "a.csv") for name in ("invoice_no", "quantity", "order_line_id")]
    check(quality.check_not_null_rows, lines, "column_name source_file", expected)


def test_unique_key_check_flags_whitespace_variants_but_not_exact_duplicates(check):
    lines = [
        make_raw_row("1"),
        make_raw_row("1"),
        make_raw_row("2"),
        make_raw_row("2", description="JUG "),
        make_raw_row(None),
        make_raw_row(None, quantity=2),
    ]
    check(
        quality.check_unique_line_key,
        lines,
        "invoice_no n_lines n_quantities n_prices",
        [("2", 2, 1, 1)],
    )


def test_orphan_check_flags_only_products_without_sales(check):
    lines = [
        make_raw_row("c1", "A"),
        *(make_raw_row("C2", code, quantity=-2) for code in ("A", "B", "B", None)),
    ]
    check(
        quality.check_product_orphans,
        lines,
        "stock_code n_lines amount",
        [("B", 1, -5)],
    )


def test_incoming_orphan_check_flags_keys_missing_from_dimensions(check):
    cancellation = make_raw_row("C1", "B", time="2020-03-03", batch_no=1)
    incoming = [
        cancellation,
        make_raw_row("2", "C", time="2020-03-05", customer_id=None, batch_no=2),
    ]
    expected = [
        ("customer_id", "UNKNOWN", 1),
        ("stock_code", "C", 1),
        ("date_day", "2020-03-05", 1),
    ]
    lines = [make_raw_row(), make_raw_row(time="2020-03-04")]
    check(
        quality.check_incoming_orphans,
        lines,
        "column_name key_value n_lines",
        expected,
        incoming_lines=incoming,
    )


def test_invoice_check_counts_null_customer_as_distinct_and_allows_zero_quantity(check):
    lines = [
        make_raw_row("1"),
        make_raw_row("1", customer_id=None),
        make_raw_row("C2"),
        make_raw_row("3", quantity=0),
        make_raw_row("C4", quantity=0),
    ]
    check(
        quality.inconsistent_invoices,
        lines,
        "invoice_no n_customers n_wrong_sign",
        [("1", 2, 0), ("C2", 1, 1)],
    )


def test_price_at_exactly_five_times_or_one_fifth_of_median_is_outlier(check):
    lines = [
        make_raw_row(price=price)
        for price in ("0", "2", "2.0001", "10", "11", "49.9999", "50")
    ]
    check(
        quality.price_outliers,
        lines,
        "unit_price median_price direction",
        [(2, 10, "low"), (50, 10, "high")],
    )


def test_duplicate_and_loaded_counts_reconcile_with_raw_count_per_file(check):
    lines = [
        make_raw_row(invoice, source_file=name)
        for invoice, name in zip("11121", "abbbc")
    ]
    expected = [("a", 1, 0, 0, 1), ("b", 3, 1, 1, 1), ("c", 1, 0, 1, 0)]
    columns = "source_file n_rows_raw n_repeated_within n_seen_earlier n_rows_loaded"
    check(quality.duplicates_by_file, lines, columns, expected)


def test_column_profile_rounds_null_percentage_half_up_and_trims_descriptions(check):
    lines = [make_raw_row(str(i), description="JUG" + " " * i) for i in range(15)] + [
        make_raw_row(description=None)
    ] * 2
    columns = "n_rows n_null pct_null n_distinct"
    check(
        quality.column_profile,
        lines,
        columns,
        [(16, 1, 6.3, 1)],
        where="column_name = 'description'",
    )


def test_selects_rows_by_file_date_and_logs_missing_days(check, caplog):
    def select_days(spark, data_dir):
        return arrivals.select_file_days(
            spark, data_dir, date(2020, 3, 1), date(2020, 3, 2), [date(2020, 3, 2)]
        )

    lines = [
        make_raw_row(time=None),
        make_raw_row(time=None),
        make_raw_row(source_file="2020-03-03.csv"),
    ]
    check(select_days, lines, "invoice_date file_day", [(None, "2020-03-02")] * 2)
    assert "no file for 2020-03-01" in caplog.messages


def test_rejected_header_is_logged_with_its_column_names(check, caplog):
    tables = make_delivery_tables(
        ("a.csv", HEADER, []), ("b.csv", "InvoiceNo, foo", [])
    )
    check(
        files.check_file_headers,
        [],
        "is_valid first_mismatch",
        [(True, None), (False, 2)],
        **tables,
    )
    (message,) = (
        message for message in caplog.messages if message.startswith("rejected")
    )
    assert message.startswith("rejected b.csv: found the header ['InvoiceNo', 'foo']")


def test_coverage_gap_at_boundary_counts_only_days_within_period(check):
    file_names = ("2019-11-20.csv", "2019-12-03.csv", "2021-01-14.csv")
    lines = [make_raw_row(time="2019-12-01", source_file=name) for name in file_names]
    expected = [
        ("2019-12-01", 0, 3, 2),
        ("2019-12-02", 0, 0, 2),
        ("2019-12-03", 1, 0, 0),
        ("2021-01-15", 0, 0, 1),
    ]
    boundary_filter = "file_day NOT BETWEEN '2019-12-04' AND '2021-01-14'"
    check(
        arrivals.day_coverage,
        lines,
        "file_day n_rows n_rows_dated gap_days",
        expected,
        where=boundary_filter,
    )


def test_arrival_delay_uses_earliest_source_file(check):
    lines = [
        make_raw_row(time=time)
        for time in (
            "2020-03-03",
            "2020-03-02 23:59",
            "2020-02-28",
            "2020-02-28 08:00",
            None,
        )
    ]
    lines.append(make_raw_row(time="2020-03-03", source_file="2020-04-01.csv"))
    expected = [(-1, 1, 0.25), (0, 1, 0.5), (3, 2, 1), (None, 1, None)]
    check(
        arrivals.late_arrival_report, lines, "days_late n_lines share_arrived", expected
    )


def test_volume_at_exactly_twice_or_half_baseline_is_normal(check):
    volumes = [4] * 35 + [9, 8, 2, 1]
    start_date = date(2020, 3, 2)
    lines = [
        make_raw_row(str(i), time=str(start_date + timedelta(day)))
        for day, n in enumerate(volumes)
        for i in range(n)
    ]
    expected = [(4, None, "unknown")] * 35 + [
        (9, 4, "high"),
        (8, 4, "normal"),
        (2, 4, "normal"),
        (1, 4, "low"),
    ]
    check(arrivals.daily_volume_anomalies, lines, "n_lines baseline status", expected)


def test_backfill_history_accumulates_totals_without_reloading_duplicates(check):
    lines = [
        make_raw_row(source_file="a"),
        make_raw_row(source_file="b"),
        make_raw_row("C2", "B", customer_id=None, source_file="b"),
    ]
    columns = "source_file n_source_files n_rows_raw n_rows_loaded n_customers n_products net_revenue"
    check(
        arrivals.backfill_run_history,
        lines,
        columns,
        [("a", 1, 1, 1, 1, 1, 2.5), ("b", 2, 3, 2, 2, 1, 2.5)],
    )


def test_resent_file_is_compared_with_its_previous_version(check):
    incoming = [
        make_raw_row(batch_no=1),
        make_raw_row(batch_no=1),
        make_raw_row(quantity=2, batch_no=3),
        make_raw_row(source_file="new", batch_no=3),
    ]
    expected = [(3, "removed", 1), (3, "added", 2)]
    check(
        arrivals.resent_file_changes,
        [make_raw_row()],
        "batch_no change_kind quantity",
        expected,
        incoming_lines=incoming,
    )


def test_rolling_seven_day_revenue_excludes_days_outside_window(check):
    lines = [
        make_raw_row(),
        make_raw_row(quantity=2, time="2020-03-09"),
        make_raw_row("C1", quantity=-1, time="2020-03-08"),
    ]
    expected = [("2020-03-08", 0, -2.5, 2.5, 2.5), ("2020-03-09", 5, 0, 5, 7.5)]
    columns = "date_day revenue cancelled_amount revenue_7d revenue_to_date"
    check(
        revenue.daily_revenue,
        lines,
        columns,
        expected,
        where="date_day >= '2020-03-08'",
    )


def test_iso_week_spans_year_boundary_and_previous_revenue_is_null_after_gap(check):
    lines = [
        make_raw_row(time=time)
        for time in ("2019-12-30", "2020-01-05", "2020-01-06", "2021-01-03")
    ]
    expected = [
        (2020, 1, 5, None, None),
        (2020, 2, 2.5, 5, None),
        (2020, 53, 2.5, None, 5),
    ]
    columns = "iso_year iso_week revenue previous_revenue year_ago_revenue"
    check(revenue.weekly_product_revenue, lines, columns, expected)


def test_rollup_grain_distinguishes_null_country_from_subtotal(check):
    expected = [
        (grain, country, 1, 2.5)
        for grain in ("country_month", "country")
        for country in ("Northland", None)
    ]
    expected += [("month", None, 1, 5), ("total", None, 1, 5)]
    check(
        revenue.country_month_rollup,
        [make_raw_row(), make_raw_row(country=None)],
        "grain country n_invoices revenue",
        expected,
    )


def test_fiscal_year_starts_in_april_and_holiday_takes_precedence_over_weekend(check):
    lines = [
        make_raw_row(time=time) for time in ("2020-03-31", "2020-04-04", "2020-04-05")
    ]
    expected = [
        (2019, 4, "business", 1),
        (2020, 1, "holiday", 1),
        (2020, 1, "weekend", 1),
    ]
    columns = "fiscal_year fiscal_quarter day_kind n_lines"
    check(
        revenue.fiscal_holiday_revenue,
        lines,
        columns,
        expected,
        holidays=[make_holiday("2020-04-04")] * 2,
    )


def test_holiday_with_null_name_is_not_a_business_day(check):
    holidays = [
        make_holiday("2020-03-31", None),
        make_holiday("2020-04-01", "B"),
        make_holiday("2020-04-01", "A"),
    ]
    lines = [make_raw_row(time="2020-03-31"), make_raw_row(time="2020-04-02")]
    expected = [(12, None, False), (1, "A", False), (1, None, True)]
    columns = "fiscal_month holiday_name is_business_day"
    check(
        warehouse.fiscal_holiday_calendar, lines, columns, expected, holidays=holidays
    )


def test_top_products_breaks_tie_at_cutoff_by_lowest_stock_code(check):
    renamed_product_line = make_raw_row(
        "2", "J", time="2020-04-01", country=None, description=" NEW"
    )
    lines = [make_raw_row("1", code) for code in "KJIHGFEDCBA"] + [renamed_product_line]
    columns = "stock_code description units"
    check(
        revenue.top_products_by_country,
        lines,
        columns,
        [("J", "NEW", 1)],
        where="revenue_rank > 9",
    )


def test_invoice_total_rounds_each_line_and_uses_min_customer_id(check):
    lines = [
        make_raw_row("C1", "A", -1, price="0.005", customer_id=10),
        make_raw_row("C1", None, -1, price="0.005", customer_id=9),
    ]
    columns = "is_cancellation customer_id n_products units amount"
    check(revenue.invoice_totals, lines, columns, [(True, "9", 1, -2, -0.02)])


def test_guest_share_is_null_without_revenue(check):
    lines = [
        make_raw_row(quantity=3),
        make_raw_row(customer_id=None),
        make_raw_row(price="0", country=None, customer_id=None),
    ]
    expected = [("Northland", 1, 0.25), (None, 1, None)]
    check(
        revenue.guest_revenue_share,
        lines,
        "country n_guest_lines guest_share",
        expected,
    )


def test_next_abc_class_starts_after_exactly_80_or_95_percent(check):
    lines = [
        make_raw_row("1", code, price=price)
        for code, price in zip("PQRS", ("80", "15", "5", "0"))
    ]
    expected = [("P", 0.8, "A"), ("Q", 0.95, "B"), ("R", 1, "C")]
    check(
        revenue.product_abc_classes,
        lines,
        "stock_code cumulative_share abc_class",
        expected,
    )


def test_tied_customers_get_equal_rfm_scores(check):
    lines = [
        make_raw_row(str(i), quantity=quantity, customer_id=i)
        for i, quantity in enumerate((1, 2, 2, 2, 3))
    ]
    expected = [(0, 1, 1, 1), (1, 1, 1, 2), (2, 1, 1, 2), (3, 1, 1, 2), (4, 1, 1, 5)]
    check(
        customers.customer_rfm_scores,
        lines,
        "customer_id r_score f_score m_score",
        expected,
    )


def test_reverting_to_previous_country_creates_new_version(check):
    day_country_pairs = [
        ("01", "North"),
        ("02", "North"),
        ("03", "North"),
        ("03", "South"),
        ("04", None),
        ("05", "North"),
    ]
    lines = [
        make_raw_row(time=f"2020-03-{day}", country=country)
        for day, country in day_country_pairs
    ]
    expected = [
        (1, "North", "2020-03-03"),
        (2, "South", "2020-03-05"),
        (3, "North", None),
    ]
    check(
        customers.customer_country_history,
        lines,
        "version_no country valid_to",
        expected,
    )


def test_cohort_retention_includes_months_without_purchases(check):
    lines = [
        make_raw_row(time="2020-01-31"),
        make_raw_row(time="2020-01-01", customer_id=8),
        make_raw_row(time="2020-03-01"),
    ]
    lines.append(make_raw_row("C1", time="2020-02-01"))
    check(
        customers.cohort_retention,
        lines,
        "months_since cohort_size retention",
        [(0, 2, 1), (1, 2, 0), (2, 2, 0.5)],
    )


def test_return_rate_may_exceed_one_and_is_null_without_sales(check):
    lines = [
        make_raw_row(quantity=2),
        make_raw_row(quantity=-9),
        make_raw_row("C1", quantity=-3),
        make_raw_row("C1", "B", quantity=-1),
    ]
    expected = [("A", 1.5, -25), ("B", None, -2.5)]
    check(
        returns.product_return_rates,
        lines,
        "stock_code return_rate total_amount",
        expected,
    )


def test_sales_are_attributed_to_description_valid_at_sale_time(check):
    descriptions = (None, "JUG", None, " JUG", "MUG")
    lines = [
        make_raw_row(time=f"2020-03-0{day}", description=description)
        for day, description in enumerate(descriptions, 1)
    ]
    expected = [("JUG", "2020-03-02", 3), ("MUG", "2020-03-05", 1)]
    check(
        products.product_description_history,
        lines,
        "description valid_from n_lines",
        expected,
    )


def test_description_edit_distance_counts_code_points(check):
    lines = [
        make_raw_row(description=description)
        for description in ("JUG ", "jug", "JU\U0001f3fa", " ")
    ] + [make_raw_row(time="2020-04-01")]
    check(
        products.description_variants,
        lines,
        "description edit_distance",
        [("jug", 3), ("JU\U0001f3fa", 1), ("", 3)],
    )


def test_files_are_unioned_by_column_name(check):
    tables = make_delivery_tables(
        ("2021-02-08.csv", "Country,Note, Quantity", ["North,x,3", "cut,short"]),
        ("2021-02-09.csv", "InvoiceNo,quantity", ["1,4"]),
        ("2021-02-10.csv", "Quantity,Quantity", ["5,5"]),
    )
    check(
        files.union_files_by_name,
        [],
        "invoice_no quantity country",
        [(None, 3, "North")],
        **tables,
    )
