"""Tests for the star schema's business rules, using hand-calculated expected values."""

from datetime import date
from decimal import Decimal
from hashlib import md5

from starmart.operators.calendar import dim_date
from starmart.operators.dimensions import dim_customers, dim_products
from starmart.operators.staging import facts_from_raw, stage_lines, staging_lines
from starmart.operators.star import (
    FACT,
    STAGED,
    join_fact_to_dimensions,
    build_star_models,
)
from starmart.plans.warehouse import build_warehouse
from tests.support import (
    parse_timestamp,
    bag,
    make_raw_row,
    get_physical_plan,
    make_raw_df,
)


def key(text):
    return md5(text.encode()).hexdigest()


def test_lines_sharing_natural_key_are_numbered_by_price_then_quantity_with_nulls_last(
    spark,
):
    sorted_rows = [
        make_raw_row(quantity=9, price="1"),
        make_raw_row(quantity=1),
        make_raw_row(quantity=3),
        make_raw_row(quantity=None),
        make_raw_row(price=None),
    ]
    staged_df = stage_lines(staging_lines(make_raw_df(spark, sorted_rows[::-1] * 2)))
    assert bag(staged_df, "quantity", "unit_price", "order_line_id") == {
        (
            row["quantity"],
            row["unit_price"],
            key(f"1001A2020-03-02 09:00:00{row_number}"),
        ): 1
        for row_number, row in enumerate(sorted_rows, 1)
    }


def test_surrogate_key_preserves_timestamp_in_dst_gap(spark):
    fact_df = facts_from_raw(
        make_raw_df(spark, [make_raw_row(time="2020-03-29 02:30")])
    )
    assert fact_df.first().order_line_id == key("1001A2020-03-29 02:30:001")


def test_amounts_round_half_away_from_zero(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row("1", price="1.005"),
            make_raw_row("C1", quantity=-1, price="1.005"),
            make_raw_row("2", price=None),
        ],
    )
    amounts_df = facts_from_raw(raw_df).select("invoice_no", "line_amount")
    assert dict(amounts_df.collect()) == {
        "1": Decimal("1.01"),
        "C1": Decimal("-1.01"),
        "2": None,
    }


def test_line_with_null_invoice_is_kept_as_sale_with_null_key(spark):
    fact_df = facts_from_raw(make_raw_df(spark, [make_raw_row(None, customer_id=None)]))
    assert bag(fact_df, "order_line_id", "customer_id", "is_cancellation") == {
        (None, "UNKNOWN", False): 1
    }


def test_dim_customers_uses_latest_non_null_country_and_maps_guests_to_unknown(spark):
    rows = [
        make_raw_row("1", time="2020-01-01", country="Zeeland"),
        make_raw_row("2", time="2020-02-01", country="Eastland"),
        make_raw_row("C2", time="2020-02-01", country="Westland"),
        make_raw_row("C2", time="2020-03-01", country=None),
        make_raw_row(None, time=None, customer_id=None),
    ]
    assert set(bag(dim_customers(make_raw_df(spark, rows)))) == {
        (
            "7",
            "Westland",
            parse_timestamp("2020-01-01"),
            parse_timestamp("2020-03-01"),
            3,
        ),
        ("UNKNOWN", None, None, None, 0),
    }


def test_dim_products_uses_latest_non_null_description_and_ignores_cancellations(spark):
    rows = [
        *(
            make_raw_row(time="2020-02-01", description=text)
            for text in ("b", "\u2003a", " c\t")
        ),
        make_raw_row(time="2020-03-01", description=None, price="-1"),
        make_raw_row("C1", time="2020-04-01", description="z", price="99"),
        make_raw_row("C1", "ONLY CANCELLED"),
    ]
    assert bag(dim_products(make_raw_df(spark, rows))) == {
        ("A", "c", Decimal("-1"), Decimal("2.5"), 4): 1
    }


def test_dim_date_has_no_gaps_across_year_boundary(spark):
    days = bag(
        dim_date(
            make_raw_df(
                spark,
                [
                    make_raw_row(time="2020-12-31 23:59"),
                    make_raw_row(time="2021-01-04"),
                    make_raw_row(time=None),
                ],
            )
        )
    )
    assert days.total() == 5
    assert (date(2021, 1, 3), 2021, 1, 3, 0, 53, True) in days
    assert (date(2021, 1, 4), 2021, 1, 4, 1, 1, False) in days


def test_star_join_does_not_drop_or_duplicate_fact_rows(spark):
    raw_df = make_raw_df(
        spark,
        [
            make_raw_row(),
            make_raw_row("C1", "ONLY CANCELLED"),
            make_raw_row("2", None, time=None, customer_id=None),
        ],
    )
    assert bag(
        join_fact_to_dimensions(build_star_models(raw_df)),
        "invoice_no",
        "n_orders",
        "description",
        "iso_week",
    ) == {
        ("1001", 2, "JUG", 10): 1,
        ("C1", 2, None, 10): 1,
        ("2", 1, None, None): 1,
    }


def test_rebuild_replaces_models_and_registers_sql_views(spark, tmp_path):
    build_warehouse(
        make_raw_df(spark, [make_raw_row("1", time="2019-01-01")]), str(tmp_path)
    )
    warehouse = build_warehouse(
        make_raw_df(spark, [make_raw_row("2"), make_raw_row("3", time="2020-04-01")]),
        str(tmp_path),
    )
    assert (
        bag(spark.table(STAGED), "invoice_no")
        == bag(warehouse.read(FACT), "invoice_no")
        == {("2",): 1, ("3",): 1}
    )
    assert warehouse.preview("dim_date", 7).count() == 7

    april_df = warehouse.sql(
        "SELECT invoice_no FROM fact_order_lines WHERE date_day >= '2020-04-01'"
    )
    assert april_df.collect() == [("3",)]
    assert "GreaterThanOrEqual(date_day,2020-04-01)" in get_physical_plan(april_df)


def test_facts_between_prunes_month_partitions(cramped_spark, tmp_path):
    timestamps = [
        None,
        "2020-02-29 12:00",
        "2020-03-01 23:59:59",
        "2020-03-02",
        "2020-03-31 23:59:59",
        "2020-04-01",
    ]
    warehouse = build_warehouse(
        make_raw_df(cramped_spark, [make_raw_row(time=ts) for ts in timestamps]),
        str(tmp_path),
    )
    march_df = warehouse.facts_between(date(2020, 3, 2), date(2020, 3, 31))
    assert set(bag(march_df, "invoice_date")) == {
        (parse_timestamp(timestamps[3]),),
        (parse_timestamp(timestamps[4]),),
    }
    assert all("part=2020-03-01" in file for file in march_df.inputFiles())
