"""What makes a header valid and a line well-formed. The broken lines are made up for the tests."""

import csv
import io
import random
from datetime import date
from decimal import Decimal

import pytest

from starmart.operators.parsing import parse_lines
from starmart.sources.deliveries import check_headers
from starmart.sources.inputs import create_report_df
from tests.support import (
    HEADER,
    parse_timestamp,
    make_csv_line,
    make_deliveries,
    to_records,
)

VALID_VALUE_CASES = [
    (make_csv_line(customer="17850.0"), "customer_id", 17850),
    (make_csv_line(customer="9223372036854775807.0"), "customer_id", 2**63 - 1),
    (make_csv_line(customer=""), "customer_id", None),
    (make_csv_line(quantity="-9223372036854775808"), "quantity", -(2**63)),
    (make_csv_line(quantity='"12"'), "quantity", 12),
    (make_csv_line(price="2.10"), "unit_price", Decimal("2.1")),
    (make_csv_line(price="-.5"), "unit_price", Decimal("-0.5")),
    (make_csv_line(price="1.234500"), "unit_price", Decimal("1.2345")),
    (
        make_csv_line(price="99999999999999.9999"),
        "unit_price",
        Decimal("99999999999999.9999"),
    ),
    (
        make_csv_line(time="2021-03-28 02:30:00"),
        "invoice_date",
        parse_timestamp("2021-03-28 02:30"),
    ),
    (make_csv_line(time=""), "invoice_date", None),
    (make_csv_line(invoice="007"), "invoice_no", "007"),
    (make_csv_line(description="NA"), "description", "NA"),
    (make_csv_line(description='""'), "description", None),
    (make_csv_line(description=" JUG\t"), "description", " JUG\t"),
    (make_csv_line(description='"a ""b"", c\\"'), "description", 'a "b", c\\'),
    (
        make_csv_line(description='"' + 'x""' * 50_000 + '"'),
        "description",
        'x"' * 50_000,
    ),
    (make_csv_line() + "\r", "country", "Northland"),
]

PARSE_ERROR_CASES = [
    (" ", "fields"),
    ("1001,A,JUG", "fields"),
    (make_csv_line() + ",", "fields"),
    (make_csv_line(description='"JUG'), "fields"),
    (make_csv_line(description='"JUG" BIG'), "fields"),
    (HEADER, "quantity"),
    (make_csv_line(quantity=""), "quantity"),
    (make_csv_line(quantity=" 6"), "quantity"),
    (make_csv_line(quantity="6.0"), "quantity"),
    (make_csv_line(quantity="9223372036854775808"), "quantity"),
    (make_csv_line(quantity="six", time="never"), "quantity"),
    (make_csv_line(time="2021-02-29 08:00:00"), "invoice_date"),
    (make_csv_line(time="2021-02-08 24:00:00"), "invoice_date"),
    (make_csv_line(time="2021-2-8 08:00:00"), "invoice_date"),
    (make_csv_line(time="2021-02-08"), "invoice_date"),
    (make_csv_line(price='"1,50"'), "unit_price"),
    (make_csv_line(price="1e2"), "unit_price"),
    (make_csv_line(price="."), "unit_price"),
    (make_csv_line(price="0.00001"), "unit_price"),
    (make_csv_line(price="100000000000000"), "unit_price"),
    (make_csv_line(customer="7.5"), "customer_id"),
    (make_csv_line(customer="NA"), "customer_id"),
]


def parse(spark, texts):
    lines_df = create_report_df(
        spark, [{"line_text": text} for text in texts], "line_text string"
    )
    return {row["line_text"]: row for row in to_records(parse_lines(lines_df))}


@pytest.fixture(scope="module")
def parsed(spark):
    return parse(
        spark, ["", *(case[0] for case in VALID_VALUE_CASES + PARSE_ERROR_CASES)]
    )


@pytest.mark.parametrize(
    ("text", "column", "value"), VALID_VALUE_CASES, ids=lambda param: str(param)[:60]
)
def test_well_formed_line_parses_to_typed_values(parsed, text, column, value):
    assert parsed[text]["is_well_formed"]
    assert parsed[text][column] == value


@pytest.mark.parametrize(("text", "reason"), PARSE_ERROR_CASES)
def test_malformed_line_reports_first_parse_error(parsed, text, reason):
    assert not parsed[text]["is_well_formed"]
    assert parsed[text]["reason"] == reason


def test_empty_line_is_neither_well_formed_nor_malformed(parsed):
    assert (parsed[""]["is_well_formed"], parsed[""]["reason"]) == (False, None)


def test_random_text_round_trips_through_csv_writer(spark):
    rng, expected = random.Random(0), {}
    for _ in range(300):
        texts = [
            "".join(rng.choices('ab ,"\\\té\U0001f3fa\u2028', k=rng.randrange(6)))
            for _ in range(4)
        ]
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="",
            quoting=rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]),
        )
        writer.writerow([*texts[:3], 1, "", "", "", texts[3]])
        expected[buffer.getvalue()] = [text or None for text in texts]
    columns = ("invoice_no", "stock_code", "description", "country")
    assert {
        text: [row[name] for name in columns]
        for text, row in parse(spark, expected).items()
    } == expected


def test_header_must_match_column_count_order_and_case(spark):
    expected = {
        HEADER: (8, True, None),
        HEADER.replace(",", "\u00a0,\t") + "\r": (8, True, None),
        HEADER.lower(): (8, False, 1),
        HEADER.replace("Quantity,InvoiceDate", "InvoiceDate,Quantity"): (8, False, 4),
        HEADER.removesuffix(",Country"): (7, False, 8),
        HEADER + ",": (9, False, 9),
        HEADER.replace(",", ";"): (1, False, 1),
        "": (1, False, 1),
        None: (0, False, 1),
    }
    files_df = make_deliveries(
        spark, *(("2021-02-08.csv", header, []) for header in expected)
    ).files
    checked_df = (
        check_headers(files_df)
        .orderBy("file_id")
        .select("n_cells", "is_valid", "first_mismatch")
    )
    assert checked_df.collect() == list(expected.values())


def test_file_day_requires_exact_name_format_and_valid_date(spark):
    names = [
        "2020-02-29.csv",
        "2021-02-29.csv",
        "2021-2-8.csv",
        "2021-02-08.CSV",
        "2021-02-08.csv\n",
        "notes.csv",
    ]
    checked_df = check_headers(
        make_deliveries(spark, *((name, HEADER, []) for name in names)).files
    )
    assert [
        row.file_day for row in checked_df.filter("file_day IS NOT NULL").collect()
    ] == [date(2020, 2, 29)]
