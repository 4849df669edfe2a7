"""Small input tables in which nulls, ties, repeats and hot keys are the rule. All of it is made up for the tests."""

import random
from datetime import date, datetime, timedelta

from starmart.operators.star import MODEL_KEYS
from tests.support import HEADER, make_csv_line, make_delivery_tables, make_raw_row

# "10" + "1A" and "101" + "A" produce a surrogate key collision.
_INVOICES = [
    None,
    "",
    "10",
    "101",
    "c5",
    "J6",
    "C",
    "C7",
    "C8",
    "C9",
    *map(str, range(200, 225)),
]
_CODES = [
    None,
    "",
    "A",
    "A",
    "A",
    "a",
    "1A",
    "007",
    "B",
    "C",
    "D E",
    "É",
    "\U0001f3fa",
    "\uff21",
]
_DESCRIPTIONS = [
    None,
    "",
    "  ",
    "NA",
    "JUG",
    "JUG ",
    "\tJUG\u00a0",
    'JUG, "BIG"',
    "CRÊPE PAN",
    "MUG",
    "X" * 4000,
]
_QUANTITIES = [None, 0, 1, 1, 2, 3, 12, 5_000_000_000, -1, -2, -40]
_PRICES = [
    None,
    "0",
    "-3.2",
    "0.005",
    "1.005",
    "2.5",
    "2.5",
    "2.5",
    "12.5",
    "250",
    "0.4999",
]
_CUSTOMERS = [None, None, 7, 7, 7, 9, 10, 0, -4, 2**62]
_COUNTRIES = [
    None,
    "Northland",
    "Northland",
    "Northland",
    "NORTHLAND",
    " Northland",
    "Île Verte",
    "",
]
# Includes a timestamp in a DST gap, a leap day, ISO week 53, and two timestamps exactly 90 days apart.
_TIMES = [
    None,
    "2019-12-30 08:00",
    "2020-02-29 23:59:59",
    "2020-03-29 02:30",
    "2020-04-01 00:00",
    "2020-06-30 00:00",
    "2020-06-30 00:00:01",
    "2020-09-29 12:00",
    "2020-10-06 12:00",
    "2020-11-02 10:15",
    "2020-12-28 08:00",
    "2021-01-01 17:00",
]
_FILES = [
    "2020-02-29.csv",
    "2020-06-30.csv",
    "2020-10-06.csv",
    "2020-11-27.csv",
    "2020-02-30.csv",
    "Late copy%.CSV",
]


def generate_raw_rows(n_rows, seed, source_files=_FILES):
    """Generate random rows. About half duplicate an earlier row, with a random source file and at most one other change."""
    rng, rows = random.Random(seed), []
    for _ in range(n_rows):
        row = make_raw_row(
            *map(rng.choice, (_INVOICES, _CODES, _QUANTITIES, _TIMES, _PRICES)),
            description=rng.choice(_DESCRIPTIONS),
            customer_id=rng.choice(_CUSTOMERS),
            country=rng.choice(_COUNTRIES),
            source_file=rng.choice(source_files),
        )
        if rows and rng.random() < 0.5:
            row = {
                **rng.choice(rows),
                **{name: row[name] for name in ("source_file", rng.choice(list(row)))},
            }
        rows.append(row)
    return rows


def generate_skewed_rows():
    """Generate many duplicates of one line, many lines sharing a natural key, and co-purchased products."""
    return [
        *[make_raw_row("300", "A")] * 120,
        *(
            make_raw_row("301", "A", quantity=n % 9, price=f"{n % 7}.5")
            for n in range(60)
        ),
        *(
            make_raw_row(f"4{n}", code, time=f"2020-05-{n + 1:02d} 10:00")
            for n in range(7)
            for code in "ABCDE"
        ),
        make_raw_row("C1", "ONLY CANCELLED", quantity=-1),
    ]


def _make_incoming_rows(existing_rows):
    rng = random.Random(3)
    redelivered = [
        row for row in existing_rows if row["source_file"] == "2020-06-30.csv"
    ]
    batches = {
        1: [
            *redelivered[5:],
            *generate_raw_rows(40, 4, ["2021-01-11.csv"]),
            make_raw_row("900", "NEW", time="2021-02-01", customer_id=3),
        ],
        2: [
            *(
                {**row, "source_file": "2019-01-01.csv"}
                for row in rng.sample(existing_rows, 30)
            ),
            make_raw_row("301", "A", price="0.1"),
        ],
        4: [
            *redelivered,
            *generate_raw_rows(40, 5, ["2021-01-11.csv", "Late copy%.CSV"]),
        ],
    }
    return [
        {**row, "batch_no": batch_no}
        for batch_no, rows in batches.items()
        for row in rows
    ]


def _make_delivery_tables():
    valid_lines = [
        make_csv_line(),
        make_csv_line(price="2.550", customer="7.0"),
        make_csv_line("C2", '"JUG, ""BIG"""', "-2", customer=""),
        make_csv_line("", " NA\u3000", time="", price=""),
        make_csv_line("3", "BACK\\SLASH É", time="2021-03-28 02:30:00"),
        "",
    ]
    malformed_lines = [
        HEADER,
        "1001,A,JUG",
        make_csv_line(description="JUG, BIG"),
        make_csv_line(description='"JUG'),
        make_csv_line(quantity="six"),
        make_csv_line(quantity=""),
        make_csv_line(time="2021-02-30 08:00:00"),
        make_csv_line(price="1e3"),
        make_csv_line(customer="7.5"),
    ]
    tables = make_delivery_tables(
        ("2021-02-15.csv", HEADER, valid_lines),
        ("2021-02-22.csv", HEADER.lower(), valid_lines),
        (
            "2021-02-22.csv",
            HEADER.replace(",", " ,\t"),
            [*valid_lines, *malformed_lines] * 6,
        ),
        ("2021-03-02.csv", None, []),
        ("2021-03-04.csv", HEADER, []),
        (
            "2021-03-05.csv",
            "Country,Quantity,Channel",
            ["Northland,3,web", "Northland,x,web", "Northland,3"],
        ),
        ("2021-03-06.csv", "Quantity,Quantity", ["1,2"]),
        ("2021-02-30.csv", HEADER, [*valid_lines, *malformed_lines]),
        ("notes.txt", "", ["about this folder"]),
        ("2021-02-15.csv", HEADER, [make_csv_line("4")]),
        ("2021-02-15.csv", "<html>", ["</html>"]),
        ("2021-03-12.csv", HEADER, malformed_lines),
        ("2021-02-16.csv", HEADER, [make_csv_line("5"), *valid_lines]),
    )
    for file in tables["day_files"]:
        file["delivered_at"] = datetime(2021, 3, 1) + timedelta(
            days=3 * (file["file_id"] // 2)
        )
    tables["day_file_lines"].append(
        {"line_id": -1, "file_id": 999, "line_text": "belongs to no file"}
    )
    return tables


def _make_rules():
    rules = [
        *(
            (name, key, kind, None, None, False)
            for name, key in MODEL_KEYS.items()
            for kind in ("not_null", "unique")
        ),
        ("fact_order_lines", "invoice_no", "unique", "dim_date", "ignored", True),
        ("fact_order_lines", "invoice_no", "unique", None, None, True),
        (
            "fact_order_lines",
            "stock_code",
            "relationships",
            "dim_products",
            "stock_code",
            False,
        ),
        (
            "stage_lines",
            "description",
            "relationships",
            "dim_products",
            "description",
            True,
        ),
        (
            "stage_lines",
            "unit_price",
            "relationships",
            "dim_products",
            "max_unit_price",
            False,
        ),
        (
            "stage_lines",
            "customer_id",
            "relationships",
            "dim_customers",
            "customer_id",
            False,
        ),
        ("stage_lines", "country", "relationships", None, None, False),
        ("dim_customers", "country", "not_null", None, None, True),
        ("dim_customers", "Country", "not_null", None, None, False),
        ("dim_depots", "depot_id", "unique", None, None, False),
        ("staging_lines", "country", "not_null", None, None, False),
        ("dim_date", "year", "accepted_values", "dim_date", "year", False),
    ]
    columns = (
        "model_name",
        "column_name",
        "test_kind",
        "parent_model",
        "parent_column",
        "skip_cancellations",
    )
    return [
        {"rule_id": rule_id, **dict(zip(columns, rule))}
        for rule_id, rule in enumerate(rules)
    ]


def make_input_tables():
    existing_rows = [*generate_raw_rows(420, seed=1), *generate_skewed_rows()]
    random.Random(2).shuffle(existing_rows)
    holidays = [
        (date(2020, 4, 1), "Northland", "Spring Day"),
        (date(2020, 4, 1), "Northland", "Spring Day"),
        (date(2020, 4, 1), "Northland", "Founders' Day"),
        (date(2020, 2, 29), "Île Verte", None),
        (date(2020, 6, 30), "Elsewhere", "Harbour Day"),
    ]
    return {
        "invoice_lines": existing_rows,
        "incoming_lines": _make_incoming_rows(existing_rows),
        **_make_delivery_tables(),
        "holidays": [
            dict(zip(("holiday_date", "country", "holiday_name"), holiday))
            for holiday in holidays
        ],
        "quality_rules": _make_rules(),
    }
