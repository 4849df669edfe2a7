"""Tests for cancellation matching, and for FIFO return allocation against a per-unit reference implementation."""

import random
from collections import Counter, defaultdict, deque

import pytest

from starmart.operators.returns import allocate_returns, match_cancellations
from tests.support import bag, make_raw_row, make_raw_df


def allocate_returns_per_unit(rows):
    sold_unit_queues = defaultdict(deque)
    allocations = Counter()
    for row in sorted(rows, key=lambda row: (row["invoice_date"], row["quantity"] < 0)):
        group_key = (row["customer_id"], row["stock_code"])
        invoice_date = row["invoice_date"]
        queue = sold_unit_queues[group_key]
        queue.extend([invoice_date] * row["quantity"])
        for _ in range(-row["quantity"]):
            allocations[
                (*group_key, invoice_date, queue.popleft() if queue else None)
            ] += 1
    return {(*allocation, units): 1 for allocation, units in allocations.items()}


@pytest.mark.parametrize("session", ["spark", "cramped_spark"])
def test_returns_are_allocated_in_fifo_order(request, session):
    rng, rows = random.Random(0), []
    for i in range(400):
        quantity = rng.choice([-9, -4, -1, 1, 2, 5, 7])
        invoice_no = f"C{i}" if quantity < 0 else str(i)
        invoice_date = f"2020-0{rng.randint(1, 3)}-{rng.randint(10, 28)}"
        rows.append(
            make_raw_row(
                invoice_no,
                rng.choice("AAAB"),
                quantity,
                invoice_date,
                customer_id=max(0, rng.randint(-20, 20)),
            )
        )
    ignored_rows = [
        make_raw_row("C", quantity=3),
        make_raw_row("1", quantity=-3),
        make_raw_row("C", quantity=-3, customer_id=None),
        *rows[:50],
    ]
    raw = make_raw_df(request.getfixturevalue(session), rows + ignored_rows)
    assert bag(allocate_returns(raw)) == allocate_returns_per_unit(rows)


def test_cancellation_matches_only_sales_within_90_day_lookback(spark):
    sold_at = {"SAME TIME": "2020-06-30 12:00", "LATER": "2020-06-30 12:00:01"}
    sold_at |= {"90 DAYS": "2020-04-01 12:00", "TOO OLD": "2020-04-01 11:59:59"}
    rows = [make_raw_row("1", code, time=time) for code, time in sold_at.items()]
    rows += [make_raw_row("C2", code, -1, "2020-06-30 12:00") for code in sold_at]
    links_df = match_cancellations(make_raw_df(spark, rows)).select(
        "stock_code", "sale_invoice_no"
    )
    assert dict(links_df.collect()) == {
        "SAME TIME": "1",
        "LATER": None,
        "90 DAYS": "1",
        "TOO OLD": None,
    }
