"""Tests for the ML models, which are evaluated on holdout rows that must not leak into training."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null, is_purchase
from starmart.learning import demand, segments
from starmart.operators.cleaning import get_distinct_lines
from starmart.sources.inputs import invoice_lines
from tests.support import bag, make_raw_row, make_raw_df, to_records

TODAY = date(2020, 11, 1)
MONDAY = date(2020, 10, 5)


@pytest.fixture(scope="module")
def raw(spark, medium_data):
    return invoice_lines(spark, medium_data)


def before(raw, cutoff_date):
    return raw.filter(F.to_date("invoice_date") < cutoff_date)


def products_by_customer(raw):
    """Return the products each identified customer bought before TODAY, and those bought on or after it."""
    train_products = defaultdict(set)
    holdout_products = defaultdict(set)
    for row in to_records(
        raw.filter(
            is_purchase() & all_not_null("customer_id", "stock_code", "invoice_date")
        )
    ):
        (train_products if row["invoice_date"].date() < TODAY else holdout_products)[
            row["customer_id"]
        ].add(row["stock_code"])
    return train_products, holdout_products


@pytest.mark.parametrize("quantities", [[1], [1, 1, 1], [1, 1, 9]])
def test_segment_count_is_capped_by_distinct_rfm_profiles(spark, quantities):
    rows = [
        make_raw_row(quantity=quantity, customer_id=i)
        for i, quantity in enumerate(quantities)
    ]
    rfm_df = segments.compute_rfm_measures(make_raw_df(spark, rows))
    segmented_df = segments.assign_segments(segments.fit_segments(rfm_df), rfm_df)
    assert len(bag(segmented_df, "segment")) == len(set(quantities))


def make_basket_lines(baskets, guest_codes):
    """Build raw rows for one invoice per (customer, stock codes) pair, plus one guest invoice."""
    invoices = enumerate([*baskets, (None, guest_codes)])
    return [
        make_raw_row(str(i), code, customer_id=customer)
        for i, (customer, codes) in invoices
        for code in codes
    ]


def compute_expected_buyer_suggestion(baskets, guest_codes):
    """Return the expected buyer, confidence and known-product count, scored per product for one day and country."""
    product_counts = Counter(code for _, codes in baskets for code in codes)
    odds, n_known = {}, {}
    for customer, n_invoices in Counter(customer for customer, _ in baskets).items():
        customer_purchases = Counter(
            code for buyer, codes in baskets if buyer == customer for code in codes
        )
        weights = np.array(
            [
                customer_purchases[code]
                and customer_purchases[code]
                / product_counts[code]
                * product_counts.total()
                for code in guest_codes
            ]
        )
        if weights.any():
            likelihood = np.prod(
                (weights + 100) / (customer_purchases.total() + 100)
            ) ** (1 / np.sqrt(len(guest_codes)))
            odds[customer], n_known[customer] = n_invoices / len(
                baskets
            ) * likelihood, np.count_nonzero(weights)
    best_customer = max(sorted(odds), key=odds.get)
    return (
        best_customer,
        round(float(odds[best_customer] / (sum(odds.values()) + 1)), 4),
        n_known[best_customer],
    )
