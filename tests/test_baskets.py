"""Test market basket analysis and product code families against brute-force results."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from starmart.operators.baskets import Baskets
from starmart.operators.families import find_product_code_families
from starmart.sources.inputs import create_report_df
from starmart.sources.scratch import materialize
from tests.support import bag, make_raw_row, make_raw_df

STOCK_CODES = [f"P{number:03d}" for number in range(120)]


def generate_random_baskets(large_sizes):
    rng = random.Random(0)
    small_baskets = [
        set(rng.choices(STOCK_CODES[:30], range(30, 0, -1), k=rng.randint(1, 8)))
        for _ in range(150)
    ]
    return [
        *small_baskets,
        *[set(STOCK_CODES[40:45])] * 5,
        *(set(rng.sample(STOCK_CODES, size)) for size in large_sizes),
    ]


def make_baskets(spark, baskets, tile_size):
    items = [
        {"basket": str(basket_id), "stock_code": code}
        for basket_id, basket in enumerate(baskets)
        for code in basket
    ]
    return Baskets(
        create_report_df(spark, items, "basket string, stock_code string"), tile_size
    )


def count_itemsets(baskets, size):
    return Counter(
        itemset for basket in baskets for itemset in combinations(sorted(basket), size)
    )


@pytest.mark.parametrize(
    ("session", "large_sizes", "tile_size"),
    [
        ("spark", [], 512),
        ("spark", [30, 35], 4),
        ("spark", [120, 30], 8),
        ("cramped_spark", [100, 90, 90, 80, 20], 6),
    ],
    ids=["small baskets", "tiles", "one giant", "pairs that only giants hold"],
)
def test_pair_counts_match_brute_force(request, session, large_sizes, tile_size):
    baskets = generate_random_baskets(large_sizes)
    item_counts = Counter(code for basket in baskets for code in basket)
    assert bag(
        make_baskets(request.getfixturevalue(session), baskets, tile_size).pairs(3)
    ) == {
        (
            a,
            b,
            n,
            item_counts[a],
            item_counts[b],
            round(n * len(baskets) / (item_counts[a] * item_counts[b]), 9),
        ): 1
        for (a, b), n in count_itemsets(baskets, 2).items()
        if n >= 3
    }


@pytest.mark.parametrize("min_confidence", [0, 0.3])
def test_infrequent_pairs_outside_oversized_baskets_are_not_materialized(
    spark, monkeypatch, min_confidence
):
    materialized_counts = []

    def materialize_spy(df):
        result = materialize(df)
        if "n_both" in df.columns:
            materialized_counts.append(result.count())
        return result

    monkeypatch.setattr("starmart.operators.baskets.materialize", materialize_spy)
    baskets = generate_random_baskets([]) + [set(STOCK_CODES[50:])] * 5
    item_counts = Counter(code for basket in baskets for code in basket)
    pair_counts = count_itemsets(baskets, 2).items()
    expected = {
        (a, b, n): 1
        for (a, b), n in pair_counts
        if n >= max(5, min_confidence * min(item_counts[a], item_counts[b]))
    }
    assert (
        bag(
            make_baskets(spark, baskets, 8).pairs(5, min_confidence),
            "stock_code_a",
            "stock_code_b",
            "n_both",
        )
        == expected
    )
    assert materialized_counts == [len(expected)]


def test_frequent_itemset_counts_match_brute_force(spark):
    baskets = generate_random_baskets([60, 25])
    itemsets_df = make_baskets(spark, baskets, tile_size=8).frequent_sets(
        min_share=Fraction(3, len(baskets)), min_baskets=2
    )
    assert bag(itemsets_df) == {
        (itemset, size, n): 1
        for size in (2, 3, 4)
        for itemset, n in count_itemsets(baskets, size).items()
        if n >= 3
    }


def test_code_family_includes_transitively_linked_codes(spark):
    chain = random.Random(0).sample(STOCK_CODES, 100)
    rows = [
        make_raw_row("1", code, description=f" LINK {i + offset}")
        for i, code in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [
        make_raw_row("1", code, description=text)
        for code in ("X", "Y")
        for text in (None, " ")
    ]
    rows += [
        make_raw_row("C1", "X", description="LINK 1"),
        make_raw_row("1", "Y", price="0", description="LINK 1"),
    ]
    expected = {(code, min(chain), 100) for code in chain} | {
        ("X", "X", 1),
        ("Y", "Y", 1),
    }
    assert bag(find_product_code_families(make_raw_df(spark, rows))) == Counter(
        expected
    )
