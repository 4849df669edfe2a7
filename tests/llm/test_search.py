from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.queries import NEAREST_VECTORS_SQL, nearest_vectors
from starmart.llm.search import TilingConfig, to_fixed_point, search_top_k
from tests.llm.support import run_duckdb_query, make_df
from tests.support import bag

INTEGER_EMBEDDING_SCHEMA = "vec_id long, embedding array<long>"


def search_brute_force(queries, candidates, k):
    results = []
    for query_id, query in queries:
        scores = [
            (sum(x * y for x, y in zip(query, vector)), vec_id)
            for vec_id, vector in candidates
        ]
        ranked = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for score, vec_id in scores
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sorted(results)


@pytest.mark.parametrize(
    "tiling", [TilingConfig(), TilingConfig(block_rows=8, shard_rows=25, fan_in=3)]
)
def test_top_k_matches_brute_force_with_ties_and_skew(spark, tiling):
    rng = Random(1)
    rows = [
        (n - 20, [1, 1, 1] if n % 3 == 0 else [rng.randint(-2, 2) for _ in range(3)])
        for n in range(200)
    ]
    result_df = search_top_k(
        make_df(spark, rows[::10], INTEGER_EMBEDDING_SCHEMA),
        make_df(spark, rows, INTEGER_EMBEDDING_SCHEMA),
        10,
        tiling=tiling,
    )
    assert sorted(result_df.collect()) == search_brute_force(rows[::10], rows, 10)


def test_top_k_is_exact_for_large_and_ragged_vectors_and_skips_invalid_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 1]),
        (2, [2**30 + 1, 2]),
        (3, [-(2**62), 5]),
        (4, [3]),
        (5, []),
        (6, [1, 2, 3]),
    ]
    invalid_rows = [
        (None, [1, 1]),
        (7, None),
        (8, [1, None]),
        (1, [2**30 + 1, 1]),
        (6, [9, 9, 9]),
    ]
    df = make_df(spark, valid_rows + invalid_rows, INTEGER_EMBEDDING_SCHEMA).withColumn(
        "shard", F.lit("mine")
    )
    assert sorted(
        search_top_k(df, df, tiling=TilingConfig(3, 2)).collect()
    ) == search_brute_force(valid_rows, valid_rows, 10)


def test_top_k_supports_float_vectors_and_self_matches(spark):
    df = make_df(
        spark,
        [(1, [1.0, 0.5]), (2, [0.25, -1.0])],
        "vec_id int, embedding array<float>",
    )
    assert sorted(search_top_k(df, df, 1, skip_own=False).collect()) == [
        (1, 1, 1, 1.25),
        (2, 1, 2, 1.0625),
    ]


def test_empty_queries_or_candidates_return_no_rows(spark):
    single_df = make_df(spark, [(1, [1])], INTEGER_EMBEDDING_SCHEMA)
    empty_df = make_df(spark, [], INTEGER_EMBEDDING_SCHEMA)
    assert [
        search_top_k(*inputs).count()
        for inputs in (
            (single_df, empty_df),
            (empty_df, single_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]


def test_fixed_point_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = make_df(
        spark,
        [([0.5, -0.0001, 3e38, float("nan"), float("-inf"), None],)],
        "x array<float>",
    )
    assert df.select(to_fixed_point(F.col("x"), 1024)).first()[0] == [
        512,
        -1,
        2**63 - 1,
        None,
        None,
        None,
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, small_data):
    assert bag(nearest_vectors(spark, small_data)) == bag(
        run_duckdb_query(small_data, "embeddings", NEAREST_VECTORS_SQL)
    )
