from collections import Counter
from math import log
from random import Random

import pytest
from pyspark.sql import functions as F

from starmart.llm.lookups import MAX_BROADCAST_ROWS
from starmart.llm.mixing import MixingTarget, mix_sources, plan_mixture
from starmart.llm.queries import source_mixture
from tests.llm.support import make_df
from tests.support import bag, to_records

SOURCE_SIZES = {"hot": 900, "middle": 200, "small": 60, None: 40}


def corpus(spark):
    rng = Random(1)
    sources = [source for source, n_docs in SOURCE_SIZES.items() for _ in range(n_docs)]
    rows = [
        (doc_id, source, rng.randint(1, 40)) for doc_id, source in enumerate(sources)
    ]
    return make_df(spark, rows, "doc_id long, source string, size long")


def tokens_by_source(rows):
    totals = Counter()
    for row in rows:
        totals[row["source"]] += row["size"]
    return totals


@pytest.fixture(scope="module")
def mixture(spark):
    return plan_mixture(
        corpus(spark), MixingTarget(entropy=0.9, max_epochs=10), F.col("size")
    )


def test_weights_are_temperature_scaled_and_meet_target_entropy(spark, mixture):
    scaled_counts = {
        source: n**mixture.exponent
        for source, n in tokens_by_source(to_records(corpus(spark))).items()
    }
    weights = dict(mixture.sources.select("source", "weight").collect())
    assert weights == pytest.approx(
        {
            source: value / sum(scaled_counts.values())
            for source, value in scaled_counts.items()
        }
    )
    assert -sum(weight * log(weight) for weight in weights.values()) / log(
        len(SOURCE_SIZES)
    ) == pytest.approx(0.9, abs=1e-6)


def test_sampling_fills_budgets_by_epoch_and_interleaves_sources_evenly(spark, mixture):
    sampled_rows = to_records(mixture.draw(corpus(spark)))
    budgets = dict(mixture.sources.select("source", "budget").collect())
    assert tokens_by_source(sampled_rows) == pytest.approx(budgets, abs=20)
    first_half = tokens_by_source(row for row in sampled_rows if row["position"] < 0.5)
    assert first_half == pytest.approx(
        {source: budget / 2 for source, budget in budgets.items()}, rel=0.15
    )
    assert len({(row["doc_id"], row["epoch"]) for row in sampled_rows}) == len(
        sampled_rows
    )
    doc_counts = Counter(
        row["doc_id"] for row in sampled_rows if row["source"] == "small"
    )
    assert (
        len(doc_counts) == SOURCE_SIZES["small"]
        and 1 < max(doc_counts.values()) <= min(doc_counts.values()) + 1
    )

    def get_doc_order(epoch):
        epoch_rows = [
            row
            for row in sampled_rows
            if (row["source"], row["epoch"]) == ("small", epoch)
        ]
        return [
            row["doc_id"]
            for row in sorted(
                epoch_rows, key=lambda row: (row["position"], row["doc_id"])
            )
        ]

    assert get_doc_order(0) != get_doc_order(1) and sorted(get_doc_order(0)) == sorted(
        get_doc_order(1)
    )


def test_sampling_is_independent_of_partitioning_and_join_strategy(
    spark, shuffling_spark, mixture
):
    docs_df = corpus(shuffling_spark).repartition(3)
    sampled_df = mix_sources(
        docs_df, MixingTarget(entropy=0.9, max_epochs=10), F.col("size")
    )
    assert bag(sampled_df) == bag(mixture.draw(corpus(spark)))


def test_sampling_avoids_shuffle_when_schedule_exceeds_broadcast_limit(spark, mixture):
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS.name, len(SOURCE_SIZES))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    mixture_plan = plan_mixture(
        corpus(session), MixingTarget(entropy=0.9, max_epochs=10), F.col("size")
    )
    sampled_df = mixture_plan.draw(corpus(session), adding=["epoch"])
    assert mixture_plan.n_visits > len(SOURCE_SIZES)
    assert (
        "hashpartitioning"
        not in sampled_df._jdf.queryExecution().executedPlan().toString()
    )
    assert bag(sampled_df) == bag(mixture.draw(corpus(spark)), *sampled_df.columns)


def test_max_epochs_takes_precedence_over_target_entropy(spark):
    capped_mixture = plan_mixture(
        corpus(spark), MixingTarget(entropy=1, max_epochs=2), F.col("size")
    )
    assert (
        max(row.budget / row.n_tokens for row in capped_mixture.sources.collect()) == 2
    )
    assert max(bag(capped_mixture.draw(corpus(spark)), "doc_id").values()) == 2


def test_edge_case_rows_from_single_source_are_each_sampled_once(spark):
    rows = [(1, None, None, "a", "b")] * 2 + [
        (None, None, "", None, None),
        (2, None, "w " * 90_000, "", ""),
    ]
    docs_df = make_df(
        spark,
        rows,
        "doc_id long, source string, text string, visit string, epoch string",
    )
    sampled_df = mix_sources(docs_df)
    assert bag(sampled_df, "doc_id", "visit", "epoch", "weight") == Counter(
        (row[0], row[3], 0, 1.0) for row in rows
    )
    assert mix_sources(docs_df.limit(0)).count() == 0


def test_rejects_budget_exceeding_max_epochs():
    with pytest.raises(ValueError, match="max_epochs"):
        MixingTarget(max_epochs=1, budget_share=2)


def test_source_mixture_query_token_shares_match_weights(spark, medium_data):
    sources = (
        source_mixture(spark, medium_data)
        .groupBy("source", "weight")
        .agg(F.sum("n_tokens").alias("n"))
        .collect()
    )
    total = sum(row.n for row in sources)
    assert [row.n / total for row in sources] == pytest.approx(
        [row.weight for row in sources], abs=0.01
    )
