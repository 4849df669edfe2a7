"""What jobs shuffle, sort and hold in memory as their input grows. The lines are made up for the tests."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from starmart.incremental.base import INITIAL_LOAD
from starmart.incremental.facts import UpsertedFacts, UpsertReport
from starmart.incremental.staging import StagingLines
from starmart.learning import recommendations
from starmart.operators.audits import reconcile
from starmart.operators.changes import count_changes
from starmart.operators.frames import split_by_candidate_keys
from starmart.operators.staging import prepare_staging_for_storage
from starmart.operators.star import build_star_models
from starmart.operators.statistics import compute_model_sizes
from starmart.plans.publishing import publish
from starmart.plans.runs import run_from_rows
from starmart.plans.warehouse import build_warehouse
from starmart.queries import upkeep
from starmart.queries.catalog import get_query_functions
from starmart.schemas import INPUT_SCHEMAS
from starmart.settings import MAX_BROADCAST_KEYS, TASK_ROWS
from tests.costs import cost_of
from tests.support import (
    bag,
    make_raw_row,
    get_physical_plan,
    make_raw_df,
    write_data_folder,
)

N_LINES = 2000


def make_invoice_lines(n_lines=N_LINES):
    """Build invoice lines with 20 products per invoice and timestamps spread over one hour."""
    return [
        make_raw_row(
            f"N{i // 20}-", f"P{i % 20}", time=f"2020-03-02 09:{i // 20 % 60:02}"
        )
        for i in range(n_lines)
    ]


def test_diff_after_withdrawing_one_row_avoids_full_table_shuffle(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        invoice_lines=[*make_invoice_lines(), make_raw_row(source_file="wrong.csv")],
    )
    changes_df = upkeep.withdraw_day_files(
        spark, data_dir, f"{tmp_path}/w", ["wrong.csv"]
    )
    with cost_of(spark) as cost:
        assert ("fact_order_lines", N_LINES + 1, N_LINES, 1, 0) in bag(changes_df)
    assert cost.shuffled_rows < N_LINES


def test_count_changes_handles_duplicates_and_null_positions(spark):
    before = [
        make_raw_row("1", quantity=None, customer_id=7),
        *[make_raw_row("2", time=None)] * 3,
        make_raw_row("3", time="2020-01-01"),
    ]
    after = [
        make_raw_row("1", quantity=7, customer_id=None),
        make_raw_row("2", time=None),
        make_raw_row("3", time="2020-01-01"),
    ]
    columns = ["quantity", "customer_id", "invoice_date"]
    before, after = (
        make_raw_df(spark, rows).select(*columns) for rows in (before, after)
    )
    assert bag(count_changes(before, after, ["invoice_date"])) == {(5, 3, 3, 1): 1}
    assert bag(count_changes(before, after.filter(F.lit(False)), ["invoice_date"])) == {
        (5, 0, 5, 0): 1
    }


def test_dimension_refresh_does_not_shuffle_compacted_rows(spark, tmp_path):
    rows = [make_raw_row("0", time="2020-01-01"), *make_invoice_lines()]
    batch = [make_raw_row("1", "P3", price="9")]
    warehouse = build_warehouse(make_raw_df(spark, rows), str(tmp_path))
    warehouse.staging.apply(1, make_raw_df(spark, batch))
    assert warehouse.staging.table.compact(max_folders=1)
    with cost_of(spark) as cost:
        refreshed = warehouse.refresh_marts(["dim_customers", "dim_products"])
    rebuilt = build_star_models(make_raw_df(spark, rows + batch))
    assert all(bag(warehouse.read(name)) == bag(rebuilt[name]) for name in refreshed)
    assert cost.shuffled_rows < N_LINES


def test_publish_avoids_sort_and_uses_fewer_bytes_per_fact_than_key_string(
    spark, tmp_path
):
    warehouse = build_warehouse(
        make_raw_df(spark, make_invoice_lines()), f"{tmp_path}/w"
    )
    with cost_of(spark) as cost:
        publish(warehouse, f"{tmp_path}/place")
    assert cost.writing_memory == 0
    assert (
        sum(
            file.stat().st_size
            for file in tmp_path.glob("place/fact_order_lines/*/*.parquet")
        )
        < 32 * N_LINES
    )


def test_upsert_does_not_shuffle_unchanged_facts(small_task_spark, tmp_path):
    small_task_spark.conf.set(TASK_ROWS.name, N_LINES // 4)
    table = UpsertedFacts(small_task_spark, str(tmp_path))
    table.apply(INITIAL_LOAD, make_raw_df(small_task_spark, make_invoice_lines()))
    with cost_of(small_task_spark) as cost:
        table.apply(
            1,
            make_raw_df(
                small_task_spark,
                [make_raw_row("N0-", "P0", quantity=8), make_raw_row("new")],
            ),
        )
    assert table.report(1) == UpsertReport(1, 1)
    assert bag(table.read(), "quantity", "batch_no") == {
        (1, 0): N_LINES - 1,
        (8, 1): 1,
        (1, 1): 1,
    }
    assert cost.shuffled_rows < N_LINES / 4


def test_candidate_split_prunes_rows_when_keys_exceed_broadcast_limit(small_task_spark):
    small_task_spark.conf.set(MAX_BROADCAST_KEYS.name, "25")
    df = small_task_spark.range(N_LINES).select(F.nullif("id", F.lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 100")
    candidates, unmatched = map(bag, split_by_candidate_keys(df, keys_df, ["key"]))
    assert candidates + unmatched == bag(df)
    assert bag(keys_df) <= candidates and candidates.total() < 200


def test_merge_does_not_shuffle_unchanged_rows(small_task_spark, tmp_path):
    table = StagingLines(small_task_spark, str(tmp_path))
    table.apply(
        INITIAL_LOAD,
        make_raw_df(
            small_task_spark,
            [*make_invoice_lines(), make_raw_row(None, None, time=None)],
        ),
    )
    batch = [
        make_raw_row("N0-", "P0", price="1"),
        make_raw_row(None, None, time=None, price="1"),
    ]
    with cost_of(small_task_spark) as cost:
        table.apply(1, make_raw_df(small_task_spark, batch))
    assert bag(table.numbered(), "line_seq") == {(1,): N_LINES + 1, (2,): 2}
    assert cost.shuffled_rows < N_LINES / 4


def test_recommendations_are_aggregated_and_ranked_in_one_shuffle(
    spark, small_task_spark, monkeypatch
):
    rows = [
        make_raw_row(str(i // 4), f"P{i % 23}", customer_id=i // 8) for i in range(600)
    ]
    as_of_date = date(2020, 11, 1)
    original_materialize = recommendations.materialize
    plans = []
    expected = bag(
        recommendations.recommend_products(make_raw_df(spark, rows), as_of_date)
    )

    def materialize_spy(df):
        plans.append(get_physical_plan(df))
        return original_materialize(df)

    monkeypatch.setattr(recommendations, "materialize", materialize_spy)
    assert (
        bag(
            materialize_spy(
                recommendations.recommend_products(
                    make_raw_df(small_task_spark, rows), as_of_date
                )
            )
        )
        == expected
    )
    (ranking_plan,) = (plan for plan in plans if "row_number" in plan)
    assert "partial_sum(votes" in ranking_plan.partition("Exchange")[0]


# Use enough keys that their size dominates the fixed overhead of each shuffle file.
N_KEYS = 20_000


def make_high_cardinality_warehouse(spark, path):
    """Build a warehouse with more keys than the per-task row target, including one key collision and one null key."""
    spark.conf.set(TASK_ROWS.name, N_KEYS // 4)
    rows = [
        *make_invoice_lines(N_KEYS - 1),
        make_raw_row("10", "1A"),
        make_raw_row("101", "A"),
        make_raw_row(None),
    ]
    return build_warehouse(make_raw_df(spark, rows), str(path))


def test_model_sizes_count_keys_without_shuffling_key_strings(spark, tmp_path):
    models = make_high_cardinality_warehouse(spark.newSession(), tmp_path).models()
    with cost_of(spark) as cost:
        sizes = bag(compute_model_sizes(models))
    assert all(
        (name, N_KEYS + 2, N_KEYS) in sizes
        for name in ("stage_lines", "fact_order_lines")
    )
    assert cost.shuffled_bytes < 2 * 24 * N_KEYS


def test_standard_checks_detect_duplicate_key_without_shuffling_all_keys(
    spark, tmp_path
):
    warehouse = make_high_cardinality_warehouse(spark.newSession(), tmp_path)
    with cost_of(spark) as cost:
        report = warehouse.test().report
    assert ("order_line_id", "unique", 1) in bag(
        report, "column_name", "test_kind", "failures"
    )
    assert cost.shuffled_bytes < 24 * N_KEYS


def test_large_load_keeps_partition_sizes_bounded(small_task_spark):
    staging_df = prepare_staging_for_storage(
        make_raw_df(small_task_spark, make_invoice_lines()), by_time=True
    )
    partition_sizes = bag(staging_df.withColumn("task", F.spark_partition_id()), "task")
    assert partition_sizes.total() == N_LINES
    assert max(partition_sizes.values()) <= 2 * TASK_ROWS.of(small_task_spark)


def test_run_metrics_count_keys_without_shuffling_key_strings(spark, tmp_path):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.name, N_KEYS // 4)
    run = run_from_rows(make_raw_df(session, make_invoice_lines(N_KEYS)), str(tmp_path))
    with cost_of(spark) as cost:
        assert upkeep._get_run_metrics(run)["n_keys"] == N_KEYS
    assert cost.shuffled_bytes < 24 * N_KEYS


def test_reconcile_shuffles_only_candidate_duplicates(spark):
    session = spark.newSession()
    session.conf.set(TASK_ROWS.name, N_KEYS // 4)
    rows = [*make_invoice_lines(N_KEYS), *[make_raw_row(None, customer_id=None)] * 3]
    raw_df = make_raw_df(session, rows).withColumn(
        "description", F.md5(F.concat("invoice_no", "stock_code"))
    )
    with cost_of(spark) as cost:
        monthly_df = reconcile(
            raw_df, raw_df.withColumn("line_amount", F.col("unit_price"))
        )
        assert bag(monthly_df, "n_raw", "n_duplicates", "duplicate_amount") == {
            (N_KEYS + 3, 2, 5): 1
        }
    assert cost.shuffled_bytes < 24 * N_KEYS


def test_uniqueness_rules_are_exact_with_bounded_shuffle_at_high_and_low_cardinality(
    spark, tmp_path
):
    warehouse = make_high_cardinality_warehouse(spark.newSession(), tmp_path)
    columns = ["order_line_id", "stock_code"]
    rules = [
        (rule_id, "stage_lines", column, "unique", None, None, False)
        for rule_id, column in enumerate(columns)
    ]
    with cost_of(spark) as cost:
        result = warehouse.test_declared(
            warehouse.spark.createDataFrame(rules, INPUT_SCHEMAS["quality_rules"])
        )
    assert bag(result.report, "rule_id", "failures") == {(0, 1): 1, (1, 21): 1}
    assert cost.shuffled_bytes < 24 * N_KEYS


@pytest.fixture(scope="module")
def many_lines_data(tmp_path_factory):
    incoming_rows = [
        make_raw_row("N0-", "P0", price="1", batch_no=1),
        *(make_raw_row(str(i), batch_no=1) for i in range(30)),
    ]
    existing_rows = [*make_invoice_lines(), *make_invoice_lines(5)]
    return write_data_folder(
        tmp_path_factory.mktemp("many"),
        invoice_lines=existing_rows,
        incoming_lines=incoming_rows,
    )


def test_large_batch_does_not_renumber_all_existing_rows(
    small_task_spark, many_lines_data
):
    small_task_spark.conf.set(MAX_BROADCAST_KEYS.name, "10")
    with cost_of(small_task_spark) as cost:
        changed_keys_df = get_query_functions()["shifted_line_keys"](
            small_task_spark, many_lines_data
        )
        assert bag(changed_keys_df, "invoice_no", "stock_code") == {("N0-", "P0"): 1}
    assert cost.shuffled_rows < N_LINES / 4


REPORTS_ON_DISTINCT_LINES = [
    "column_profile",
    "daily_volume_anomalies",
    "dim_products",
    "run_statistics",
    "fiscal_holiday_revenue",
    "product_abc_classes",
    "product_return_rates",
]


@pytest.mark.parametrize("name", REPORTS_ON_DISTINCT_LINES)
def test_deduplication_keeps_partition_sizes_bounded(
    spark, small_task_spark, many_lines_data, monkeypatch, name
):
    query = get_query_functions()[name]
    df_class = type(spark.range(0))
    partition_sizes = []
    expected = bag(query(spark, many_lines_data))
    original_distinct = df_class.distinct

    def distinct_spy(df):
        if {"description", "quantity"} <= set(df.columns):
            partition_sizes.extend(bag(df.select(F.spark_partition_id())).values())
        return original_distinct(df)

    monkeypatch.setattr(df_class, "distinct", distinct_spy)
    assert bag(query(small_task_spark, many_lines_data)) == expected
    assert max(partition_sizes) <= 3 * TASK_ROWS.of(small_task_spark)
