"""Hot keys are spread over tasks, and the results stay those of a plain window or join."""

import random
from dataclasses import replace
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from starmart.operators.frames import prefilter_by_keys
from starmart.operators.skew import (
    MAX_BLOCKS,
    Groups,
    Span,
    running_count,
    running_max,
    running_min,
    running_sum,
)
from starmart.operators.staging import staging_lines
from starmart.sources.inputs import create_report_df
from tests.support import bag, make_raw_row, get_physical_plan, make_raw_df, to_records

SLICES = {
    Span.BEFORE: lambda index: slice(index),
    Span.UP_TO: lambda index: slice(index + 1),
    Span.AFTER: lambda index: slice(index + 1, None),
    Span.FROM: lambda index: slice(index, None),
    Span.ALL: lambda index: slice(None),
}
AGGREGATES = {running_sum: sum, running_min: min, running_max: max}


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(0)
    keys = ["hot"] * 150 + [None] * 80 + [f"cold {number // 2}" for number in range(70)]
    places = [None, *rng.sample(range(1000), len(keys) - 1)]
    return [
        {"key": k, "place": p, "value": rng.choice([None, *range(-5, 5)])}
        for k, p in zip(keys, places)
    ]


@pytest.fixture(scope="module")
def frame(cramped_spark, rows):
    return create_report_df(
        cramped_spark, rows, "key string, place bigint, value bigint"
    )


@pytest.fixture(scope="module")
def uncoalesced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def largest_partition_share(frame, computed):
    sizes = [
        size
        for _, size in frame.groupBy(F.spark_partition_id())
        .agg(F.count_if(F.col(computed) >= 0))
        .collect()
    ]
    return max(sizes) / sum(sizes)


def test_several_groupings_are_measured_together_as_they_are_alone(frame):
    groupings = [["key"], ["place"], ["key", "value"], []]
    together = Groups.measure_each(frame, *groupings)
    assert [len(together[place].oversized) for place in (0, 1, 3)] == [2, 0, 1]
    for groups, keys in zip(together, groupings):
        alone = Groups.measure(frame, keys)
        assert (
            set(groups.oversized) == set(alone.oversized)
            and replace(groups, oversized=alone.oversized) == alone
        )


@pytest.mark.parametrize(
    "keys, also_by, nulls_last",
    [(["key"], [], False), ([], [], False), ([], ["key"], True)],
)
def test_scan_in_blocks_equals_a_scan_row_by_row(
    frame, rows, keys, also_by, nulls_last
):
    cases = {
        f"{plain.__name__}_{span.name}": (make, span)
        for make, plain in AGGREGATES.items()
        for span in Span
    }
    groups = Groups.measure(frame, keys)
    assert groups.oversized
    columns = {name: make(F.col("value"), span) for name, (make, span) in cases.items()}
    scanned = {
        row["place"]: row
        for row in to_records(
            groups.scan(frame, ["place"], also_by, nulls_last, **columns)
        )
    }
    assert len(scanned) == len(rows)

    def group_of(row):
        return [str(row[name]) for name in keys + also_by]

    in_order = sorted(
        rows,
        key=lambda row: (
            group_of(row),
            (row["place"] is None) == nulls_last,
            row["place"],
        ),
    )
    for group in (list(members) for _, members in groupby(in_order, group_of)):
        for index, row in enumerate(group):
            for name, (make, span) in cases.items():
                values = [
                    other["value"]
                    for other in group[SLICES[span](index)]
                    if other["value"] is not None
                ]
                assert scanned[row["place"]][name] == (
                    AGGREGATES[make](values) if values else None
                )


def test_plan_stays_small_for_the_largest_possible_group(frame, rows):
    groups = replace(Groups.measure(frame, ["key"]), blocks_in_largest=MAX_BLOCKS)
    scanned = groups.scan(frame, ["place"], number=running_count()).filter("number > 0")
    assert len(get_physical_plan(scanned)) < 50_000
    assert scanned.count() == len(rows)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_equals_a_plain_join(cramped_spark, frame, how):
    entries = [
        {"key": key, "label": label}
        for label, key in enumerate(["hot", "hot", "cold 3", "unused", None])
    ]
    table = create_report_df(cramped_spark, entries, "key string, label bigint")
    assert bag(Groups.measure(frame, ["key"]).lookup(frame, table, how)) == bag(
        frame.join(table, "key", how)
    )


def test_key_with_half_of_all_rows_does_not_end_up_in_one_task(uncoalesced):
    rows = uncoalesced.range(600_000).withColumn(
        "key", F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997)
    )
    groups = Groups.measure(rows, ["key"])
    assert len(groups.oversized) == 1
    assert (
        largest_partition_share(
            groups.scan(rows, ["id"], number=running_count()), "number"
        )
        < 0.25
    )
    table = uncoalesced.range(997).selectExpr("id AS key", "id AS label")
    assert largest_partition_share(groups.lookup(rows, table), "label") < 0.25


def test_copies_of_one_row_are_spread_in_a_lookup(uncoalesced):
    key = F.when(F.col("id") % 2 == 0, 0).otherwise(F.col("id") % 997)
    rows = uncoalesced.range(600_000, numPartitions=8).select(key.alias("key"))
    table = uncoalesced.range(997).selectExpr("id AS key", "id AS label")
    assert (
        largest_partition_share(
            Groups.measure(rows, ["key"]).lookup(rows, table), "label"
        )
        < 0.25
    )


def test_ordinary_lines_are_staged_in_one_shuffle(uncoalesced):
    assert (
        get_physical_plan(
            staging_lines(
                make_raw_df(uncoalesced, [make_raw_row("1"), make_raw_row("2")])
            )
        ).count("Exchange")
        == 1
    )


def test_narrowing_broadcasts_only_a_counted_number_of_keys(spark, cramped_spark, rows):
    def keys_left(session):
        frame = create_report_df(
            session, rows, "key string, place bigint, value bigint"
        )
        return {
            key
            for (key,) in bag(
                prefilter_by_keys(
                    frame, frame.filter("key IS NULL OR key = 'cold 3'"), ["key"]
                ),
                "key",
            )
        }

    assert keys_left(spark) == {None, "cold 3"}
    assert keys_left(cramped_spark) == {row["key"] for row in rows}
