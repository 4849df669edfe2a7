"""Declarative data quality tests: not-null, uniqueness and referential integrity between models."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.lines import all_not_null
from starmart.operators.frames import union_by_name
from starmart.operators.repeats import find_duplicate_values
from starmart.operators.skew import Groups
from starmart.operators.star import FACT, MARTS, MODEL_KEYS, STAGED, Models
from starmart.schemas import REQUIRED_COLUMNS

NOT_NULL = "not_null"
UNIQUE = "unique"
RELATIONSHIPS = "relationships"


@dataclass(frozen=True)
class QualityRule:
    """A data quality test on a single column.

    ``not_null`` fails for each row with a null, ``unique`` for each duplicated value, and ``relationships`` for each
    row whose value is missing from the parent column. The last two ignore nulls.
    """

    model_name: str
    column_name: str
    test_kind: str
    parent_model: str | None = None
    parent_column: str | None = None
    skip_cancellations: bool = False

    def can_run_on(self, models: Models) -> bool:
        """Return whether the test kind is supported, the required columns exist and related columns match in type."""

        def get_column_type(model: str | None, column: str | None) -> str | None:
            return dict(models[model].dtypes).get(column) if model in models else None

        column_type = get_column_type(self.model_name, self.column_name)
        if not column_type or (
            self.skip_cancellations
            and not get_column_type(self.model_name, "is_cancellation")
        ):
            return False
        if self.test_kind == RELATIONSHIPS:
            return column_type == get_column_type(self.parent_model, self.parent_column)
        return self.test_kind in (NOT_NULL, UNIQUE)

    def covers_row(self) -> Column:
        return ~F.col("is_cancellation") if self.skip_cancellations else F.lit(True)


STANDARD_RULES = (
    *(
        QualityRule(STAGED, column, NOT_NULL)
        for column in ("order_line_id", *REQUIRED_COLUMNS)
    ),
    *(
        QualityRule(mart, MODEL_KEYS[mart], kind)
        for mart in MARTS
        for kind in (NOT_NULL, UNIQUE)
    ),
    *(
        QualityRule(FACT, column, NOT_NULL)
        for column in ("customer_id", "stock_code", "date_day")
    ),
    QualityRule(FACT, "customer_id", RELATIONSHIPS, "dim_customers", "customer_id"),
    # The product dimension contains only sold products, so a cancellation may legitimately have no match.
    QualityRule(
        FACT,
        "stock_code",
        RELATIONSHIPS,
        "dim_products",
        "stock_code",
        skip_cancellations=True,
    ),
    QualityRule(FACT, "date_day", RELATIONSHIPS, "dim_date", "date_day"),
)


def count_failures(
    models: Models, rules: Iterable[QualityRule]
) -> dict[QualityRule, int | None]:
    """Return the failure count for each rule, or ``None`` for a rule that cannot run.

    All rules are evaluated in one query. A model's not-null rules share one scan, as do its relationship rules. The
    latter need no join: values are aggregated before the shuffle, so hot keys and large parent tables are safe.
    """
    failures = {rule: 0 if rule.can_run_on(models) else None for rule in rules}
    runnable_rules = dict(
        enumerate(rule for rule, count in failures.items() if count is not None)
    )
    not_null_rules, unique_rules, relationship_rules = (
        {
            rule_no: rule
            for rule_no, rule in runnable_rules.items()
            if rule.test_kind == kind
        }
        for kind in (NOT_NULL, UNIQUE, RELATIONSHIPS)
    )
    count_dfs = _count_null_failures(models, not_null_rules) + _count_orphan_failures(
        models, relationship_rules
    )
    count_dfs += [
        get_failing_rows(models, rule).select(
            F.lit(rule_no).alias("rule_no"), F.lit(1).alias("failures")
        )
        for rule_no, rule in unique_rules.items()
    ]
    if count_dfs:
        failures |= {
            runnable_rules[rule_no]: count
            for rule_no, count in union_by_name(count_dfs)
            .groupBy("rule_no")
            .sum("failures")
            .collect()
        }
    return failures


def get_failing_rows(models: Models, rule: QualityRule) -> DataFrame:
    """Return the rows that violate a rule or, for ``unique``, each duplicated value with its ``n_rows``."""
    df = models[rule.model_name].filter(rule.covers_row())
    column = rule.column_name
    if rule.test_kind == NOT_NULL:
        return df.filter(F.isnull(column))
    if rule.test_kind == UNIQUE:
        return find_duplicate_values(df.filter(all_not_null(column)), [column])
    if rule.test_kind == RELATIONSHIPS:
        parent_keys = (
            models[rule.parent_model]
            .select(F.col(rule.parent_column).alias(column))
            .distinct()
        )
        return Groups.measure(df, [column]).lookup(
            df.filter(all_not_null(column)), parent_keys, "left_anti"
        )
    raise ValueError(f"unknown kind of test: {rule.test_kind}")


def _count_null_failures(
    models: Models, rules: dict[int, QualityRule]
) -> list[DataFrame]:
    """Return (rule_no, failures) for the not-null rules, using one aggregation per model."""
    counts_by_model = defaultdict(list)
    for rule_no, rule in rules.items():
        null_count = F.count_if(rule.covers_row() & F.isnull(rule.column_name))
        counts_by_model[rule.model_name].append(
            F.struct(F.lit(rule_no).alias("rule_no"), null_count.alias("failures"))
        )
    return [
        models[name].agg(F.array(*structs).alias("counts")).select(F.inline("counts"))
        for name, structs in counts_by_model.items()
    ]


def _count_orphan_failures(
    models: Models, rules: dict[int, QualityRule]
) -> list[DataFrame]:
    """Return (rule_no, failures) for each orphaned foreign key value, scanning each child model once."""
    foreign_keys_by_model = defaultdict(dict)
    key_dfs = []
    for rule_no, rule in rules.items():
        foreign_keys_by_model[rule.model_name][str(rule_no)] = F.when(
            rule.covers_row(), F.col(rule.column_name)
        )
        parent_key = F.col(rule.parent_column).cast("string").alias("value")
        parent_df = models[rule.parent_model]
        key_dfs.append(
            parent_df.select(
                F.lit(rule_no).alias("rule_no"), parent_key, F.lit(1).alias("in_parent")
            )
        )
    for name, foreign_keys in foreign_keys_by_model.items():
        child_df = models[name].select(
            *(value.alias(rule_col) for rule_col, value in foreign_keys.items())
        )
        key_counts = child_df.groupingSets(
            [[rule_col] for rule_col in foreign_keys], *foreign_keys
        ).agg(F.count("*").alias("failures"))
        rule_no = F.coalesce(
            *(
                F.when(all_not_null(rule_col), int(rule_col))
                for rule_col in foreign_keys
            )
        ).alias("rule_no")
        value = F.coalesce(
            *(F.col(rule_col).cast("string") for rule_col in foreign_keys)
        ).alias("value")
        key_dfs.append(key_counts.select(rule_no, value, "failures"))
    if not key_dfs:
        return []
    totals = F.sum("failures").alias("failures"), F.count("in_parent").alias(
        "n_parents"
    )
    return [
        union_by_name(key_dfs)
        .filter(all_not_null("value"))
        .groupBy("rule_no", "value")
        .agg(*totals)
        .filter("n_parents = 0")
    ]
