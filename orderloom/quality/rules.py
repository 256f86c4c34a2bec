"""Named validation rules, with helpers to count violations and flag invalid rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import join_lookup
from orderloom.sources.scratch import materialize


@dataclass(frozen=True)
class UniqueKeyRule:
    """Uniqueness constraint, violated by every row whose non-null ``key`` is duplicated."""

    key: str


# A rule is a ``UniqueKeyRule`` or a predicate (SQL string or Column) that is true for invalid rows.
Rules = Mapping[str, Column | str | UniqueKeyRule]

ORDER_RULES: Rules = {
    "missing_order_id": "order_id IS NULL",
    "repeated_order_id": UniqueKeyRule("order_id"),
    "missing_order_date": "order_date IS NULL",
    "bad_quantity": "quantity IS NULL OR quantity <= 0",
    "bad_price": "price IS NULL OR price <= 0",
    "blank_text": " OR ".join(
        f"{name} IS NULL OR trim({name}) = ''"
        for name in ("product_name", "category", "country")
    ),
}


def quality_report(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Return one row per rule with the count and share of rows that violate it.

    All predicates are counted in one pass without a shuffle. A ``UniqueKeyRule`` shuffles only
    its per-key counts.
    """
    if not rules:
        raise ValueError("give at least one rule")
    count_exprs = {
        name: F.count_if(_rule_condition(rule))
        for name, rule in rules.items()
        if not isinstance(rule, UniqueKeyRule)
    }
    results = [_count_violations(df, count_exprs, F.count("*"))] if count_exprs else []
    for name, rule in rules.items():
        if isinstance(rule, UniqueKeyRule):
            violations = {name: F.sum(F.when(_is_duplicate(rule), F.col("count")))}
            results.append(
                _count_violations(
                    df.groupBy(rule.key).count(), violations, F.sum("count")
                )
            )
    report = reduce(DataFrame.union, results).fillna(0)
    return report.withColumn(
        "violation_share", F.try_divide("num_violations", "num_rows")
    )


def with_failed_rules(df: DataFrame, rules: Rules = ORDER_RULES) -> DataFrame:
    """Add ``failed_rules``: the comma-separated names of violated rules, or null if all pass."""
    failure_exprs, flag_cols = [], []
    flagged = df
    for name, rule in rules.items():
        if isinstance(rule, UniqueKeyRule):
            flag_col = f"_repeated_{len(flag_cols)}"
            duplicate_keys = df.groupBy(rule.key).count().where(_is_duplicate(rule))
            lookup = materialize(
                duplicate_keys.select(rule.key, F.lit(True).alias(flag_col))
            )
            flagged = join_lookup(flagged, lookup, [rule.key])
            failure_exprs.append(F.when(F.col(flag_col), name))
            flag_cols.append(flag_col)
        else:
            failure_exprs.append(F.when(_rule_condition(rule), name))
    failed_rules = F.nullif(F.concat_ws(",", *failure_exprs), F.lit(""))
    return flagged.withColumn("failed_rules", failed_rules).drop(*flag_cols)


def _rule_condition(rule: Column | str) -> Column:
    return F.expr(rule) if isinstance(rule, str) else rule


def _is_duplicate(rule: UniqueKeyRule) -> Column:
    return F.isnotnull(rule.key) & (F.col("count") > 1)


def _count_violations(
    df: DataFrame, violations: Mapping[str, Column], num_rows: Column
) -> DataFrame:
    entries = (
        F.struct(F.lit(name).alias("rule"), count.alias("num_violations"))
        for name, count in violations.items()
    )
    counts = df.agg(F.array(*entries).alias("entries"), num_rows.alias("num_rows"))
    return counts.select(F.inline("entries"), "num_rows")
