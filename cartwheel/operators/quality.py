"""Declarative data-quality rules evaluated as one distributed aggregate.

A rule names a column and a check: ``not_null``, ``in_set``, ``in_range`` or
``fresh``.  A suite of rules is evaluated in a single pass over the data:
every rule contributes two conditional counts to one ``agg``, and the
resulting single row is turned into one row per rule.  Nothing but that
summary row reaches the driver.

Counting follows the usual expectation semantics: ``element_count`` is all
rows, ``missing_count`` the NULL rows (a NaN number counts as NULL), and
``unexpected_count`` the violating rows.  Only ``not_null`` counts NULLs as
violations; the other rules skip them.  Bounds are inclusive and no rule
has a tolerance, so a rule passes exactly when nothing violates it.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import dataclass
from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cartwheel.functions import columns as C

log = logging.getLogger(__name__)

RULE_TYPES = ("not_null", "in_set", "in_range", "fresh")

# Allowed values of the two categorical event columns.
EVENT_TYPES = ["page_view", "add_to_cart", "purchase", "search", "ad_click"]
DEVICE_TYPES = ["mobile", "desktop", "tablet"]

# Earliest event time the freshness rule accepts by default.
FRESHNESS_FLOOR = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

@dataclass(frozen=True)
class Rule:
    rule_type: str
    column: str
    value_set: tuple | None = None
    min_value: float | None = None
    max_value: float | None = None
    min_time: dt.datetime | None = None

    def __post_init__(self):
        if self.rule_type not in RULE_TYPES:
            raise ValueError(f"unknown rule type {self.rule_type!r}")

    @property
    def label(self) -> str:
        return f"{self.rule_type}:{self.column}"


def default_suite() -> list[Rule]:
    """The eight default event rules."""
    return [
        Rule("not_null", "event_id"),
        Rule("not_null", "user_id"),
        Rule("not_null", "timestamp"),
        Rule("in_set", "event_type", value_set=tuple(EVENT_TYPES)),
        Rule("in_range", "price", min_value=0, max_value=10000),
        Rule("in_range", "revenue", min_value=0),
        Rule("in_set", "device_type", value_set=tuple(DEVICE_TYPES)),
        Rule("fresh", "timestamp", min_time=FRESHNESS_FLOOR),
    ]


def _field_type(df: DataFrame, column: str) -> T.DataType:
    return df.schema[column].dataType


def missing(df: DataFrame, column: str) -> Column:
    """NULL, or NaN for a floating-point column."""
    c = F.col(column)
    if isinstance(_field_type(df, column), (T.DoubleType, T.FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def unexpected(df: DataFrame, rule: Rule) -> Column:
    """The violation condition of a rule, on rows where the column has a value.

    A text column checked by ``in_range`` is read as a number and a text
    column checked by ``fresh`` as ISO-8601 time; text that does not convert
    is a violation.
    """
    c = F.col(rule.column)
    kind = _field_type(df, rule.column)
    present = ~missing(df, rule.column)
    if rule.rule_type == "not_null":
        return ~present
    if rule.rule_type == "in_set":
        allowed = [F.lit(v) for v in (rule.value_set or ()) if v is not None]
        return present & ~c.isin(*allowed) if allowed else present
    if rule.rule_type == "in_range":
        value = C.number_of_text(c) if isinstance(kind, T.StringType) else c
        broken = value.isNull()
        if rule.min_value is not None:
            broken = broken | (value < F.lit(float(rule.min_value)))
        if rule.max_value is not None:
            broken = broken | (value > F.lit(float(rule.max_value)))
        return present & broken
    # fresh
    value = C.parse_iso_time(c) if isinstance(kind, T.StringType) else c
    floor = rule.min_time or FRESHNESS_FLOOR
    return present & (value.isNull() | (value < F.lit(C.as_utc_datetime(floor))))


def _rule_measures(df: DataFrame, rules: Sequence[Rule], present: Column | None = None) -> list[Column]:
    measures = []
    for i, rule in enumerate(rules):
        m, u = missing(df, rule.column), unexpected(df, rule)
        if present is not None:
            m, u = present & m, present & u
        measures.append(C.count_where(m).alias(f"_m{i}"))
        measures.append(C.count_where(u).alias(f"_u{i}"))
    return measures


def _per_rule(i: int, rule: Rule, extra: dict | None = None) -> Column:
    fields = [F.lit(v).alias(k) for k, v in (extra or {}).items()]
    return F.struct(
        *fields,
        F.lit(rule.rule_type).alias("rule"),
        F.lit(rule.column).alias("column_name"),
        F.col("_rows").alias("element_count"),
        F.col(f"_m{i}").alias("missing_count"),
        F.col(f"_u{i}").alias("unexpected_count"),
        (F.col(f"_u{i}") == 0).alias("success"),
    )


def suite_results(
    df: DataFrame, rules: Sequence[Rule] | None = None, *, by: Sequence[str] = (), present: str | None = None
) -> DataFrame:
    """One row per rule (and per group of ``by``) with counts and success.

    All rules are evaluated in a single aggregate over ``df``.  With
    ``present``, only rows where that boolean column is true are counted,
    so a group can report zero elements.
    """
    rules = list(default_suite() if rules is None else rules)
    grouped = df.groupBy(*by) if by else df.groupBy()
    flag = F.coalesce(F.col(present), F.lit(False)) if present else None
    rows_count = C.count_where(flag) if present else F.count(F.lit(1))
    totals = grouped.agg(rows_count.alias("_rows"), *_rule_measures(df, rules, flag))
    rows = F.inline(F.array(*[_per_rule(i, r) for i, r in enumerate(rules)]))
    return totals.select(*by, rows)


def not_null_results(df: DataFrame) -> DataFrame:
    return suite_results(df, [r for r in default_suite() if r.rule_type == "not_null"])


def in_set_results(df: DataFrame) -> DataFrame:
    return suite_results(df, [r for r in default_suite() if r.rule_type == "in_set"])


def in_range_results(df: DataFrame) -> DataFrame:
    return suite_results(df, [r for r in default_suite() if r.rule_type == "in_range"])


def freshness_results(df: DataFrame, floor=FRESHNESS_FLOOR) -> DataFrame:
    return suite_results(df, [Rule("fresh", "timestamp", min_time=C.as_utc_datetime(floor))])


def suite_summary(results: DataFrame) -> DataFrame:
    """Overall success, rule counts and the failed rules, from per-rule results.

    ``failed_rules`` lists ``rule:column_name`` sorted and comma-joined, empty
    when every rule passes.  Failed rules never raise.
    """
    label = F.concat_ws(":", F.col("rule"), F.col("column_name"))
    return results.agg(
        F.coalesce(F.bool_and("success"), F.lit(True)).alias("success"),
        F.count(F.lit(1)).alias("evaluated_expectations"),
        C.count_where(~F.col("success")).alias("failed_expectations"),
        F.array_join(F.array_sort(F.collect_list(F.when(~F.col("success"), label))), ",").alias("failed_rules"),
    )


def rules_from_rows(rows) -> list[tuple[int, str, Rule]]:
    """Rules from rows of a rules table: (rule_id, suite_name, Rule)."""
    out = []
    for r in rows:
        value_set = tuple(r["value_set"]) if r["value_set"] is not None else None
        min_time = r["min_time"]
        if isinstance(min_time, int):
            min_time = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=min_time)
        out.append(
            (
                r["rule_id"],
                r["suite_name"],
                Rule(
                    r["rule_type"],
                    r["column_name"],
                    value_set=value_set,
                    min_value=r["min_value"],
                    max_value=r["max_value"],
                    min_time=min_time,
                ),
            )
        )
    return out


def load_rules(rules_table: DataFrame) -> list[tuple[int, str, Rule]]:
    """Read a rules table into rule objects.

    A rules table is configuration: its length does not grow with the
    data, so it is read on the driver.
    """
    # Times travel as epoch microseconds so no local time zone touches them.
    wanted = rules_table.select(
        "rule_id",
        "suite_name",
        "rule_type",
        "column_name",
        "value_set",
        "min_value",
        "max_value",
        F.unix_micros("min_time").alias("min_time"),
    )
    return sorted(rules_from_rows(wanted.collect()), key=lambda t: t[0])


def rules_table_results(df: DataFrame, rules_table: DataFrame) -> DataFrame:
    """Evaluate every rule of a rules table in one pass; one row per rule_id."""
    listed = load_rules(rules_table)
    rules = [rule for _, _, rule in listed]
    totals = df.agg(F.count(F.lit(1)).alias("_rows"), *_rule_measures(df, rules))
    rows = F.inline(
        F.array(
            *[
                F.struct(
                    F.lit(rule_id).cast("bigint").alias("rule_id"),
                    F.lit(suite).alias("suite_name"),
                    F.lit(rule.rule_type).alias("rule_type"),
                    F.lit(rule.column).alias("column_name"),
                    F.col("_rows").alias("element_count"),
                    F.col(f"_m{i}").alias("missing_count"),
                    F.col(f"_u{i}").alias("unexpected_count"),
                    (F.col(f"_u{i}") == 0).alias("success"),
                )
                for i, (rule_id, suite, rule) in enumerate(listed)
            ]
        )
    )
    return totals.select(rows)


def failed_rules_column(df: DataFrame, rules: Sequence[Rule] | None = None) -> Column:
    """Per row: the rules it breaks as sorted, comma-joined ``rule:column``."""
    rules = list(default_suite() if rules is None else rules)
    labels = sorted({r.label for r in rules})
    broken = {label: None for label in labels}
    for r in rules:
        cond = F.coalesce(unexpected(df, r), F.lit(False))
        broken[r.label] = cond if broken[r.label] is None else (broken[r.label] | cond)
    marks = [F.when(broken[label], F.lit(label)) for label in labels]
    return F.concat_ws(",", *marks)


def quarantine_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows breaking at least one rule, unchanged, plus ``failed_rules``."""
    tagged = df.withColumn("failed_rules", failed_rules_column(df, rules))
    return tagged.filter(F.col("failed_rules") != "")


def clean_rows(df: DataFrame, rules: Sequence[Rule] | None = None) -> DataFrame:
    """Rows breaking no rule, unchanged."""
    return df.filter(failed_rules_column(df, rules) == "")


def split_quarantine(
    df: DataFrame, quarantine_path: str, clean_path: str, rules: Sequence[Rule] | None = None, *, fmt: str = "parquet"
) -> None:
    """Write failing rows to a quarantine table and the rest to a clean table.

    Rows are tagged once, in one pass, and each table gets its own write.
    """
    tagged = df.withColumn("failed_rules", failed_rules_column(df, rules))
    tagged.filter(F.col("failed_rules") != "").write.mode("append").format(fmt).save(quarantine_path)
    tagged.filter(F.col("failed_rules") == "").drop("failed_rules").write.mode("append").format(fmt).save(clean_path)


class EmptyInputError(ValueError):
    """Raised when a load gate sees no rows."""


def load_gate(events: DataFrame) -> DataFrame:
    """Counts that gate a load: ``total_records`` and ``null_user_ids``.

    Both come from one aggregate.  With no rows it raises
    :class:`EmptyInputError`; NULL users only log a warning, since their rows
    still load.
    """
    totals = events.agg(
        F.count(F.lit(1)).alias("total_records"),
        C.count_where(F.col("user_id").isNull()).alias("null_user_ids"),
    )
    row = totals.first()
    check_gate(row["total_records"], row["null_user_ids"])
    spark = events.sparkSession
    return spark.createDataFrame(
        [(row["total_records"], row["null_user_ids"])], "total_records bigint, null_user_ids bigint"
    )


def check_gate(total_records: int, null_user_ids: int) -> None:
    if not total_records:
        raise EmptyInputError("the load has no events")
    if null_user_ids:
        log.warning("%d of %d events have no user", null_user_ids, total_records)
