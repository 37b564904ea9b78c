"""The four-rule quality gate and its per-batch reports.

A rule is a number, a message and a boolean Column that is true on violating rows.  All
rules of a gate are evaluated in one aggregate pass (partial aggregation per task), so
the full data is read once and only one row per batch and task is shuffled.  A batch
passes or fails whole: no line is dropped or quarantined.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linegate.functions.dates import parse_mdy_date
from linegate.session import fresh_dir

FAILURE_HEADER = "DATA QUALITY FAILED:"


@dataclass(frozen=True)
class Rule:
    rule_no: int
    message: str
    violation: Column


def check_not_null(c: Column) -> Column:
    """Violation when the value is missing."""
    return c.isNull()


def check_range(c: Column, lo: float, hi: float) -> Column:
    """Violation unless lo <= value <= hi; a null or NaN value violates."""
    inside = c.between(F.lit(lo), F.lit(hi)) & ~F.isnan(c)
    return ~F.coalesce(inside, F.lit(False))


def check_not_before(later: Column, earlier: Column) -> Column:
    """Violation when both are present and later < earlier; equal or missing passes."""
    return F.coalesce(later < earlier, F.lit(False))


# The gate's rule messages, in rule order.
RULE_MESSAGES = (
    "order_date contains NULL values",
    "ship_date contains NULL values",
    "discount out of range [0,1]",
    "ship_date earlier than order_date",
)


def sales_rules(order_date: Column, ship_date: Column, discount: Column) -> list[Rule]:
    """The four sales rules over parsed dates and the discount as a number."""
    return [
        Rule(1, RULE_MESSAGES[0], check_not_null(order_date)),
        Rule(2, RULE_MESSAGES[1], check_not_null(ship_date)),
        Rule(3, RULE_MESSAGES[2], check_range(discount, 0.0, 1.0)),
        Rule(4, RULE_MESSAGES[3], check_not_before(ship_date, order_date)),
    ]


def staged_rules() -> list[Rule]:
    """The sales rules over staged lines whose dates are still raw text."""
    return sales_rules(parse_mdy_date("order_date"), parse_mdy_date("ship_date"), F.col("discount"))


def rule_counts(df: DataFrame, rules: list[Rule], group_by: list[str], extra: list[Column] | None = None) -> DataFrame:
    """One row per group: ``v{rule_no}`` = violating rows of each rule (one pass), plus
    any ``extra`` aggregates."""
    aggs = [F.count_if(r.violation).cast("long").alias(f"v{r.rule_no}") for r in rules] + list(extra or [])
    if group_by:
        return df.groupBy(*group_by).agg(*aggs)
    return df.agg(*aggs)


def gate_report(df: DataFrame, rules: list[Rule], group_by: list[str]) -> DataFrame:
    """One row per group and rule: rule_no, message, violating_rows, failed, batch_passed."""
    counts = rule_counts(df, rules, group_by)
    passed = F.lit(True)
    for r in rules:
        passed = passed & (F.col(f"v{r.rule_no}") == 0)
    entries = F.array(
        *[
            F.struct(
                F.lit(r.rule_no).alias("rule_no"),
                F.lit(r.message).alias("message"),
                F.col(f"v{r.rule_no}").alias("violating_rows"),
            )
            for r in rules
        ]
    )
    exploded = counts.select(*group_by, passed.alias("batch_passed"), F.inline(entries))
    return exploded.select(
        *group_by,
        "rule_no",
        "message",
        "violating_rows",
        (F.col("violating_rows") > 0).alias("failed"),
        "batch_passed",
    )


def batch_verdicts(
    df: DataFrame, rules: list[Rule], group_by: list[str], extra: list[Column] | None = None
) -> DataFrame:
    """One row per group: its key(s), ``passed`` and any ``extra`` aggregates."""
    extra = list(extra or [])
    counts = rule_counts(df, rules, group_by, extra)
    passed = F.lit(True)
    for r in rules:
        passed = passed & (F.col(f"v{r.rule_no}") == 0)
    names = [counts.columns[len(group_by) + len(rules) + i] for i in range(len(extra))]
    return counts.select(*group_by, passed.alias("passed"), *names)


MOST_SENT = 1_000_000


def rows_of(rows: DataFrame, units: DataFrame, unit: str) -> DataFrame:
    """The rows of the given units (batches or files).

    ``units`` has one row per unit and should be checkpointed, since it is counted first. Up to
    ``MOST_SENT`` ids go to every task, so that the rows need no shuffle to be told apart."""
    ids = units.select(unit)
    return rows.join(F.broadcast(ids) if ids.count() <= MOST_SENT else ids, on=unit, how="left_semi")


def failure_text(messages: list[str]) -> str:
    return "\n".join([FAILURE_HEADER, *messages])


MOST_LISTED = 200


class DataQualityError(ValueError):
    """A batch broke at least one rule of the gate."""


def raise_on_failures(report: DataFrame, group_by: list[str]) -> None:
    """Raise one error listing, per failing group, its failed messages in rule order.

    Of more than ``MOST_LISTED`` failed rules the error lists the first and names a new table
    that holds them all, with the columns ``group_by``, ``rule_no`` and ``message``."""
    failures = report.where("failed").select(*group_by, "rule_no", "message")
    failed = failures.orderBy(*group_by, "rule_no").limit(MOST_LISTED + 1).collect()
    if not failed:
        return
    more = ""
    if len(failed) > MOST_LISTED:
        spark, table = report.sparkSession, fresh_dir(report.sparkSession, "failed-rules")
        failures.write.parquet(table)
        more = f"these are the first {MOST_LISTED} of {spark.read.parquet(table).count()} failed rules; all are in {table}"
        failed = failed[:MOST_LISTED]
    by_group: dict[tuple, list[tuple[int, str]]] = {}
    for r in failed:
        by_group.setdefault(tuple(r[g] for g in group_by), []).append((r["rule_no"], r["message"]))
    parts = []
    for key in sorted(by_group, key=lambda k: tuple((x is None, x) for x in k)):
        msgs = [m for _, m in sorted(by_group[key])]
        label = ", ".join(f"{g}={v}" for g, v in zip(group_by, key))
        parts.append(f"[{label}]\n" + failure_text(msgs) if label else failure_text(msgs))
    if more:
        parts.append(more)
    raise DataQualityError("\n".join(parts))


def quality_gate(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """The whole-input gate: return the report (one row per rule) after raising
    ``DataQualityError`` when any rule fires.  Empty input passes."""
    report = gate_report(df, rules, [])
    raise_on_failures(report, [])
    return report


def violation_rows(df: DataFrame, rules: list[Rule], keep: list[Column]) -> DataFrame:
    """One row per input row and rule it breaks, with ``rule_no`` and the kept columns."""
    hits = F.filter(
        F.array(*[F.when(r.violation, F.lit(r.rule_no)) for r in rules]), lambda x: x.isNotNull()
    )
    return df.select(*keep, F.explode(hits).alias("rule_no"))
