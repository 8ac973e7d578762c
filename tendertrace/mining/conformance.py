"""Conformance checking: detect lifecycle ordering rule violations and anomalous cases."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME, to_sql_literals
from tendertrace.mining.maps import FROM, TO, count_steps_per_case
from tendertrace.operators.cases import scan_events
from tendertrace.operators.ordered import (
    Measure,
    group_aggregate,
    position,
    running_count,
    materialize_and_scan,
)
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import (
    AWARD,
    CONTRACT_END,
    CONTRACT_START,
    LIFECYCLE,
    NOTICE,
    PROGRESS,
    REPRISE,
    SUSPENSION,
    TESTING,
)
from tendertrace.workspace import (
    checkpoint_with_count,
    checkpoint_with_condition_counts,
)


@dataclass(frozen=True)
class Rule:
    """An ordering rule, defined by its required per-case measures and an event-level violation condition."""

    measures: Mapping[str, Measure]
    broken: Column


def _is_activity(activity: str) -> Column:
    return F.expr(f"{EVENT} = {to_sql_literals(activity)}")


def _counter_column_name(prefix: str, activity: str) -> str:
    """Return a unique column name for an activity, hex-encoded to handle special characters and letter case."""
    return f"_{prefix}_{activity.encode().hex()}"


def starts_with(activity: str) -> Rule:
    return Rule(
        {"_position": position()}, (F.col("_position") == 1) & ~_is_activity(activity)
    )


def requires_earlier(activity: str, required: str) -> Rule:
    seen_col = _counter_column_name("seen", required)
    return Rule(
        {seen_col: running_count(_is_activity(required))},
        _is_activity(activity) & (F.col(seen_col) == 0),
    )


def requires_later(activity: str, required: str) -> Rule:
    seen_col = _counter_column_name("seen", required)
    total_col = _counter_column_name("total", required)
    measures = {
        seen_col: running_count(_is_activity(required)),
        total_col: group_aggregate(F.sum, _is_activity(required).cast("int")),
    }
    return Rule(
        measures, _is_activity(activity) & (F.col(seen_col) == F.col(total_col))
    )


def nothing_after(activity: str, but: Sequence[str] = ()) -> Rule:
    seen_col = _counter_column_name("seen", activity)
    seen_earlier = F.col(seen_col) > _is_activity(activity).cast("int")
    return Rule(
        {seen_col: running_count(_is_activity(activity))},
        seen_earlier & ~F.col(EVENT).isin(list(but)),
    )


def procurement_rules() -> dict[str, Rule]:
    return {
        "notice_not_first": starts_with(NOTICE),
        "start_without_award": requires_earlier(CONTRACT_START, AWARD),
        "progress_without_start": requires_earlier(PROGRESS, CONTRACT_START),
        "suspension_not_resumed": requires_later(SUSPENSION, REPRISE),
        "activity_after_end": nothing_after(CONTRACT_END, but=[TESTING]),
    }


def find_rule_violations(
    log: DataFrame, rules: Mapping[str, Rule], lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return the violation count and first violation time per case and violated rule, using a single scan."""
    measures = {
        name: measure
        for rule in rules.values()
        for name, measure in rule.measures.items()
    }
    violated_rule = F.explode(
        F.array(*(F.when(rule.broken, name) for name, rule in rules.items()))
    )
    return (
        scan_events(log, measures, lifecycle)
        .select(CASE, TIME, violated_rule.alias("rule"))
        .dropna(subset=["rule"])
        .groupBy(CASE, "rule")
        .agg(F.count("*").alias("n_offending"), F.min(TIME).alias("first_time"))
    )


def compute_anomaly_scores(
    log: DataFrame, top_percent: float = 1, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Score each case by its mean negative log-likelihood per step.

    Step probabilities are estimated from the log with add-one smoothing. The ``top_percent`` percent
    of cases with the highest scores are flagged, with ties broken by ascending case ID.
    """
    case_steps, counts = checkpoint_with_condition_counts(
        count_steps_per_case(log, lifecycle), cases=F.isnull(f"step.{FROM}")
    )
    n_outcomes = F.size(F.collect_set(f"step.{TO}").over(Window.partitionBy())) + 1
    n_outgoing = F.sum("n").over(Window.partitionBy(f"step.{FROM}"))
    costs, n_costs = checkpoint_with_count(
        case_steps.groupBy("step")
        .agg(F.sum("n").alias("n"))
        .select(
            "step", F.log((n_outgoing + n_outcomes) / (F.col("n") + 1)).alias("cost")
        )
    )
    scores = (
        join_counted(case_steps, costs, n_costs, ["step"], "inner")
        .groupBy(CASE)
        .agg(
            (F.sum("n") - 1).alias("n_events"),
            (F.sum(F.col("n") * F.col("cost")) / F.sum("n")).alias("surprise"),
        )
    )
    ranked = materialize_and_scan(
        scores, [], [-F.col("surprise"), F.col(CASE)], {"rank": position()}
    )
    n_anomalies = math.ceil(counts["cases"] * Fraction(str(top_percent)) / 100)
    return ranked.withColumn("is_unusual", F.col("rank") <= n_anomalies).drop("rank")
