"""Trace variant analysis. A trace is a case's ordered activities, with consecutive duplicates collapsed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import days_between
from tendertrace.operators.cases import (
    END,
    START,
    group_cases_in_event_order,
    select_event_columns,
    join_cases,
)
from tendertrace.operators.ordered import (
    group_aggregate,
    position,
    running_sum,
    materialize_and_scan,
)
from tendertrace.operators.skew import find_heavy_keys, salted_join
from tendertrace.procurement import LIFECYCLE
from tendertrace.workspace import checkpoint_with_count


def _collapse_runs(names: Column, _opens_case: Column) -> Column:
    return F.filter(
        names, lambda name, index: ~name.eqNullSafe(F.get(names, index - 1))
    )


def _concatenate_trace_parts(parts: Column) -> Column:
    """Concatenate consecutive parts of a trace, collapsing duplicate activities at their boundaries."""

    def drop_boundary_duplicate(part: Column, index: Column) -> Column:
        is_duplicate = F.get(part, 0) == F.element_at(F.get(parts, index - 1), -1)
        return F.when(is_duplicate, F.slice(part, 2, F.size(part))).otherwise(part)

    return F.flatten(F.transform(parts, drop_boundary_duplicate))


def case_traces(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Return each case's full trace and time bounds. Runs are collapsed per block before the blocks are merged."""
    bounds = {START: (F.min, F.col(TIME)), END: (F.max, F.col(TIME))}
    cases = group_cases_in_event_order(log, lifecycle).fold(
        select_event_columns(log),
        F.col(EVENT),
        _collapse_runs,
        _concatenate_trace_parts,
        bounds,
    )
    return cases.select(CASE, F.array_join("folded", ",").alias("trace"), START, END)


def _rank_traces(cases: DataFrame, *aggregates: Column) -> DataFrame:
    traces = cases.groupBy("trace").agg(F.count("*").alias("n_cases"), *aggregates)
    measures = {
        "trace_rank": position(),
        "cases_so_far": running_sum("n_cases"),
        "all_cases": group_aggregate(F.sum, "n_cases"),
    }
    return materialize_and_scan(
        traces, [], [-F.col("n_cases"), F.col("trace")], measures
    )


def rank_traces(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Rank distinct traces by descending frequency, with their share of cases and mean duration in days."""
    ranked = _rank_traces(
        case_traces(log, lifecycle), F.avg(days_between(START, END)).alias("mean_days")
    )
    return ranked.selectExpr(
        "trace",
        "trace_rank",
        "n_cases",
        "n_cases / all_cases AS case_share",
        "mean_days",
    )


def keep_frequent_traces(
    log: DataFrame, percent: int, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return all events of the cases in the smallest set of top-ranked traces covering ``percent`` of cases."""
    cases, n_cases = checkpoint_with_count(
        case_traces(log, lifecycle).select(CASE, "trace")
    )
    within_coverage = (F.col("cases_so_far") - F.col("n_cases")) * 100 < F.col(
        "all_cases"
    ) * percent
    frequent_traces = (
        _rank_traces(cases).where(within_coverage).select("trace", "trace_rank")
    )
    heavy_keys = find_heavy_keys(cases, ["trace"], n_rows=n_cases)
    return join_cases(
        select_event_columns(log),
        salted_join(cases, frequent_traces, ["trace"], heavy=heavy_keys).drop("trace"),
    )
