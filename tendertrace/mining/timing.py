"""Timing analysis: waiting times, stalled cases, lead times, workload and survival curves."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import (
    DAYS_PER_MONTH,
    day_bucket,
    days,
    days_between,
    timestamp_literal,
    truncate_to_month,
    whole_days_between,
)
from tendertrace.functions.ordering import (
    earliest_value,
    event_order,
    first_time_of,
    latest_value,
    sort_key,
)
from tendertrace.operators.cases import (
    END,
    START,
    time_bounds_measures,
    group_cases_in_event_order,
    select_event_columns,
    scan_events,
)
from tendertrace.operators.durations import labelled_cases
from tendertrace.operators.ordered import (
    group_aggregate,
    position,
    previous,
    running_count,
)
from tendertrace.operators.quantiles import exact_quantiles
from tendertrace.procurement import LIFECYCLE


def compute_event_timings(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return each event with its position in the case and its waiting, elapsed and remaining time in days."""
    measures = {
        "position": position(),
        "previous_event": previous(EVENT),
        "since": previous(TIME),
        **time_bounds_measures(),
    }
    return scan_events(log, measures, lifecycle).select(
        CASE,
        EVENT,
        TIME,
        "position",
        "previous_event",
        days_between("since", TIME).alias("wait_days"),
        START,
        END,
        days_between(START, TIME).alias("elapsed_days"),
        days_between(TIME, END).alias("remaining_days"),
    )


def pair_periods(
    log: DataFrame, opening: str, closing: str, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return the periods from an opening event to the next closing event, numbered within each case.

    Repeated opening events are merged into the open period. A closing event with no open period is ignored.
    """
    boundary_events = select_event_columns(log).where(
        F.col(EVENT).isin(opening, closing)
    )
    cases = group_cases_in_event_order(boundary_events, lifecycle)
    is_opening = F.col(EVENT) == opening
    was_open = F.col("before").eqNullSafe(opening)
    period_events = cases.scan(
        boundary_events, {"before": previous(EVENT)}, distinct=True
    ).where(is_opening | was_open)
    return (
        cases.scan(period_events, {"period_no": running_count(~was_open)})
        .groupBy(CASE, "period_no")
        .agg(
            first_time_of(opening).alias("opened_at"),
            first_time_of(closing).alias("closed_at"),
            F.count_if(is_opening).alias("n_openings"),
        )
        .withColumn("days", days_between("opened_at", "closed_at"))
    )


def lead_times(
    log: DataFrame, stages: Mapping[str, tuple[str, str]], by: str
) -> DataFrame:
    """Compute lead time statistics per stage, grouping cases by their earliest value of ``by``.

    Lead time is the number of days between the first occurrences of a stage's start and end activities.
    Cases with the two in reverse order are counted in ``n_reversed`` and excluded from the statistics.
    """
    stage_durations = [
        F.struct(
            F.lit(name).alias("stage"),
            days_between(first_time_of(start), first_time_of(end)).alias("days"),
        )
        for name, (start, end) in stages.items()
    ]
    cases = log.groupBy(CASE).agg(
        earliest_value(by), F.array(*stage_durations).alias("spans")
    )
    in_order = F.col("days") >= 0
    histogram = (
        cases.select(by, F.inline("spans"))
        .dropna(subset=["days"])
        .groupBy(by, "stage", F.when(in_order, F.col("days")).alias("lead"))
        .agg(F.count_if(in_order).alias("n"), F.count_if(~in_order).alias("reversed"))
    )
    aggregates = [
        F.sum("n").alias("n_cases"),
        F.sum("reversed").alias("n_reversed"),
        F.try_divide(F.sum(F.col("lead") * F.col("n")), F.sum("n")).alias("mean_days"),
    ]
    return exact_quantiles(
        histogram,
        [by, "stage"],
        "lead",
        "n",
        {"median_days": 0.5, "p90_days": 0.9},
        *aggregates,
    )


def survival_curves(
    log: DataFrame, opening: str, closing: str, by: str, cutoff: datetime
) -> DataFrame:
    """Compute Kaplan-Meier curves, in 30-day periods, from a case's first opening event to the next closing event.

    Only rows before ``cutoff`` are used. Cases that are still open at the cutoff are right-censored.
    """
    observed = log.where(F.col(TIME) < timestamp_literal(cutoff))
    opened_at = group_aggregate(F.min, F.when(F.col(EVENT) == opening, F.col(TIME)))
    boundary_events = scan_events(
        observed.where(F.col(EVENT).isin(opening, closing)), {"opened": opened_at}
    )
    intervals = (
        boundary_events.where(F.col(TIME) >= F.col("opened"))
        .groupBy(CASE)
        .agg(F.min("opened").alias("opened"), first_time_of(closing).alias("closed"))
    )
    period = F.floor(
        whole_days_between("opened", F.coalesce("closed", timestamp_literal(cutoff)))
        / DAYS_PER_MONTH
    )
    periods = (
        intervals.join(observed.select(CASE, by).dropna().distinct(), CASE)
        .groupBy(by, period.cast("int").alias("period"))
        .agg(
            F.count("closed").alias("n_ended"),
            F.count_if(F.isnull("closed")).alias("n_censored"),
        )
    )
    group_window = Window.partitionBy(by)
    at_risk = F.sum(F.col("n_ended") + F.col("n_censored")).over(
        group_window.orderBy(F.desc("period"))
    )
    return periods.select(
        by, "period", at_risk.alias("at_risk"), "n_ended", "n_censored"
    ).withColumn(
        "survival",
        F.product(1 - F.col("n_ended") / F.col("at_risk")).over(
            group_window.orderBy("period")
        ),
    )


def monthly_workload(log: DataFrame, by: str) -> DataFrame:
    """Count the cases opened, closed and in progress per month for each non-null value of ``by``.

    In-progress counts come from a running total, so each case produces two rows rather than one per month.
    """
    cases = (
        labelled_cases(log, [by])
        .dropna(subset=[by])
        .withColumns({START: truncate_to_month(START), END: truncate_to_month(END)})
    )
    changes = (
        cases.selectExpr(
            by, f"stack(2, {START}, 1, 0, {END}, 0, 1) AS (month, opened, closed)"
        )
        .groupBy(by, "month")
        .agg(F.sum("opened").alias("opened"), F.sum("closed").alias("closed"))
    )
    group_window = Window.partitionBy(by).orderBy("month")
    running_totals = changes.withColumns(
        {
            "left_open": F.sum(F.col("opened") - F.col("closed")).over(group_window),
            "quiet_until": F.coalesce(
                F.add_months(F.lead("month").over(group_window), -1), "month"
            ),
        }
    )
    explode_months_sql = "posexplode(sequence(month, quiet_until, INTERVAL 1 MONTH)) AS (age, month_start)"
    months = running_totals.selectExpr("*", explode_months_sql)
    return months.selectExpr(
        by,
        "month_start",
        "IF(age = 0, opened, 0) AS n_opened",
        "IF(age = 0, closed, 0) AS n_closed",
        "left_open + IF(age = 0, closed, 0) AS n_open",
    )


def find_stalled_cases(
    log: DataFrame,
    as_of: datetime,
    max_idle_days: int,
    end_activities: Sequence[str],
    amount_col: str,
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Return the cases that were stalled at ``as_of``, with their latest amount.

    A case is stalled if it has none of ``end_activities`` and has been inactive for more than ``max_idle_days``.
    """
    cutoff = timestamp_literal(as_of)
    events = (
        log.where(F.col(TIME) < cutoff)
        .groupBy(CASE, EVENT, TIME)
        .agg(F.max(amount_col).alias(amount_col))
    )
    cases = events.groupBy(CASE).agg(
        F.max_by(EVENT, sort_key(event_order(lifecycle))).alias("last_event"),
        F.max(TIME).alias("last_time"),
        whole_days_between(F.max(TIME), cutoff).alias("idle_days"),
        F.count("*").alias("n_events"),
        latest_value(amount_col),
        F.bool_or(F.col(EVENT).isin(list(end_activities))).alias("finished"),
    )
    return cases.where(
        ~F.col("finished") & (F.col("last_time") + days(max_idle_days) < cutoff)
    ).drop("finished")


def events_as_bursts(events: DataFrame) -> DataFrame:
    """Convert deduplicated events to single-event bursts for ``merge_bursts``."""
    return events.selectExpr(
        CASE, f"{TIME} AS burst_start", f"{TIME} AS burst_end", "1L AS n_events"
    )


def merge_bursts(bursts: DataFrame, gap_days: int) -> DataFrame:
    """Sessionize each case by merging bursts that overlap or are at most ``gap_days`` apart.

    Bursts that start in the same bucket of ``gap_days`` days always merge, so they are aggregated before
    the shuffle. The window then processes only a few rows per year, regardless of the case's event count.
    """
    aggregates = [
        F.min("burst_start").alias("burst_start"),
        F.max("burst_end").alias("burst_end"),
        F.sum("n_events").alias("n_events"),
    ]
    buckets = bursts.groupBy(CASE, day_bucket("burst_start", gap_days)).agg(*aggregates)
    case_window = Window.partitionBy(CASE).orderBy("burst_start")
    max_previous_end = F.max("burst_end").over(
        case_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        buckets.withColumn(
            "after_silence", F.col("burst_start") > max_previous_end + days(gap_days)
        )
        .withColumn("burst", F.count_if("after_silence").over(case_window))
        .groupBy(CASE, "burst")
        .agg(*aggregates)
        .drop("burst")
    )
