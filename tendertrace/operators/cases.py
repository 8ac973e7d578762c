"""Case-level aggregation, filtering and null filling.

A log's *rows* are identified by all columns, its *events* by case, activity and timestamp only. Aggregations
are used wherever possible, because partial aggregation reduces large cases before the shuffle.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import (
    CASE,
    CASE_LEN,
    EVENT,
    TIME,
    get_attribute_columns,
    quoted,
)
from tendertrace.functions.dates import duration_months, timestamp_literal
from tendertrace.functions.ordering import (
    Order,
    earliest_value,
    event_order,
    first_non_null_by,
    row_order,
    sort_key,
)
from tendertrace.operators.ordered import (
    Measure,
    OrderedGroups,
    first_non_null,
    group_size,
    last_non_null,
    group_aggregate,
    position,
    materialize_and_scan,
)
from tendertrace.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    row_hash,
    salted_distinct,
    salted_join,
)
from tendertrace.procurement import LIFECYCLE
from tendertrace.workspace import checkpoint

START, END = "start_time", "end_time"


def select_event_columns(log: DataFrame) -> DataFrame:
    return log.select(CASE, EVENT, TIME)


def get_distinct_events(log: DataFrame) -> DataFrame:
    return select_event_columns(log).distinct()


def find_heavy_cases(log: DataFrame) -> HeavyKeys:
    return find_heavy_keys(log, [CASE], [F.col(TIME), row_hash(log)])


def deduplicate_rows(log: DataFrame) -> DataFrame:
    """Remove duplicate rows from the log."""
    return salted_distinct(log, find_heavy_cases(log))


def order_of_rows(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> Order:
    """Return the sort order within a case: by event, then by all other columns, so only duplicate rows tie."""
    return row_order(
        lifecycle, [name for name in log.columns if name not in (CASE, EVENT, TIME)]
    )


def group_cases_in_event_order(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> OrderedGroups:
    return OrderedGroups.of(log, [CASE], event_order(lifecycle))


def _group_cases_in_row_order(
    log: DataFrame, lifecycle: Sequence[str]
) -> OrderedGroups:
    return OrderedGroups.of(log, [CASE], order_of_rows(log, lifecycle))


def scan_events(
    log: DataFrame,
    measures: Mapping[str, Measure],
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Return the log's distinct events with ``measures`` computed over each case in event order."""
    return group_cases_in_event_order(log, lifecycle).scan(
        select_event_columns(log), measures, distinct=True
    )


def time_bounds_aggregates() -> list[Column]:
    """Return aggregate expressions for the earliest and latest timestamps."""
    return [F.min(TIME).alias(START), F.max(TIME).alias(END)]


def time_bounds_measures() -> dict[str, Measure]:
    """Return ``time_bounds_aggregates`` as measures, which add the bounds to every row of a case."""
    return {START: group_aggregate(F.min, TIME), END: group_aggregate(F.max, TIME)}


def _endpoint_aggregates(lifecycle: Sequence[str]) -> list[Column]:
    event_sort_key = sort_key(event_order(lifecycle))
    return [
        F.min_by(EVENT, event_sort_key).alias("first_event"),
        F.max_by(EVENT, event_sort_key).alias("last_event"),
    ]


def count_cases(log: DataFrame) -> DataFrame:
    """Return a single row with the exact row and case counts."""
    return log.agg(
        F.count("*").alias("n_rows"), F.count_distinct(CASE).alias("n_cases")
    )


def get_case_bounds(log: DataFrame) -> DataFrame:
    """Return the earliest and latest timestamps of each case."""
    return log.groupBy(CASE).agg(*time_bounds_aggregates())


def get_case_endpoints(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return the first and last activities of each case."""
    return log.groupBy(CASE).agg(*_endpoint_aggregates(lifecycle))


def summarize_cases(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Return one row per case with its endpoints, time bounds, event count and duration in months."""
    aggregates = [
        *_endpoint_aggregates(lifecycle),
        *time_bounds_aggregates(),
        F.count("*").alias("n_events"),
    ]
    cases = get_distinct_events(log).groupBy(CASE).agg(*aggregates)
    return cases.withColumn("duration_months", duration_months(START, END))


def get_first_values(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Return each case's first event and first non-null attribute values, which may come from different rows."""
    attributes = get_attribute_columns(log)
    # Later attributes cannot affect an earlier attribute's first value, so they are omitted from its sort key.
    first_values = [
        first_non_null_by(
            quoted(name), sort_key([F.col("_event"), *attributes[: index + 1]])
        ).alias(name)
        for index, name in enumerate(attributes)
    ]
    keyed_log = log.withColumn("_event", sort_key(event_order(lifecycle)))
    return keyed_log.groupBy(CASE).agg(
        F.min_by(EVENT, "_event").alias(EVENT), F.min(TIME).alias(TIME), *first_values
    )


def join_cases(df: DataFrame, cases: DataFrame, how: str = "inner") -> DataFrame:
    """Join the distinct rows of a log to a table with one row per case."""
    return salted_join(
        df, cases, [CASE], how, find_heavy_cases(df), distinct=True, short_rows=True
    )


def restrict_to_cases(log: DataFrame, cases: DataFrame) -> DataFrame:
    """Return the distinct log rows whose case ID appears in ``cases``, which may contain duplicates."""
    return join_cases(log, cases.select(CASE).distinct(), "left_semi")


def semi_join_cases(
    log: DataFrame, cases: DataFrame, heavy_keys: HeavyKeys | None = None
) -> DataFrame:
    """Like ``restrict_to_cases``, but the caller deduplicates; only heavy duplication is handled here."""
    heavy_keys = find_heavy_cases(log) if heavy_keys is None else heavy_keys
    case_ids = cases.select(CASE).distinct()
    return salted_join(
        log,
        case_ids,
        [CASE],
        "left_semi",
        heavy_keys,
        distinct=heavy_keys.has_copies,
        short_rows=True,
    )


def attach_case_bounds(log: DataFrame) -> DataFrame:
    """Return the log's distinct rows with the earliest and latest timestamps of their case."""
    df = log.where(F.isnotnull(CASE))
    order = [F.col(TIME), *(name for name in log.columns if name not in (CASE, TIME))]
    return OrderedGroups.of(df, [CASE], order).scan(
        df, time_bounds_measures(), distinct=True
    )


def find_case_ids_by_endpoints(
    log: DataFrame, first: str | None, last: str | None, lifecycle: Sequence[str]
) -> DataFrame:
    """Return the IDs of cases that start and end with the given activities; ``None`` matches any."""
    cases = get_case_endpoints(log, lifecycle)
    if first is not None:
        cases = cases.where(F.col("first_event") == first)
    if last is not None:
        cases = cases.where(F.col("last_event") == last)
    return cases.select(CASE)


def filter_cases_by_endpoints(
    log: DataFrame,
    first: str | None = None,
    last: str | None = None,
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Return the distinct rows of cases that start and end with the given activities; ``None`` matches any."""
    return restrict_to_cases(
        log, find_case_ids_by_endpoints(log, first, last, lifecycle)
    )


def filter_cases_by_period(log: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return all events of cases that overlap the period from ``start`` (inclusive) to ``end`` (exclusive)."""
    period_start = timestamp_literal(start)
    period_end = timestamp_literal(end)
    events = scan_events(log.where(F.isnotnull(CASE)), time_bounds_measures())
    overlapping = events.where(
        (F.col(START) < period_end) & (F.col(END) >= period_start)
    )
    is_contained = (F.col(START) >= period_start) & (F.col(END) < period_end)
    in_period = (F.col(TIME) >= period_start) & (F.col(TIME) < period_end)
    return overlapping.select(
        CASE,
        EVENT,
        TIME,
        in_period.alias("in_period"),
        is_contained.alias("case_contained"),
    )


def sample_cases(log: DataFrame, stratify_by: str, interval: int) -> DataFrame:
    """Take a deterministic systematic sample of whole cases: every ``interval``-th per stratum, by start time."""
    cases = log.groupBy(CASE).agg(
        earliest_value(stratify_by).alias("stratum"), F.min(TIME).alias(START)
    )
    numbered = materialize_and_scan(
        cases, ["stratum"], [F.col(START), F.col(CASE)], {"position": position()}
    )
    sampled = numbered.where((F.col("position") - 1) % interval == 0).select(
        CASE, "stratum"
    )
    return join_cases(log, sampled).select("stratum", *map(quoted, log.columns))


def scan_and_fill_nulls(
    cases: OrderedGroups,
    df: DataFrame,
    attributes: Sequence[str],
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Compute ``measures`` over distinct rows and fill null attributes by forward fill, then backward fill."""
    # Only leading nulls remain after the forward fill, so backfill them with the case's first non-null value.
    forward_fill = {
        f"_earlier_{index}": last_non_null(quoted(name))
        for index, name in enumerate(attributes)
    }
    first_values = {
        f"_first_{index}": first_non_null(quoted(name))
        for index, name in enumerate(attributes)
    }
    scanned = cases.scan(
        df, {**forward_fill, **first_values, **(measures or {})}, distinct=True
    )
    return scanned.withColumns(
        dict(zip(attributes, map(F.coalesce, forward_fill, first_values)))
    ).drop(*forward_fill, *first_values)


def find_sort_ranges(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> OrderedGroups:
    """Compute the partition ranges for sorting this log or any subset of it."""
    return OrderedGroups.sorting(log, [CASE], order_of_rows(log, lifecycle))


def sort_log(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Deduplicate the log and sort it globally by case and timestamp in a single shuffle."""
    return find_sort_ranges(log, lifecycle).scan(log, {}, distinct=True)


def add_row_numbers(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Like ``sort_log``, but prepend a ``position`` column with the global row number."""
    global_group = OrderedGroups.sorting(
        log, [], [F.col(CASE), *order_of_rows(log, lifecycle)]
    )
    return global_group.scan(log, {"position": position()}, distinct=True).select(
        "position", *map(quoted, log.columns)
    )


def fill_attributes(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Deduplicate the log and fill null attributes from the same case. Non-null values are preserved."""
    return scan_and_fill_nulls(
        _group_cases_in_row_order(log, lifecycle), log, get_attribute_columns(log)
    )


def recompute_case_lengths(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Deduplicate the log and set ``case_len`` to each case's remaining row count."""
    df = log.drop(CASE_LEN)
    return _group_cases_in_row_order(df, lifecycle).scan(
        df, {CASE_LEN: group_size()}, distinct=True
    )


def repair_log(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Fill null attributes, drop the resulting duplicates and recompute case lengths. This is idempotent."""
    df = log.drop(CASE_LEN)
    cases = _group_cases_in_row_order(df, lifecycle)
    filled = scan_and_fill_nulls(cases, df, get_attribute_columns(df))
    # Scanning sliced heavy cases reads the input twice, so checkpoint it. Otherwise both scans share one shuffle.
    return cases.scan(
        checkpoint(filled) if cases.heavy else filled,
        {CASE_LEN: group_size()},
        distinct=True,
    )
