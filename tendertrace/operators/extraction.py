"""Extract an event log from source tables according to the configured mapping."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, CASE_LEN, EVENT, TIME, to_sql_literals, quoted
from tendertrace.config import Config, EventSource, LogMapping, require_columns
from tendertrace.functions.dates import parse_time
from tendertrace.functions.ordering import row_order
from tendertrace.functions.text import row_as_json, row_digest
from tendertrace.operators.cases import restrict_to_cases, scan_and_fill_nulls
from tendertrace.operators.cleaning import clean_table
from tendertrace.operators.filters import drop_values, matches_allowlist, union_all
from tendertrace.operators.ordered import OrderedGroups, first_non_null, group_size
from tendertrace.operators.skew import fits_broadcast
from tendertrace.workspace import stage_with_condition_counts

DATE_TEXT = "date_text"
SOURCE_TABLE = "table_name"
SOURCE_COLUMN = "column_name"
SOURCE_ROW = "source_row"
SOURCE_DIGEST = "source_digest"
ELIGIBLE = "eligible"

_CLUSTER = "_cluster"


def _event_select_exprs(
    event: EventSource, mapping: LogMapping, features: Sequence[str]
) -> list[str]:
    return [
        f"{quoted(event.case or mapping.case)} AS {CASE}",
        f"{to_sql_literals(event.name)} AS {EVENT}",
        f"{to_sql_literals(event.time)} AS {SOURCE_COLUMN}",
        f"string({quoted(event.time)}) AS {DATE_TEXT}",
        *(
            f"IF({name in event.features}, {quoted(name)}, NULL) AS {quoted(name)}"
            for name in features
        ),
    ]


def _extract_table_dates(
    table_name: str, table: DataFrame, config: Config
) -> DataFrame:
    mapping = config.log
    events = mapping.events_of(table_name)
    allowlist = mapping.keep if table_name == mapping.main_table else {}
    mapped_columns = [
        column
        for event in events
        for column in (event.case or mapping.case, event.time, *event.features)
    ]
    require_columns(
        table_name,
        [*table.columns, *config.cleaning_of(table_name).outputs],
        [*mapped_columns, *allowlist],
    )

    with_lineage = table.withColumns(
        {
            SOURCE_ROW: row_as_json(table.columns),
            SOURCE_DIGEST: row_digest(table.columns),
        }
    )
    cleaned = clean_table(with_lineage, table_name, config).withColumn(
        ELIGIBLE, matches_allowlist(allowlist)
    )
    features = [
        feature
        for feature in mapping.features
        if any(feature in event.features for event in events)
    ]
    event_exprs = [_event_select_exprs(event, mapping, features) for event in events]
    structs = ", ".join(f"struct({', '.join(fields)})" for fields in event_exprs)
    columns = event_exprs[0] if len(events) == 1 else [f"inline(array({structs}))"]
    return cleaned.selectExpr(
        *columns,
        f"{to_sql_literals(table_name)} AS {SOURCE_TABLE}",
        SOURCE_ROW,
        SOURCE_DIGEST,
        ELIGIBLE,
    )


def extract_event_dates(tables: Mapping[str, DataFrame], config: Config) -> DataFrame:
    """Return one row per source row and mapped date column, scanning each table once and dropping no rows.

    The output has the log columns, lineage columns and an ``eligible`` flag, which is false only for
    main-table rows that fail the filter. ``event_timestamp`` is null when ``date_text`` is missing
    or invalid. A missing table produces no events, and its features are null.
    """
    mapping = config.log
    dates = union_all(
        _extract_table_dates(name, tables[name], config)
        for name in mapping.tables
        if name in tables
    )
    missing_features = [name for name in mapping.features if name not in dates.columns]
    null_columns = {
        name: F.lit(None).cast(config.text.column_types.get(name, "string"))
        for name in missing_features
    }
    return dates.withColumns(
        {TIME: parse_time(DATE_TEXT, mapping.date_format), **null_columns}
    )


def has_invalid_date() -> Column:
    return F.isnotnull(DATE_TEXT) & F.isnull(TIME)


def is_cohort_row(mapping: LogMapping) -> Column:
    """Return a predicate for the ``extract_event_dates`` rows that qualify their case for the cohort."""
    return (
        F.col(ELIGIBLE)
        & F.isnotnull(CASE)
        & (F.col(SOURCE_TABLE) == mapping.main_table)
    )


def select_candidate_events(dates: DataFrame, mapping: LogMapping) -> DataFrame:
    """Select the rows and columns of ``extract_event_dates`` that ``assemble_log`` needs, without a shuffle.

    ``date_text`` is kept only where it is invalid. Undated main-table rows are kept, as they still qualify a case.
    """
    return (
        dates.where(F.col(ELIGIBLE) & F.isnotnull(CASE))
        .where(F.isnotnull(DATE_TEXT) | (F.col(SOURCE_TABLE) == mapping.main_table))
        .withColumn(DATE_TEXT, F.when(F.isnull(TIME), F.col(DATE_TEXT)))
        .select(
            CASE, EVENT, TIME, *map(quoted, mapping.features), SOURCE_DIGEST, DATE_TEXT
        )
    )


def extract_candidate_events(
    tables: Mapping[str, DataFrame], config: Config
) -> DataFrame:
    return select_candidate_events(extract_event_dates(tables, config), config.log)


def get_cohort_case_ids(candidates: DataFrame, mapping: LogMapping) -> DataFrame:
    """Return the case ID of each main-table row that passed the filter."""
    return candidates.where(F.col(EVENT).isin(mapping.main_events)).select(CASE)


def stage_candidate_events(
    tables: Mapping[str, DataFrame], config: Config
) -> DataFrame:
    """Stage the output of ``extract_candidate_events`` so the source tables are read only once.

    If the cohort is small enough to broadcast, events outside it are filtered out here, before any shuffle.
    Otherwise ``assemble_log`` drops them as part of its existing shuffle.
    """
    in_cohort = F.col(EVENT).isin(config.log.main_events)
    candidates, counts = stage_with_condition_counts(
        extract_candidate_events(tables, config), "events", cohort=in_cohort
    )
    if not fits_broadcast(counts["cohort"]):
        return candidates
    return candidates.join(
        F.broadcast(get_cohort_case_ids(candidates, config.log)), CASE, "left_semi"
    )


def find_blocking_dates(candidates: DataFrame, mapping: LogMapping) -> DataFrame:
    """Return the invalid dates of cohort cases, reported once per distinct source row."""
    invalid = candidates.where(has_invalid_date()).select(
        CASE, EVENT, TIME, DATE_TEXT, SOURCE_DIGEST
    )
    return restrict_to_cases(invalid, get_cohort_case_ids(candidates, mapping)).select(
        CASE, EVENT, DATE_TEXT
    )


def assemble_log(
    candidates: DataFrame, mapping: LogMapping, cluster_key: Column | None = None
) -> DataFrame:
    """Build the event log, sorted by the optional ``cluster_key`` (which must be constant per case), case and time.

    Duplicate source rows count once, but identical events from different rows are all kept. Deduplication,
    the start event check, counting, attribute filling and sorting share one shuffle.
    The denylist is applied last, after filling has propagated values across each case.
    """
    features = mapping.features
    events = candidates.where(F.isnotnull(TIME)).drop(DATE_TEXT)
    keys = [CASE]
    if cluster_key is not None:
        events = events.withColumn(_CLUSTER, cluster_key)
        keys = [_CLUSTER, CASE]
    # Use the digest as the final tiebreaker so that even large groups of identical events can be sliced.
    cases = OrderedGroups.sorting(
        events, keys, [*row_order(mapping.lifecycle, features), F.col(SOURCE_DIGEST)]
    )
    # A case that starts with a main-table event is already in the cohort, so the join can be skipped.
    if mapping.start_event not in mapping.main_events:
        events = restrict_to_cases(events, get_cohort_case_ids(candidates, mapping))
    log = scan_and_fill_nulls(
        cases,
        events,
        features,
        {CASE_LEN: group_size(), "_first_event": first_non_null(EVENT)},
    )
    if mapping.start_event is not None:
        log = log.where(F.col("_first_event") == mapping.start_event)
    return drop_values(log, mapping.drop).select(
        CASE, EVENT, TIME, *map(quoted, features), CASE_LEN
    )


def event_log(tables: Mapping[str, DataFrame], config: Config) -> DataFrame:
    """Build the event log, reading each source table once."""
    return assemble_log(stage_candidate_events(tables, config), config.log)
