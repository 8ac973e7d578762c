"""Stage one: build the event log from a catalogue."""

from functools import partial

from pyspark.sql import DataFrame

from tendertrace.columns import CASE, EVENT
from tendertrace.operators.extraction import (
    DATE_TEXT,
    assemble_log,
    find_blocking_dates,
    stage_candidate_events,
)
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint, run_concurrently

EVENT_LOG = "event_log.csv"
CASE_IDS = "case_ids.csv"
INVALID_DATES = "invalid_dates.csv"


class InvalidDateError(ValueError):
    """Raised when a strict build finds an invalid date in a selected case."""


def build_log(
    catalog: Catalog, output_dir: str, strict: bool = False, distinct_ids: bool = False
) -> DataFrame:
    """Build and write the event log, its case ids and a report of invalid dates in the selected cases.

    Invalid dates are excluded from the log. A ``strict`` build instead fails after writing the report, leaving
    any existing log unchanged. Case ids are written once per event unless ``distinct_ids`` is set.
    """
    mapping = catalog.config.log

    def write_output(df: DataFrame, filename: str) -> None:
        write_delimited(df, f"{output_dir}/{filename}", catalog.config.text.separator)

    candidates_df = stage_candidate_events(catalog.mapped_tables(), catalog.config)
    invalid_dates_df = find_blocking_dates(candidates_df, mapping)
    if strict and (invalid_row := invalid_dates_df.first()):
        write_output(invalid_dates_df, INVALID_DATES)
        raise InvalidDateError(
            f"case {invalid_row[CASE]} has the invalid {invalid_row[EVENT]} date {invalid_row[DATE_TEXT]!r}; "
            f"all such dates are listed in {output_dir}/{INVALID_DATES}"
        )

    log = checkpoint(assemble_log(candidates_df, mapping))
    case_ids_df = (
        log.select(CASE).distinct().orderBy(CASE) if distinct_ids else log.select(CASE)
    )
    outputs = {EVENT_LOG: log, CASE_IDS: case_ids_df, INVALID_DATES: invalid_dates_df}
    run_concurrently(
        catalog.spark,
        (partial(write_output, df, filename) for filename, df in outputs.items()),
    )
    return log
