"""Individual steps of the three pipeline stages, exposed for inspecting their inputs and outputs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.columns import TIME
from tendertrace.config import TextFormat
from tendertrace.jobs.build import CASE_IDS, build_log
from tendertrace.jobs.report import split_and_report
from tendertrace.operators import cases, durations, profiling, thresholds
from tendertrace.operators.cleaning import clean_table
from tendertrace.operators.extraction import (
    DATE_TEXT,
    SOURCE_DIGEST,
    extract_candidate_events,
    extract_event_dates,
    get_cohort_case_ids,
)
from tendertrace.operators.filters import drop_values, keep_values, stack_tables
from tendertrace.procurement import NOTICE, PROCUREMENT, TYPE
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import read_delimited
from tendertrace.workspace import new_scratch_path

MAPPING = PROCUREMENT.log


def _clean_notices(catalog: Catalog) -> DataFrame:
    return clean_table(
        catalog.load(MAPPING.main_table), MAPPING.main_table, PROCUREMENT
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct row count and column count of each source table."""
    catalog = Catalog(spark, data_dir)
    return stack_tables(
        catalog.for_each(
            MAPPING.tables, lambda name: profiling.table_shape(catalog.load(name))
        )
    )


def duplicate_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows in each raw source table."""
    catalog = Catalog(spark, data_dir)
    profiles = catalog.for_each(
        MAPPING.tables, lambda name: profiling.table_profile(catalog.raw(name))
    )
    return stack_tables(
        {
            name: profile.select(*profiling.TABLE_METRICS)
            for name, profile in profiles.items()
        }
    )


def table_profile(
    spark: SparkSession, data_dir: str, table: str = "awards"
) -> DataFrame:
    """Return a single-row profile of a raw table: shape, duplicates and missing values per column."""
    return profiling.table_profile(Catalog(spark, data_dir).raw(table))


def allow_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned notices that match the allow list, which determine the log's cases."""
    return keep_values(_clean_notices(Catalog(spark, data_dir)), MAPPING.keep)


def deny_list_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop cleaned notices with an unclassified region; keep those with a null region."""
    return drop_values(_clean_notices(Catalog(spark, data_dir)), MAPPING.drop)


def parse_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct event date string with its parsed timestamp, which is null for invalid dates."""
    dates = extract_event_dates(Catalog(spark, data_dir).mapped_tables(), PROCUREMENT)
    return dates.dropna(subset=[DATE_TEXT]).select(DATE_TEXT, TIME).distinct()


def extract_events(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = (MAPPING.main_table,)
) -> DataFrame:
    """Extract events and their features from the given tables' distinct rows; defaults to the filtered notices."""
    catalog = Catalog(spark, data_dir)
    candidates = extract_candidate_events(
        catalog.for_each(tables, catalog.raw), PROCUREMENT
    )
    return candidates.where(F.isnotnull(TIME)).distinct().drop(SOURCE_DIGEST, DATE_TEXT)


def union_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the events from all tables, before orphan events are dropped and attributes are filled."""
    return extract_events(spark, data_dir, MAPPING.tables)


def cohort_semi_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events for tenders in the cohort, regardless of their start activity."""
    candidates = extract_candidate_events(
        Catalog(spark, data_dir).mapped_tables(), PROCUREMENT
    )
    cohort_events = cases.restrict_to_cases(
        candidates.where(F.isnotnull(TIME)), get_cohort_case_ids(candidates, MAPPING)
    )
    return cohort_events.drop(SOURCE_DIGEST, DATE_TEXT)


def case_id_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the log and read back the distinct case IDs saved for external lookup."""
    output_dir = output_dir or new_scratch_path(spark, "build")
    build_log(Catalog(spark, data_dir), output_dir, distinct_ids=True)
    return read_delimited(spark, f"{output_dir}/{CASE_IDS}", TextFormat())


def dedup_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the saved log with duplicate rows removed."""
    return cases.deduplicate_rows(Catalog(spark, data_dir).log())


def sort_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and add row numbers ordered by case and timestamp."""
    return cases.add_row_numbers(Catalog(spark, data_dir).log())


def count_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact row and case counts for the saved log."""
    return cases.count_cases(Catalog(spark, data_dir).log())


def cases_starting_with(
    spark: SparkSession, data_dir: str, activity: str = NOTICE
) -> DataFrame:
    """Return all events for cases that start with the given activity."""
    return cases.filter_cases_by_endpoints(
        Catalog(spark, data_dir).log(), first=activity
    )


def case_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's first and last activity."""
    return cases.get_case_endpoints(Catalog(spark, data_dir).log())


def case_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's earliest and latest timestamps."""
    return cases.get_case_bounds(Catalog(spark, data_dir).log())


def attach_case_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and add the case's earliest and latest timestamps to each row."""
    return cases.attach_case_bounds(Catalog(spark, data_dir).log())


def case_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log and recompute ``case_len``."""
    return cases.recompute_case_lengths(Catalog(spark, data_dir).log())


def fill_case_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the log, then forward-fill and backward-fill null attributes within each case."""
    return cases.fill_attributes(Catalog(spark, data_dir).log())


def case_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return case durations in months, with one row per case and contract type."""
    return durations.case_durations(Catalog(spark, data_dir).log(), [TYPE])


def region_scope(
    spark: SparkSession, data_dir: str, regions: Sequence[str] = PROCUREMENT.regions
) -> DataFrame:
    """Return distinct log rows that exactly match one of ``regions``; defaults to the threshold split's regions."""
    return cases.deduplicate_rows(
        thresholds.in_regions(Catalog(spark, data_dir).log(), regions)
    )


def threshold_split(
    spark: SparkSession, data_dir: str, threshold: float = 215000
) -> DataFrame:
    """Label rows in the configured regions as above or below the threshold, dropping rows with no amount."""
    return thresholds.split_at(region_scope(spark, data_dir), threshold)


def threshold_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the third stage on the saved log: save the six splits and the duration report, and return the report."""
    return split_and_report(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "report"),
        PROCUREMENT,
    )
