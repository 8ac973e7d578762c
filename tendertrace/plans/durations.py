"""Tender duration, lead time and workload queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendertrace.jobs.report import save_duration_report
from tendertrace.mining import timing
from tendertrace.operators import durations, sketches
from tendertrace.operators.thresholds import own_side
from tendertrace.procurement import (
    AMOUNT,
    AWARD,
    CONTRACT_END,
    CONTRACT_START,
    NOTICE,
    PROCEDURE,
    PROCUREMENT,
    REGION,
    REPRISE,
    SUSPENSION,
    TESTING,
    TYPE,
)
from tendertrace.sources.catalog import Catalog
from tendertrace.workspace import new_scratch_path

STAGES = {
    "award": (NOTICE, AWARD),
    "signing": (AWARD, CONTRACT_START),
    "execution": (CONTRACT_START, CONTRACT_END),
    "acceptance": (CONTRACT_END, TESTING),
}


def report_case_durations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a report of tender durations in months by contract type."""
    return save_duration_report(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "report"),
        PROCUREMENT,
    )


def duration_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of case durations across log rows and count non-positive values."""
    return durations.describe_durations(Catalog(spark, data_dir).log())


def duration_by_threshold_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare durations in months for tenders above and below their contract type's threshold."""
    return durations.compare_durations(
        Catalog(spark, data_dir).log().withColumn("side", own_side()), [TYPE, "side"]
    )


def duration_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute duration statistics by contract type, region and start year, with all subtotals."""
    return durations.cube_durations(Catalog(spark, data_dir).log(), [TYPE, REGION])


def slowest_cases(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the longest-running tenders per contract type and region, with the group's median duration."""
    return durations.longest_cases(Catalog(spark, data_dir).log(), [TYPE, REGION], top)


def stage_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lead times in days between lifecycle milestones for each award procedure."""
    return timing.lead_times(Catalog(spark, data_dir).log(), STAGES, PROCEDURE)


def completion_survival(
    spark: SparkSession, data_dir: str, until: datetime = datetime(2025, 1, 1)
) -> DataFrame:
    """Compute time-to-completion survival curves by contract type, censoring unfinished contracts."""
    return timing.survival_curves(
        Catalog(spark, data_dir).log(), CONTRACT_START, CONTRACT_END, TYPE, until
    )


def event_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each event's position in its case, its waiting time, and the case's elapsed and remaining days."""
    return timing.compute_event_timings(Catalog(spark, data_dir).log())


def suspension_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contract's suspension periods, from a suspension to the next resumption."""
    periods = timing.pair_periods(Catalog(spark, data_dir).log(), SUSPENSION, REPRISE)
    column_mapping = {
        "opened_at": "suspended_at",
        "closed_at": "resumed_at",
        "n_openings": "n_suspensions",
    }
    return periods.withColumnsRenamed(column_mapping)


def open_cases_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cases opened, closed and in progress by month and contract type."""
    return timing.monthly_workload(Catalog(spark, data_dir).log(), TYPE)


def stalled_cases_at_date(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = datetime(2023, 1, 1),
    silent_days: int = 365,
) -> DataFrame:
    """Find tenders that were open and inactive at ``as_of``, using ``silent_days`` as the inactivity threshold."""
    return timing.find_stalled_cases(
        Catalog(spark, data_dir).log(),
        as_of,
        silent_days,
        [CONTRACT_END, TESTING],
        AMOUNT,
    )


def approx_active_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active tender counts by region for each month and the trailing twelve months."""
    return sketches.estimate_active_cases(Catalog(spark, data_dir).log(), REGION)
