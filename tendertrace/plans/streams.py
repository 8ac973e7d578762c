"""Streaming jobs that process all available files. Reruns with the same ``output_dir`` process only new files."""

from pyspark.sql import DataFrame, SparkSession

from tendertrace.procurement import PROCUREMENT
from tendertrace.sources.catalog import Catalog
from tendertrace.streaming.cases import CaseBursts, CaseStates, OverdueSignings
from tendertrace.streaming.ingestion import (
    NoticeAwardMatches,
    SourceEvents,
    ThresholdRouting,
)
from tendertrace.streaming.summaries import MonthlyActivity, ProcessMap
from tendertrace.workspace import new_scratch_path


def stream_source_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest incoming source rows into a single deduplicated event table."""
    catalog = Catalog(spark, data_dir)
    job = SourceEvents(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(catalog.for_each(PROCUREMENT.log.tables, catalog.stream))


def stream_threshold_routing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Route incoming rows for listed cases into logs above and below their contract type's threshold."""
    catalog = Catalog(spark, data_dir)
    job = ThresholdRouting(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(catalog.log_stream(), catalog.listed_ids(), catalog.log)


def stream_notice_award_match(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join incoming awards to their tender notices and report the days from notice to award."""
    catalog = Catalog(spark, data_dir)
    job = NoticeAwardMatches(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(catalog.stream("tender_notice"), catalog.stream("awards"))


def stream_case_state(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each tender's current state, handling out-of-order events."""
    return CaseStates(spark, output_dir or new_scratch_path(spark, "stream")).catch_up(
        Catalog(spark, data_dir).log_stream()
    )


def stream_overdue_contract_starts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain alerts for tenders not signed within 60 days of award, retracting those invalidated by late data."""
    job = OverdueSignings(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(Catalog(spark, data_dir).log_stream())


def stream_case_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sessionize each tender's events, starting a new session after more than 90 days of inactivity."""
    return CaseBursts(spark, output_dir or new_scratch_path(spark, "stream")).catch_up(
        Catalog(spark, data_dir).log_stream()
    )


def stream_monthly_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain exact counts of events and active cases by activity and month."""
    job = MonthlyActivity(spark, output_dir or new_scratch_path(spark, "stream"))
    return job.catch_up(Catalog(spark, data_dir).log_stream())


def stream_directly_follows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the directly-follows graph, handling late events that fall between existing ones."""
    return ProcessMap(spark, output_dir or new_scratch_path(spark, "stream")).catch_up(
        Catalog(spark, data_dir).log_stream()
    )
