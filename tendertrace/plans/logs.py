"""Build, filter, split, export and maintain event logs."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendertrace.columns import CASE
from tendertrace.config import Config, load_config
from tendertrace.jobs.build import build_log
from tendertrace.jobs.enrich import enrich_log
from tendertrace.jobs.exchange import export_log, export_xes
from tendertrace.jobs.maintain import LogStore
from tendertrace.jobs.report import save_own_type_splits, save_threshold_splits
from tendertrace.jobs.restrict import restrict_log
from tendertrace.jobs.stages import run_stages
from tendertrace.operators import cases
from tendertrace.operators.extraction import event_log
from tendertrace.operators.profiling import summarize_attribute, preview
from tendertrace.procurement import CONTRACT_END, NOTICE, PROCUREMENT, REGION, TYPE
from tendertrace.sources.catalog import LISTED_IDS, Catalog
from tendertrace.workspace import checkpoint, run_concurrently, new_scratch_path

# Columns that can differ between source rows recording the same event.
INCIDENTAL_COLUMNS = (
    "oggetto_lotto",
    "descrizione_cpv",
    "flag_prevalente",
    "id_aggiudicazione",
    "criterio_aggiudicazione",
    "asta_elettronica",
    "importo_aggiudicazione",
    "codice_fiscale",
    "cf_subappaltante",
    "progressivo_sal",
    "importo_sal",
    "citta_codice",
)


def build_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: Config = PROCUREMENT,
    strict: bool = False,
) -> DataFrame:
    """Build the event log for the selected tenders and save it with its case IDs and unparseable dates."""
    return build_log(
        Catalog(spark, data_dir, config),
        output_dir or new_scratch_path(spark, "build"),
        strict,
    )


def build_award_level_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save a log with one case per award; only the configuration differs from the tender log."""
    return build_event_log(spark, data_dir, output_dir, load_config("awards"))


def restrict_log_to_listed_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Filter the log to cases in the external list of IDs found in EU notices, and save the result."""
    catalog = Catalog(spark, data_dir)
    return restrict_log(
        catalog.log(),
        catalog.listed_ids(),
        output_dir or new_scratch_path(spark, "restrict"),
        PROCUREMENT,
    )


def build_completed_listed_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the log without incidental columns; keep the listed cases that run from notice to contract end."""
    config = replace(
        PROCUREMENT, log=replace(PROCUREMENT.log, exclude=INCIDENTAL_COLUMNS)
    )
    catalog = Catalog(spark, data_dir, config)
    output_dir = output_dir or new_scratch_path(spark, "completed")
    return restrict_log(
        build_log(catalog, output_dir),
        catalog.listed_ids(),
        output_dir,
        config,
        NOTICE,
        CONTRACT_END,
    )


def enrich_log_from_registers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and save the log, enriched with each tender's buyer, legal form, main work category and firm count."""
    catalog = Catalog(spark, data_dir)
    log = checkpoint(event_log(catalog.mapped_tables(), PROCUREMENT))
    return enrich_log(log, catalog, output_dir or new_scratch_path(spark, "enrich"))


def split_log_by_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split rows in the configured regions at each of the three thresholds and save the six resulting logs."""
    return save_threshold_splits(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "split"),
        PROCUREMENT,
    )


def split_log_by_own_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split rows at their contract type's threshold and save separate logs for central and regional buyers."""
    return save_own_type_splits(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "split"),
        PROCUREMENT,
    )


def catalog_to_duration_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: build the log from source tables, filter it, split it and report durations."""
    catalog = Catalog(spark, data_dir)
    return run_stages(
        catalog,
        catalog.path(LISTED_IDS),
        output_dir or new_scratch_path(spark, "stages"),
    )


def export_sorted_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log as globally sorted text with row numbers, then read it back."""
    return export_log(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "export"),
        PROCUREMENT,
    )


def export_log_as_xes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export the log as XES, the interchange format for process-mining tools, then read it back."""
    return export_xes(
        Catalog(spark, data_dir).log(),
        output_dir or new_scratch_path(spark, "export"),
        PROCUREMENT,
    )


def upsert_log_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert a newly built log into a store initialized from the saved log, fully replacing matching cases."""
    catalog = Catalog(spark, data_dir)
    store = LogStore(spark, output_dir or new_scratch_path(spark, "store"))

    def initialize_store_if_needed() -> None:
        if store.table.version < 0:
            store.start_from(catalog.log())

    _, updates = run_concurrently(
        spark,
        [
            initialize_store_if_needed,
            lambda: event_log(catalog.mapped_tables(), PROCUREMENT),
        ],
    )
    store.merge(updates)
    return store.read()


def repair_saved_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair a log after late rows were appended: fill attributes, deduplicate and recompute case lengths."""
    return cases.repair_log(Catalog(spark, data_dir).log())


def preview_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five distinct rows in case order, with the log's shape."""
    log = Catalog(spark, data_dir).log()
    return preview(cases.deduplicate_rows(log), [CASE, *cases.order_of_rows(log)])


def log_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows and cases per raw region value to reveal spellings that a region filter would miss."""
    return summarize_attribute(Catalog(spark, data_dir).log(), REGION)


def filter_completed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all events for cases that start with a tender notice and finish with a contract end."""
    return cases.filter_cases_by_endpoints(
        Catalog(spark, data_dir).log(), first=NOTICE, last=CONTRACT_END
    )


def filter_cases_in_period(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2020, 3, 1),
    end: datetime = datetime(2021, 3, 1),
) -> DataFrame:
    """Return all events for cases that overlap the given period."""
    return cases.filter_cases_by_period(Catalog(spark, data_dir).log(), start, end)


def sample_whole_cases(
    spark: SparkSession, data_dir: str, one_in: int = 20
) -> DataFrame:
    """Take a deterministic case-level sample across contract types and time, for desktop process-mining tools."""
    return cases.sample_cases(Catalog(spark, data_dir).log(), TYPE, one_in)


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per case with its first and last activity, time bounds, event count and duration in months."""
    return cases.summarize_cases(Catalog(spark, data_dir).log())


def case_first_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each case's first event and the first non-null value of every attribute."""
    return cases.get_first_values(Catalog(spark, data_dir).log())
