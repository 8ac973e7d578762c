"""Clean, profile and validate the source tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.columns import CASE
from tendertrace.jobs.profile import (
    save_frequency_reports,
    save_missing_reports,
    save_quarantine,
)
from tendertrace.operators import quality, sketches
from tendertrace.operators.cleaning import clean_table, normalize_flag
from tendertrace.operators.filters import stack_tables, union_all
from tendertrace.procurement import (
    AWARD_ID,
    BUYER,
    FIRM,
    FRAMEWORK_TENDER,
    PROCUREMENT,
    REGISTERS,
    TENDER,
)
from tendertrace.sources.catalog import Catalog
from tendertrace.workspace import run_concurrently, new_scratch_path

NOTICES = PROCUREMENT.log.main_table
TITLE_AND_PRODUCT = (
    "oggetto_lotto",
    "cod_cpv",
    "descrizione_cpv",
    "flag_prevalente",
    "citta_codice",
)
HIGH_CARDINALITY_COLUMNS = {
    NOTICES: (BUYER, FRAMEWORK_TENDER, "cod_cpv"),
    "awards": (FIRM,),
    "progress_states": (TENDER,),
}


def clean_tender_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate notices, shorten labels and add the product division and framework flag, without filtering."""
    return clean_table(Catalog(spark, data_dir).load(NOTICES), NOTICES, PROCUREMENT)


def normalize_auction_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct award's electronic-auction flag as an integer and report unparseable values."""
    awards = normalize_flag(Catalog(spark, data_dir).load("awards"), "asta_elettronica")
    return awards.select(TENDER, AWARD_ID, "asta_elettronica", "rejected_text")


def load_without_columns(
    spark: SparkSession, data_dir: str, exclude: Sequence[str] = TITLE_AND_PRODUCT
) -> DataFrame:
    """Load notices without the excluded columns; the default deduplicates a tender's per-product rows."""
    return Catalog(spark, data_dir).load(NOTICES, exclude)


def profile_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile size, duplicate rows and missing values, and save one report per source table."""
    output_dir = output_dir or new_scratch_path(spark, "profile")
    return save_missing_reports(
        Catalog(spark, data_dir), PROCUREMENT.log.tables, output_dir
    )


def profile_value_frequencies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute relative value frequencies for the profiled columns and save one report per table."""
    output_dir = output_dir or new_scratch_path(spark, "profile")
    return save_frequency_reports(
        Catalog(spark, data_dir), PROCUREMENT.log.tables, output_dir
    )


def profile_operators_and_authorities(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save frequency and missing-value reports for the three reference tables, and return the frequencies."""
    report_args = (
        Catalog(spark, data_dir),
        REGISTERS,
        output_dir or new_scratch_path(spark, "profile"),
    )
    report_jobs = (
        partial(save_reports, *report_args)
        for save_reports in (save_frequency_reports, save_missing_reports)
    )
    frequencies, _ = run_concurrently(spark, report_jobs)
    return frequencies


def source_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate rows, missing tender IDs and IDs with no matching notice for each source table."""
    return quality.build_integrity_report(
        Catalog(spark, data_dir).mapped_tables(), NOTICES, TENDER
    )


def quarantine_invalid_dates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine rows with unparseable event dates and report whether each date would fail a strict build."""
    summary = save_quarantine(
        Catalog(spark, data_dir), output_dir or new_scratch_path(spark, "quarantine")
    )
    return summary.withColumnRenamed(CASE, TENDER)


def case_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reason each tender ID is included in or excluded from the built log."""
    tables = Catalog(spark, data_dir).mapped_tables()
    return quality.get_exclusion_reasons(tables, PROCUREMENT).withColumnRenamed(
        CASE, TENDER
    )


def reconcile_listed_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the external ID list with the log's cases and suggest likely matches for mistyped IDs."""
    catalog = Catalog(spark, data_dir)
    return quality.reconcile_ids(catalog.log(), catalog.listed_ids())


def approx_column_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column as a cheap initial profile."""
    tables = Catalog(spark, data_dir).mapped_tables()
    return stack_tables(
        {
            name: sketches.estimate_column_cardinalities(df)
            for name, df in tables.items()
        }
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find frequent tenders, buyers, firms and products (heavy hitters) without counting every value."""
    catalog = Catalog(spark, data_dir)

    def find_heavy_hitters(table_name: str) -> DataFrame:
        df = catalog.raw(table_name)
        return union_all(
            sketches.find_frequent_values(df, column, share).select(
                F.lit(column).alias("column_name"), "*"
            )
            for column in HIGH_CARDINALITY_COLUMNS[table_name]
        )

    return stack_tables(catalog.for_each(HIGH_CARDINALITY_COLUMNS, find_heavy_hitters))
