"""Write data profiles of a catalog's tables, computed after deduplication and cleaning but before filtering."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.config import require_columns
from tendertrace.operators.cleaning import clean_table
from tendertrace.operators.filters import stack_tables
from tendertrace.operators.profiling import (
    column_name,
    unpivot_profile,
    table_profile,
    value_counts,
    with_frequency,
)
from tendertrace.operators.quality import find_rejected_dates, summarize_rejected_dates
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint

QUARANTINE = "quarantine.csv"
FREQUENCY_HEADER = ("Column", "Value", "Frequency (%)")


def save_missing_reports(
    catalog: Catalog, names: Sequence[str], output_dir: str
) -> DataFrame:
    """Write a one-row ``<table>_stats_missing`` report per table; return the combined stats, one row per column."""
    config = catalog.config

    def save_report(name: str) -> DataFrame:
        stats = checkpoint(table_profile(clean_table(catalog.load(name), name, config)))
        report = stats.select(F.lit(catalog.file_name(name)).alias("file_name"), "*")
        write_delimited(
            report, f"{output_dir}/{name}_stats_missing.csv", config.text.separator
        )
        return unpivot_profile(stats)

    return stack_tables(catalog.for_each(names, save_report))


def save_frequency_reports(
    catalog: Catalog, names: Sequence[str], output_dir: str
) -> DataFrame:
    """Write a ``<table>_stats_distinct`` report per table with profiled columns; return the combined frequencies."""
    config = catalog.config

    def save_report(name: str) -> DataFrame:
        table = clean_table(catalog.load(name), name, config)
        columns = config.profiled_columns_of(name)
        require_columns(name, table.columns, columns)
        frequencies = with_frequency(checkpoint(value_counts(table, columns)))
        sorted_df = frequencies.orderBy("column_index", F.desc("n_rows"), "value")
        report = sorted_df.select(column_name(columns), "value", "frequency_pct").toDF(
            *FREQUENCY_HEADER
        )
        write_delimited(
            report, f"{output_dir}/{name}_stats_distinct.csv", config.text.separator
        )
        return frequencies.select(
            column_name(columns), "value", "n_rows", "frequency_pct"
        )

    return stack_tables(
        catalog.for_each(filter(config.profiled_columns_of, names), save_report)
    )


def save_quarantine(catalog: Catalog, output_dir: str) -> DataFrame:
    """Quarantine every source row with an unparseable event date, with its table and column; return a summary."""
    rejected = checkpoint(find_rejected_dates(catalog.mapped_tables(), catalog.config))
    write_delimited(
        rejected, f"{output_dir}/{QUARANTINE}", catalog.config.text.separator
    )
    return summarize_rejected_dates(rejected)
