"""Ingest delimited files as typed tables, and export event logs as delimited files or XES."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tendertrace.columns import quoted
from tendertrace.config import Config, TextFormat
from tendertrace.functions.numbers import sum_or_zero
from tendertrace.operators.cases import add_row_numbers
from tendertrace.operators.filters import stack_tables
from tendertrace.operators.profiling import compute_column_stats
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import read_delimited, write_delimited
from tendertrace.sources.files import write_parquet
from tendertrace.sources.schemas import column_types, log_schema
from tendertrace.sources.xes import read_xes, write_xes

SORTED_LOG = "sorted_log.csv"
XES_LOG = "log.xes"


def ingest_catalog(catalog: Catalog, output_dir: str) -> DataFrame:
    """Deduplicate each table, write it to ``<table>.parquet`` and return per-column statistics.

    Source files are parsed once. Statistics are computed from the written tables, so they verify the output.
    """

    def ingest_table(name: str) -> DataFrame:
        raw_df = catalog.raw(name)
        observation = Observation()
        distinct_df = raw_df.groupBy(*map(quoted, raw_df.columns)).agg(
            F.count("*").alias("_copies")
        )
        observed_df = distinct_df.observe(
            observation, sum_or_zero("_copies").alias("rows_read")
        ).drop("_copies")
        stats_df = compute_column_stats(
            write_parquet(observed_df, f"{output_dir}/{name}.parquet")
        )
        rows_read = (
            F.lit(observation.get["rows_read"]).cast("bigint").alias("rows_read")
        )
        return stats_df.select(
            "column_name",
            rows_read,
            F.col("n_rows").alias("rows_kept"),
            *stats_df.columns[2:],
        )

    return stack_tables(catalog.for_each(catalog.names, ingest_table))


def export_log(log: DataFrame, output_dir: str, config: Config) -> DataFrame:
    """Write a log's distinct rows, globally sorted and numbered across part files, and read them back."""
    path = f"{output_dir}/{SORTED_LOG}"
    separator = config.text.separator
    numbered_df = add_row_numbers(log, config.log.lifecycle)
    write_delimited(numbered_df, path, separator)
    return read_delimited(
        log.sparkSession,
        path,
        TextFormat(separator, column_types=column_types(numbered_df.schema)),
    )


def export_xes(log: DataFrame, output_dir: str, config: Config) -> DataFrame:
    """Write a log as XES files for process-mining tools and read its events back."""
    write_xes(log, f"{output_dir}/{XES_LOG}", config.log.lifecycle)
    return read_xes(log.sparkSession, f"{output_dir}/{XES_LOG}", log_schema(config))
