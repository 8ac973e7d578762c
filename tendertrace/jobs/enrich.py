"""Enrich an event log with tender details from the register tables."""

from pyspark.sql import DataFrame

from tendertrace.columns import CASE
from tendertrace.operators.cases import find_sort_ranges
from tendertrace.operators.registers import get_tender_details
from tendertrace.operators.skew import salted_join
from tendertrace.procurement import REGISTERS, TENDER
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint

ENRICHED_LOG = "enriched_log.csv"


def enrich_log(log: DataFrame, catalog: Catalog, output_dir: str) -> DataFrame:
    """Left join a log to ``get_tender_details`` and write the sorted result, preserving duplicate rows."""
    config = catalog.config
    details = get_tender_details(
        *catalog.tables(config.log.main_table, *REGISTERS)
    ).withColumnRenamed(TENDER, CASE)
    ranges = find_sort_ranges(log, config.log.lifecycle)
    enriched = checkpoint(
        ranges.scan(
            salted_join(log, details, [CASE], "left", ranges.heavy).fillna(
                {"n_firms": 0}
            ),
            {},
        )
    )
    write_delimited(enriched, f"{output_dir}/{ENRICHED_LOG}", config.text.separator)
    return enriched
