"""Audit queries for thresholds, contracts and firms."""

from pyspark.sql import DataFrame, SparkSession

from tendertrace.operators import execution, networks, registers, sketches, thresholds
from tendertrace.operators.cleaning import clean_table
from tendertrace.procurement import AMOUNT, DIVISION, PROCUREMENT, TYPE
from tendertrace.sources.catalog import Catalog


def eu_publication_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report above-threshold tenders published in the EU journal or found in EU notices, by region and year."""
    catalog = Catalog(spark, data_dir)
    return thresholds.publication_coverage(catalog.log(), catalog.listed_ids())


def threshold_bunching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure bunching of lot amounts just below each contract type's threshold."""
    return thresholds.amount_bunching(Catalog(spark, data_dir).log())


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate lot amount quantiles by contract type and product division, for comparison with the thresholds."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    return sketches.estimate_lot_quantiles(
        Catalog(spark, data_dir).log(), [TYPE, DIVISION], AMOUNT, quantiles
    )


def split_purchase_windows(
    spark: SparkSession, data_dir: str, within_days: int = 30
) -> DataFrame:
    """Find buyers whose rolling total of below-threshold lots of one contract type exceeds the threshold."""
    return thresholds.split_purchases(
        Catalog(spark, data_dir).raw("tender_notice"), within_days=within_days
    )


def tender_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the history of each tender's amount, type and region across notice corrections, with validity periods."""
    notices = Catalog(spark, data_dir).raw("tender_notice")
    return execution.build_version_history(
        clean_table(notices, "tender_notice", PROCUREMENT)
    )


def net_execution_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each contract's working days net of suspensions, which may overlap or be open-ended."""
    return execution.compute_net_working_days(
        *Catalog(spark, data_dir).tables(
            "contract_start", "contract_end", "suspensions"
        )
    )


def progress_during_suspension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find progress reports issued while their contract was suspended."""
    return execution.find_reports_during_suspension(
        *Catalog(spark, data_dir).tables("progress_states", "suspensions")
    )


def contract_overruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tender's paid and awarded amounts and actual and agreed end dates, alongside its contract variants."""
    tables = Catalog(spark, data_dir).tables(
        "awards", "progress_states", "contract_start", "contract_end", "variants"
    )
    return execution.compute_overruns(*tables)


def framework_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each tender's root framework agreement, at any hierarchy depth."""
    return networks.find_root_agreements(Catalog(spark, data_dir).raw("tender_notice"))


def subcontract_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of firms in the subcontracting graph."""
    return networks.find_firm_networks(Catalog(spark, data_dir).raw("subcontracts"))


def subcontract_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each firm's tier on a tender as the number of subcontracting hops from the winner."""
    return networks.compute_firm_tiers(
        *Catalog(spark, data_dir).tables("awards", "subcontracts")
    )


def supplier_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each buyer's supplier concentration by awarded amount, splitting joint awards among their members."""
    tables = Catalog(spark, data_dir).tables(
        "tender_notice", "awards", "economic_operator"
    )
    return registers.compute_buyer_concentration(*tables)
