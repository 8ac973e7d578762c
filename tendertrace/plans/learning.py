"""Forecasting and clustering. Forecast models train on cases that start before the cutoff and score the rest."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tendertrace.learning.clustering import cluster_by_activities
from tendertrace.learning.forecasts import (
    forecast_duration,
    forecast_remaining_time,
    forecast_variant,
)
from tendertrace.learning.next_activity import forecast_next_activity
from tendertrace.sources.catalog import Catalog
from tendertrace.workspace import new_scratch_path

CUTOFF = datetime(2021, 1, 1)


def predict_case_duration(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the days until contract end, as of each tender's start."""
    return forecast_duration(
        Catalog(spark, data_dir).log(),
        cutoff,
        output_dir or new_scratch_path(spark, "model"),
    )


def predict_remaining_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the days until contract end after each event of an open tender."""
    return forecast_remaining_time(
        Catalog(spark, data_dir).log(),
        cutoff,
        output_dir or new_scratch_path(spark, "model"),
    )


def predict_next_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Predict the next activity, or the end of the case, after each event."""
    return forecast_next_activity(
        Catalog(spark, data_dir).log(),
        cutoff,
        output_dir or new_scratch_path(spark, "model"),
    )


def predict_contract_variant(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = CUTOFF,
) -> DataFrame:
    """Score the risk, as of signing, that a contract will need an approved variant (amendment)."""
    return forecast_variant(
        Catalog(spark, data_dir).log(),
        cutoff,
        output_dir or new_scratch_path(spark, "model"),
    )


def cluster_cases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, clusters: int = 8
) -> DataFrame:
    """Cluster tenders by activity profile so that each cluster can be mined separately."""
    return cluster_by_activities(
        Catalog(spark, data_dir).log(),
        clusters,
        output_dir or new_scratch_path(spark, "model"),
    )
