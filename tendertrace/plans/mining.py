"""Process-mining queries: process maps, trace variants, conformance checking and model discovery."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tendertrace.mining import alignment, conformance, discovery, maps, replay, traces
from tendertrace.mining.process_tree import Tree
from tendertrace.procurement import STANDARD_PROCESS_TREE, TYPE
from tendertrace.sources.catalog import Catalog


def activity_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each activity occurs, starts a case, ends a case or repeats within a case."""
    return maps.summarize_activities(Catalog(spark, data_dir).log())


def directly_follows_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the directly-follows graph with the frequency and waiting time of each transition."""
    return maps.directly_follows(Catalog(spark, data_dir).log())


def eventually_follows_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often one activity follows another, directly or indirectly, within a case."""
    return maps.eventually_follows(Catalog(spark, data_dir).log())


def dependency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each activity pair as causal, parallel or unrelated, with its dependency and loop measures."""
    return maps.dependencies(Catalog(spark, data_dir).log())


def process_drift_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure year-over-year process drift between tender cohorts."""
    return maps.yearly_drift(Catalog(spark, data_dir).log())


def expected_remaining_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean number of steps and days remaining after each activity."""
    return maps.estimate_remaining_steps_and_days(Catalog(spark, data_dir).log())


def trace_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trace variants with their frequency and mean duration in days."""
    return traces.rank_traces(Catalog(spark, data_dir).log())


def filter_frequent_traces(
    spark: SparkSession, data_dir: str, percent: int = 80
) -> DataFrame:
    """Filter the log to cases that follow the most frequent trace variants."""
    return traces.keep_frequent_traces(Catalog(spark, data_dir).log(), percent)


def conformance_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cases that violate each lifecycle ordering rule."""
    return conformance.find_rule_violations(
        Catalog(spark, data_dir).log(), conformance.procurement_rules()
    )


def lifecycle_alignment_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each case's alignment cost (minimum extra and missing events) against the standard lifecycle."""
    return alignment.alignment_costs(Catalog(spark, data_dir).log())


def score_unusual_cases(
    spark: SparkSession, data_dir: str, top_percent: float = 1.0
) -> DataFrame:
    """Compute an anomaly score for each tender's trace and flag the least likely ones for audit."""
    return conformance.compute_anomaly_scores(
        Catalog(spark, data_dir).log(), top_percent
    )


def discover_process_model(
    spark: SparkSession, data_dir: str, noise: float = 0.1
) -> DataFrame:
    """Discover a sound process tree per contract type; return one row per node, with the fraction of fitting cases."""
    return discovery.discover_trees(Catalog(spark, data_dir).log(), TYPE, noise)


def replay_process_model(
    spark: SparkSession, data_dir: str, tree: Tree | Sequence = STANDARD_PROCESS_TREE
) -> DataFrame:
    """Replay the log on a process tree and return the exact fraction of fully fitting cases per contract type."""
    return replay.replay_tree(Catalog(spark, data_dir).log(), Tree.of(tree), TYPE)
