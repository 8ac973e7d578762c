"""Check that jobs produce the same results when shuffle files are lost during execution."""

import pytest

from tendertrace.plans import durations, logs, mining, oversight
from tendertrace.plans.definitions import load_sql_definitions
from tests.comparing import assert_same_table, run_sql
from tests.failures import losing_shuffle_files

QUERIES = [
    logs.build_event_log,
    logs.restrict_log_to_listed_cases,
    logs.export_sorted_log,
    durations.event_timing,
    mining.directly_follows_graph,
    oversight.subcontract_networks,
]


def test_sliced_salted_and_iterative_jobs_recover_from_lost_shuffle_files(
    spark, small_dir, eager_slicing
):
    with losing_shuffle_files(spark) as retried_stages:
        results = {
            query.__name__: query(spark, small_dir).toArrow() for query in QUERIES
        }
    assert retried_stages
    definitions = load_sql_definitions()
    for name, actual in results.items():
        assert_same_table(actual, run_sql(definitions[name], small_dir))
