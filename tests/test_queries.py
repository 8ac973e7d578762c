"""Check every built-in query against its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tendertrace.cli import get_named_queries
from tendertrace.operators.skew import HEAVY_ROWS_SETTING
from tendertrace.plans.definitions import load_sql_definitions
from tests.comparing import assert_same_table, run_sql

QUERIES = get_named_queries()
SQL_DEFINITIONS = load_sql_definitions()

# These queries report on the tables or bins themselves, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_column_cardinalities": 60,
    "count_cases": 1,
    "duplicate_stats": 10,
    "duration_diagnostics": 1,
    "log_region_overview": 1,
    "profile_catalog": 62,
    "source_integrity_report": 10,
    "table_profile": 1,
    "table_shape": 10,
    "threshold_bunching": 126,
}


@pytest.fixture(scope="module")
def pool():
    with ThreadPoolExecutor(5) as executor:
        yield executor, {}
        executor.shutdown(cancel_futures=True)


@pytest.fixture
def run(request, pool):
    """Run this test's query. Planning dominates small queries, so all parametrizations are submitted together."""
    executor, futures = pool

    def execute_query(session, input_dir, name):
        result_df = QUERIES[name](session, input_dir)
        return result_df, result_df.toArrow()

    def submit_and_wait(session, input_dir):
        for test in request.session.items:
            if (
                test.originalname == request.node.originalname
                and test.path == request.path
                and test not in futures
            ):
                futures[test] = executor.submit(
                    execute_query, session, input_dir, test.callspec.params["name"]
                )
        return futures[request.node].result()

    return submit_and_wait


@pytest.fixture(scope="module")
def slicing_session(spark):
    session = spark.newSession()
    session.conf.set(HEAVY_ROWS_SETTING, "1")
    return session


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql(spark, small_dir, run, capsys, name):
    result_df, actual = run(spark, small_dir)
    assert_same_table(actual, run_sql(SQL_DEFINITIONS[name], small_dir))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not any(
        operator in plan
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
    )


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_query_matches_reference_sql_on_edge_case_and_skewed_data(
    slicing_session, odd_dir, run, name
):
    _, actual = run(slicing_session, odd_dir)
    assert actual.num_rows > 0
    assert_same_table(actual, run_sql(SQL_DEFINITIONS[name], odd_dir))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(spark, empty_dir, run, name):
    _, actual = run(spark, empty_dir)
    assert actual.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
