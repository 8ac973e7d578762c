"""Tests that task count scales with table size while task size and shuffle volume stay bounded."""

from datetime import datetime, timedelta
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tendertrace.jobs.maintain import IncrementalLog
from tendertrace.mining.maps import (
    FROM,
    TO,
    extract_steps_with_boundaries,
    count_steps_per_case,
)
from tendertrace.operators import skew
from tendertrace.operators.cases import find_heavy_cases
from tendertrace.operators.skew import HEAVY_ROWS_SETTING
from tendertrace.plans import logs, mining, steps
from tendertrace.plans.definitions import load_sql_definitions
from tendertrace.procurement import AMOUNT, AWARD, CONTRACT_END, NOTICE, REGION, TYPE
from tendertrace.sizing import TASK_ROWS_SETTING
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.logs import read_log
from tests.comparing import (
    assert_same_table,
    memory_of_reads,
    rows_sent,
    run_sql,
    task_loads,
)
from tests.made_up import SCHEMAS, make_trace_rows

N_ROWS, TASK_ROWS = 30_000, 1000
SELECTED_ATTRIBUTES = {
    "anno_pubblicazione": "2020",
    "settore": "SETTORI ORDINARI",
    "cod_tipo_scelta_contraente": "1",
    "cod_modalita_realizzazione": "1",
}
SQL_DEFINITIONS = load_sql_definitions()
BOUNDED_QUERIES = [
    steps.fill_case_attributes,
    logs.repair_saved_log,
    logs.split_log_by_threshold,
    steps.threshold_report,
    logs.split_log_by_own_type,
    steps.cases_starting_with,
    logs.filter_cases_in_period,
    steps.attach_case_bounds,
    mining.process_drift_by_year,
    steps.sort_log,
    steps.cohort_semi_join,
    steps.dedup_rows,
    steps.region_scope,
    logs.preview_log,
    steps.threshold_split,
]
SKEW_TEST_QUERIES = [
    logs.split_log_by_own_type,
    steps.threshold_report,
    logs.filter_cases_in_period,
    steps.attach_case_bounds,
    steps.cases_starting_with,
    mining.process_drift_by_year,
    steps.sort_log,
    steps.case_length,
    steps.threshold_split,
]


@pytest.fixture(scope="module")
def long_dir(tmp_path_factory) -> str:
    """Write a synthetic log sized for 30 tasks, with 10% of its rows in one case, and its source tables."""
    folder = tmp_path_factory.mktemp("long")
    tables = {name: [] for name in SCHEMAS}
    for index, length in enumerate([3000] + [60] * 450):
        case_id, start = f"case{index:03d}", datetime(2019, 9, 1) + timedelta(
            days=index, seconds=index
        )
        n_awards = 1 + index % 57
        names = [NOTICE] + [AWARD] * n_awards + [CONTRACT_END] * (length - n_awards - 3)
        rows = make_trace_rows(
            case_id,
            names,
            start,
            **{TYPE: "WSU"[index % 3], AMOUNT: index * 2e4, REGION: "LAZIO"},
        )
        tables["saved_log"] += [*rows, rows[1], rows[2] | {AMOUNT: None}]
        tables["tender_notice"].append(
            {"cig": case_id, "data_pubblicazione": str(start), **SELECTED_ATTRIBUTES}
        )
        tables["testing"] += [
            {"cig": case_id, "data_cert_collaudo": str(row["event_timestamp"])}
            for row in rows[1:]
        ]
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]),
            folder / f"{name}.parquet",
            row_group_size=250,
        )
    return str(folder)


def write_log(folder, rows: list[dict]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, SCHEMAS["saved_log"]),
        folder / "saved_log.parquet",
        row_group_size=250,
    )
    return str(folder)


@pytest.fixture(scope="module")
def many_cases_dir(tmp_path_factory) -> str:
    """Write a synthetic log with ``9 * TASK_ROWS`` short cases and one long case."""
    rows = []
    for index, n_awards in enumerate([3000] + [1] * 9000):
        start = datetime(2019, 9, 1) + timedelta(hours=2 * index)
        names = [NOTICE, *[AWARD] * n_awards, CONTRACT_END]
        attributes = {TYPE: "WSU"[index % 3], AMOUNT: index * 1e3, REGION: "LAZIO"}
        rows += make_trace_rows(f"case{index:04d}", names, start, **attributes)
    return write_log(tmp_path_factory.mktemp("many"), rows + rows[::100])


@pytest.fixture(scope="module")
def flooded_dir(tmp_path_factory, long_dir) -> str:
    """Copy the ``long_dir`` log, heavily duplicating one row of the long case and one row of a short case."""
    rows = pq.read_table(f"{long_dir}/saved_log.parquet").to_pylist()
    return write_log(
        tmp_path_factory.mktemp("flooded"), rows + [rows[2], rows[-1]] * 4 * TASK_ROWS
    )


@pytest.fixture
def small_tasks(spark):
    settings = {
        TASK_ROWS_SETTING: TASK_ROWS,
        HEAVY_ROWS_SETTING: TASK_ROWS,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)


def get_verified_task_loads(spark, query, folder: str) -> list[tuple[int, int]]:
    """Run a query, assert that its result matches its SQL definition, and return its ``task_loads``."""
    with task_loads(spark) as loads:
        result = query(spark, folder).toArrow()
    assert result.num_rows > 0
    assert_same_table(result, run_sql(SQL_DEFINITIONS[query.__name__], folder))
    return loads


def test_salted_distinct_preserves_sums_of_heavily_duplicated_rows(
    spark, flooded_dir, small_tasks
):
    log = read_log(spark, f"{flooded_dir}/saved_log.parquet")
    weighted_df = log.selectExpr("1L AS count", "*")
    heavy_cases = find_heavy_cases(weighted_df)
    assert heavy_cases.has_copies
    assert_same_table(
        skew.salted_distinct(weighted_df, heavy_cases, summed=["count"]),
        log.groupBy(*log.columns).count(),
    )


def test_read_log_uses_small_splits_without_changing_session_config(
    spark, long_dir, small_tasks
):
    original_conf = spark.conf.getAll
    log = read_log(spark, f"{long_dir}/saved_*.parquet")
    assert log.rdd.getNumPartitions() >= N_ROWS // TASK_ROWS and log.count() == N_ROWS
    assert log.sparkSession is spark and spark.conf.getAll == original_conf


def test_sort_does_not_buffer_large_row_group_in_scan_task(
    spark, long_dir, small_tasks, tmp_path
):
    pq.write_table(
        pq.read_table(f"{long_dir}/saved_log.parquet"),
        tmp_path / "saved_log.parquet",
        N_ROWS,
    )
    rows_per_task = N_ROWS // 250
    spark.conf.set(TASK_ROWS_SETTING, rows_per_task)
    spark.conf.set(HEAVY_ROWS_SETTING, rows_per_task)
    sorted_df = steps.sort_log(spark, str(tmp_path))
    with memory_of_reads(spark) as scan_memory, task_loads(spark) as loads:
        result = sorted_df.toArrow()
    assert max(scan_memory) == 0
    assert max(shuffle_rows for _, shuffle_rows in loads) < 3 * rows_per_task
    assert result["position"].to_pylist() == list(range(1, result.num_rows + 1))
    assert_same_table(result, run_sql(SQL_DEFINITIONS["sort_log"], tmp_path))


@pytest.mark.parametrize(
    "n_splits, share",
    [(170, 120), (400, 30)],
    ids=["near a share", "smaller than a wide range"],
)
def test_small_splits_yield_at_least_one_range_per_task(
    spark, small_tasks, n_splits, share
):
    spark.conf.set(TASK_ROWS_SETTING, share)
    spark.conf.set(HEAVY_ROWS_SETTING, 1)
    ranges = skew.find_ranges(spark.range(N_ROWS, numPartitions=n_splits), [], ["id"])
    assert len(ranges.cuts) + 1 >= ranges.n_tasks > 0.9 * N_ROWS / share


def count_shuffled_rows(loads: list[tuple[int, int]]) -> int:
    return sum(shuffle_rows for _, shuffle_rows in loads)


def test_xes_round_trip_shuffles_log_once(spark, long_dir, small_tasks):
    loads = get_verified_task_loads(spark, logs.export_log_as_xes, long_dir)
    assert count_shuffled_rows(loads) < 1.2 * N_ROWS
    assert max(shuffle_rows for _, shuffle_rows in loads) < 2.5 * TASK_ROWS


def test_xes_export_keeps_heavy_trace_intact_in_well_formed_xml(
    spark, long_dir, small_tasks, tmp_path
):
    logs.export_log_as_xes(spark, long_dir, str(tmp_path))
    parts = map(ElementTree.parse, tmp_path.glob("log.xes/*.xes"))
    lengths = [
        len(trace.findall("{*}event"))
        for part in parts
        for trace in part.iterfind("{*}trace")
    ]
    assert sorted(lengths) == [58] * 450 + [2998]


def test_upsert_writes_each_non_skewed_case_to_one_file(
    spark, long_dir, small_tasks, plain_shuffles, tmp_path
):
    merged_df = logs.upsert_log_cases(spark, long_dir, str(tmp_path))
    assert_same_table(merged_df, run_sql(SQL_DEFINITIONS["upsert_log_cases"], long_dir))
    case_ids_per_file = [
        pq.read_table(path)["case_id"].to_pylist()
        for path in tmp_path.glob("*-full/part-*")
    ]
    assert (
        sum(len(set(case_ids) - {"case000"}) for case_ids in case_ids_per_file) == 450
    )
    assert max(map(len, case_ids_per_file)) < 3 * TASK_ROWS


def test_sorted_export_shuffles_log_once(spark, long_dir, small_tasks):
    with rows_sent(spark) as shuffle_writes:
        get_verified_task_loads(spark, logs.export_sorted_log, long_dir)
    assert N_ROWS <= sum(shuffle_writes) < 1.2 * N_ROWS


def test_export_of_heavily_duplicated_rows_needs_no_extra_shuffle(
    spark, flooded_dir, small_tasks
):
    with rows_sent(spark) as shuffle_writes:
        get_verified_task_loads(spark, logs.export_sorted_log, flooded_dir)
    assert sum(shuffle_writes) < 1.2 * N_ROWS


def test_embedded_newline_in_export_reshuffles_only_affected_file(
    spark, long_dir, small_tasks, tmp_path
):
    rows = pq.read_table(f"{long_dir}/saved_log.parquet").to_pylist()
    # The region value with an embedded newline is synthetic.
    folder = write_log(tmp_path, [*rows, rows[-1] | {REGION: 'LA\n"ZIO"'}])
    with rows_sent(spark) as shuffle_writes:
        exported = logs.export_sorted_log(
            spark, folder, str(tmp_path / "città 100%")
        ).toArrow()
    assert_same_table(exported, run_sql(SQL_DEFINITIONS["export_sorted_log"], folder))
    assert sum(shuffle_writes) < 1.2 * N_ROWS


def test_transitions_of_non_skewed_cases_are_aggregated_before_shuffle(
    spark, many_cases_dir, small_tasks
):
    with rows_sent(spark) as shuffle_writes:
        get_verified_task_loads(spark, mining.process_drift_by_year, many_cases_dir)
    assert sum(shuffle_writes) < 1.2 * N_ROWS


def test_steps_are_counted_and_scored_in_small_tasks(spark, long_dir, small_tasks):
    with task_loads(spark) as loads:
        assert mining.score_unusual_cases(spark, long_dir).toArrow().num_rows == 451
    assert max(map(sum, loads)) < 3 * TASK_ROWS
    log = read_log(spark, f"{long_dir}/saved_log.parquet")
    step_counts_df = count_steps_per_case(log).selectExpr(
        "case_id", "step.*", "n AS count"
    )
    assert_same_table(
        step_counts_df,
        extract_steps_with_boundaries(log).groupBy("case_id", FROM, TO).count(),
    )


def test_delivery_is_stored_in_one_shuffle_and_large_redelivery_is_idempotent(
    spark, long_dir, small_tasks, tmp_path, monkeypatch
):
    store = IncrementalLog(spark, str(tmp_path))
    tables = Catalog(spark, long_dir).mapped_tables()
    expected = run_sql(SQL_DEFINITIONS["build_event_log"], long_dir)
    with rows_sent(spark) as shuffle_writes:
        store.deliver(
            tables
            | {"tender_notice": tables["tender_notice"].union(tables["tender_notice"])}
        )
    # Expect one shuffle to store the events and another to assemble the log.
    assert sum(shuffle_writes) < 2.5 * expected.num_rows
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    assert [row.change for row in store.deliver(tables).collect()] == [
        "unchanged"
    ] * 451
    assert store.events.read().count() == expected.num_rows
    assert_same_table(store.read(), expected)
