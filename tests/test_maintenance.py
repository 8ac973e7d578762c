import random

import pyarrow.parquet as pq
import pytest

from tendertrace.config import parse_config
from tendertrace.jobs.exchange import export_log
from tendertrace.jobs.maintain import IncrementalLog, LogStore, compare_logs
from tendertrace.operators import skew
from tendertrace.operators.cases import filter_cases_by_endpoints, repair_log
from tendertrace.operators.filters import union_all
from tendertrace.plans.definitions import load_sql_definitions
from tendertrace.plans.logs import build_event_log, split_log_by_threshold
from tendertrace.procurement import PROCUREMENT
from tendertrace.sources import versioned
from tendertrace.sources.catalog import Catalog
from tendertrace.sources.schemas import SOURCE_SCHEMAS
from tendertrace.workspace import checkpoint
from tests.comparing import (
    assert_same_table,
    read_parts,
    collect_sorted_rows,
    rows_read,
    rows_sent,
    run_sql,
)
from tests.made_up import (
    create_log_df,
    make_edge_case_tables,
    make_trace_rows,
    write_tables,
)


def test_merge_replaces_whole_cases_and_is_idempotent(spark, tmp_path):
    store = LogStore(spark, str(tmp_path))
    store.start_from(
        create_log_df(
            spark, make_trace_rows("old", "AB") * 2 + make_trace_rows("both", "ABC")
        )
    )
    update_df = create_log_df(
        spark, make_trace_rows("both", "X") * 2 + make_trace_rows("new", "Y")
    )
    assert store.merge(update_df) == {"kept": 1, "replaced": 1, "added": 1}
    merged_df = store.read()
    assert collect_sorted_rows(merged_df.select("case_id", "event_name", "origin")) == [
        ("both", "X", "replaced"),
        ("new", "Y", "added"),
        ("old", "A", "kept"),
        ("old", "B", "kept"),
    ]
    assert store.merge(update_df) == {"kept": 1, "replaced": 2, "added": 0}
    assert_same_table(store.read().drop("origin"), merged_df.drop("origin"))
    assert store.merge(create_log_df(spark, make_trace_rows("later", "Z"))) == {
        "kept": 3,
        "replaced": 0,
        "added": 1,
    }
    origins_df = store.read().select("case_id", "origin").distinct()
    assert collect_sorted_rows(origins_df.groupBy("origin").count()) == [
        ("added", 1),
        ("kept", 3),
    ]


def test_merged_log_is_scanned_once_and_shuffles_only_replaced_cases(
    spark, tmp_path, plain_shuffles, monkeypatch
):
    store = LogStore(spark, str(tmp_path))
    new_rows = [
        row for case in range(200) for row in make_trace_rows(f"new{case}", "A")
    ]
    store.start_from(
        create_log_df(
            spark, make_trace_rows("old", "AB" * 500) + make_trace_rows("both", "ABC")
        )
    )
    store.merge(create_log_df(spark, make_trace_rows("both", "X") + new_rows))
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 10)
    with rows_read(spark) as scanned, rows_sent(spark) as shuffled:
        assert store.read().toArrow().num_rows == 1201
    assert sum(scanned) < 1500 and sum(shuffled) == 1

    # Even with too many replaced cases to broadcast, rows from the latest merge are not shuffled.
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with rows_sent(spark) as shuffled:
        assert store.read().toArrow().num_rows == 1201
    assert sum(shuffled) < 1100


@pytest.mark.parametrize("most_broadcast", [0, skew.MAX_BROADCAST_ROWS])
def test_merges_preserve_stored_rows_with_null_case_id_and_survive_compaction(
    spark, tmp_path, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    monkeypatch.setattr(versioned, "MAX_CHANGE_FOLDERS", 3)
    store = LogStore(spark, str(tmp_path))
    store.start_from(
        create_log_df(
            spark,
            make_trace_rows(None, "A") * 2
            + make_trace_rows("", "A")
            + make_trace_rows("old", "A"),
        )
    )
    store.merge(
        create_log_df(
            spark,
            make_trace_rows(None, "B")
            + make_trace_rows("", "B")
            + make_trace_rows("new", "B"),
        )
    )
    store.merge(create_log_df(spark, make_trace_rows("new", "C") * 2))
    expected = {(None, "A"), ("", "B"), ("new", "C"), ("old", "A")}
    assert collect_sorted_rows(store.read().select("case_id", "event_name")) == sorted(
        expected, key=repr
    )
    store.merge(create_log_df(spark, []))
    assert collect_sorted_rows(store.read().select("case_id", "event_name")) == sorted(
        expected, key=repr
    )


def test_incremental_batches_match_full_build_despite_interrupts_and_duplicates(
    spark, odd_dir, tmp_path, monkeypatch
):
    rng = random.Random(1)
    tables = make_edge_case_tables(seed=1)

    def make_batch(index: int) -> dict:
        batch_tables = {
            name: tables[name][index::3] + rng.sample(tables[name], 5)
            for name in SOURCE_SCHEMAS
        }
        return Catalog(
            spark, write_tables(tmp_path / f"delivery{index}", batch_tables)
        ).mapped_tables()

    def raise_interrupt(*_, **__):
        raise KeyboardInterrupt

    store = IncrementalLog(spark, str(tmp_path / "store"))
    store.deliver(make_batch(0))
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(store.log, "change", raise_interrupt)
        store.deliver(make_batch(1))
    last_batch = make_batch(2)
    store.deliver(last_batch)
    assert_same_table(
        store.read(), run_sql(load_sql_definitions()["build_event_log"], odd_dir)
    )

    n_stored = store.events.read().count()
    assert collect_sorted_rows(
        store.deliver(last_batch).select("change").distinct()
    ) == [("unchanged",)]
    assert (
        store.events.read().count() == n_stored and store.log.written_after(2).isEmpty()
    )

    case_id = store.read().first().case_id
    store.deliver(
        {
            "testing": spark.createDataFrame(
                [(case_id, "2100-01-01", "new")], SOURCE_SCHEMAS["testing"]
            )
        }
    )
    assert collect_sorted_rows(
        store.log.written_after(2).select("case_id").distinct()
    ) == [(case_id,)]


def test_single_case_batch_avoids_full_scan_of_large_store(spark, tmp_path):
    events = [{"name": "A", "table": "t", "time": "day"}]
    config = parse_config({"log": {"main_table": "t", "case": "id", "events": events}})
    store = IncrementalLog(spark, str(tmp_path), config)
    store.deliver(
        {
            "t": spark.range(400_000).selectExpr(
                "string(id) AS id", "'2020-01-01' AS day"
            )
        }
    )
    with rows_read(spark) as scanned:
        store.deliver(
            {"t": spark.range(1).selectExpr("'7' AS id", "'2020-01-02' AS day")}
        )
    assert 0 < max(scanned) <= 40_000
    assert collect_sorted_rows(
        store.read().where("case_len > 1").select("case_id")
    ) == [("7",), ("7",)]


def test_batch_assembles_cases_once_and_writes_them_in_cluster_order(
    spark, tmp_path, plain_shuffles
):
    events = [{"name": "A", "table": "t", "time": "day"}]
    config = parse_config(
        {"log": {"main_table": "t", "case": "id", "events": events, "start_event": "A"}}
    )
    store = IncrementalLog(spark, str(tmp_path), config)
    batch_df = spark.range(20_000).selectExpr(
        "string(id % 200) AS id", "string(date_from_unix_date(int(id))) AS day"
    )
    with rows_read(spark) as scanned, rows_sent(spark) as shuffled:
        store.deliver({"t": batch_df})
    # The batch is scanned once and its stored events twice (sampling and sorting). Each table needs one shuffle.
    assert sum(scanned) <= 3 * 20_000 and sum(shuffled) < 2.1 * 20_000
    store.deliver({"t": batch_df.withColumn("note", batch_df.id)})
    for folder in (tmp_path / "log").iterdir():
        cluster_keys = pq.read_table(
            sorted(folder.glob("*.parquet")), filters=[("_live", "=", True)]
        )["_cluster"].to_pylist()
        assert cluster_keys == sorted(cluster_keys) and len(set(cluster_keys)) > 100


@pytest.mark.parametrize("most_broadcast", [0, skew.MAX_BROADCAST_ROWS])
def test_batch_reports_every_case_despite_duplicates_and_nulls(
    spark, tmp_path, monkeypatch, most_broadcast
):
    def make_batch(**tables: list[tuple]) -> dict:
        return {
            name: spark.createDataFrame(rows, "id string, day string")
            for name, rows in tables.items()
        }

    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    events = [{"name": name, "table": name, "time": "day"} for name in "ab"]
    config = parse_config(
        {"log": {"main_table": "a", "case": "id", "events": events, "start_event": "a"}}
    )
    store = IncrementalLog(spark, str(tmp_path), config)
    day = "2020-01-02"
    first_batch = make_batch(
        a=[(case, day) for case in ("gone", "grown", "same", "same", "undated", None)],
        b=[("late", day)],
    )
    assert collect_sorted_rows(store.deliver(first_batch)) == [
        (case, "added", 0, 1) for case in ("gone", "grown", "same", "undated")
    ]
    second_batch = make_batch(
        a=[("late", day), ("same", day), ("undated", None)],
        b=[
            ("gone", "2020-01-01"),
            ("grown", day),
            ("grown", day),
            ("stray", day),
            (None, day),
        ],
    )
    assert collect_sorted_rows(store.deliver(second_batch)) == [
        ("gone", "removed", 1, 0),
        ("grown", "changed", 1, 2),
        ("late", "added", 0, 2),
        ("same", "unchanged", 1, 1),
        ("undated", "unchanged", 1, 1),
    ]
    assert {row.case_id for row in store.read().collect()} == {
        "grown",
        "late",
        "same",
        "undated",
    }


def test_logs_are_compared_as_multisets(spark):
    common_rows = make_trace_rows("same", "AB")
    before_df = create_log_df(
        spark,
        common_rows
        + make_trace_rows("gone", "A")
        + make_trace_rows("doubled", "A")
        + make_trace_rows("other", "A"),
    )
    after_df = create_log_df(
        spark,
        common_rows
        + make_trace_rows("new", "AB")
        + make_trace_rows("doubled", "A") * 2
        + make_trace_rows("other", "B"),
    )
    assert collect_sorted_rows(compare_logs(before_df, after_df)) == [
        ("doubled", "changed", 1, 2),
        ("gone", "removed", 1, 0),
        ("new", "added", 0, 2),
        ("other", "changed", 1, 1),
        ("same", "unchanged", 2, 2),
    ]


@pytest.mark.parametrize(
    "step",
    [
        repair_log,
        lambda log_df: filter_cases_by_endpoints(
            log_df, "TENDER_NOTICE", "CONTRACT_END"
        ),
    ],
)
def test_log_transforms_are_idempotent(spark, odd_dir, step):
    transformed_df = checkpoint(step(Catalog(spark, odd_dir).log()))
    assert_same_table(step(transformed_df), transformed_df)


def test_saved_logs_are_sorted_across_part_files(
    spark, small_dir, eager_slicing, tmp_path
):
    build_event_log(spark, small_dir, str(tmp_path))
    split_log_by_threshold(spark, small_dir, str(tmp_path))
    export_log(Catalog(spark, small_dir).log(), str(tmp_path), PROCUREMENT)
    for output in (
        "event_log.csv",
        "threshold_splits/label=SERVIZI/side=below",
        "sorted_log.csv",
    ):
        sort_keys = [
            (row["case_id"], row["event_timestamp"])
            for row in read_parts(tmp_path / output)
        ]
        assert len(list((tmp_path / output).glob("part-*"))) > 5
        assert sort_keys == sorted(sort_keys)


def test_union_all_rejects_empty_list():
    with pytest.raises(ValueError):
        union_all([])
