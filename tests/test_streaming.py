"""Streaming results match batch results regardless of arrival order or job restarts."""

import pytest

from tendertrace.operators import skew
from tendertrace.plans import streams
from tendertrace.plans.definitions import load_sql_definitions
from tendertrace.sources.catalog import Catalog
from tendertrace.streaming.cases import CaseBursts, CaseStates, OverdueSignings
from tendertrace.streaming.ingestion import SourceEvents, ThresholdRouting, match_awards
from tendertrace.streaming.summaries import ProcessMap
from tests.comparing import (
    assert_same_table,
    largest_partition_share,
    collect_sorted_rows,
    rows_read,
    run_sql,
)
from tests.made_up import (
    make_log_rows,
    make_edge_case_tables,
    make_trace_rows,
    write_part,
)

SQL_DEFINITIONS = {
    name: sql
    for name, sql in load_sql_definitions().items()
    if name.startswith("stream_")
}


def delete_last_commit(job_dir) -> None:
    """Delete the latest checkpoint commit to simulate a crash between write and commit, forcing a batch replay."""
    last_batch_id = max(
        int(path.name) for path in job_dir.glob("checkpoint/commits/[0-9]*")
    )
    for filename in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (job_dir / "checkpoint" / "commits" / filename).unlink()


@pytest.mark.parametrize("name", SQL_DEFINITIONS)
def test_stream_matches_batch_with_reordering_duplicates_and_replay(
    spark, odd_dir, eager_slicing, tmp_path, name
):
    tables = make_edge_case_tables(seed=1)
    input_dir = tmp_path / "in"
    job_dir = tmp_path / "job"
    write_part(input_dir / "listed_ids.parquet", "listed_ids", tables.pop("listed_ids"))
    for batch in range(3):
        for table, rows in tables.items():
            write_part(
                input_dir / f"{table}.parquet" / f"part-{batch}.parquet",
                table,
                rows[batch::3] + rows[:20],
            )
        result = getattr(streams, name)(spark, str(input_dir), str(job_dir))
        if batch == 1:
            delete_last_commit(job_dir)
    assert_same_table(result, run_sql(SQL_DEFINITIONS[name], odd_dir))


@pytest.fixture
def feed(spark, tmp_path):
    def ingest_events(job_cls, *events, read=True):
        log_dir = tmp_path / "in" / "saved_log.parquet"
        write_part(
            log_dir / f"part-{len(list(log_dir.glob('*')))}.parquet",
            "saved_log",
            make_log_rows(*events),
        )
        job = job_cls(spark, str(tmp_path / "job"))
        job.start(Catalog(spark, str(log_dir.parent)).log_stream()).awaitTermination()
        return job.read() if read else None

    return ingest_events


def test_alerts_are_raised_for_overdue_cases_and_retracted_by_late_events(feed):
    def ingest_and_get_alerts(*events):
        return collect_sorted_rows(
            feed(OverdueSignings, *events).select("case_id", "status")
        )

    assert (
        ingest_and_get_alerts(
            ("A", "AWARDS", "2020-01-01"),
            ("B", "AWARDS", "2020-01-01"),
            ("X", "TESTING", "2020-03-01"),
        )
        == []
    )
    assert ingest_and_get_alerts(("X", "TESTING", "2020-03-01 00:00:01")) == [
        ("A", "unsigned"),
        ("B", "unsigned"),
    ]
    late_rows = ("A", "CONTRACT_START", "2020-03-01"), (
        "B",
        "CONTRACT_START",
        "2020-03-02",
    )
    assert ingest_and_get_alerts(*late_rows) == [("B", "signed_late")]


def test_late_event_merges_two_bursts(feed):
    assert (
        feed(
            CaseBursts, ("A", "AWARDS", "2020-01-01"), ("A", "TESTING", "2020-06-29")
        ).count()
        == 2
    )
    assert collect_sorted_rows(
        feed(CaseBursts, ("A", "VARIANTS", "2020-03-31")).select("n_events")
    ) == [(3,)]


@pytest.mark.parametrize("job", [CaseBursts, OverdueSignings, ProcessMap])
def test_single_case_batch_avoids_full_store_scan(spark, feed, tmp_path, job):
    timestamp_expr = "timestamp_ntz '2020-01-01' + make_dt_interval(int(id % 1000)) AS event_timestamp"
    history = spark.range(400_000).selectExpr(
        "string(id) AS case_id", "'AWARDS' AS event_name", timestamp_expr
    )
    history.write.parquet(str(tmp_path / "in" / "saved_log.parquet"))
    feed(job)
    with rows_read(spark) as scan_row_counts:
        feed(job, ("7", "CONTRACT_START", "2020-01-09"), read=False)
    assert 0 < max(scan_row_counts) <= 100_000


@pytest.mark.parametrize("most_broadcast", [0, 10], ids=["long list", "short list"])
def test_unlisted_rows_are_excluded_from_state_store(
    spark, tmp_path, eager_slicing, monkeypatch, most_broadcast
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", most_broadcast)
    rows = make_trace_rows("listed", "A" * 100) + make_trace_rows("unlisted", "A" * 300)
    write_part(tmp_path / "saved_log.parquet", "saved_log", rows)
    catalog = Catalog(spark, str(tmp_path))
    listed_ids = spark.createDataFrame([("listed",)], "case_id string")
    query = ThresholdRouting(spark, str(tmp_path / "job")).start(
        catalog.log_stream(), listed_ids, catalog.log
    )
    query.awaitTermination()
    assert query.recentProgress[0].stateOperators[0].numRowsUpdated == 100


def test_match_awards_distributes_skewed_key_across_partitions(spark, plain_shuffles):
    timestamp_expr = "timestamp_ntz '2020-01-01'"
    columns = [
        "IF(id % 3 = 0, 0, id) AS cig",
        "id AS id_aggiudicazione",
        f"{timestamp_expr} AS award_time",
    ]
    awards = spark.range(900_000).selectExpr(*columns)
    notices = spark.range(900_000).selectExpr(
        "id AS cig", f"{timestamp_expr} AS notice_time"
    )
    assert (
        largest_partition_share(match_awards(awards, notices, within_days=180)) < 0.25
    )


def test_running_query_picks_up_new_files(spark, tmp_path):
    log_dir = tmp_path / "in" / "saved_log.parquet"
    write_part(
        log_dir / "part-0.parquet",
        "saved_log",
        make_log_rows(("A", "AWARDS", "2020-02-01")),
    )
    write_part(
        tmp_path / "upload.parquet",
        "saved_log",
        make_log_rows(("A", "SUSPENSIONS", "2020-01-15")),
    )
    job = CaseStates(spark, str(tmp_path / "job"))
    query = job.start(
        Catalog(spark, str(log_dir.parent)).log_stream(), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.read().select("status", "current_event")) == [
            ("awarded", "AWARDS")
        ]
        (tmp_path / "upload.parquet").rename(log_dir / "part-1.parquet")
        # Wait twice: the first call may return based on a directory listing that started before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(job.read().select("status", "current_event")) == [
            ("suspended", "AWARDS")
        ]
    finally:
        query.stop()


def test_csv_stream_ingests_valid_rows_and_quarantines_invalid_rows(spark, tmp_path):
    csv_dir = tmp_path / "in" / "publications.csv"
    csv_dir.mkdir(parents=True)
    (csv_dir / "1.csv").write_text(
        "cig;data_guce;data_guri\n007;2020-01-01;2020-13-01\nNA;2020-01-02;\n"
    )
    (csv_dir / "2.csv").write_text(
        "cig;data_guce;data_guri\n007;2020-01-01 00:00:00;\n008;;\n"
    )
    job = SourceEvents(spark, str(tmp_path / "job"))
    assert job.read().count() == 0
    publications_stream = Catalog(spark, str(csv_dir.parent)).stream(
        "publications", files_per_batch=1
    )
    events = job.catch_up({"publications": publications_stream})
    assert collect_sorted_rows(events.select("case_id", "event_name")) == [
        ("007", "PUBLICATIONS-EU")
    ]
    assert collect_sorted_rows(job.quarantined().select("reason", "column_name")) == [
        ("invalid_date", "data_guri"),
        ("no_case_id", "data_guce"),
        ("no_case_id", "data_guri"),
    ]
