"""Tests for XES read and write interoperability with third-party tools."""

from datetime import datetime
from xml.etree import ElementTree

from tendertrace.operators.cases import group_cases_in_event_order
from tendertrace.operators.skew import HEAVY_ROWS_SETTING
from tendertrace.sizing import TASK_ROWS_SETTING
from tendertrace.sources.xes import read_xes, write_xes
from tests.comparing import collect_sorted_rows, rows_read
from tests.made_up import create_log_df, make_log_rows, make_trace_rows

# Synthetic XES log that mimics the layout exported by desktop tools.
THIRD_PARTY_XES_LOG = """<?xml version="1.0"?>
<log>
  <global scope="event"><string key="concept:name" value="unnamed"/></global>
  <trace><string key="concept:name" value="without events"/></trace>
  <trace>
    <string value='007' key='concept:name'/> <int key="importo_lotto" value="5"/> <string key="other" value="x"/>
    <event>
      <date key="time:timestamp" value="2020-01-01T01:30:00.250+02:00"/> <string key="concept:name" value="B"/>
    </event>
    <event><string key="concept:name" value="A"/><date key="time:timestamp" value="2019-01-01T00:00:00Z"/></event>
  </trace>
</log>
"""


def test_exported_files_are_well_formed_and_values_round_trip(spark, tmp_path):
    special_chars = " <trace> & \"q\" 'a'\t\r\n\\ ]]> </event> è😀 "
    attributes = {
        "cpv_division": special_chars,
        "accordo_quadro": "",
        "sezione_regionale": "a\x00\x1f",
    }
    attributes["importo_lotto"] = 0.1 + 0.2
    rows = make_log_rows(
        (special_chars, " null ", "2021-03-28 02:30:00.000001", attributes)
    ) + make_trace_rows("long", "AB" * 200)
    path = str(tmp_path / "log.xes")
    write_xes(create_log_df(spark, make_trace_rows("replaced", "A")), path)
    write_xes(create_log_df(spark, rows * 2), path)
    logs = map(ElementTree.parse, tmp_path.glob("log.xes/*.xes"))
    traces = [trace for log in logs for trace in log.iterfind("{*}trace")]
    assert {
        trace[0].get("value"): len(trace.findall("{*}event")) for trace in traces
    } == {special_chars: 1, "long": 400}

    small_partition_session = spark.newSession()
    small_partition_session.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    first_row, *remaining_rows = sorted(
        read_xes(small_partition_session, path).collect()
    )
    assert first_row[:4] == (
        special_chars,
        1,
        " null ",
        datetime(2021, 3, 28, 2, 30, 0, 1),
    )
    assert {name: first_row[name] for name in attributes} == attributes | {
        "sezione_regionale": "a��"
    }
    assert [(row.position, row.event_name) for row in remaining_rows] == list(
        enumerate("AB" * 200, 1)
    )


def test_skewed_cases_are_detected_once_and_only_their_file_is_rescanned(
    spark, tmp_path
):
    short_case_rows = [
        row for i in range(1000) for row in make_trace_rows(f"case{i}", "ABCD")
    ]
    create_log_df(
        spark, short_case_rows + make_trace_rows("long", "AB" * 500)
    ).write.parquet(str(tmp_path / "log"))
    small_partition_session = spark.newSession()
    path = str(tmp_path / "log.xes")
    settings = {
        TASK_ROWS_SETTING: 500,
        HEAVY_ROWS_SETTING: 200,
        "spark.sql.files.maxPartitionBytes": "48k",
    }
    for name, value in settings.items():
        small_partition_session.conf.set(name, value)
    log_df = small_partition_session.read.parquet(str(tmp_path / "log"))
    with rows_read(spark) as sampled_row_counts:
        assert group_cases_in_event_order(log_df).heavy
    with rows_read(spark) as scanned_row_counts:
        write_xes(log_df, path)
    # Excluding sampling, expect two scans: one for non-skewed cases and one for skewed cases.
    assert sum(scanned_row_counts) - sum(sampled_row_counts) < 2.1 * 5000
    with rows_read(spark) as scanned_row_counts:
        events = read_xes(small_partition_session, path).collect()
    assert len(events) == 5000 and sum(scanned_row_counts) < 6500
    assert sorted(row.position for row in events if row.case_id == "long") == list(
        range(1, 1001)
    )
    assert (
        small_partition_session.conf.get("spark.sql.files.maxPartitionBytes") == "48k"
    )


def test_round_trip_deduplicates_and_preserves_nulls_in_skewed_and_non_skewed_cases(
    spark, tmp_path, eager_slicing
):
    rows = (
        make_trace_rows(None, "AB" * 100)
        + make_trace_rows("", "A")
        + make_trace_rows("short", [None, "B"], cpv_division="45")
    )
    path = str(tmp_path / "log.xes")
    write_xes(create_log_df(spark, rows * 2), path)
    expected = [
        (None, position, name, None) for position, name in enumerate("AB" * 100, 1)
    ]
    expected += [("", 1, "A", None), ("short", 1, None, "45"), ("short", 2, "B", "45")]
    events = read_xes(spark, path).select(
        "case_id", "position", "event_name", "cpv_division"
    )
    assert collect_sorted_rows(events) == sorted(expected, key=repr)
    write_xes(create_log_df(spark, []), path)
    assert read_xes(spark, path).isEmpty()


def test_reads_third_party_xes_in_file_order_with_utc_timestamps(spark, tmp_path):
    (tmp_path / "log.xes").write_text(THIRD_PARTY_XES_LOG)
    events = read_xes(spark, str(tmp_path / "log.xes"))
    assert collect_sorted_rows(
        events.select(
            "case_id", "position", "event_name", "event_timestamp", "importo_lotto"
        )
    ) == [
        ("007", 1, "B", datetime(2019, 12, 31, 23, 30, 0, 250_000), 5.0),
        ("007", 2, "A", datetime(2019, 1, 1), 5.0),
    ]
