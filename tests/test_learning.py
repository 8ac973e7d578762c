"""Models must outperform their baselines on held-out later cases, without leakage from future events."""

import json
from collections import Counter
from datetime import datetime, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tendertrace.learning import clustering
from tendertrace.learning.features import centered_log_amount
from tendertrace.plans import learning
from tendertrace.procurement import AMOUNT, LIFECYCLE, TYPE
from tests.comparing import read_parts
from tests.made_up import (
    group_events_by_case,
    make_log_rows,
    make_edge_case_tables,
    make_trace_rows,
    write_tables,
)

PREDICTION_COLUMNS = {
    learning.predict_case_duration: "predicted_days",
    learning.predict_remaining_time: "predicted_days",
    learning.predict_next_activity: "confidence",
    learning.predict_contract_variant: "risk",
}


def get_first_timestamp(events, activity):
    return next((timestamp for timestamp, name in events if name == activity), None)


def approx_days_until(start, end):
    return None if end is None else pytest.approx((end - start) / timedelta(1))


@pytest.fixture(scope="module")
def all_cases(medium_dir):
    return group_events_by_case(
        pq.read_table(f"{medium_dir}/saved_log.parquet").to_pylist()
    )


@pytest.fixture(scope="module")
def later_cases(all_cases):
    return {
        case: events
        for case, events in all_cases.items()
        if events[0][0] >= learning.CUTOFF
    }


@pytest.fixture
def run(spark, medium_dir, tmp_path):
    def run_with_metrics(query):
        return query(spark, medium_dir, str(tmp_path)).collect(), json.loads(
            (tmp_path / "metrics.json").read_text()
        )

    return run_with_metrics


def mean_error_per_case(rows) -> float:
    errors = {}
    for row in (row for row in rows if row.actual_days is not None):
        errors.setdefault(row.case_id, []).append(
            abs(row.predicted_days - row.actual_days)
        )
    return np.mean([np.mean(case_errors) for case_errors in errors.values()])


def test_case_duration(run, later_cases):
    rows, metrics = run(learning.predict_case_duration)
    assert {row.case_id: row.actual_days for row in rows} == {
        case: approx_days_until(
            events[0][0], get_first_timestamp(events, "CONTRACT_END")
        )
        for case, events in later_cases.items()
    }
    assert mean_error_per_case(rows) == pytest.approx(metrics["model_error_days"])
    assert metrics["model_error_days"] <= 0.75 * metrics["baseline_error_days"]


def test_remaining_time(run, later_cases):
    rows, metrics = run(learning.predict_remaining_time)
    end_times = {
        case: get_first_timestamp(events, "CONTRACT_END")
        for case, events in later_cases.items()
    }
    assert {row[:3]: row.actual_days for row in rows} == {
        (case, name, timestamp): approx_days_until(timestamp, end_times[case])
        for case, events in later_cases.items()
        for timestamp, name in events
        if end_times[case] is None or timestamp < end_times[case]
    }
    assert mean_error_per_case(rows) == pytest.approx(metrics["model_error_days"])
    assert metrics["model_error_days"] <= 0.75 * metrics["baseline_error_days"]


def test_next_activity(run, later_cases):
    rows, metrics = run(learning.predict_next_activity)
    assert {row[:3]: row.actual_next for row in rows} == {
        (case, name, timestamp): next_activity
        for case, events in later_cases.items()
        for (timestamp, name), (_, next_activity) in zip(
            events, [*events[1:], (None, "END")]
        )
    }
    accuracy = np.mean([row.actual_next == row.predicted_next for row in rows])
    assert (
        accuracy == pytest.approx(metrics["model_accuracy"])
        and accuracy > metrics["baseline_accuracy"]
    )
    assert np.mean([row.confidence for row in rows]) == pytest.approx(
        accuracy, abs=0.03
    )


def test_contract_variant(run, later_cases):
    rows, metrics = run(learning.predict_contract_variant)
    assert {row.case_id: row.had_variant for row in rows} == {
        case: any(
            name == "VARIANTS" and timestamp > contract_start
            for timestamp, name in events
        )
        for case, events in later_cases.items()
        if (contract_start := get_first_timestamp(events, "CONTRACT_START"))
    }
    risks = {
        outcome: [row.risk for row in rows if row.had_variant == outcome]
        for outcome in (True, False)
    }
    auc = (np.sign(np.subtract.outer(risks[True], risks[False])).mean() + 1) / 2
    assert auc > 0.75 and auc == pytest.approx(metrics["area_under_roc"], abs=0.005)


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
def test_predictions_handle_edge_cases_and_ignore_future_events(
    spark, odd_dir, tmp_path, query
):
    rows = make_edge_case_tables(seed=1)["saved_log"]
    holdout_cases = [
        case
        for case, events in group_events_by_case(rows).items()
        if events[0][0] >= learning.CUTOFF
    ]
    future_rows = make_log_rows(
        *(
            (case, "VARIANTS", "2100-01-01", {TYPE: "W", AMOUNT: 7e7})
            for case in holdout_cases
        )
    )
    extended_dir = write_tables(
        tmp_path, {"saved_log": [row | {"case_len": 99} for row in rows + future_rows]}
    )

    def collect_predictions(input_dir):
        scored_df = query(spark, input_dir)
        key_columns = [
            name
            for name in ("case_id", "event_name", "event_timestamp")
            if name in scored_df.columns
        ]
        return {
            row[:-1]: row[-1]
            for row in scored_df.select(
                *key_columns, PREDICTION_COLUMNS[query]
            ).collect()
        }

    before = collect_predictions(odd_dir)
    after = collect_predictions(extended_dir)
    assert before and all(0 <= value < float("inf") for value in before.values())
    assert {key: after[key] for key in before} == pytest.approx(before, rel=1e-4)


@pytest.mark.parametrize("query", PREDICTION_COLUMNS)
@pytest.mark.parametrize("n_training", [0, 1])
def test_predictions_are_null_only_without_training_data(
    spark, tmp_path, query, n_training
):
    trace = ["TENDER_NOTICE", "CONTRACT_START", "CONTRACT_END"]
    rows = make_trace_rows("early", trace) * n_training
    rows += make_trace_rows(
        "late",
        ["APPEAL", *trace],
        datetime(2022, 1, 1),
        **{TYPE: "unseen", AMOUNT: float("inf")},
    )
    values = [
        row[PREDICTION_COLUMNS[query]]
        for row in query(spark, write_tables(tmp_path, {"saved_log": rows})).collect()
    ]
    assert values and all(
        0 <= value < float("inf") if n_training else value is None for value in values
    )


def check_clusters(rows, cases) -> float:
    """Check cluster sizes and centroid distances, and return the fraction of variance unexplained."""
    activity_counts = [Counter(name for _, name in cases[row.case_id]) for row in rows]
    vectors = np.log1p(
        [[counts[name] for name in LIFECYCLE] for counts in activity_counts]
    )
    labels = np.array([row.cluster for row in rows])
    assert len(rows) == len(cases) and set(labels) == set(range(8))
    assert len({tuple(vector) for vector in vectors}) == len(
        set(zip(map(tuple, vectors), labels))
    )
    centroids = np.array(
        [vectors[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(vectors - centroids[labels], axis=1)
    np.testing.assert_allclose([row.distance for row in rows], distances, atol=1e-9)
    assert [row.cluster_size for row in rows] == list(np.bincount(labels)[labels])
    return (distances**2).sum() / ((vectors - vectors.mean(axis=0)) ** 2).sum()


def test_clusters_explain_most_of_the_variance(spark, medium_dir, all_cases, tmp_path):
    assert (
        check_clusters(
            learning.cluster_cases(spark, medium_dir, str(tmp_path)).collect(),
            all_cases,
        )
        < 0.45
    )
    assert [
        list(centroid)[2:] for centroid in read_parts(tmp_path / "cluster_means.csv")
    ] == [list(LIFECYCLE)] * 8


def test_empty_clusters_are_filled(spark, odd_dir, monkeypatch):
    six_cluster_label = F.pmod(F.hash("counts"), 6)
    monkeypatch.setattr(
        clustering,
        "_assign",
        lambda df, *_: df.withColumn("cluster", six_cluster_label),
    )
    check_clusters(
        learning.cluster_cases(spark, odd_dir).collect(),
        group_events_by_case(make_edge_case_tables(seed=1)["saved_log"]),
    )


def test_case_far_longer_than_training_cases_falls_back_to_current_activity(
    spark, tmp_path
):
    traces = {
        "W": ["PROGRESS_STATES"] * 6 + ["CONTRACT_END"],
        "U": ["PROGRESS_STATES"] * 2 + ["CONTRACT_END"],
    }
    rows = [
        row
        for label in traces
        for n in range(150)
        for row in make_trace_rows(f"{label}{n}", traces[label], **{TYPE: label})
    ]
    rows += make_trace_rows(
        "umbrella", ["PROGRESS_STATES"] * 2000, datetime(2022, 1, 1), **{TYPE: "U"}
    )
    learning.predict_next_activity(
        spark, write_tables(tmp_path, {"saved_log": rows}), str(tmp_path)
    )
    metrics = json.loads((tmp_path / "metrics.json").read_text())
    assert metrics["model_accuracy"] >= metrics["baseline_accuracy"] - 0.01 > 0.98


def test_only_invalid_amounts_are_imputed(spark):
    amounts_df = spark.createDataFrame(
        zip([1e10, 1e15, float("inf"), float("nan"), None]), f"{AMOUNT} double"
    )
    log_amounts = [row[0] for row in amounts_df.select(centered_log_amount()).collect()]
    assert log_amounts == pytest.approx([np.log(1e10) - 12, np.log(1e15) - 12, 0, 0, 0])


def test_predictions_are_uncapped_and_baseline_is_exact_median(spark, tmp_path):
    def make_case(case_id: str, start: datetime, days: int) -> list[dict]:
        return make_log_rows(
            (case_id, "TENDER_NOTICE", str(start)),
            (case_id, "CONTRACT_END", str(start + timedelta(days))),
        )

    early = datetime(2020, 1, 1)
    late = datetime(2022, 1, 1)
    rows = (
        make_case("short", early, 50_000)
        + make_case("long", early, 52_000)
        + make_case("scored", late, 51_000)
    )
    input_dir = write_tables(tmp_path / "in", {"saved_log": rows})
    assert (
        50_000
        < learning.predict_case_duration(spark, input_dir, str(tmp_path))
        .first()
        .predicted_days
        < 52_000
    )
    assert (
        json.loads((tmp_path / "metrics.json").read_text())["baseline_error_days"] == 0
    )
