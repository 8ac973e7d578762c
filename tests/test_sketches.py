"""Tests that compare sketch-based estimates with exact results."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tendertrace.functions.missing import MISSING_MARKERS
from tendertrace.plans.catalog import (
    HIGH_CARDINALITY_COLUMNS,
    approx_column_cardinalities,
    approx_frequent_values,
)
from tendertrace.plans.durations import approx_active_cases
from tendertrace.plans.oversight import approx_amount_quantiles
from tendertrace.procurement import AMOUNT, DIVISION, REGION, TYPE


@pytest.fixture(params=["odd_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def is_known(value) -> bool:
    return value is not None and value == value and value not in MISSING_MARKERS


def value_counts(folder: str, table: str, column: str) -> Counter:
    return Counter(
        filter(is_known, pq.read_table(f"{folder}/{table}.parquet")[column].to_pylist())
    )


def test_cardinalities(spark, folder):
    actual = approx_column_cardinalities(spark, folder).collect()
    assert len(actual) == 60
    for table, column, n_non_missing, estimate in actual:
        counts = value_counts(folder, table, column)
        assert (n_non_missing, estimate) == (
            counts.total(),
            pytest.approx(len(counts), rel=0.05),
        )


def test_frequent_values(spark, folder):
    column_counts = {
        (table, name): value_counts(folder, table, name)
        for table in HIGH_CARDINALITY_COLUMNS
        for name in HIGH_CARDINALITY_COLUMNS[table]
    }
    assert sorted(
        map(tuple, approx_frequent_values(spark, folder).collect())
    ) == sorted(
        (*column, value, counts.total(), n)
        for column, counts in column_counts.items()
        for value, n in counts.most_common(100)
        if n * 100 >= counts.total()
    )


def test_active_cases(spark, folder):
    case_ids = defaultdict(list)
    for row in pq.read_table(f"{folder}/saved_log.parquet").to_pylist():
        case_ids[
            row[REGION], row["event_timestamp"].year * 12 + row["event_timestamp"].month
        ].append(row["case_id"])
    actual = approx_active_cases(spark, folder).collect()
    assert len(actual) == len(case_ids)
    for region, month_start, n_rows, n_monthly, n_yearly in actual:
        month = month_start.year * 12 + month_start.month
        trailing_ids = {
            case_id for lag in range(12) for case_id in case_ids[region, month - lag]
        }
        assert n_rows == len(case_ids[region, month])
        assert (n_monthly, n_yearly) == pytest.approx(
            (len(set(case_ids[region, month])), len(trailing_ids)), rel=0.05
        )


def test_amount_quantiles(spark, folder):
    lots = defaultdict(set)
    for row in pq.read_table(f"{folder}/saved_log.parquet").to_pylist():
        if is_known(row[AMOUNT]):
            lots[row[TYPE], row[DIVISION]].add((row["case_id"], row[AMOUNT]))
    actual = approx_amount_quantiles(spark, folder).collect()
    assert len(actual) == len(lots)
    for contract_type, division, n_lots, *estimates in actual:
        amounts = [amount for _, amount in lots[contract_type, division]]
        assert n_lots == len(amounts) and set(estimates) <= set(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (probability - 0.005) * n_lots
            )
            assert (
                sum(amount < estimate for amount in amounts)
                <= (probability + 0.005) * n_lots
            )
