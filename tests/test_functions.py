import calendar
import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tendertrace.functions.dates import days_between, duration_months, parse_time
from tendertrace.functions.missing import MISSING_MARKERS, missing_as_null, nan_as_null
from tendertrace.functions.text import (
    canonical_id,
    code_prefix,
    flag_as_int,
    presence_flag,
    replace_all,
    row_digest,
)
from tendertrace.procurement import PROCUREMENT, REGION, TYPE

TIMESTAMP_PAIR_SCHEMA = "a timestamp_ntz, b timestamp_ntz"


@pytest.fixture
def evaluate(spark):
    def evaluate_expression(expression, values, schema="a string"):
        rows = [value if isinstance(value, tuple) else (value,) for value in values]
        return [
            row[0]
            for row in spark.createDataFrame(rows, schema).select(expression).collect()
        ]

    return evaluate_expression


def brute_force_months_between(start: datetime, end: datetime) -> float:
    def add_months(months: int) -> datetime:
        year, month = divmod(start.year * 12 + start.month - 1 + months, 12)
        return start.replace(
            year, month + 1, min(start.day, calendar.monthrange(year, month + 1)[1])
        )

    months = 0
    while add_months(months + 1) <= end:
        months += 1
    return months + (end - add_months(months)).days / 30


def test_duration_clamps_to_month_ends(evaluate):
    expected = {
        ("2020-01-31", "2020-02-29"): 1.0,
        ("2021-01-31", "2021-03-01"): 1 + 1 / 30,
        ("2021-02-28", "2021-03-31"): 1.1,
        ("2021-01-01", "2021-01-31"): 1.0,
        ("2020-02-29", "2021-02-28"): 12.0,
        ("2021-01-15 12:00", "2021-02-15 11:00"): 1.0,
        ("2021-02-28 02:30", "2021-03-31 02:30"): 1.1,
        ("2021-05-05", "2021-05-05 23:59"): 0.0,
    }
    intervals = [tuple(map(datetime.fromisoformat, interval)) for interval in expected]
    assert evaluate(
        duration_months("a", "b"), intervals, TIMESTAMP_PAIR_SCHEMA
    ) == pytest.approx(list(expected.values()))


def test_month_and_day_durations_match_brute_force(evaluate):
    rng = random.Random(1)
    starts = [
        datetime(2019, 12, 25) + timedelta(seconds=rng.uniform(0, 4e7))
        for _ in range(3000)
    ]
    intervals = [
        (start, start + timedelta(days=rng.randrange(800), hours=rng.choice([0, 7])))
        for start in starts
    ]
    assert evaluate(
        duration_months("a", "b"), intervals, TIMESTAMP_PAIR_SCHEMA
    ) == pytest.approx(
        [brute_force_months_between(*interval) for interval in intervals]
    )
    assert evaluate(
        days_between("a", "b"), intervals, TIMESTAMP_PAIR_SCHEMA
    ) == pytest.approx([(end - start) / timedelta(1) for start, end in intervals])


def test_parse_time_accepts_only_strict_iso_dates_in_supported_range(evaluate):
    valid = ["2020-02-29", "2021-03-28 02:30:00", "1678-01-01", "2261-12-31 23:59:59"]
    # Intentionally invalid test values.
    invalid = [
        None,
        "2019-02-29",
        "17/03/2020",
        "2018-7-4",
        "2021",
        "1677-12-31",
        "2262-01-01",
        " 2020-01-01",
        "2020-01-01\n",
        "2020-01-01T00:00:00",
        "2020-01-01 24:00:00",
        "2020-01-01 23:59:60",
        "2020-01-01 10:00",
        "2020-0１-01",
    ]
    assert evaluate(parse_time("a"), valid) == list(map(datetime.fromisoformat, valid))
    assert evaluate(parse_time("a"), invalid) == [None] * len(invalid)


def test_parse_time_supports_custom_format(evaluate):
    parsed = evaluate(
        parse_time("a", "dd/MM/yyyy"),
        ["17/03/2020", "2020-03-17", "31/02/2020", "7/3/2020"],
    )
    assert parsed == [datetime(2020, 3, 17), None, None, None]


def test_only_missing_value_markers_and_nan_become_null(spark):
    non_markers = ["na", " ", "NA ", "none", "0"]
    rows = [(text, float("nan")) for text in (*MISSING_MARKERS, *non_markers)]
    df = spark.createDataFrame(rows, "`a.b c` string, amount double")
    assert list(map(tuple, missing_as_null(df).collect())) == [
        (text, None) for text in [None] * 19 + non_markers
    ]
    assert list(map(tuple, nan_as_null(df).collect())) == [
        (text, None) for text, _ in rows
    ]


def test_labels_are_replaced_literally_and_in_order(evaluate):
    rules = PROCUREMENT.cleaning_of("TENDER_NOTICE").replacements
    contract_types = evaluate(
        replace_all(F.col("a"), rules[TYPE]), ["LAVORI E SERVIZI", "lavori", None]
    )
    assert contract_types == ["W E S", "lavori", None]
    regions = [
        "SEZIONE REGIONALE  PROVINCIA AUTONOMA DI BOLZANO",
        "SEZIONE REGIONALE   LAZIO ",
    ]
    assert evaluate(replace_all(F.col("a"), rules[REGION]), regions) == [
        "PA BOLZANO",
        " LAZIO ",
    ]


def test_normalizes_codes_flags_and_ids(evaluate):
    assert evaluate(code_prefix("a", 2), ["03110000-5", "7", None]) == ["03", "7", None]
    assert evaluate(presence_flag("a"), ["X", None]) == ["1", "0"]
    assert evaluate(flag_as_int(F.col("a")), [None, "0.0", "1", "1.0", " 1", "si"]) == [
        0,
        0,
        1,
        1,
        None,
        None,
    ]
    assert evaluate(canonical_id("a"), [" 12abc ", "\tàß"]) == ["12ABC", "\tàß"]


def test_row_digest_distinguishes_values_shifted_between_columns(evaluate):
    rows = [
        ("x", None),
        (None, "x"),
        ("x", ""),
        ("", "x"),
        ("ab", "c"),
        ("a", "bc"),
        (None, None),
    ]
    digests = evaluate(row_digest(["a", "b"]), rows, "a string, b string")
    assert len(set(digests)) == len(rows)
    assert digests == evaluate(row_digest(["b", "a"]), rows, "a string, b string")
