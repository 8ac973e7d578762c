"""Tests that range slicing and salting redistribute rows without changing results."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tendertrace.operators import ordered
from tendertrace.operators.ordered import OrderedGroups
from tendertrace.operators.quantiles import exact_quantiles
from tendertrace.operators.skew import (
    MAX_BROADCAST_ROWS,
    find_heavy_keys,
    join_counted,
    sample_size,
    salted_join,
)
from tests.comparing import (
    assert_same_table,
    largest_partition_share,
    collect_sorted_rows,
)


@pytest.fixture(scope="module")
def table(spark):
    """Build a DataFrame with two skewed keys (one null), many infrequent keys, sparse values and duplicate rows."""
    rng = random.Random(1)
    keys = (
        ["heavy"] * 400
        + [None] * 300
        + [f"light{rng.randrange(60)}" for _ in range(400)]
    )
    rows = [
        (key, rng.randrange(500), rng.randrange(9) if rng.random() < 0.03 else None)
        for key in keys
    ]
    return spark.createDataFrame(rows, "key string, time int, value int").cache()


@pytest.mark.parametrize("keys", [["key"], []])
@pytest.mark.parametrize("plan", [OrderedGroups.of, OrderedGroups.sorting])
def test_measures_match_native_window_functions(table, eager_slicing, plan, keys):
    groups = plan(table, keys, [F.col("time"), "value", "key"])
    assert len(groups.heavy.cuts) > 10
    window = Window.partitionBy(*keys).orderBy(
        "time", F.asc_nulls_last("value"), F.asc_nulls_last("key")
    )
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    pairs = {
        "position": (ordered.position(), F.count("*").over(window)),
        "sum": (ordered.running_sum("time"), F.sum("time").over(window)),
        "count": (
            ordered.running_count(F.col("value") > 2),
            F.count_if(F.col("value") > 2).over(window),
        ),
        "min": (ordered.running_min("value"), F.min("value").over(window)),
        "max": (
            ordered.group_aggregate(F.max, "value"),
            F.max("value").over(unbounded_window),
        ),
        "size": (ordered.group_size(), F.count("*").over(unbounded_window)),
        "previous": (ordered.previous("time"), F.lag("time").over(window)),
        "following": (ordered.following("time"), F.lead("time").over(window)),
        "last": (ordered.last_non_null("value"), F.last("value", True).over(window)),
        "first": (
            ordered.first_non_null("value"),
            F.first("value", True).over(unbounded_window),
        ),
    }
    actual_df = groups.scan(
        table, {name: measure for name, (measure, _) in pairs.items()}, distinct=True
    )
    assert_same_table(
        actual_df,
        table.distinct().withColumns(
            {name: native for name, (_, native) in pairs.items()}
        ),
    )


def test_sorting_scan_returns_globally_sorted_rows(table, eager_slicing):
    df = table.dropna(subset=["key"]).select("key", "time")
    scanned_df = OrderedGroups.sorting(df, ["key"], [F.col("time")]).scan(
        df, {"n": ordered.position()}, distinct=True
    )
    assert [(row.key, row.time) for row in scanned_df.collect()] == sorted(
        set(map(tuple, df.collect()))
    )


def test_fold_processes_each_group_in_order(table, eager_slicing, monkeypatch):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", 3)
    df = table.select("key", "time")
    groups = OrderedGroups.of(df, ["key"], [F.col("time")])
    folded_df = groups.fold(
        df, F.col("time"), lambda times, _: times, F.flatten, {"n": (F.sum, F.lit(1))}
    )
    expected_df = df.groupBy("key").agg(
        F.sort_array(F.collect_set("time")), F.count_distinct("time")
    )
    assert collect_sorted_rows(folded_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(
    spark, table, eager_slicing, plain_shuffles, how
):
    lookup_df = spark.createDataFrame(
        [("heavy", 1), ("heavy", 2), ("light3", 3), (None, 4)], "key string, found int"
    )
    assert_same_table(
        salted_join(table, lookup_df, ["key"], how), table.join(lookup_df, "key", how)
    )


def test_join_counted_broadcasts_only_small_tables(table, plain_shuffles, capsys):
    for n_rows, is_broadcast in ((10, True), (MAX_BROADCAST_ROWS + 1, False)):
        join_counted(
            table, table.select("key").distinct(), n_rows, ["key"], "inner"
        ).explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast


@pytest.mark.parametrize(
    "time", ["id", "IF(id % 3 = 0, 0, id)"], ids=["over time", "at one instant"]
)
def test_skewed_key_is_split_across_partitions_by_default(spark, plain_shuffles, time):
    df = spark.range(900_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS key", f"{time} AS time", "id AS detail"
    )
    for plan in (OrderedGroups.of, OrderedGroups.sorting):
        scanned_df = plan(df, ["key"], [F.col("time"), "detail"]).scan(
            df, {"before": ordered.previous("detail")}
        )
        assert largest_partition_share(scanned_df) < 0.25
    lookup_df = spark.range(-1, 100_000).selectExpr("id AS key", "id AS found")
    assert largest_partition_share(salted_join(df, lookup_df, ["key"])) < 0.25
    assert largest_partition_share(df.join(lookup_df, "key")) > 1 / 3


def test_heavily_duplicated_rows_are_detected_and_deduplicated(spark):
    df = spark.range(600_000).selectExpr(
        "IF(id % 3 = 0, -1, id DIV 9) AS key", "IF(id % 3 = 0, 0, id) AS time"
    )
    groups = OrderedGroups.of(df, ["key"], [F.col("time")])
    assert groups.heavy.has_copies
    assert collect_sorted_rows(
        groups.scan(df, {"n": ordered.group_size()}, distinct=True).where("key < 0")
    ) == [(-1, 0, 1)]


def test_non_skewed_table_needs_one_shuffle_and_one_sort(spark, capsys):
    df = spark.range(500_000).selectExpr("id DIV 9 AS key", "id AS time")
    assert not find_heavy_keys(df, ["key"])
    measures = {"n": ordered.group_size(), "before": ordered.previous("time")}
    OrderedGroups.of(df, ["key"], [-F.col("time")]).scan(
        df, measures, distinct=True
    ).explain()
    plan = capsys.readouterr().out
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        1,
        1,
        0,
    )


def test_quantiles_are_exact(spark, eager_slicing):
    rng = random.Random(2)
    values = {
        "many": [rng.randrange(400) / 7 for _ in range(1001)],
        "two": [1.0, 4.0],
        None: [3.0],
    }
    counts = [
        (key, value, n) for key in values for value, n in Counter(values[key]).items()
    ]
    probs = {"p0": 0.0, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    actual_df = exact_quantiles(
        spark.createDataFrame(counts, "key string, x double, n long"),
        ["key"],
        "x",
        "n",
        probs,
    )
    assert {key: quantiles for key, *quantiles in actual_df.collect()} == {
        key: pytest.approx(list(np.quantile(values[key], list(probs.values()))))
        for key in values
    }


@pytest.mark.parametrize("partitions", [8, 8000, 200_000])
def test_sample_size_scales_with_shuffle_partitions(partitions):
    assert 8 * partitions <= sample_size(partitions) <= 64 * partitions
