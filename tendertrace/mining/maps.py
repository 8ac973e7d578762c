"""Process maps: ordering relations between activities.

The log is first aggregated by activity pair. There is no limit on the number of activities.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import days_between
from tendertrace.functions.ordering import event_order, sort_key
from tendertrace.operators.cases import (
    END,
    START,
    group_cases_in_event_order,
    get_distinct_events,
    select_event_columns,
    scan_events,
    time_bounds_aggregates,
)
from tendertrace.operators.filters import union_all
from tendertrace.operators.linear import solve_sparse
from tendertrace.operators.ordered import (
    following,
    group_size,
    group_aggregate,
    position,
    previous,
    materialize_and_scan,
)
from tendertrace.operators.quantiles import exact_quantiles
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import LIFECYCLE
from tendertrace.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_metrics,
)

FROM, TO = "from_event", "to_event"

_PLACES_PER_BLOCK = 1024


def extract_steps_with_boundaries(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return one row per pair of consecutive events, plus a start step from null and an end step to null per case."""
    events = scan_events(
        log, {"before": previous(EVENT), "after": following(EVENT)}, lifecycle
    )
    stack_expr = f"stack(2, before, {EVENT}, {EVENT}, NULL) AS ({FROM}, {TO})"
    return (
        events.selectExpr(CASE, "after", stack_expr)
        .where(f"{TO} IS NOT NULL OR after IS NULL")
        .drop("after")
    )


def count_steps_per_case(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return the count ``n`` per case and ``step``, with steps defined as in ``extract_steps_with_boundaries``."""
    incoming = F.struct(F.col("before").alias(FROM), F.col(EVENT).alias(TO))
    outgoing = F.struct(F.col(EVENT).alias(FROM), F.col("after").alias(TO))
    steps = F.when(F.isnull("after"), F.array(incoming, outgoing)).when(
        F.isnotnull(EVENT), F.array(incoming)
    )
    neighbours = {"before": previous(EVENT), "after": following(EVENT)}
    return (
        group_cases_in_event_order(log, lifecycle)
        .tally(select_event_columns(log), neighbours, steps)
        .withColumnRenamed("item", "step")
    )


def summarize_activities(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Return event, case, start, end and rework counts for each activity."""
    per_case = (
        get_distinct_events(log)
        .groupBy(CASE, EVENT)
        .agg(F.count("*").alias("n"), *time_bounds_aggregates())
    )
    case_window = Window.partitionBy(CASE)
    first_key = sort_key(event_order(lifecycle, START))
    last_key = sort_key(event_order(lifecycle, END))
    return (
        per_case.withColumns(
            {
                "starts": first_key == F.min(first_key).over(case_window),
                "ends": last_key == F.max(last_key).over(case_window),
            }
        )
        .groupBy(EVENT)
        .agg(
            F.sum("n").alias("n_events"),
            F.count("*").alias("n_cases"),
            F.count_if("starts").alias("n_starts"),
            F.count_if("ends").alias("n_ends"),
            F.count_if(F.col("n") > 1).alias("n_rework_cases"),
            F.max("n").alias("max_per_case"),
        )
        .withColumn(
            "case_share",
            F.col("n_cases") / F.sum("n_starts").over(Window.partitionBy()),
        )
    )


def directly_follows(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Return step and case counts and the mean, exact median and maximum waiting time per directly-follows pair."""
    steps = scan_events(
        log, {FROM: previous(EVENT), "since": previous(TIME)}, lifecycle
    ).dropna(subset=[FROM])
    steps = steps.select(
        CASE, FROM, F.col(EVENT).alias(TO), days_between("since", TIME).alias("days")
    )
    # Two grouping sets compute each pair's case count and waiting time histogram in a single pass over the steps.
    histogram = (
        steps.groupingSets(
            [[FROM, TO, CASE], [FROM, TO, "days"]], FROM, TO, CASE, "days"
        )
        .agg(F.count("*").alias("n"))
        .groupBy(FROM, TO, "days")
        .agg(
            F.count(CASE).alias("cases"),
            F.sum(F.when(F.isnull("days"), 0).otherwise(F.col("n"))).alias("steps"),
        )
    )
    aggregates = [
        F.sum("steps").alias("n_steps"),
        F.sum("cases").alias("n_cases"),
        (F.sum(F.col("days") * F.col("steps")) / F.sum("steps")).alias("mean_days"),
        F.max("days").alias("max_days"),
    ]
    pairs = exact_quantiles(
        histogram, [FROM, TO], "days", "steps", {"median_days": 0.5}, *aggregates
    )
    return pairs.select(
        FROM, TO, "n_steps", "n_cases", "mean_days", "median_days", "max_days"
    )


def _group_into_blocks(occurrences: DataFrame) -> DataFrame:
    """Group each case's consecutive positions into blocks, recording the positions and count of each activity."""
    block_cols = [CASE, "n_events", "place"]
    by_activity = occurrences.groupBy(
        CASE, "n_events", F.expr(f"place DIV {_PLACES_PER_BLOCK}"), EVENT
    ).agg(
        F.sum("n"),
        F.min("place"),
        F.max("place"),
        F.collect_list(F.struct("place", "n")),
    )
    activity_cols = [EVENT, "n", "first", "last", "places"]
    return (
        by_activity.toDF(*block_cols, *activity_cols)
        .groupBy(*block_cols)
        .agg(F.collect_list(F.struct(*activity_cols)).alias("held"))
    )


def _count_ordered_pairs() -> Column:
    """Count the pairs in which activity ``a`` precedes ``b``, in a single pass over their merged positions."""
    merged_sql = " || ".join(
        f"transform({side}.places, x -> (x.place, {side == 'a'} AS is_a, x.n))"
        for side in "ab"
    )
    update_sql = "(sums.seen + IF(x.is_a, x.n, 0) AS seen, sums.pairs + IF(x.is_a, 0, sums.seen * x.n) AS pairs)"
    count_sql = f"aggregate(sort_array({merged_sql}), (0L AS seen, 0L AS pairs), (sums, x) -> {update_sql}).pairs"
    return F.expr(f"IF(a.last < b.first, a.n * b.n, {count_sql})")


def _count_pairs_within_blocks(blocks: DataFrame) -> DataFrame:
    candidates = blocks.selectExpr(CASE, "explode(held) AS a", "held").selectExpr(
        CASE, "a", "explode(held) AS b"
    )
    pairs = candidates.where("a.first < b.last").select(
        CASE, f"a.{EVENT}", f"b.{EVENT}", _count_ordered_pairs()
    )
    return pairs.toDF(CASE, FROM, TO, "n_pairs")


def eventually_follows(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Count how often, and in how many cases, one activity is followed by another at any distance.

    The log is scanned once and event pairs are never materialized. Counts are computed per activity pair
    within each block of a case. Long cases are aggregated hierarchically: each block becomes one position
    in a larger block, until a single block remains.
    """
    events = scan_events(
        log, {"place": position(), "n_events": group_size()}, lifecycle
    )
    occurrences = events.selectExpr(
        CASE, "n_events", "place - 1 AS place", EVENT, "1L AS n"
    )
    blocks, metrics = checkpoint_with_metrics(
        _group_into_blocks(occurrences), longest=F.max("n_events")
    )
    block_size = _PLACES_PER_BLOCK
    long_case_counts = []
    per_case = _count_pairs_within_blocks(blocks.where(F.col("n_events") <= block_size))
    blocks = blocks.where(F.col("n_events") > block_size)
    while block_size < (metrics["longest"] or 0):
        long_case_counts.append(_count_pairs_within_blocks(blocks))
        blocks = _group_into_blocks(
            blocks.selectExpr(CASE, "n_events", "place", "inline(held)")
        )
        block_size = block_size * _PLACES_PER_BLOCK
    if long_case_counts:
        level_counts = union_all(
            [*long_case_counts, _count_pairs_within_blocks(blocks)]
        )
        per_case = per_case.union(
            level_counts.groupBy(CASE, FROM, TO).agg(F.sum("n_pairs"))
        )
    return per_case.groupBy(FROM, TO).agg(
        F.sum("n_pairs").alias("n_pairs"), F.count("*").alias("n_cases")
    )


def dependencies(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Return the footprint relation, dependency measure and a-b-a loop count for every ordered pair of activities."""
    events = scan_events(
        log, {"before": previous(EVENT), "after": following(EVENT)}, lifecycle
    )
    steps = checkpoint(
        events.groupBy(
            F.col("before").alias("event_a"), F.col(EVENT).alias("event_b")
        ).agg(
            F.count("*").alias("n_ab"),
            F.count_if(F.col("before") == F.col("after")).alias("n_aba"),
        )
    )
    reversed_steps = steps.selectExpr(
        "event_b AS event_a", "event_a AS event_b", "n_ab AS n_ba"
    )
    all_pairs = (
        steps.agg(F.collect_set("event_b").alias("names"))
        .select(F.explode("names").alias("event_a"), "names")
        .repartition("event_a")
        .select("event_a", F.explode("names").alias("event_b"))
    )
    cells = (
        union_all([steps, reversed_steps, all_pairs])
        .dropna(subset=["event_a", "event_b"])
        .fillna(0)
    )
    matrix = cells.groupBy("event_a", "event_b").agg(
        *(F.sum(name).alias(name) for name in ("n_ab", "n_ba", "n_aba"))
    )
    n_forward = F.col("n_ab")
    n_backward = F.col("n_ba")
    relation = (
        F.when((n_forward > 0) & (n_backward > 0), "parallel")
        .when(n_forward > 0, "causes")
        .when(n_backward > 0, "caused_by")
        .otherwise("unrelated")
    )
    n_opposing = F.when(F.col("event_a") == F.col("event_b"), 0).otherwise(n_backward)
    return matrix.withColumns(
        {
            "relation": relation,
            "dependency": (n_forward - n_opposing) / (n_forward + n_opposing + 1),
        }
    )


def yearly_drift(log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE) -> DataFrame:
    """Compute the total variation distance between the link distributions of successive case start years.

    A link is a directly-follows pair, counted once per case so that long cases do not dominate.
    """
    measures = {
        FROM: previous(EVENT),
        "start_year": group_aggregate(F.min, F.year(TIME)),
    }
    pair = F.struct("start_year", FROM, EVENT)
    cases = group_cases_in_event_order(log, lifecycle)
    per_slice = cases.tally_slices(select_event_columns(log), measures, F.array(pair))
    # Only heavy (skewed) cases can repeat a link across slices, so all others are aggregated before the shuffle.
    heavy_case = F.when(
        cases.heavy.contain_row() if cases.heavy else F.lit(False), F.col(CASE)
    )
    counts = per_slice.groupBy("item", heavy_case.alias("heavy_case")).agg(
        F.count(CASE).alias("n")
    )
    pairs = (
        counts.groupBy("item")
        .agg(F.expr("sum(IF(heavy_case IS NULL, n, 1)) AS n"))
        .select("item.*", "n")
    )
    year_window = Window.partitionBy("start_year")
    prior_years_window = Window.orderBy("start_year").rangeBetween(
        Window.unboundedPreceding, -1
    )
    pair_window = Window.partitionBy(FROM, EVENT).orderBy("start_year")
    # Each case has exactly one event without a predecessor, so pairs with a null source give the case count.
    links = pairs.withColumns(
        {
            "n_cases": F.sum(F.when(F.isnull(FROM), F.col("n"))).over(year_window),
            "n_links": F.sum(F.when(F.isnotnull(FROM), F.col("n"))).over(year_window),
        }
    ).dropna(subset=[FROM])
    in_previous_year = F.lag("start_year").over(pair_window) == F.col(
        "before.start_year"
    )
    year_over_year = links.withColumn(
        "before", F.max(F.struct("start_year", "n_links")).over(prior_years_window)
    ).withColumn(
        "n_before", F.when(in_previous_year, F.lag("n").over(pair_window)).otherwise(0)
    )
    abs_share_diff = F.sum(
        F.abs(
            F.col("n") / F.col("n_links") - F.col("n_before") / F.col("before.n_links")
        )
    )
    removed_share = 1 - F.sum("n_before") / F.max("before.n_links")
    return year_over_year.groupBy("start_year", "n_cases", "n_links").agg(
        F.max("before.start_year").alias("previous_year"),
        ((abs_share_diff + removed_share) / 2).alias("distance"),
        F.sum(
            F.when(F.isnotnull("before"), (F.col("n_before") == 0).cast("int"))
        ).alias("new_pairs"),
    )


def estimate_remaining_steps_and_days(
    log: DataFrame, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Estimate the steps and days remaining after each activity, treating the process map as an absorbing Markov chain.

    Every case ends, so the absorbing state is reachable from every activity and the linear system has a unique solution.
    """
    events = scan_events(
        log,
        {
            TO: following(EVENT),
            "until": following(TIME),
            END: group_aggregate(F.max, TIME),
        },
        lifecycle,
    )
    wait_days, remaining_days = (
        F.sum(days_between(TIME, end_col)) for end_col in ("until", END)
    )
    transitions = checkpoint(
        events.groupBy(EVENT, TO).agg(
            F.count("*").alias("n"),
            wait_days.alias("days"),
            remaining_days.alias("left"),
        )
    )
    totals = [
        "sum(n) AS n_events",
        f"sum(IF({TO} IS NULL, 0D, n)) AS steps",
        "coalesce(sum(days), 0) AS days",
    ]
    by_activity = transitions.groupBy(EVENT).agg(
        *map(F.expr, totals), F.expr("sum(left) / sum(n) AS left")
    )
    # Index activities by mean remaining time to keep each one close to its successors in the matrix.
    indexed = materialize_and_scan(
        by_activity, [], [F.col("left"), F.col(EVENT)], {"row": position()}
    )
    activities, n_activities = checkpoint_with_count(
        indexed.withColumn("row", F.col("row") - 1)
    )

    for join_key, index_col in ((EVENT, "row"), (TO, "column")):
        transitions = join_counted(
            transitions,
            activities.select(EVENT, "row").toDF(join_key, index_col),
            n_activities,
            [join_key],
            "inner",
        )
    diagonal = activities.select("row", "row", "n_events")
    entries = transitions.selectExpr("row", "column", "-double(n) AS value").union(
        diagonal
    )
    rhs = activities.select("row", "steps", "days").toArrow().sort_by("row")
    steps, days = solve_sparse(
        checkpoint(entries), np.column_stack([rhs["steps"], rhs["days"]])
    ).T
    solution = pa.table(
        {"row": rhs["row"], "expected_steps": steps, "expected_days": days}
    )
    estimates = activities.join(log.sparkSession.createDataFrame(solution), "row")
    return estimates.select(EVENT, "n_events", "expected_steps", "expected_days")
