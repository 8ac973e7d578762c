"""Tender history and contract execution metrics from the source tables: corrections, suspensions and overruns."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.functions.dates import parse_day, parse_time, seconds_between
from tendertrace.functions.ordering import sort_key
from tendertrace.operators.filters import union_all
from tendertrace.operators.ordered import (
    OrderedGroups,
    following,
    position,
    previous,
    running_min,
    running_sum,
)
from tendertrace.procurement import AMOUNT, AWARD_ID, REGION, TENDER, TYPE

SIGNED = "data_stipula_contratto"
DUE = "data_termine_contrattuale"
ENDED = "data_effettiva_ultimazione"
SUSPENDED = "data_sospensione"
RESUMED = "data_ripresa"
REPORTED = "data_emissione_sal"
PAID = "importo_sal"
AWARDED = "importo_aggiudicazione"


def _aggregate_by_tender(table: DataFrame, *aggregates: Column) -> DataFrame:
    return table.where(F.isnotnull(TENDER)).groupBy(TENDER).agg(*aggregates)


def build_version_history(notices: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tender's amount, type and region, with validity periods.

    Timestamp ties go to the notice whose values sort first. Reverting to an earlier state creates a new version.
    """
    tracked_columns = [AMOUNT, TYPE, REGION]
    dated_notices = notices.withColumn(
        "valid_from", parse_time("data_pubblicazione")
    ).dropna(subset=[TENDER, "valid_from"])
    tenders = OrderedGroups.of(dated_notices, [TENDER], [F.col("valid_from")])
    min_state = F.min_by(F.struct(*tracked_columns), sort_key(tracked_columns))
    states = dated_notices.groupBy(TENDER, "valid_from").agg(min_state.alias("state"))
    changes = tenders.scan(states, {"before": previous("state")}).where(
        "state IS DISTINCT FROM before"
    )
    versions = tenders.scan(
        changes, {"version": position(), "valid_to": following("valid_from")}
    )
    return versions.select(TENDER, "version", "state.*", "valid_from", "valid_to")


def _merge_suspension_intervals(suspensions: DataFrame) -> DataFrame:
    """Return non-overlapping suspension intervals per tender. A suspension with no end date is unbounded.

    Only the longest suspension per start date is kept, so the window has at most one row per calendar day.
    """
    end_date = F.coalesce(parse_day(RESUMED), F.lit("9999-12-31").cast("date"))
    longest_intervals = (
        suspensions.select(
            TENDER, parse_day(SUSPENDED).alias("since"), end_date.alias("until")
        )
        .dropna()
        .groupBy(TENDER, "since")
        .agg(F.max("until").alias("until"))
    )
    preceding_window = (
        Window.partitionBy(TENDER)
        .orderBy("since")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return longest_intervals.withColumn(
        "since", F.greatest("since", F.max("until").over(preceding_window))
    )


def compute_net_working_days(
    starts: DataFrame, ends: DataFrame, suspensions: DataFrame
) -> DataFrame:
    """Compute each contract's days from earliest signing to latest completion, excluding suspended days."""
    contracts = (
        _aggregate_by_tender(starts, F.min(parse_day(SIGNED)).alias("start_day"))
        .join(
            _aggregate_by_tender(ends, F.max(parse_day(ENDED)).alias("end_day")), TENDER
        )
        .where("start_day <= end_day")
    )
    overlap_days = F.datediff(
        F.least("until", "end_day"), F.greatest("since", "start_day")
    )
    suspended_days = F.when(
        F.isnotnull("since") & (overlap_days > 0), overlap_days
    ).otherwise(0)
    return (
        contracts.join(_merge_suspension_intervals(suspensions), TENDER, "left")
        .groupBy(TENDER, "start_day", "end_day")
        .agg(
            F.datediff("end_day", "start_day").alias("gross_days"),
            F.sum(suspended_days).cast("int").alias("suspended_days"),
        )
        .withColumn("net_days", F.col("gross_days") - F.col("suspended_days"))
    )


def find_reports_during_suspension(
    reports: DataFrame, suspensions: DataFrame
) -> DataFrame:
    """Return the progress reports issued strictly within a completed suspension of their tender.

    A sweep line in reverse time order avoids a range join: each resumption increments the count of
    active suspensions and each suspension start decrements it. If any suspension covers a report,
    so does the earliest-starting one seen so far.
    """
    intervals = suspensions.select(
        TENDER, parse_time(SUSPENDED).alias("since"), parse_time(RESUMED).alias("until")
    )
    boundaries = intervals.where("since < until").selectExpr(
        "*", "stack(2, since, -1, until, 1) AS (time, change)"
    )
    report_events = reports.select(
        TENDER, parse_time(REPORTED).alias("time"), F.lit(0).alias("change")
    )
    sweep_events = union_all([boundaries, report_events]).dropna(
        subset=[TENDER, "time"]
    )
    # Breaking timestamp ties by ``change`` makes both interval boundaries exclusive.
    latest_first = [
        seconds_between("time", F.lit("1970-01-01").cast("timestamp_ntz")),
        F.col("change"),
    ]
    tenders = OrderedGroups.of(
        sweep_events, [TENDER], [*latest_first, "since", "until"]
    )
    measures = {
        "n_suspensions": running_sum("change"),
        "suspended_since": running_min("since"),
    }
    scanned = tenders.scan(sweep_events, measures, distinct=True)
    return scanned.where("change = 0 AND n_suspensions > 0").select(
        TENDER, F.col("time").alias("issued_at"), *measures
    )


def compute_overruns(
    awards: DataFrame,
    reports: DataFrame,
    starts: DataFrame,
    ends: DataFrame,
    variants: DataFrame,
) -> DataFrame:
    """Compute each awarded tender's payments relative to its latest award, days past due and variant count.

    Each table is aggregated to one row per tender first to avoid join fan-out.
    """
    latest_award = F.max(F.struct(AWARD_ID, AWARDED))[AWARDED]
    tenders = _aggregate_by_tender(
        awards.where(F.col(AWARDED) > 0), latest_award.alias("awarded")
    )
    for metrics in (
        _aggregate_by_tender(reports.distinct(), F.sum(PAID).alias("paid")),
        _aggregate_by_tender(starts, F.max(parse_day(DUE)).alias("due")),
        _aggregate_by_tender(ends, F.max(parse_day(ENDED)).alias("ended")),
        _aggregate_by_tender(variants.distinct(), F.count("*").alias("n_variants")),
    ):
        tenders = tenders.join(metrics, TENDER, "left")
    return tenders.select(
        TENDER,
        "awarded",
        "paid",
        (F.col("paid") / F.col("awarded")).alias("paid_ratio"),
        F.datediff("ended", "due").alias("delay_days"),
        F.coalesce("n_variants", F.lit(0)).alias("n_variants"),
    )
