"""Data quality reports: why source rows and tenders are excluded from the log, and id mismatches between tables."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME, quoted
from tendertrace.config import Config
from tendertrace.functions.numbers import sum_or_zero
from tendertrace.functions.text import canonical_id, row_digest
from tendertrace.operators.extraction import (
    DATE_TEXT,
    ELIGIBLE,
    SOURCE_COLUMN,
    SOURCE_ROW,
    SOURCE_TABLE,
    assemble_log,
    select_candidate_events,
    extract_event_dates,
    has_invalid_date,
    is_cohort_row,
)
from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import salted_join
from tendertrace.workspace import checkpoint, stage


def build_integrity_report(
    tables: Mapping[str, DataFrame], main_table: str, key: str
) -> DataFrame:
    """Count each table's duplicate rows and its distinct rows with a null, matched or orphan id.

    ``fixable_rows`` counts orphan rows whose id would match after trimming and uppercasing.
    Each table is aggregated to one row per id before it is joined to the main table's ids.
    """
    row_digests = union_all(
        df.select(F.lit(name), quoted(key), row_digest(df.columns)).toDF(
            SOURCE_TABLE, "id", "row"
        )
        for name, df in tables.items()
    )
    id_counts = row_digests.groupBy(SOURCE_TABLE, "id").agg(
        F.count("*").alias("n_raw"), F.count_distinct("row").alias("n")
    )
    main_ids = (
        tables[main_table].select(F.col(quoted(key)).alias("known")).dropna().distinct()
    )
    joined = id_counts.join(main_ids, F.col("id") == F.col("known"), "left").join(
        main_ids.toDF("meant"), canonical_id("id") == F.col("meant"), "left"
    )
    table_names = row_digests.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(list(tables))).alias(SOURCE_TABLE)
    )
    is_orphan = F.isnotnull("id") & F.isnull("known")

    def count_rows_where(condition: Column) -> Column:
        return sum_or_zero(F.when(condition, F.col("n")))

    return (
        union_all([joined, table_names])
        .groupBy(SOURCE_TABLE)
        .agg(
            sum_or_zero("n_raw").alias("raw_rows"),
            sum_or_zero(F.col("n_raw") - F.col("n")).alias("repeated_rows"),
            count_rows_where(F.isnull("id")).alias("missing_id_rows"),
            count_rows_where(F.isnotnull("known")).alias("matched_rows"),
            count_rows_where(is_orphan).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_ids"),
            count_rows_where(is_orphan & F.isnotnull("meant")).alias("fixable_rows"),
        )
    )


def find_rejected_dates(tables: Mapping[str, DataFrame], config: Config) -> DataFrame:
    """Return distinct source rows with an unparseable event date, flagging those that would fail a strict build."""
    dates = extract_event_dates(tables, config)
    report_cols = [SOURCE_TABLE, SOURCE_COLUMN, EVENT, CASE, DATE_TEXT, SOURCE_ROW]
    invalid_dates = checkpoint(
        dates.where(has_invalid_date()).select(*report_cols, ELIGIBLE).distinct()
    )
    cohort_cases = (
        dates.where(is_cohort_row(config.log))
        .select(CASE, F.lit(True).alias("selected"))
        .distinct()
    )
    is_blocking = F.col(ELIGIBLE) & F.isnotnull("selected")
    return salted_join(invalid_dates, cohort_cases, [CASE], "left").select(
        *report_cols, is_blocking.alias("blocks_strict_build")
    )


def summarize_rejected_dates(rejected_dates: DataFrame) -> DataFrame:
    """Aggregate ``find_rejected_dates`` output to one row per activity, case and unparseable date string."""
    return rejected_dates.groupBy(EVENT, CASE, DATE_TEXT).agg(
        F.count("*").alias("n_rows"),
        F.bool_or("blocks_strict_build").alias("blocks_strict_build"),
    )


def get_exclusion_reasons(tables: Mapping[str, DataFrame], config: Config) -> DataFrame:
    """For each case id in any table, return the first build step that excludes it, or ``kept`` and its log row count.

    ``tied_start`` flags kept cases where another activity has the same timestamp as the start event,
    which therefore comes first only because the lifecycle order breaks the tie.
    """
    mapping = config.log
    dates = stage(
        extract_event_dates(tables, config)
        .where(F.isnotnull(CASE))
        .drop(SOURCE_ROW, SOURCE_COLUMN),
        "dates",
    )
    log_counts = (
        assemble_log(select_candidate_events(dates, mapping), mapping)
        .groupBy(CASE)
        .agg(F.count("*").alias("log_rows"))
    )
    is_start_event = F.col(EVENT) == mapping.start_event
    cases = dates.groupBy(CASE).agg(
        F.bool_or(F.col(SOURCE_TABLE) == mapping.main_table).alias("has_notice"),
        F.bool_or(is_cohort_row(mapping)).alias("selected"),
        F.min(F.when(F.col(ELIGIBLE) & is_start_event, F.col(TIME))).alias("start"),
        F.min(F.when(F.col(ELIGIBLE) & ~is_start_event, F.col(TIME))).alias(
            "first_other"
        ),
    )
    in_log = F.isnotnull("log_rows")
    outcome = (
        F.when(in_log, "kept")
        .when(~F.col("has_notice"), "no_notice")
        .when(~F.col("selected"), "filtered")
        .when(F.isnull("start"), "undated_notice")
        .when(F.col("first_other") < F.col("start"), "wrong_start")
        .otherwise("unclassified")
    )
    return cases.join(log_counts, CASE, "left").select(
        CASE,
        outcome.alias("outcome"),
        F.coalesce("log_rows", F.lit(0)).alias("log_rows"),
        F.coalesce(
            in_log & (F.col("first_other") == F.col("start")), F.lit(False)
        ).alias("tied_start"),
    )


def reconcile_ids(log: DataFrame, listed_ids: DataFrame) -> DataFrame:
    """Return the match status and counts of each id in the list or log, with a suggested case id for likely typos."""
    occurrences = log.select(CASE, F.lit(False).alias("listed")).union(
        listed_ids.select(CASE, F.lit(True))
    )
    id_counts = occurrences.groupBy(F.col(CASE).alias("id")).agg(
        F.count_if("listed").alias("times_listed"),
        F.count_if(~F.col("listed")).alias("log_rows"),
    )
    in_log = F.col("log_rows") > 0
    # Window partitions stay small: they hold one row per spelling of an id, not one per occurrence.
    suggested_id = F.min(F.when(in_log, F.col("id"))).over(
        Window.partitionBy(canonical_id("id"))
    )
    return id_counts.select(
        "id",
        F.when(~in_log, "list_only")
        .when(F.col("times_listed") == 0, "log_only")
        .otherwise("both")
        .alias("status"),
        "times_listed",
        "log_rows",
        F.when(~in_log, suggested_id).alias("suggested_case_id"),
    )
