"""Streaming jobs that append to tables of events, routed log rows and matched awards."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.config import Config, Threshold
from tendertrace.functions.dates import day_bucket, days, days_between, parse_time
from tendertrace.operators.extraction import (
    DATE_TEXT,
    SOURCE_COLUMN,
    SOURCE_ROW,
    SOURCE_TABLE,
    extract_event_dates,
    has_invalid_date,
)
from tendertrace.operators.skew import find_heavy_keys, join_counted, salted_join
from tendertrace.operators.thresholds import own_side
from tendertrace.procurement import AWARD_ID, PROCUREMENT, TENDER, THRESHOLDS, TYPE
from tendertrace.sources import files
from tendertrace.sources.schemas import LOG_SCHEMA
from tendertrace.sources.versioned import hash_cluster
from tendertrace.streaming.job import (
    StreamJob,
    foreach_materialized_batch,
    deduplicate_stream,
)
from tendertrace.workspace import checkpoint_with_count

UNROUTED = "unrouted"


def _read_stored_rows(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        *([path] if files.exists(spark, path) else [])
    )


class SourceEvents(StreamJob):
    """Ingests deduplicated events from the source tables, quarantining rows with no case id or an invalid date."""

    _FAULT = ("reason", SOURCE_TABLE, SOURCE_COLUMN, SOURCE_ROW)
    _SCHEMA = (
        f"{CASE} string, {EVENT} string, {TIME} timestamp_ntz, "
        f"reason string, {SOURCE_TABLE} string, {SOURCE_COLUMN} string, {SOURCE_ROW} string, status string"
    )

    def __init__(self, spark: SparkSession, folder: str, config: Config = PROCUREMENT):
        super().__init__(spark, folder)
        self.config = config
        self.path = f"{folder}/events"

    def writer(self, tables: Mapping[str, DataFrame]) -> DataStreamWriter:
        reason = F.when(F.isnull(CASE), "no_case_id").when(
            has_invalid_date(), "invalid_date"
        )
        dates = extract_event_dates(tables, self.config).where(
            F.isnull(CASE) | F.isnotnull(DATE_TEXT)
        )
        error_columns = (
            F.when(F.isnotnull("reason"), F.col(name)).alias(name)
            for name in self._FAULT
        )
        deduped = deduplicate_stream(
            dates.withColumn("reason", reason).select(
                F.col(CASE).cast("string"), EVENT, TIME, *error_columns
            )
        )
        with_status = deduped.withColumn(
            "status", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
        )
        # Use a single sink so that a batch's accepted and quarantined rows are committed together.
        return (
            with_status.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", self.path)
        )

    def read(self) -> DataFrame:
        return (
            _read_stored_rows(self.spark, self.path, self._SCHEMA)
            .where("status = 'accepted'")
            .select(CASE, EVENT, TIME)
        )

    def quarantined(self) -> DataFrame:
        return (
            _read_stored_rows(self.spark, self.path, self._SCHEMA)
            .where("status = 'quarantined'")
            .select(*self._FAULT)
        )


class ThresholdRouting(StreamJob):
    """Partitions distinct rows of allowlisted cases by contract type and threshold side (``unrouted`` if no side)."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        thresholds: Sequence[Threshold] = THRESHOLDS,
    ):
        super().__init__(spark, folder)
        self.thresholds = thresholds
        self.path = f"{folder}/routed"

    def writer(
        self,
        log: DataFrame,
        allowlist: DataFrame,
        read_snapshot: Callable[[], DataFrame],
    ) -> DataStreamWriter:
        """Build the routing query, filtering by the allowlist before any stateful operator.

        A stream cannot be sampled. If the allowlist is too large to broadcast, the skewed join keys that need salting
        are detected at each query start from ``read_snapshot()``, which returns the rows received so far.
        """
        allowlist, n_allowed = checkpoint_with_count(allowlist.distinct())
        filtered = join_counted(
            log,
            allowlist,
            n_allowed,
            [CASE],
            "left_semi",
            lambda: find_heavy_keys(read_snapshot(), [CASE]),
        )
        side = own_side(self.thresholds)
        route_columns = {
            "type": F.when(side.isNotNull(), F.col(TYPE)).otherwise(UNROUTED),
            "side": F.coalesce(side, F.lit(UNROUTED)),
        }

        def write_batch(batch: DataFrame, batch_id: int) -> None:
            writer = batch.withColumns(
                {**route_columns, "batch": F.lit(batch_id)}
            ).write.partitionBy(*route_columns, "batch")
            # Dynamic overwrite keeps replays idempotent: a batch replaces only its own partitions.
            writer.option("partitionOverwriteMode", "dynamic").parquet(
                self.path, mode="overwrite"
            )

        return foreach_materialized_batch(
            deduplicate_stream(filtered), "append", write_batch
        )

    def read(self) -> DataFrame:
        schema = StructType(list(LOG_SCHEMA)).add("side", "string")
        return _read_stored_rows(self.spark, self.path, schema).select(
            "side", *LOG_SCHEMA.names
        )


def match_awards(awards: DataFrame, notices: DataFrame, within_days: int) -> DataFrame:
    """Join each award to the notices published for its tender in the preceding ``within_days`` days.

    The join key is the tender plus a time bucket, which limits the candidate pairs of the range join. Skewed
    keys are salted according to their award count, and only the notices for those keys are replicated.
    """
    window_end = F.col("notice_time") + days(within_days)
    buckets = F.sequence(
        day_bucket("notice_time", within_days), day_bucket(window_end, within_days)
    )
    keyed_notices = notices.select(
        TENDER, "notice_time", F.explode(buckets).alias("stretch")
    )
    keyed_awards = awards.select(
        TENDER,
        AWARD_ID,
        "award_time",
        day_bucket("award_time", within_days).alias("stretch"),
    )
    in_window = F.col("award_time").between(F.col("notice_time"), window_end)
    days_to_award = days_between("notice_time", "award_time").alias("days_to_award")
    matches = salted_join(keyed_awards, keyed_notices, [TENDER, "stretch"]).where(
        in_window
    )
    return matches.select(TENDER, "notice_time", AWARD_ID, "award_time", days_to_award)


class NoticeAwardMatches(StreamJob):
    """Matches each award to its tender's notices from the preceding ``within_days`` days, in any arrival order.

    Each batch joins new awards to all notices of their tenders, and new notices to previously stored awards.
    """

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 180):
        super().__init__(spark, folder)
        self.within_days = within_days
        schema = f"{TENDER} string, notice_time timestamp_ntz, {AWARD_ID} bigint, award_time timestamp_ntz"
        self.arrived = self._table("arrived", schema, cluster=hash_cluster(TENDER))
        self.matches = self._table("matches", f"{schema}, days_to_award double")

    def writer(self, notices: DataFrame, awards: DataFrame) -> DataStreamWriter:
        notices = notices.select(
            TENDER, parse_time("data_pubblicazione").alias("notice_time")
        )
        awards = awards.select(
            TENDER,
            AWARD_ID,
            parse_time("data_aggiudicazione_definitiva").alias("award_time"),
        )
        combined = notices.dropna().unionByName(
            awards.dropna(subset=[TENDER, "award_time"]), allowMissingColumns=True
        )
        return foreach_materialized_batch(
            deduplicate_stream(combined), "append", self._store
        )

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        self.arrived.change(batch, batch_id)
        existing = self.arrived.read(batch_id - 1, near=batch)
        is_award = F.isnotnull("award_time")
        award_matches = match_awards(
            batch.where(is_award),
            existing.unionByName(batch).where(~is_award),
            self.within_days,
        )
        notice_matches = match_awards(
            existing.where(is_award), batch.where(~is_award), self.within_days
        )
        self.matches.change(award_matches.union(notice_matches), batch_id)

    def read(self) -> DataFrame:
        return self.matches.read()
