"""Streaming jobs that maintain per-case tables: current state, overdue signing alerts and activity bursts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import day_bucket, days, timestamp_literal
from tendertrace.functions.ordering import (
    event_order,
    first_time_of,
    last_time_of,
    sort_key,
)
from tendertrace.mining.timing import events_as_bursts, merge_bursts
from tendertrace.operators.cases import select_event_columns
from tendertrace.procurement import (
    AWARD,
    CONTRACT_END,
    CONTRACT_START,
    LIFECYCLE,
    REPRISE,
    SUSPENSION,
    TESTING,
)
from tendertrace.sources.versioned import hash_cluster
from tendertrace.streaming.job import (
    StreamJob,
    foreach_materialized_batch,
    deduplicate_stream,
)
from tendertrace.workspace import checkpoint


class CaseStates(StreamJob):
    """Maintains one row per case with its status and latest event, by event time rather than arrival order."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.states = self._table(
            "states",
            f"{CASE} string, status string, start_time timestamp_ntz, current_event string, "
            "current_since timestamp_ntz, n_events bigint",
            key=[CASE],
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        suspended_at = last_time_of(SUSPENSION)
        resumed_at = last_time_of(REPRISE)
        status = (
            F.when(F.bool_or(F.col(EVENT).isin(CONTRACT_END, TESTING)), "finished")
            .when(
                F.coalesce(suspended_at > resumed_at, suspended_at.isNotNull()),
                "suspended",
            )
            .when(F.bool_or(F.col(EVENT) == CONTRACT_START), "running")
            .when(F.bool_or(F.col(EVENT) == AWARD), "awarded")
            .otherwise("open")
        )
        states = (
            deduplicate_stream(select_event_columns(log))
            .groupBy(CASE)
            .agg(
                status.alias("status"),
                F.min(TIME).alias("start_time"),
                F.max_by(EVENT, sort_key(event_order(LIFECYCLE))).alias(
                    "current_event"
                ),
                F.max(TIME).alias("current_since"),
                F.count("*").alias("n_events"),
            )
        )
        return states.writeStream.outputMode("update").foreachBatch(self._store)

    def _store(self, states: DataFrame, batch_id: int) -> None:
        if batch_id > self.states.version:
            self.states.change(states, batch_id)
        else:
            # A replayed batch is already written, but must still be evaluated so that the state store commits.
            states.write.format("noop").mode("append").save()

    def read(self) -> DataFrame:
        return self.states.read()


class OverdueSignings(StreamJob):
    """Maintains alerts for awarded cases not signed by their deadline. The clock is the maximum event time seen.

    Each batch re-evaluates the cases it contains, retracting alerts invalidated by late data, and also
    evaluates cases with no new events whose deadline has just passed.
    """

    def __init__(self, spark: SparkSession, folder: str, within_days: int = 60):
        super().__init__(spark, folder)
        self.within_days = within_days
        schema = f"{CASE} string, awarded_at timestamp_ntz, deadline timestamp_ntz, signed_at timestamp_ntz"
        self.awarded = self._table("awarded", schema, [CASE], hash_cluster(CASE))
        by_day = day_bucket("deadline", 1)
        self.deadlines = self._table(
            "deadlines", f"{CASE} string, deadline timestamp_ntz", cluster=by_day
        )
        self.alerts = self._table(
            "alerts", f"{schema}, status string", [CASE], hash_cluster(CASE)
        )
        self.clock = self._table("clock", "latest timestamp_ntz")

    def writer(self, log: DataFrame) -> DataStreamWriter:
        cases = log.groupBy(CASE).agg(
            first_time_of(AWARD).alias("awarded_at"),
            (first_time_of(AWARD) + days(self.within_days)).alias("deadline"),
            first_time_of(CONTRACT_START).alias("signed_at"),
            F.max(TIME).alias("latest"),
        )
        return foreach_materialized_batch(cases, "update", self._store)

    def _time_at(self, batch_id: int) -> Column:
        (latest,) = self.clock.read(batch_id).agg(F.max("latest")).first()
        return F.lit(None) if latest is None else timestamp_literal(latest)

    def _store(self, cases: DataFrame, batch_id: int) -> None:
        event_times = self.clock.read(batch_id - 1).union(cases.select("latest"))
        self.clock.replace(event_times.agg(F.max("latest").alias("latest")), batch_id)
        previous_time = self._time_at(batch_id - 1)
        is_expired = F.col("deadline") < self._time_at(batch_id)

        updated = cases.drop("latest").dropna(subset=["awarded_at"])
        self.awarded.change(updated, batch_id)
        self.deadlines.change(updated, batch_id)
        newly_expired = self.deadlines.read(batch_id - 1).where(
            is_expired & (F.col("deadline") >= previous_time)
        )
        idle = checkpoint(
            newly_expired.select(CASE).distinct().join(updated, CASE, "left_anti")
        )
        candidates = updated.unionByName(
            self.awarded.read(batch_id - 1, near=idle).join(idle, CASE, "left_semi")
        )
        status = F.when(F.isnull("signed_at"), "unsigned").when(
            F.col("signed_at") > F.col("deadline"), "signed_late"
        )
        overdue = (
            candidates.where(is_expired)
            .withColumn("status", status)
            .dropna(subset=["status"])
        )
        stale_alerts = self.alerts.read(batch_id - 1, near=updated).join(
            updated, CASE, "left_semi"
        )
        self.alerts.change(overdue, batch_id, cleared=stale_alerts)

    def read(self) -> DataFrame:
        return self.alerts.read()


class CaseBursts(StreamJob):
    """Sessionizes each case into activity bursts. New events are merged into stored bursts and may bridge two."""

    def __init__(self, spark: SparkSession, folder: str, gap_days: int = 90):
        super().__init__(spark, folder)
        self.gap_days = gap_days
        schema = f"{CASE} string, burst_start timestamp_ntz, burst_end timestamp_ntz, n_events bigint"
        self.bursts = self._table("bursts", schema, [CASE], hash_cluster(CASE))

    def writer(self, log: DataFrame) -> DataStreamWriter:
        return foreach_materialized_batch(
            deduplicate_stream(select_event_columns(log)), "append", self._store
        )

    def _store(self, events: DataFrame, batch_id: int) -> None:
        existing = self.bursts.read(batch_id - 1, near=events).join(
            events.select(CASE).distinct(), CASE, "left_semi"
        )
        self.bursts.change(
            merge_bursts(existing.unionByName(events_as_bursts(events)), self.gap_days),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.bursts.read()
