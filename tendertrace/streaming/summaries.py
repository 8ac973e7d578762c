"""Streaming jobs that maintain small aggregate tables over the whole log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import truncate_to_month
from tendertrace.functions.ordering import event_order, sort_key
from tendertrace.mining.maps import FROM, TO, extract_steps_with_boundaries
from tendertrace.operators.cases import (
    END,
    START,
    get_case_bounds,
    select_event_columns,
)
from tendertrace.operators.skew import salted_join
from tendertrace.procurement import LIFECYCLE
from tendertrace.sources.versioned import hash_cluster
from tendertrace.streaming.job import (
    StreamJob,
    foreach_materialized_batch,
    deduplicate_stream,
)
from tendertrace.workspace import checkpoint


class MonthlyActivity(StreamJob):
    """Maintains exact counts of events and distinct cases per activity and calendar month."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.counts = self._table(
            "counts",
            f"month_start date, {EVENT} string, n_events bigint, n_cases bigint",
        )

    def writer(self, log: DataFrame) -> DataStreamWriter:
        # Streaming does not support distinct counts, so each event also emits a row with a null timestamp.
        # Deduplication leaves one such row per case, activity and month.
        time_or_null = F.explode(F.array(F.col(TIME), F.lit(None))).alias(TIME)
        deduped = deduplicate_stream(
            log.select(
                truncate_to_month(TIME).alias("month_start"), EVENT, CASE, time_or_null
            )
        )
        counts = deduped.groupBy("month_start", EVENT).agg(
            F.count(TIME).alias("n_events"), F.count_if(F.isnull(TIME)).alias("n_cases")
        )
        return foreach_materialized_batch(counts, "complete", self.counts.replace)

    def read(self) -> DataFrame:
        return self.counts.read()


class ProcessMap(StreamJob):
    """Maintains directly-follows step counts between activities, with null marking the start and end of a case.

    Each batch retracts the steps in the affected time range of each case, then recounts them with the new events
    included. This handles late events at any position without recomputing the whole of a long case.
    """

    def __init__(
        self, spark: SparkSession, folder: str, lifecycle: Sequence[str] = LIFECYCLE
    ):
        super().__init__(spark, folder)
        self.lifecycle = lifecycle
        event_schema = f"{CASE} string, {EVENT} string, {TIME} timestamp_ntz"
        self.events = self._table("events", event_schema, cluster=hash_cluster(CASE))
        self.steps = self._table("steps", f"{FROM} string, {TO} string, n_steps bigint")

    def writer(self, log: DataFrame) -> DataStreamWriter:
        return foreach_materialized_batch(
            deduplicate_stream(select_event_columns(log)), "append", self._store
        )

    def _around(self, batch: DataFrame, existing: DataFrame) -> DataFrame:
        """Return existing events within each case's time range in the batch, plus the nearest one on either side."""
        joined = salted_join(existing, get_case_bounds(batch), [CASE])
        event = F.struct(EVENT, TIME)
        order_key = sort_key(event_order(self.lifecycle))
        precedes = (F.col(TIME) < F.col(START)).alias("precedes")
        in_range_event = F.when(F.col(TIME).between(F.col(START), F.col(END)), event)
        nearest = F.when(F.col("precedes"), F.max_by(event, order_key)).otherwise(
            F.min_by(event, order_key)
        )
        affected = (
            joined.select("*", precedes)
            .groupBy(CASE, "precedes", in_range_event)
            .agg(nearest.alias("event"))
        )
        return affected.select(CASE, "event.*")

    def _store(self, batch: DataFrame, batch_id: int) -> None:
        def get_step_deltas(events: DataFrame, sign: int) -> DataFrame:
            return extract_steps_with_boundaries(events, self.lifecycle).select(
                FROM, TO, F.lit(sign).alias("n_steps")
            )

        self.events.change(batch, batch_id)
        if batch_id == 0:
            steps = get_step_deltas(batch, 1)
        else:
            affected = checkpoint(
                self._around(batch, self.events.read(batch_id - 1, near=batch))
            )
            steps = (
                self.steps.read(batch_id - 1)
                .union(get_step_deltas(affected, -1))
                .union(get_step_deltas(affected.union(batch), 1))
            )
        self.steps.replace(
            steps.groupBy(FROM, TO)
            .agg(F.sum("n_steps").alias("n_steps"))
            .where("n_steps > 0"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self.steps.read()
