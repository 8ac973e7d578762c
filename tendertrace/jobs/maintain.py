"""Incrementally maintained event logs. An update writes only the affected cases."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertrace.columns import CASE, CASE_LEN, EVENT, quoted
from tendertrace.config import Config
from tendertrace.functions.text import DIGEST_TYPE
from tendertrace.operators.cases import (
    deduplicate_rows,
    find_heavy_cases,
    join_cases,
    semi_join_cases,
)
from tendertrace.operators.extraction import (
    DATE_TEXT,
    SOURCE_DIGEST,
    assemble_log,
    extract_candidate_events,
)
from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import (
    find_heavy_keys,
    fits_broadcast,
    salted_distinct,
    salted_join,
)
from tendertrace.procurement import PROCUREMENT
from tendertrace.sizing import estimate_task_count
from tendertrace.sources.schemas import log_schema
from tendertrace.sources.versioned import VERSION, VersionedTable, hash_cluster
from tendertrace.workspace import (
    checkpoint,
    checkpoint_with_count,
    checkpoint_with_condition_counts,
)

KEPT = "kept"
REPLACED = "replaced"
ADDED = "added"

_EVENT_KEY_COLUMNS = [CASE, EVENT, SOURCE_DIGEST]

logger = logging.getLogger(__name__)


class LogStore:
    """A stored event log with case-level upserts. ``origin`` records how the latest merge affected each case."""

    def __init__(self, spark: SparkSession, path: str, config: Config = PROCUREMENT):
        schema = log_schema(config).add("origin", "string")
        self.table = VersionedTable(
            spark, path, schema, key=[CASE], replacing=F.col("origin") == REPLACED
        )

    def read(self) -> DataFrame:
        origin = F.when(
            F.col(VERSION) == self.table.version, F.col("origin")
        ).otherwise(KEPT)
        return self.table.read_versioned().withColumn("origin", origin).drop(VERSION)

    def start_from(self, log: DataFrame) -> None:
        """Overwrite the store with the deduplicated rows of ``log``."""
        self.table.replace(
            deduplicate_rows(log).withColumn("origin", F.lit(KEPT)),
            self.table.version + 1,
        )

    def merge(self, update: DataFrame) -> dict[str, int]:
        """Upsert whole cases from ``update`` and return the counts of kept, replaced and added cases."""
        update = checkpoint(update)
        tagged_ids = (
            self.read()
            .select(CASE, F.lit(False).alias("new"))
            .union(update.select(CASE, F.lit(True)))
        )
        origin = (
            F.when(F.bool_and("new"), ADDED)
            .when(F.bool_or("new"), REPLACED)
            .otherwise(KEPT)
        )
        origins, counts = checkpoint_with_condition_counts(
            tagged_ids.groupBy(CASE).agg(origin.alias("origin")),
            **{name: F.col("origin") == name for name in (KEPT, REPLACED, ADDED)},
        )
        self.table.change(
            join_cases(update, origins.where(F.col("origin") != KEPT)),
            self.table.version + 1,
        )
        logger.info(
            "cases kept: %(kept)d, replaced: %(replaced)d, added: %(added)d", counts
        )
        return counts


class IncrementalLog:
    """An event log built incrementally from batches of source rows, always equivalent to a full rebuild.

    Extracted events are stored alongside the log because a late-arriving row can change a whole case: an
    early award removes the case, and a late notice brings in events that were ingested much earlier.
    """

    def __init__(self, spark: SparkSession, path: str, config: Config = PROCUREMENT):
        schema = log_schema(config)
        event_schema = StructType(
            [column for column in schema if column.name != CASE_LEN]
        )
        event_schema.add(SOURCE_DIGEST, DIGEST_TYPE).add(DATE_TEXT, "string")
        self.spark = spark
        self.config = config
        self.events = VersionedTable(
            spark, f"{path}/events", event_schema, cluster=hash_cluster(CASE)
        )
        self.log = VersionedTable(
            spark, f"{path}/log", schema, key=[CASE], cluster=hash_cluster(CASE)
        )

    def read(self) -> DataFrame:
        return self.log.read()

    def _unseen(self, incoming: DataFrame) -> DataFrame:
        """Return the incoming events that are not yet stored, prefiltering by hash to limit full-key comparisons."""
        stored = self.events.read(near=incoming).select(*_EVENT_KEY_COLUMNS)
        key_hash = F.xxhash64(*_EVENT_KEY_COLUMNS).alias("_hash")
        shared_hashes, n_shared = checkpoint_with_count(
            stored.select(key_hash).join(incoming.select(key_hash), "_hash", "semi")
        )
        if not fits_broadcast(n_shared):
            return salted_join(
                incoming, stored, _EVENT_KEY_COLUMNS, "left_anti", short_rows=True
            )
        candidate_duplicates = stored.select("*", key_hash).join(
            F.broadcast(shared_hashes), "_hash", "left_semi"
        )
        return incoming.join(
            F.broadcast(candidate_duplicates), _EVENT_KEY_COLUMNS, "left_anti"
        )

    def _store_events(self, tables: Mapping[str, DataFrame], version: int) -> None:
        candidates = union_all(
            [self.events.empty(), extract_candidate_events(tables, self.config)]
        )
        incoming, n_rows = checkpoint_with_count(candidates)
        if find_heavy_keys(incoming, _EVENT_KEY_COLUMNS, n_rows=n_rows):
            # Deduplicate heavily repeated rows before the shuffle to avoid skew. Other duplicates are dropped on write.
            incoming, n_rows = checkpoint_with_count(incoming.distinct())
        new_events = self._unseen(incoming) if version else incoming
        self.events.change(
            new_events,
            version,
            n_tasks=estimate_task_count(self.spark, n_rows),
            distinct=True,
        )

    def _assembled(self, events: DataFrame) -> DataFrame:
        """Assemble a log from ``events``, sorted in storage order."""
        return assemble_log(events, self.config.log, self.log.cluster)

    def _effect(
        self, base_version: int, affected_cases: DataFrame, n_affected: int
    ) -> DataFrame:
        """Return ``compare_logs`` for ``base_version`` and the latest version, which differ only in ``affected_cases``.

        A small set of cases is filtered before the comparison's shuffle. A large set is joined after it, which
        avoids another scan.
        """
        after = self.log.written_after(base_version)
        if fits_broadcast(n_affected):
            before = self.log.read(base_version, near=affected_cases).join(
                F.broadcast(affected_cases), CASE, "left_semi"
            )
            unaffected = (
                self.log.read(base_version)
                .groupBy(CASE)
                .count()
                .join(affected_cases, CASE, "left_anti")
            )
            return compare_logs(before, after).union(
                unaffected.select(CASE, F.lit("unchanged"), "count", "count")
            )
        diff = compare_logs(self.log.read(base_version), after).join(
            affected_cases.withColumn("_named", F.lit(True)), CASE, "left"
        )
        return diff.selectExpr(
            CASE,
            "IF(_named, change, 'unchanged') AS change",
            "rows_before",
            "IF(_named, rows_after, rows_before) AS rows_after",
        )

    def deliver(self, tables: Mapping[str, DataFrame]) -> DataFrame:
        """Ingest new rows from any of the source tables, rebuild their cases and return the ``compare_logs`` diff.

        Ingestion is idempotent. After an interruption, call this again to bring the log up to date.
        Only the clusters of the affected cases are read, unless the caller queries the result for unchanged cases.
        """
        version = self.events.version + 1
        base_version = self.log.version
        self._store_events(tables, version)
        if base_version < 0:
            self.log.replace(
                self._assembled(self.events.read()), version, in_order=True
            )
            row_counts = self.log.read(version).groupBy(CASE).count()
            return row_counts.selectExpr(
                CASE, "'added' AS change", "0L AS rows_before", "count AS rows_after"
            )

        new_events = self.events.written_after(base_version)
        affected_cases, n_affected = checkpoint_with_count(
            new_events.select(CASE).distinct()
        )
        # A large set of cases spans every cluster, so none can be pruned.
        existing_events = self.events.read(
            base_version, near=affected_cases if fits_broadcast(n_affected) else None
        )
        events = checkpoint(
            semi_join_cases(existing_events, affected_cases).union(new_events)
        )
        self.log.change(
            self._assembled(events),
            version,
            affected_cases,
            estimate_task_count(self.spark, n_affected),
            in_order=True,
        )
        return self._effect(base_version, affected_cases, n_affected)


def compare_logs(before: DataFrame, after: DataFrame) -> DataFrame:
    """Classify each case as added, removed, changed or unchanged, with its row counts before and after."""
    columns = list(map(quoted, before.columns))
    tagged_rows = before.selectExpr(*columns, "1 AS _old", "0 AS _new").union(
        after.selectExpr(*columns, "0", "1")
    )
    row_counts = salted_distinct(
        tagged_rows, find_heavy_cases(tagged_rows), summed=["_old", "_new"]
    )
    change = (
        F.when(F.sum("_old") == 0, "added")
        .when(F.sum("_new") == 0, "removed")
        .when(F.bool_and(F.col("_old") == F.col("_new")), "unchanged")
        .otherwise("changed")
    )
    return row_counts.groupBy(CASE).agg(
        change.alias("change"),
        F.sum("_old").alias("rows_before"),
        F.sum("_new").alias("rows_after"),
    )
