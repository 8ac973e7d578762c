"""A versioned, merge-on-read Parquet table with atomic incremental writes."""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertrace.columns import quoted
from tendertrace.operators.skew import fits_broadcast, salted_join
from tendertrace.sizing import read_parquet
from tendertrace.sources import files
from tendertrace.workspace import checkpoint_with_count

MAX_CHANGE_FOLDERS = 32
VERSION = "_version"

_LIVE = "_live"
_NEWEST = "_newest"
_CLUSTER = "_cluster"
_FULL = "full"
_CHANGES = "changes"
_SINCE = "since"
_VERSION_FOLDER_PATTERN = re.compile(rf"(\d+)-(?:{_FULL}|{_CHANGES}|{_SINCE}(\d+))")
_HASH_CLUSTERS = 1 << 16
# A longer IN list of cluster IDs takes seconds to plan and skips few Parquet pages.
_MAX_LISTED_CLUSTERS = 1 << 13


def hash_cluster(column: str) -> Column:
    """Hash a column to a cluster ID, for tables that are looked up by ID."""
    return F.pmod(F.xxhash64(column), F.lit(_HASH_CLUSTERS))


def _parse_version_range(folder: str) -> range:
    last, first = _VERSION_FOLDER_PATTERN.fullmatch(folder).groups()
    return range(0 if folder.endswith(_FULL) else int(first or last), int(last) + 1)


class VersionedTable:
    """A table with one directory per version, holding a full snapshot or the changes since the previous version.

    A version is committed once Spark writes its ``_SUCCESS`` marker, so an interrupted write leaves either the
    old version or the new one. Writing a committed version is a no-op, which makes micro-batch replays
    idempotent. If the table has a ``key``, changes replace all rows with matching keys; otherwise they are
    appended. Concurrent writers are not supported. Old versions stay readable and are never deleted here.

    Rows are sorted by ``cluster``, an integer expression with a bounded range that must be derived from the key
    if there is one. Parquet statistics then let a read of a few clusters skip all the others.

    ``replacing`` is a predicate that every changed row must satisfy unless its key is new to the table. Reads
    check for superseded rows only among the keys of changes that match it.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str] = (),
        cluster: Column | None = None,
        replacing: Column | str = "true",
    ):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.cluster = cluster
        self.replacing = replacing

    @property
    def version(self) -> int:
        """The latest committed version, or -1 if there is none."""
        folders = self._folders()
        return _parse_version_range(folders[0])[-1] if folders else -1

    def read(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of ``version`` (the latest by default). Clusters with no rows in ``near`` may be pruned."""
        return self.read_versioned(version, near).drop(VERSION)

    def read_versioned(
        self, version: int | None = None, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as ``read`` does, including the version that wrote each row."""
        folders = self._folders(version)
        predicate = self._clusters_of(near) if folders and near is not None else "true"
        return self._current(folders, predicate).where(_LIVE).drop(_LIVE, _CLUSTER)

    def empty(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self.read(version=-1)

    def written_after(self, version: int) -> DataFrame:
        """Return the rows upserted or appended after ``version``."""
        folders = [
            name
            for name in self._names()
            if _parse_version_range(name)[0] > version and name.endswith(_CHANGES)
        ]
        return (
            self._scan(list(filter(self._is_complete, folders)))
            .where(_LIVE)
            .select(*map(quoted, self.schema.names))
        )

    def replace(
        self,
        rows: DataFrame,
        version: int,
        n_tasks: int | None = None,
        in_order: bool = False,
    ) -> None:
        """Write a full snapshot. Set ``in_order`` to skip the shuffle if ``rows`` is already sorted by cluster."""
        live_df = self._live(rows, version)
        self._write(
            live_df if in_order else self._clustered(live_df, n_tasks), version, _FULL
        )

    def change(
        self,
        rows: DataFrame,
        version: int,
        cleared: DataFrame | None = None,
        n_tasks: int | None = None,
        distinct: bool = False,
        in_order: bool = False,
    ) -> None:
        """Upsert or append rows. Existing rows for keys in ``cleared`` are deleted even if nothing replaces them.

        ``n_tasks`` sets the partition count of the clustering shuffle, and ``distinct`` deduplicates in that shuffle.
        ``in_order`` means ``rows`` is already sorted by cluster: it is written as is, and only ``cleared`` is shuffled.
        """
        changes_df = self._live(rows, version)
        if cleared is not None:
            tombstones_df = self._tombstones(cleared, version)
            changes_df = changes_df.union(
                self._clustered(tombstones_df, n_tasks) if in_order else tombstones_df
            )
        self._write(
            changes_df if in_order else self._clustered(changes_df, n_tasks, distinct),
            version,
            _CHANGES,
        )
        if len(folders := self._folders(version)) > MAX_CHANGE_FOLDERS:
            self._merge_newest(folders, version)

    def superseded_folders(self) -> list[str]:
        """Return the directories not needed by the current or previous version, for a retention job to delete."""
        needed = self._folders(self.version - 1)
        return [
            f"{self.path}/{name}"
            for name in self._names()
            if needed and name < needed[0] and name not in needed
        ]

    def _clusters_of(self, rows: DataFrame) -> str:
        """Build a SQL predicate matching at least the clusters in ``rows`` and any rows stored without a cluster ID."""
        (clusters,) = rows.agg(F.collect_set(self.cluster)).first()
        if len(clusters) > _MAX_LISTED_CLUSTERS:
            return "true"
        return (
            f"{_CLUSTER} IS NULL OR {_CLUSTER} IN ({', '.join(map(str, clusters))})"
            if clusters
            else "false"
        )

    def _merge_newest(self, folders: Sequence[str], version: int) -> None:
        """Compact the newest directories, stopping before one that is larger than all newer ones combined.

        This limits write amplification, as old rows are rarely rewritten.
        """
        sizes = [
            files.total_size(self.spark, f"{self.path}/{name}") for name in folders
        ]
        n_merged = next(
            (n for n in range(2, len(sizes)) if sizes[n] > sum(sizes[:n])), len(sizes)
        )
        df = self._current(folders[:n_merged])
        if n_merged == len(folders):
            self._write(self._clustered(df.where(_LIVE)), version, _FULL)
        else:
            self._write(
                self._clustered(df),
                version,
                f"{_SINCE}{_parse_version_range(folders[n_merged - 1])[0]}",
            )

    def _names(self) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, self.path)
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
        ]

    def _is_complete(self, name: str) -> bool:
        return files.is_write_complete(self.spark, f"{self.path}/{name}")

    def _folders(self, version: int | None = None) -> list[str]:
        """Return the committed directories that make up a version, newest first."""
        folders = []
        for name in reversed(self._names()):
            if (
                version is None or _parse_version_range(name)[-1] <= version
            ) and self._is_complete(name):
                folders.append(name)
                version = _parse_version_range(name)[0] - 1
        return folders

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        file_schema = (
            StructType(list(self.schema))
            .add(_LIVE, "boolean")
            .add(VERSION, "long")
            .add(_CLUSTER, "integer")
        )
        return read_parquet(
            self.spark, *(f"{self.path}/{name}" for name in folders), schema=file_schema
        )

    def _current(self, folders: Sequence[str], predicate: str = "true") -> DataFrame:
        """Return the rows and tombstones in ``folders`` that are not superseded by a newer version among them."""
        if not self.key or len(folders) < 2:
            return self._scan(folders).where(predicate)
        latest_df, older_df, changes_df = (
            self._scan(subset).where(predicate)
            for subset in (folders[:1], folders[1:], folders[:-1])
        )
        # Aggregate only the changes, so that the oldest and largest directory is joined against a small table.
        max_versions_df, n_keys = checkpoint_with_count(
            changes_df.where(self.replacing)
            .groupBy(*self.key)
            .agg(F.max(VERSION).alias(_NEWEST))
        )
        if fits_broadcast(n_keys):
            joined_df = older_df.join(F.broadcast(max_versions_df), self.key, "left")
        else:
            joined_df = salted_join(
                older_df, max_versions_df, self.key, "left", short_rows=True
            )
        return latest_df.unionByName(
            joined_df.where(f"{_NEWEST} IS NULL OR {VERSION} = {_NEWEST}").drop(_NEWEST)
        )

    def _live(self, rows: DataFrame, version: int) -> DataFrame:
        typed_columns = (
            F.col(quoted(field.name)).cast(field.dataType) for field in self.schema
        )
        return rows.select(
            *typed_columns,
            F.lit(True).alias(_LIVE),
            F.lit(version).cast("bigint").alias(VERSION),
        )

    def _tombstones(self, keys: DataFrame, version: int) -> DataFrame:
        null_columns = {
            name: F.lit(None) for name in self.schema.names if name not in self.key
        }
        return self._live(
            keys.select(*self.key).withColumns(null_columns), version
        ).withColumn(_LIVE, F.lit(False))

    def _clustered(
        self, rows: DataFrame, n_tasks: int | None = None, distinct: bool = False
    ) -> DataFrame:
        """Range-partition and sort rows by cluster. Spark evaluates the input twice, first to sample range bounds."""
        if self.cluster is not None:
            range_keys = {
                _CLUSTER: self.cluster.cast("int"),
                "_within_cluster": F.xxhash64(*map(quoted, self.schema.names)),
            }
            rows = rows.withColumns(range_keys)
            rows = (
                rows.repartitionByRange(n_tasks, *range_keys)
                if n_tasks
                else rows.repartitionByRange(*range_keys)
            )
        if distinct:
            rows = rows.distinct()
        if self.cluster is not None:
            rows = rows.sortWithinPartitions(_CLUSTER).drop(*range_keys)
        return rows

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        folder = f"{self.path}/{version:012d}-{kind}"
        if self.cluster is not None:
            rows = rows.withColumn(_CLUSTER, self.cluster.cast("int"))
        if not files.is_write_complete(self.spark, folder):
            files.write_parquet(rows, folder)
