"""Catalog of file-based tables stored in a directory."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tendertrace.config import Config
from tendertrace.functions.missing import missing_as_null, nan_as_null
from tendertrace.procurement import PROCUREMENT
from tendertrace.sizing import read_parquet
from tendertrace.sources import files
from tendertrace.sources.delimited import apply_types, read_delimited, stream_delimited
from tendertrace.sources.logs import is_parquet, read_id_list, read_log
from tendertrace.sources.schemas import SOURCE_SCHEMAS, column_types, log_schema
from tendertrace.workspace import run_concurrently

SAVED_LOG = "saved_log"
LISTED_IDS = "listed_ids"
# Cap the micro-batch size so that a failure while processing a large backlog replays only one batch.
BYTES_PER_BATCH = 256 * 2**30

_SUFFIXES = (".csv", ".csv.gz", ".parquet")

logger = logging.getLogger(__name__)


class Catalog:
    """Discover and read the tables at the top level of a directory, each named after its file stem.

    A table is ``<name>.csv``, ``<name>.csv.gz`` or ``<name>.parquet``: a single file or a directory of part files.
    Hidden files and all other files and directories are ignored. All formats yield the same values.
    """

    def __init__(self, spark: SparkSession, folder: str, config: Config = PROCUREMENT):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.config = config

    @cached_property
    def _stems(self) -> dict[str, str]:
        return {
            file_name: file_name.removesuffix(suffix)
            for file_name in files.list_names(self.spark, self.folder)
            for suffix in _SUFFIXES
            if file_name.endswith(suffix) and not files.is_hidden(file_name)
        }

    @property
    def names(self) -> list[str]:
        return list(self._stems.values())

    def __contains__(self, name: str) -> bool:
        return name.lower() in map(str.lower, self.names)

    def file_name(self, name: str) -> str:
        matches = [
            file_name
            for file_name, stem in self._stems.items()
            if stem.lower() == name.lower()
        ]
        if not matches:
            raise FileNotFoundError(f"no table {name} in {self.folder}")
        if len(matches) > 1:
            raise ValueError(
                f"table {name} is ambiguous in {self.folder}: {', '.join(matches)}"
            )
        return matches[0]

    def path(self, name: str) -> str:
        return f"{self.folder}/{self.file_name(name)}"

    def raw(self, name: str) -> DataFrame:
        """Read all rows of a table, converting missing values to null."""
        path = self.path(name)
        files.require_no_partial_write(self.spark, path)
        if is_parquet(path):
            return missing_as_null(read_parquet(self.spark, path))
        return read_delimited(self.spark, path, self.config.text)

    def load(self, name: str, exclude: Sequence[str] = ()) -> DataFrame:
        """Read a table, drop the ``exclude`` columns and deduplicate on the remaining ones."""
        return self.raw(name).drop(*exclude).distinct()

    def tables(self, *names: str) -> list[DataFrame]:
        """Call ``raw`` for several tables, reading their headers concurrently."""
        return run_concurrently(self.spark, (partial(self.raw, name) for name in names))

    def for_each(
        self, names: Iterable[str], func: Callable[[str], DataFrame]
    ) -> dict[str, DataFrame]:
        """Call ``func`` concurrently for each named table that exists and return the results by table name."""
        existing_names = [name for name in names if name in self]
        return dict(
            zip(
                existing_names,
                run_concurrently(
                    self.spark, (partial(func, name) for name in existing_names)
                ),
            )
        )

    def source(self, name: str) -> DataFrame:
        """Read a table with ``raw`` and drop the columns that the config excludes from the event log build."""
        return self.raw(name).drop(*self.config.log.exclude)

    def mapped_tables(self) -> dict[str, DataFrame]:
        """Read the source tables of the event log. Only the main table is required."""
        mapping = self.config.log
        if mapping.main_table not in self:
            raise FileNotFoundError(
                f"the main table {mapping.main_table} is not in {self.folder}"
            )
        for missing_table in (name for name in mapping.tables if name not in self):
            logger.warning(
                "table %s is not in %s, so its events will be missing",
                missing_table,
                self.folder,
            )
        return self.for_each(mapping.tables, self.source)

    def log(self, name: str = SAVED_LOG) -> DataFrame:
        return read_log(self.spark, self.path(name), self.config)

    def listed_ids(self, name: str = LISTED_IDS) -> DataFrame:
        return read_id_list(self.spark, self.path(name))

    def stream(
        self,
        name: str,
        files_per_batch: int | None = None,
        schema: StructType | None = None,
    ) -> DataFrame:
        """Stream a source table's existing and new files using an explicit schema."""
        return missing_as_null(
            self._stream(name, schema or SOURCE_SCHEMAS[name.lower()], files_per_batch)
        )

    def log_stream(
        self, name: str = SAVED_LOG, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream an event log's existing and new files."""
        return nan_as_null(self._stream(name, log_schema(self.config), files_per_batch))

    def _stream(
        self, name: str, schema: StructType, files_per_batch: int | None
    ) -> DataFrame:
        path = self.path(name)
        limit = (
            {"maxFilesPerTrigger": files_per_batch}
            if files_per_batch
            else {"maxBytesPerTrigger": BYTES_PER_BATCH}
        )
        reader = self.spark.readStream.options(**limit)
        # The file stream source requires a directory or a glob, so the braces are needed for single-file tables.
        pattern = f"{self.folder}/{{{self.file_name(name)}}}"
        if is_parquet(path):
            return reader.schema(schema).parquet(pattern)
        raw_df = stream_delimited(reader, pattern, schema.names, self.config.text)
        return apply_types(raw_df, column_types(schema), path)
