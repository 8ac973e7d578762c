"""I/O for saved event logs and ID lists."""

from collections.abc import Mapping, Sequence
from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tendertrace.columns import CASE, quoted
from tendertrace.config import Config, TextFormat, require_columns
from tendertrace.functions.missing import missing_as_null, nan_as_null
from tendertrace.procurement import LISTED_ID, PROCUREMENT
from tendertrace.sizing import read_parquet
from tendertrace.sources import files
from tendertrace.sources.delimited import read_delimited, write_delimited
from tendertrace.sources.schemas import column_types, log_schema
from tendertrace.workspace import stage


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_log(spark: SparkSession, path: str, config: Config = PROCUREMENT) -> DataFrame:
    """Read a saved event log with the configured schema, keeping duplicate rows and converting NaN to null.

    Delimited text is parsed once and staged in the shared directory, because most analyses scan the log twice.
    """
    files.require_no_partial_write(spark, path)
    schema = log_schema(config)
    if is_parquet(path):
        return nan_as_null(read_parquet(spark, path, schema=schema))
    log_df = read_delimited(
        spark, path, replace(config.text, column_types=column_types(schema))
    )
    require_columns(path, log_df.columns, schema.names)
    return stage(log_df.select(*map(quoted, schema.names)), "log", short_rows=True)


def read_id_list(spark: SparkSession, path: str, column: str = LISTED_ID) -> DataFrame:
    """Read IDs from comma-separated text or Parquet as a ``case_id`` column, keeping duplicates and dropping nulls."""
    files.require_no_partial_write(spark, path)
    if is_parquet(path):
        ids_df = missing_as_null(spark.read.parquet(path))
    else:
        ids_df = read_delimited(spark, path, TextFormat(separator=","))
    require_columns(path, ids_df.columns, [column])
    return ids_df.select(F.col(quoted(column)).alias(CASE)).dropna()


def write_split_logs(
    log_df: DataFrame, splits: Mapping[str, Sequence[str]], path: str, separator: str
) -> dict[str, int]:
    """Write a partitioned event log in a single pass, preserving row order, and return each partition's row count.

    ``splits`` maps each partition column to its values. Empty partitions are written as header-only files.
    """
    partition_filters = {
        "/".join(f"{name}={value}" for name, value in zip(splits, values)): F.array(
            *splits
        )
        == F.lit(list(values))
        for values in product(*splits.values())
    }
    observation = Observation()
    observed_df = log_df.observe(
        observation, F.array(*map(F.count_if, partition_filters.values())).alias("rows")
    )
    sorted_df = observed_df.withColumn(
        "_row", F.monotonically_increasing_id()
    ).sortWithinPartitions(*splits, "_row")
    write_delimited(sorted_df.drop("_row"), path, separator, split_by=list(splits))
    row_counts = dict(zip(partition_filters, observation.get["rows"]))
    for partition in (
        partition for partition, n_rows in row_counts.items() if n_rows == 0
    ):
        write_delimited(log_df.drop(*splits).limit(0), f"{path}/{partition}", separator)
    return row_counts
