"""Size partitions by row count, so that larger tables get more tasks rather than larger tasks.

Spark sizes scans and shuffles by compressed bytes. Event logs compress so well that they take thirty
times more space in memory than in Parquet, so a default-sized partition would need gigabytes of memory.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tendertrace.sources import files

TASK_ROWS_SETTING = "spark.tendertrace.taskRows"
DEFAULT_TASK_ROWS = 500_000

_PARQUET_BYTES_PER_ROW = 8
# Maximum task count, unless spark.sql.shuffle.partitions is set higher.
_TASKS_SOFT_LIMIT = 12_500


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def max_unbuffered_partitions(spark: SparkSession) -> int:
    """Return the shuffle bypass-merge threshold: the partition count above which tasks buffer rows before writing."""
    return max(1, int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200")))


def estimate_task_count(spark: SparkSession, n_rows: float) -> int | None:
    """Estimate the task count for ``n_rows``, or return ``None`` to let Spark choose if one task per core is enough."""
    n_partitions = shuffle_partitions(spark)
    n_tasks = math.ceil(n_rows / rows_per_task(spark))
    if n_tasks <= min(n_partitions, spark.sparkContext.defaultParallelism):
        return None
    return min(n_tasks, max(n_partitions, _TASKS_SOFT_LIMIT))


def repartition_by_keys(df: DataFrame, n_tasks: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``. An explicit partition count prevents AQE from coalescing the partitions."""
    return df.repartition(n_tasks, *keys) if n_tasks else df.repartition(*keys)


def read_in_splits(
    spark: SparkSession, n_splits: int, read_fn: Callable[[DataFrameReader], DataFrame]
) -> DataFrame:
    """Read files into at least ``n_splits`` input partitions that are stable across scans of the result.

    File splits depend on the reading session's config, so a cloned session is used to leave the caller's unchanged.
    """
    reader_session = spark.newSession()
    split_settings = {
        "spark.sql.files.minPartitionNum": str(n_splits),
        "spark.sql.files.openCostInBytes": "1k",
    }
    for key, value in {
        **spark.conf.getAll,
        **split_settings,
    }.items() - reader_session.conf.getAll.items():
        reader_session.conf.set(key, value)
    df = read_fn(reader_session.read)
    # A union inherits the session of its first DataFrame, so this binds the result to the caller's session.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def read_parquet(
    spark: SparkSession, *paths: str, schema: StructType | None = None
) -> DataFrame:
    """Read Parquet in splits of about ``rows_per_task`` rows, assuming narrow rows. Row groups are never split."""

    def read_paths(reader: DataFrameReader) -> DataFrame:
        return (reader if schema is None else reader.schema(schema)).parquet(*paths)

    n_tasks = estimate_task_count(
        spark,
        sum(files.glob_size(spark, path) for path in paths) / _PARQUET_BYTES_PER_ROW,
    )
    return (
        read_in_splits(spark, n_tasks, read_paths)
        if n_tasks
        else read_paths(spark.read)
    )
