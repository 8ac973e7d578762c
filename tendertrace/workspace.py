"""Helpers for checkpointing, staging and running independent Spark actions concurrently.

Intermediate results are written to ``spark.checkpoint.dir``, which is shared by all executors,
so they survive executor loss.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tendertrace.session import is_local
from tendertrace.sizing import read_parquet
from tendertrace.sources import files

T = TypeVar("T")

_MAX_CONCURRENT_ACTIONS = 10


def _shared_folder(spark: SparkSession) -> str:
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder is None:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tendertrace-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared checkpoint directory."""
    return f"{_shared_folder(spark)}/tendertrace/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame and truncate its lineage."""
    _shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute the given aggregates in the same pass."""
    metrics = Observation()
    return (
        checkpoint(
            rows.observe(
                metrics, *(expr.alias(name) for name, expr in aggregates.items())
            )
        ),
        metrics.get,
    )


def checkpoint_with_condition_counts(
    rows: DataFrame, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Checkpoint a DataFrame and count the rows matching each condition in the same pass."""
    return checkpoint_with_metrics(
        rows, **{name: F.count_if(condition) for name, condition in conditions.items()}
    )


def checkpoint_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint a DataFrame and count its rows in the same pass."""
    checkpointed, counts = checkpoint_with_condition_counts(rows, n_rows=F.lit(True))
    return checkpointed, counts["n_rows"]


def stage(rows: DataFrame, prefix: str, short_rows: bool = False) -> DataFrame:
    """Write a DataFrame to Parquet and read it back, enabling column pruning and predicate pushdown.

    The staged files are deleted on application exit if Spark's checkpoint cleanup is enabled.
    Set ``short_rows`` for narrow data, such as a log, to read it back with the small splits of ``read_parquet``.
    """
    spark = rows.sparkSession
    folder = new_scratch_path(spark, prefix)
    rows.write.parquet(folder)
    if (
        spark.conf.get("spark.cleaner.referenceTracking.cleanCheckpoints", None)
        == "true"
    ):
        files.remove_at_exit(spark, folder)
    if short_rows:
        return read_parquet(spark, folder, schema=rows.schema)
    return spark.read.schema(rows.schema).parquet(folder)


def stage_with_condition_counts(
    rows: DataFrame, prefix: str, **conditions: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Stage a DataFrame and count the rows matching each condition in the same pass."""
    counts = Observation()
    observed = rows.observe(
        counts,
        *(F.count_if(condition).alias(name) for name, condition in conditions.items()),
    )
    return stage(observed, prefix), counts.get


def stage_with_count(rows: DataFrame, prefix: str) -> tuple[DataFrame, int]:
    """Stage a DataFrame and count its rows, for results carried between loop iterations.

    A checkpoint would inherit its plan's size estimate, a product over all joins, whose digit count grows
    exponentially with each iteration until planning stalls. A staged table reports its actual size.
    """
    staged, counts = stage_with_condition_counts(rows, prefix, n_rows=F.lit(True))
    return staged, counts["n_rows"]


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent actions concurrently in the caller's job group and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
