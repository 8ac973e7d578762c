"""Helpers for comparing results against DuckDB, plain Python or other readers, and for capturing Spark metrics."""

import csv
import io
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def run_sql(statement: str, folder: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        for table_path in Path(folder).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(statement))


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_table(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring row order. Floats use a tolerance, as summation order varies."""
    actual, expected = (
        _sort_table(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert [(c.name, c.type) for c in actual.schema] == [
        (c.name, c.type) for c in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), name
            np.testing.assert_allclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-9, atol=1e-9, err_msg=name
            )
        else:
            assert left.equals(right), name


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect rows as a sorted list of tuples for order-independent comparison."""
    return sorted(map(tuple, df.collect()), key=repr)


def read_parts(folder: str | Path) -> list[dict[str, str]]:
    """Read CSV part files as an external tool would: in filename order, each with its own header."""
    parts = sorted(Path(folder).glob("part-*.csv"))
    assert parts, f"nothing was written to {folder}"
    buffers = (io.StringIO(part.read_bytes().decode(), newline="") for part in parts)
    return [row for buffer in buffers for row in csv.DictReader(buffer, delimiter=";")]


@contextmanager
def rows_sent(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the shuffle write record count of each stage run in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        with suppress(Py4JJavaError):
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
            )


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input record count of each stage run in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        # After 1,000 stages, Spark evicts skipped stages immediately. They read no rows, so it is safe to ignore them.
        with suppress(Py4JJavaError):
            counts.append(
                context.statusStore().lastStageAttempt(stage_id).inputRecords()
            )


@contextmanager
def task_loads(spark: SparkSession) -> Iterator[list[tuple[int, int]]]:
    """Yield a list that is filled on exit with the (input, shuffle read) record counts of each task in the block."""
    context, counts = spark.sparkContext._jsc.sc(), []
    first_stage_id = context.dagScheduler().nextStageId()
    yield counts
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        tasks = context.statusStore().taskList(stage_id, 0, 10_000)
        for index in range(tasks.size()):
            if (metrics_option := tasks.apply(index).taskMetrics()).isDefined():
                metrics = metrics_option.get()
                counts.append(
                    (
                        metrics.inputMetrics().recordsRead(),
                        metrics.shuffleReadMetrics().recordsRead(),
                    )
                )


@contextmanager
def memory_of_reads(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the peak execution memory (bytes) of each scan stage in the block."""
    context = spark.sparkContext._jsc.sc()
    peak_bytes = []
    first_stage_id = context.dagScheduler().nextStageId()
    yield peak_bytes
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        with suppress(Py4JJavaError):
            if (
                attempt := context.statusStore().lastStageAttempt(stage_id)
            ).inputRecords():
                peak_bytes.append(attempt.peakExecutionMemory())


def largest_partition_share(df: DataFrame) -> float:
    with_partition_id = df.select(
        F.spark_partition_id().alias("partition"), *df.columns
    ).toArrow()
    sizes = np.bincount(with_partition_id["partition"])
    return max(sizes) / sum(sizes)
