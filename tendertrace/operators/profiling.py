"""Table profiling: shape, duplicates, null counts and value distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, to_sql_literals, quoted
from tendertrace.functions.numbers import round_report, sum_or_zero
from tendertrace.functions.ordering import Order, ascending

MISSING_PREFIX = "Missing_"
TABLE_METRICS = ("rows_num", "cols_num", "duplicated_rows", "duplicated_rows_perc")


def unpivot_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given columns to one row per cell, with its ``column_index`` and its ``value`` as a string."""
    values = ", ".join(f"CAST({quoted(name)} AS STRING)" for name in columns)
    return df.selectExpr(f"posexplode(array({values})) AS (column_index, value)")


def column_name(columns: Sequence[str]) -> Column:
    """Map ``column_index`` to its column name."""
    return F.expr(f"array({to_sql_literals(*columns)})[column_index] AS column_name")


def table_shape(df: DataFrame) -> DataFrame:
    """Return a single row with the row and column counts."""
    return df.agg(
        F.count("*").alias("rows_num"),
        F.lit(len(df.columns)).cast("bigint").alias("cols_num"),
    )


def table_profile(df: DataFrame) -> DataFrame:
    """Return a single row with the table's shape, duplicate row count and ratio, and null count per column.

    All metrics are computed in one pass over groups of identical rows, weighted by group size.
    """
    groups = df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias("_copies"))
    n_rows = sum_or_zero("_copies")
    n_duplicates = sum_or_zero(F.col("_copies") - 1)
    return groups.agg(
        n_rows.alias("rows_num"),
        F.lit(len(df.columns)).cast("bigint").alias("cols_num"),
        n_duplicates.alias("duplicated_rows"),
        round_report(n_duplicates / F.greatest(n_rows, F.lit(1))).alias(
            "duplicated_rows_perc"
        ),
        *(
            F.expr(
                f"coalesce(sum(IF({quoted(name)} IS NULL, _copies, 0)), 0) AS {quoted(MISSING_PREFIX + name)}"
            )
            for name in df.columns
        ),
    )


def unpivot_profile(profile: DataFrame) -> DataFrame:
    """Unpivot ``table_profile`` output to one row per column, so that profiles of different tables share a schema."""
    null_count_cols = [
        name for name in profile.columns if name.startswith(MISSING_PREFIX)
    ]
    unpivot_expr = f"posexplode(array({', '.join(map(quoted, null_count_cols))})) AS (column_index, missing)"
    name_col = column_name(
        [name.removeprefix(MISSING_PREFIX) for name in null_count_cols]
    )
    return profile.selectExpr(unpivot_expr, *TABLE_METRICS).select(
        name_col, *TABLE_METRICS, "missing"
    )


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each non-null value in each of the given columns."""
    return (
        unpivot_columns(df, columns)
        .dropna()
        .groupBy("column_index", "value")
        .agg(F.count("*").alias("n_rows"))
    )


def with_frequency(counts: DataFrame) -> DataFrame:
    """Add each value's percentage of its column's non-null rows to ``value_counts`` output."""
    totals = counts.groupBy("column_index").agg(F.sum("n_rows").alias("_total"))
    # Broadcast the totals (one row per column). A window by column would send an entire id column to one task.
    with_totals = counts.join(F.broadcast(totals), "column_index")
    return with_totals.withColumn(
        "frequency_pct", round_report(F.col("n_rows") / F.col("_total") * 100)
    ).drop("_total")


def compute_column_stats(df: DataFrame) -> DataFrame:
    """Return each column's row count, non-null count, distinct count and, for strings, total character count."""
    columns = df.columns
    counts = (
        unpivot_columns(df, columns)
        .groupBy("column_index", "value")
        .agg(F.count("*").alias("n"))
    )
    zero_counts = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0"
    )
    is_string = F.get(
        F.lit([dtype == "string" for _, dtype in df.dtypes]), "column_index"
    )
    stats = (
        counts.union(zero_counts)
        .groupBy("column_index")
        .agg(
            F.sum("n").alias("n_rows"),
            sum_or_zero(F.when(F.isnotnull("value"), F.col("n"))).alias("n_filled"),
            F.count("value").alias("n_distinct"),
            F.when(is_string, sum_or_zero(F.length("value") * F.col("n"))).alias(
                "n_chars"
            ),
        )
    )
    return stats.select(column_name(columns), *stats.columns[1:])


def preview(df: DataFrame, order: Order, limit: int = 5) -> DataFrame:
    """Return the first ``limit`` rows in the given order, each with its row number and the full table's shape."""
    head = df.orderBy(*ascending(order)).limit(limit)
    return head.select(
        F.row_number().over(Window.orderBy(*ascending(order))).alias("position"),
        "*",
        table_shape(df).select("rows_num").scalar().alias("rows_num"),
        F.lit(len(df.columns)).cast("bigint").alias("cols_num"),
    )


def summarize_attribute(log: DataFrame, attribute: str) -> DataFrame:
    """Count distinct rows and cases per attribute value, including null, and add a total row for the whole log."""
    per_case = log.distinct().groupBy(CASE, attribute).agg(F.count("*").alias("n_rows"))
    agg_exprs = [sum_or_zero("n_rows").alias("n_rows"), F.count(CASE).alias("n_cases")]
    per_value = (
        per_case.groupBy(attribute)
        .agg(*agg_exprs)
        .select(F.lit(False).alias("is_total"), "*")
    )
    total = (
        per_case.groupBy(CASE)
        .agg(F.sum("n_rows").alias("n_rows"))
        .agg(F.lit(True).alias("is_total"), *agg_exprs)
    )
    return per_value.unionByName(total, allowMissingColumns=True)
