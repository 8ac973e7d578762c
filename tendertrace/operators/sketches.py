"""Approximate profiling. Each task keeps a fixed-size sketch per group, so little data is shuffled."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE, TIME, quoted
from tendertrace.functions.dates import truncate_to_month
from tendertrace.operators.profiling import column_name

# 2^14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
_HLL_PRECISION = 14
_QUANTILE_ACCURACY = 2000


def estimate_column_cardinalities(df: DataFrame) -> DataFrame:
    """Return one row per column with its exact non-null count and approximate distinct count."""
    column_stats_sql = ", ".join(
        f"named_struct('column_index', {index}, 'n_filled', count({name}), "
        f"'approx_distinct', hll_sketch_estimate(hll_sketch_agg(CAST({name} AS STRING), {_HLL_PRECISION})))"
        for index, name in enumerate(map(quoted, df.columns))
    )
    stats = df.agg(F.expr(f"array({column_stats_sql}) AS columns")).select(
        F.inline("columns")
    )
    return stats.select(column_name(df.columns), "n_filled", "approx_distinct")


def find_frequent_values(
    df: DataFrame, column: str, min_support: float = 0.01
) -> DataFrame:
    """Return the values that account for at least a ``min_support`` fraction of a column's non-null rows.

    A Misra-Gries summary yields at most ``2 / min_support`` candidates, including every frequent value.
    A second scan counts only those, so the counts are exact and rare values are never shuffled.
    """
    values = df.select(F.col(quoted(column)).cast("string").alias("value")).dropna()
    candidates = values.freqItems(["value"], min_support / 2).select(
        F.explode("value_freqItems").alias("candidate")
    )
    return (
        values.join(
            F.broadcast(candidates), F.col("value") == F.col("candidate"), "left"
        )
        .groupBy("candidate")
        .agg(F.count("*").alias("approx_rows"))
        .withColumn("n_filled", F.sum("approx_rows").over(Window.partitionBy()))
        .where(
            F.isnotnull("candidate")
            & (F.col("approx_rows") / F.col("n_filled") >= min_support)
        )
        .select(F.col("candidate").alias("value"), "n_filled", "approx_rows")
    )


def estimate_active_cases(
    log: DataFrame, attribute: str, trailing_months: int = 12
) -> DataFrame:
    """Estimate distinct cases per attribute value and month, merging HLL sketches for the trailing-month count."""
    monthly = log.groupBy(attribute, truncate_to_month(TIME).alias("month")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_agg(F.xxhash64(CASE), _HLL_PRECISION).alias("cases"),
    )
    is_same_month = F.col("age") == 0
    return (
        monthly.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(trailing_months - 1)))
        )
        .groupBy(attribute, F.add_months("month", F.col("age")).alias("month_start"))
        .agg(
            F.max(F.when(is_same_month, F.col("n_rows"))).alias("n_rows"),
            F.max(F.when(is_same_month, F.hll_sketch_estimate("cases"))).alias(
                "approx_cases"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("cases")).alias(
                f"approx_cases_{trailing_months}m"
            ),
        )
        .where(F.isnotnull("n_rows"))
    )


def estimate_lot_quantiles(
    log: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Estimate quantiles of ``amount_col`` per group, counting each distinct amount once per case."""
    lots = (
        log.where(F.isnotnull(amount_col))
        .select(CASE, *group_cols, amount_col)
        .distinct()
    )
    stats = lots.groupBy(*group_cols).agg(
        F.count("*").alias("n_lots"),
        F.percentile_approx(
            amount_col, list(quantiles.values()), _QUANTILE_ACCURACY
        ).alias("amounts"),
    )
    return stats.select(
        *group_cols,
        "n_lots",
        *(F.get("amounts", index).alias(name) for index, name in enumerate(quantiles)),
    )
