"""Exact quantiles for columns of any cardinality."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.ordered import (
    group_aggregate,
    running_sum,
    materialize_and_scan,
)


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    quantiles: Mapping[str, float],
    *agg_exprs: Column
) -> DataFrame:
    """Return one row per group with its linearly interpolated quantiles and any additional aggregates.

    ``counts`` holds the frequency (``weight_col``) of each value in ``value_col``. Spark's ``percentile``
    would hold a group's distinct values in one buffer; this ranks them per slice and selects the two
    values on either side of each quantile. Rows with weight 0 contribute only to ``agg_exprs``.
    """
    ranked = materialize_and_scan(
        counts,
        keys,
        [F.col(value_col)],
        {"_through": running_sum(weight_col), "_n": group_aggregate(F.sum, weight_col)},
    )

    def value_at_rank(rank: Column) -> Column:
        return F.min(
            F.when(
                (F.col("_through") > rank) & (F.col(weight_col) > 0), F.col(value_col)
            )
        )

    def interpolate_quantile(q: float) -> Column:
        rank = (F.col("_n") - 1) * q
        lower = value_at_rank(F.floor(rank))
        upper = value_at_rank(F.ceil(rank))
        return lower + (upper - lower) * F.max(rank - F.floor(rank))

    return ranked.groupBy(*keys).agg(
        *agg_exprs,
        *(interpolate_quantile(q).alias(name) for name, q in quantiles.items())
    )
