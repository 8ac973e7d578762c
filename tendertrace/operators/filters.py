"""Allowlist and denylist row filters, and DataFrame union helpers."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import to_sql_literals, quoted

ValueLists = Mapping[str, Sequence[str]]


def _is_listed_sql(column: str, values: Sequence[str]) -> str:
    return (
        f"{quoted(column)} IS NOT NULL AND string({quoted(column)}) IN ({to_sql_literals(*values)})"
        if values
        else "false"
    )


def matches_allowlist(allowlist: ValueLists) -> Column:
    """Check that every listed column, cast to string, exactly matches an allowed value. Nulls evaluate to false."""
    return F.expr(
        " AND ".join(["true", *map(_is_listed_sql, allowlist, allowlist.values())])
    )


def is_listed(column: str, values: Sequence[str]) -> Column:
    return matches_allowlist({column: values})


def keep_values(df: DataFrame, allowlist: ValueLists) -> DataFrame:
    """Keep rows where every listed column has an allowed value. Nulls are never allowed."""
    return df.where(matches_allowlist(allowlist))


def drop_values(df: DataFrame, denylist: ValueLists) -> DataFrame:
    """Drop rows where any listed column has a denied value. Nulls never match the denylist."""
    for column, values in denylist.items():
        df = df.where(~is_listed(column, values))
    return df


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    tables = list(tables)
    if not tables:
        raise ValueError("there are no tables to put together")
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tables
    )


def stack_tables(results: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-table results, prepending a ``table_name`` column."""
    return union_all(
        df.selectExpr(f"{to_sql_literals(name)} AS table_name", "*")
        for name, df in results.items()
    )
