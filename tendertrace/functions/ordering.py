"""Event ordering within a case, shared by windows, aggregations and sorted output files.

An ``Order`` is a list of ascending sort keys, each either a non-null expression or a column name sorted nulls
last. ``ascending(order)`` sorts rows and ``sort_key(order)`` compares them; both produce the same ordering.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tendertrace.columns import EVENT, TIME, to_sql_literals, quoted

Order = Sequence[Column | str]


def lifecycle_rank(lifecycle: Sequence[str]) -> Column:
    """Return an activity's position in the lifecycle. Unknown activities rank last."""
    return F.expr(
        f"{len(lifecycle)} - array_position(array({to_sql_literals(*reversed(lifecycle))}), {EVENT})"
    )


def event_order(lifecycle: Sequence[str], time_col: str = TIME) -> Order:
    """Return the event sort keys: timestamp, lifecycle rank, then event name."""
    return [F.col(time_col), lifecycle_rank(lifecycle), F.col(EVENT)]


def row_order(lifecycle: Sequence[str], attributes: Sequence[str]) -> Order:
    """Return ``event_order`` with the attribute columns as tie-breakers."""
    return [*event_order(lifecycle), *attributes]


def ascending(order: Order) -> list[Column]:
    """Convert sort keys to ``orderBy`` arguments."""
    return [
        F.asc_nulls_last(quoted(key)) if isinstance(key, str) else key for key in order
    ]


def sort_key(order: Order) -> Column:
    """Combine sort keys into a single comparable struct."""
    fields = []
    for key in order:
        fields += (
            [F.isnull(quoted(key)), quoted(key)] if isinstance(key, str) else [key]
        )
    return F.struct(*fields)


def first_non_null_by(value: Column | str, key: Column) -> Column:
    """Aggregate: return the non-null value with the smallest ``sort_key``."""
    return F.min_by(value, F.when(F.isnotnull(value), key))


def last_non_null_by(value: Column | str, key: Column) -> Column:
    """Aggregate: return the non-null value with the largest ``sort_key``."""
    return F.max_by(value, F.when(F.isnotnull(value), key))


def latest_value(name: str) -> Column:
    """Aggregate: return a column's latest non-null value, breaking timestamp ties by largest value."""
    return last_non_null_by(name, F.struct(TIME, name)).alias(name)


def earliest_value(name: str) -> Column:
    """Aggregate: return a column's earliest non-null value, breaking timestamp ties by smallest value."""
    return first_non_null_by(name, F.struct(TIME, name)).alias(name)


def first_time_of(activity: str) -> Column:
    """Aggregate: return an activity's earliest timestamp, or null if it never occurs."""
    return F.min(F.when(F.col(EVENT) == activity, F.col(TIME)))


def last_time_of(activity: str) -> Column:
    """Aggregate: return an activity's latest timestamp, or null if it never occurs."""
    return F.max(F.when(F.col(EVENT) == activity, F.col(TIME)))
