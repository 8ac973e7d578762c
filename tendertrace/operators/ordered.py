"""Skew-tolerant window functions and ordered folds over groups of any size.

A standard window sorts an entire group in one task. Here a heavy (skewed) group is split into
contiguous ranges of its sort order, called slices. Each slice is windowed independently, and any
state it needs from other slices (a count, an adjacent value, the last non-null value) comes from a
one-row summary of each slice. Other groups are a single slice, and a table without heavy groups
uses a standard window.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tendertrace.functions.ordering import (
    Order,
    ascending,
    first_non_null_by,
    last_non_null_by,
    sort_key,
)
from tendertrace.operators.skew import (
    HeavyKeys,
    find_heavy_keys,
    find_ranges,
    row_sort_key,
)
from tendertrace.sizing import repartition_by_keys
from tendertrace.workspace import checkpoint_with_count

BLOCK_ROWS = 4096

_SLICE, _PLACE = "_slice", "_place"


@dataclass(frozen=True)
class Measure:
    """A window function decomposed into four steps so that it can be computed per slice.

    ``within`` evaluates it within one slice. ``summary`` aggregates a slice, given each row's sort key.
    ``across`` applies a window to a group's slice summaries, and ``merge`` combines the two results.
    Unless ``counts_repeats`` is set, the summary can be computed before deduplication.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    merge: Callable[[Column, Column], Column]
    counts_repeats: bool = False


def _before(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _through(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _add(within: Column, across: Column) -> Column:
    return within + F.coalesce(across, F.lit(0))


def _prefer_across(within: Column, across: Column) -> Column:
    return F.coalesce(across, within)


def _running_measure(
    agg_func: Callable, value: Column | str, merge: Callable[[Column, Column], Column]
) -> Measure:
    return Measure(
        within=lambda window: agg_func(value).over(_through(window)),
        summary=lambda sort_col: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(_before(window)),
        merge=merge,
        counts_repeats=agg_func is F.sum,
    )


def position() -> Measure:
    """Return the 1-based row number within the group."""
    return _running_measure(F.sum, F.lit(1), _add)


def running_sum(value: Column | str) -> Measure:
    """Sum a non-null value up to and including the current row."""
    return _running_measure(F.sum, value, _add)


def running_count(condition: Column) -> Measure:
    """Count the rows matching a condition, up to and including the current row."""
    return running_sum(F.when(condition, 1).otherwise(0))


def running_min(value: Column | str) -> Measure:
    """Return the minimum value up to and including the current row."""
    return _running_measure(F.min, value, F.least)


def group_aggregate(agg_func: Callable, value: Column | str) -> Measure:
    """Apply ``F.sum``, ``F.min`` or ``F.max`` over the whole group."""
    return Measure(
        within=lambda window: agg_func(value).over(_unbounded_frame(window)),
        summary=lambda sort_col: agg_func(value),
        across=lambda summary, window: agg_func(summary).over(_unbounded_frame(window)),
        merge=_prefer_across,
        counts_repeats=agg_func is F.sum,
    )


def group_size() -> Measure:
    """Count the rows in the group."""
    return group_aggregate(F.sum, F.lit(1))


def previous(value: Column | str) -> Measure:
    """Return the previous row's value (lag). The value must be non-null; wrap a nullable one in a struct."""
    return Measure(
        within=lambda window: F.lag(value).over(window),
        summary=lambda sort_col: F.max_by(value, sort_col),
        across=lambda summary, window: F.lag(summary).over(window),
        merge=F.coalesce,
    )


def following(value: Column | str) -> Measure:
    """Return the next row's value (lead). The value must be non-null; wrap a nullable one in a struct."""
    return Measure(
        within=lambda window: F.lead(value).over(window),
        summary=lambda sort_col: F.min_by(value, sort_col),
        across=lambda summary, window: F.lead(summary).over(window),
        merge=F.coalesce,
    )


def last_non_null(value: Column | str) -> Measure:
    """Return the last non-null value up to and including the current row (forward fill)."""
    return Measure(
        within=lambda window: F.last(value, ignorenulls=True).over(_through(window)),
        summary=lambda sort_col: last_non_null_by(value, sort_col),
        across=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _before(window)
        ),
        merge=F.coalesce,
    )


def first_non_null(value: Column | str) -> Measure:
    """Return the first non-null value in the whole group."""
    return Measure(
        within=lambda window: F.first(value, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        summary=lambda sort_col: first_non_null_by(value, sort_col),
        across=lambda summary, window: F.first(summary, ignorenulls=True).over(
            _unbounded_frame(window)
        ),
        merge=_prefer_across,
    )


def _search_tree_levels(cuts: Sequence[str]) -> list[Sequence[str]]:
    """Arrange sorted slice boundaries into the levels of a binary search tree, root first."""
    strides = [1 << bit for bit in reversed(range(len(cuts).bit_length()))]
    return [cuts[stride - 1 :: 2 * stride] for stride in strides]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouping keys, the sort order within each group, and the slice boundaries for heavy groups.

    With no keys, the whole table is one group. An instance works for any table with these key and order
    columns, so sample the cheapest available table once and reuse the instance for tables derived from it.
    """

    keys: Sequence[str]
    order: Order
    heavy: HeavyKeys
    sorts_table: bool = False

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Order,
        n_rows: int | None = None,
    ) -> OrderedGroups:
        """Create groups whose scan uses hash partitioning. Pass ``n_rows``, if known, to skip sampling small tables."""
        return cls(keys, order, find_heavy_keys(rows, keys, order, n_rows))

    @classmethod
    def sorting(
        cls, rows: DataFrame, keys: Sequence[str], order: Order
    ) -> OrderedGroups:
        """Create groups whose scan uses range partitioning, sorting the table globally without a second shuffle."""
        return cls(keys, order, find_ranges(rows, keys, order), sorts_table=True)

    def scan(
        self, rows: DataFrame, measures: Mapping[str, Measure], distinct: bool = False
    ) -> DataFrame:
        """Add one column per measure. ``distinct`` deduplicates first; keys and order must then cover all columns."""
        return self._scanned(rows, measures, distinct).drop(
            _SLICE, *self._computed_order
        )

    def tally_slices(
        self, rows: DataFrame, measures: Mapping[str, Measure], items: Column
    ) -> DataFrame:
        """Count items like ``tally`` but skip the second shuffle, leaving per-slice counts for heavy groups."""
        windowed = self._scanned(rows, measures, distinct=True)
        exploded = windowed.select(*self._slice_keys, F.explode(items).alias("item"))
        return exploded.groupBy(*self._slice_keys, "item").agg(F.count("*").alias("n"))

    def tally(
        self, rows: DataFrame, measures: Mapping[str, Measure], items: Column
    ) -> DataFrame:
        """Count the occurrences ``n`` of each ``item`` in the ``items`` arrays of each group's distinct rows.

        ``items`` may reference the measures. Each slice is counted in the partition where it was sorted,
        so only the partial counts are shuffled again.
        """
        counts = self.tally_slices(rows, measures, items)
        if _SLICE not in self._slice_keys:
            return counts
        group_cols = [*self.keys, "item"]
        return (
            repartition_by_keys(counts, self.heavy.n_tasks, *group_cols)
            .groupBy(*group_cols)
            .agg(F.sum("n").alias("n"))
        )

    def fold(
        self,
        rows: DataFrame,
        value: Column,
        reduce_values: Callable[[Column, Column], Column],
        reduce_parts: Callable[[Column], Column],
        totals: Mapping[str, tuple[Callable, Column]],
    ) -> DataFrame:
        """Reduce the values of each group's distinct rows, in order, to one column named ``folded``.

        ``reduce_values`` reduces an array of at most ``BLOCK_ROWS`` consecutive values to a partial result;
        its second argument is true if the block is known to be the first in its group. ``reduce_parts``
        merges an array of consecutive partial results. ``totals`` defines additional group aggregates, each
        a pair of ``F.sum``, ``F.min`` or ``F.max`` and its input column.
        """
        numbered = self._arranged(
            self._sliced(rows, distinct=True), distinct=True
        ).select(
            *self._slice_keys,
            F.row_number().over(self._window).alias("_row"),
            value.alias("folded"),
            *(input_col.alias(name) for name, (_, input_col) in totals.items()),
        )

        def combine(
            partials: DataFrame,
            group_cols: Sequence[str],
            order_col: str,
            reducer: Callable,
        ) -> DataFrame:
            ordered_values = F.sort_array(
                F.collect_list(F.struct(order_col, "folded"))
            )["folded"]
            agg_exprs = [
                agg_func(name).alias(name) for name, (agg_func, _) in totals.items()
            ]
            grouped = partials.groupBy(*group_cols).agg(
                ordered_values.alias("folded"), *agg_exprs
            )
            return grouped.withColumn("folded", reducer(F.col("folded")))

        with_block_id = numbered.withColumn(
            "_block", F.expr(f"(_row - 1) DIV {BLOCK_ROWS}")
        )
        is_first_block = (F.col("_block") == 0) & (
            ~self.heavy.contain_row() if self.heavy else F.lit(True)
        )
        blocks = combine(
            with_block_id,
            [*self._slice_keys, "_block"],
            "_row",
            lambda values: reduce_values(values, is_first_block),
        )
        slices = combine(blocks, self._slice_keys, "_block", reduce_parts)
        return (
            combine(slices, self.keys, _SLICE, reduce_parts)
            if self.heavy
            else slices.drop(_SLICE)
        )

    def blocks(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Batch each group's distinct rows into blocks of at most ``BLOCK_ROWS``, with one ordered array per column.

        The ``place`` column is the block's sort key within its group.
        """
        sorted_rows = self._arranged(self._sliced(rows, distinct=True), distinct=True)
        grouped = (
            sorted_rows.withColumn("_row", F.row_number().over(self._window))
            .groupBy(
                *self._slice_keys,
                F.expr(f"(_row - 1) DIV {BLOCK_ROWS}").alias("_block"),
            )
            .agg(
                F.sort_array(F.collect_list(F.struct("_row", *columns))).alias("_rows")
            )
        )
        block_sort_key = F.struct(*self._slice_keys[len(self.keys) :], "_block").alias(
            "place"
        )
        return grouped.select(
            *self.keys,
            block_sort_key,
            *(F.col("_rows")[name].alias(name) for name in columns),
        )

    @property
    def _slice_keys(self) -> list[str]:
        return [*self.keys, _SLICE] if self.heavy or self.sorts_table else [*self.keys]

    @cached_property
    def _sort_order(self) -> list[Column]:
        names = [
            expr if isinstance(expr, str) else f"_order_{index}"
            for index, expr in enumerate(self.order)
        ]
        return ascending(names)

    @cached_property
    def _window(self) -> WindowSpec:
        return Window.partitionBy(*self._slice_keys).orderBy(*self._sort_order)

    @property
    def _computed_order(self) -> dict[str, Column]:
        return {
            f"_order_{index}": expr
            for index, expr in enumerate(self.order)
            if not isinstance(expr, str)
        }

    def _sliced(self, rows: DataFrame, distinct: bool) -> DataFrame:
        """Assign slice ids where needed, using binary search to count the boundaries at or before each row."""
        if distinct:
            # Deduplicate heavily duplicated rows before the shuffle. Other duplicates are dropped after sorting.
            rows = self.heavy.thinned(rows)
        if _SLICE not in self._slice_keys:
            return rows
        needs_slice = F.lit(True) if self.sorts_table else self.heavy.contain_row()
        sort_col = F.when(needs_slice, row_sort_key(self.keys, self.heavy.cut_by))
        rows = rows.withColumns({_PLACE: sort_col, _SLICE: F.lit(0)})
        boundaries_schema = ArrayType(rows.schema[_PLACE].dataType)
        for level in _search_tree_levels(self.heavy.cuts):
            boundary = F.get(
                F.from_json(F.lit(f"[{','.join(level)}]"), boundaries_schema), _SLICE
            )
            rows = rows.withColumn(
                _SLICE,
                F.expr(f"{_SLICE} * 2")
                + F.when(boundary <= F.col(_PLACE), 1).otherwise(0),
            )
        return rows.drop(_PLACE)

    def _arranged(self, sliced: DataFrame, distinct: bool) -> DataFrame:
        """Repartition and sort the rows, evaluating order expressions once in between so all windows share the sort."""
        if self.sorts_table:
            sliced = sliced.repartitionById(len(self.heavy.cuts) + 1, _SLICE)
        elif self._slice_keys:
            sliced = repartition_by_keys(sliced, self.heavy.n_tasks, *self._slice_keys)
        sorted_rows = sliced.withColumns(self._computed_order).sortWithinPartitions(
            *self._slice_keys, *self._sort_order
        )
        if not distinct:
            return sorted_rows
        is_first_occurrence = F.rank().over(self._window) == F.row_number().over(
            self._window
        )
        return (
            sorted_rows.withColumn("_leads", is_first_occurrence)
            .where("_leads")
            .drop("_leads")
        )

    def _scanned(
        self, rows: DataFrame, measures: Mapping[str, Measure], distinct: bool
    ) -> DataFrame:
        sliced = self._sliced(rows, distinct)
        sorted_rows = self._arranged(sliced, distinct)
        windowed = sorted_rows.select(
            "*",
            *(
                measure.within(self._window).alias(name)
                for name, measure in measures.items()
            ),
        )
        return (
            self._with_other_slices(windowed, sliced, measures, distinct)
            if self.heavy and measures
            else windowed
        )

    def _with_other_slices(
        self,
        windowed: DataFrame,
        sliced: DataFrame,
        measures: Mapping[str, Measure],
        distinct: bool,
    ) -> DataFrame:
        heavy_rows = sliced.where(self.heavy.contain_row())
        if distinct and any(measure.counts_repeats for measure in measures.values()):
            # If all rows have heavy keys, this is the same shuffle as the scan's, so Spark reuses the exchange.
            heavy_rows = self._arranged(heavy_rows, distinct=True)
        summary_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        across = (
            heavy_rows.withColumn(_PLACE, sort_key(self.order))
            .groupBy(*self._slice_keys)
            .agg(
                *(
                    measure.summary(F.col(_PLACE)).alias(name)
                    for name, measure in measures.items()
                )
            )
            .select(
                *self._slice_keys,
                *(
                    measure.across(F.col(name), summary_window)
                    for name, measure in measures.items()
                ),
            )
            .toDF(*(f"_across_{name}" for name in (*self._slice_keys, *measures)))
        )
        join_condition = [
            F.col(key).eqNullSafe(F.col(f"_across_{key}")) for key in self._slice_keys
        ]
        merged_cols = {
            name: measure.merge(F.col(name), F.col(f"_across_{name}"))
            for name, measure in measures.items()
        }
        # Safe to broadcast: one row per slice of a heavy key, and there are fewer slices than sampled rows.
        return (
            windowed.join(F.broadcast(across), join_condition, "left")
            .withColumns(merged_cols)
            .drop(*across.columns)
        )


def materialize_and_scan(
    rows: DataFrame, keys: Sequence[str], order: Order, measures: Mapping[str, Measure]
) -> DataFrame:
    """Run ``OrderedGroups.scan`` on rows that are expensive to compute, checkpointing them before sampling."""
    rows, n_rows = checkpoint_with_count(rows)
    return OrderedGroups.of(rows, keys, order, n_rows).scan(rows, measures)
