"""Compute the minimum edit cost of aligning a case with a prescribed sequence of phases.

The worst-case alignment deletes every event and inserts every required phase. Each matched event saves
a deletion, plus an insertion if its phase is required. A block of events is reduced to a matrix of the
maximum savings from each phase to each later one, with null for infeasible transitions. Matrices are combined
by max-plus product, so the blocks of a long case can be evaluated independently.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT
from tendertrace.operators.cases import group_cases_in_event_order, select_event_columns
from tendertrace.operators.filters import is_listed
from tendertrace.procurement import (
    AWARD,
    CONTRACT_END,
    CONTRACT_START,
    EU_PUBLICATION,
    LIFECYCLE,
    NATIONAL_PUBLICATION,
    NOTICE,
    PROGRESS,
    REPRISE,
    SUBCONTRACT,
    SUSPENSION,
    TESTING,
    VARIANT,
)

ONCE = "once"
AT_MOST_ONCE = "at most once"
ANY_NUMBER = "any number"


@dataclass(frozen=True)
class Phase:
    """A step in a prescribed process, matched by any of its activities."""

    activities: Sequence[str]
    occurs: str = ONCE

    def __post_init__(self) -> None:
        if self.occurs not in (ONCE, AT_MOST_ONCE, ANY_NUMBER):
            raise ValueError(f"a phase cannot occur {self.occurs!r}")


STANDARD_PHASES = (
    Phase([NOTICE]),
    Phase([EU_PUBLICATION, NATIONAL_PUBLICATION], ANY_NUMBER),
    Phase([AWARD]),
    Phase([CONTRACT_START]),
    Phase([SUBCONTRACT, PROGRESS, SUSPENSION, REPRISE, VARIANT], ANY_NUMBER),
    Phase([CONTRACT_END]),
    Phase([TESTING], AT_MOST_ONCE),
)


def _update_savings_row(
    phases: Sequence[Phase], savings_row: Column, phase_id: Column, run_length: Column
) -> Column:
    """Update a savings row for a run of events in one phase. All match if the phase is repeatable, otherwise one."""
    occurs = F.element_at(F.lit([phase.occurs for phase in phases]), phase_id)
    match_savings = (
        F.when(occurs == ANY_NUMBER, F.get(savings_row, phase_id) + run_length)
        .when(occurs == AT_MOST_ONCE, F.get(savings_row, phase_id - 1) + 1)
        .when(occurs == ONCE, F.get(savings_row, phase_id - 1) + 2)
    )
    return F.transform(
        savings_row,
        lambda savings, state: F.greatest(
            savings, F.when(state >= phase_id, match_savings)
        ),
    )


def _block_savings_matrix(
    phases: Sequence[Phase], block: Column, opens_case: Column
) -> Column:
    """Compute the savings matrix for an array of phase ids. The first block of a case needs only the first row."""
    states = range(len(phases) + 1)
    rows = (
        ", ".join("0L" if end >= start else "NULL" for end in states)
        for start in states
    )
    zero_savings = F.array(*(F.expr(f"array({row})") for row in rows))

    def build_accumulator(savings: Column, n_processed: Column) -> Column:
        return F.struct(savings.alias("savings"), n_processed.alias("done"))

    def apply_run(acc: Column, end: Column) -> Column:
        phase_id = F.element_at(block, end)
        run_length = end - acc["done"]
        return build_accumulator(
            F.transform(
                acc["savings"],
                lambda row: _update_savings_row(phases, row, phase_id, run_length),
            ),
            end,
        )

    positions = F.sequence(F.lit(1), F.size(block))
    run_ends = F.filter(
        positions, lambda end: ~F.element_at(block, end).eqNullSafe(F.get(block, end))
    )
    initial_savings = F.when(opens_case, F.slice(zero_savings, 1, 1)).otherwise(
        zero_savings
    )
    return F.aggregate(
        run_ends, build_accumulator(initial_savings, F.lit(0)), apply_run
    )["savings"]


def _max_plus_product(left: Column, right: Column) -> Column:
    def compute_entry(row: Column, col_idx: Column) -> Column:
        return F.array_max(
            F.zip_with(
                row,
                right,
                lambda left_value, right_row: left_value + F.get(right_row, col_idx),
            )
        )

    return F.transform(
        left,
        lambda row: F.transform(row, lambda _, col_idx: compute_entry(row, col_idx)),
    )


def _max_plus_reduce(matrices: Column) -> Column:
    return F.aggregate(
        F.slice(matrices, 2, F.size(matrices)), F.get(matrices, 0), _max_plus_product
    )


def alignment_costs(
    log: DataFrame,
    phases: Sequence[Phase] = STANDARD_PHASES,
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Return each case's alignment cost (minimum deletions and insertions to follow the phases) and fitness."""
    activities = [name for phase in phases for name in phase.activities]
    if len(set(activities)) < len(activities):
        raise ValueError("an activity may belong to only one phase")
    phase_ids = (
        F.when(is_listed(EVENT, phase.activities), phase_id)
        for phase_id, phase in enumerate(phases, 1)
    )
    cases_df = group_cases_in_event_order(log, lifecycle).fold(
        select_event_columns(log),
        value=F.coalesce(*phase_ids),
        reduce_values=partial(_block_savings_matrix, phases),
        reduce_parts=_max_plus_reduce,
        totals={"n_events": (F.sum, F.lit(1))},
    )
    max_cost = F.col("n_events") + sum(phase.occurs == ONCE for phase in phases)
    cost = max_cost - F.col("folded")[0][len(phases)]
    return cases_df.select(
        CASE, "n_events", cost.alias("cost"), (1 - cost / max_cost).alias("fitness")
    )
