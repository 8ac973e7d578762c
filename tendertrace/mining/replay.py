"""Replay whole cases on process trees.

Cases that fit in one block are replayed once per distinct trace. Longer cases are split into blocks. Each block
after the first is independently reduced to a map from input state to output state, and the maps are composed in order.
"""

import json
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT
from tendertrace.functions.numbers import sum_or_zero
from tendertrace.mining.automaton import START_STATE, TABLE_TYPE, Automaton
from tendertrace.mining.process_tree import Tree
from tendertrace.operators.cases import scan_events
from tendertrace.operators.ordered import group_size, position
from tendertrace.operators.skew import find_heavy_keys, join_counted, salted_join
from tendertrace.procurement import LIFECYCLE
from tendertrace.workspace import checkpoint_with_count, checkpoint_with_metrics

BLOCK_EVENTS = 1024

# Nearly all states converge or reject within a few events, so the rest of a block runs only from the remaining states.
_EVENTS_FROM_ALL_STATES = 8


def _build_automata(trees: pd.Series) -> pd.Series:
    return trees.map(
        {tree: Automaton(Tree.of(json.loads(tree))) for tree in trees.unique()}
    )


def _accepts(trees: pd.Series, traces: pd.Series) -> pd.Series:
    return pd.Series(map(Automaton.accepts, _build_automata(trees), traces), dtype=bool)


def _build_transition_tables(
    trees: pd.Series, openings: pd.Series, later_names: pd.Series
) -> pd.DataFrame:
    return pd.DataFrame(
        map(Automaton.table_after, _build_automata(trees), openings, later_names)
    )


def _apply_transitions(symbols: Column, initial_state: Column) -> Column:
    return F.aggregate(
        symbols,
        initial_state,
        lambda state, symbol: F.col("table.moves")[state][symbol],
    )


def _symbols() -> Column:
    return F.expr("transform(names, name -> int(array_position(table.alphabet, name)))")


def _collect_ordered(value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct("place", value)))[value]


def _compute_end_states(blocks: DataFrame, n_blocks: int) -> DataFrame:
    """Compute each case's final state. Every block must have its case's transition table in the ``table`` column."""
    head = F.slice("symbols", 1, _EVENTS_FROM_ALL_STATES)
    tail = F.slice("symbols", _EVENTS_FROM_ALL_STATES + 1, BLOCK_EVENTS)
    state_maps = (
        blocks.withColumn("symbols", _symbols())
        .withColumn(
            "early",
            F.transform(
                "table.moves", lambda _, state: _apply_transitions(head, state)
            ),
        )
        .withColumn("left", F.array_distinct("early"))
        .withColumn(
            "late",
            F.map_from_arrays(
                "left",
                F.transform("left", lambda state: _apply_transitions(tail, state)),
            ),
        )
        .selectExpr(
            CASE, "label", "place", "transform(early, state -> late[state]) AS leads_to"
        )
    )
    compose_sql = "aggregate(slice(maps, 2, size(maps)), maps[0], (so_far, next) -> transform(so_far, at -> next[at]))"
    while n_blocks > 1:
        block_groups = state_maps.groupBy(
            CASE, "label", F.expr(f"place DIV {BLOCK_EVENTS} AS run")
        )
        state_maps = block_groups.agg(_collect_ordered("leads_to").alias("maps"))
        state_maps = state_maps.selectExpr(
            CASE, "label", "run AS place", f"{compose_sql} AS leads_to"
        )
        n_blocks = -(-n_blocks // BLOCK_EVENTS)
    return state_maps.selectExpr(CASE, "label", f"leads_to[{START_STATE}] AS state")


def _replay_long_cases(
    openings: DataFrame, later_blocks: DataFrame, n_blocks: int
) -> DataFrame:
    case_keys = [CASE, "label"]
    later_activities = later_blocks.select(
        *case_keys, F.explode(F.array_distinct("names")).alias("name")
    )
    table_inputs = openings.join(
        later_activities.groupBy(*case_keys).agg(
            F.collect_set("name").alias("later_names")
        ),
        case_keys,
    )
    table = F.pandas_udf(_build_transition_tables, TABLE_TYPE)(
        "tree", "names", "later_names"
    )
    tables, n_tables = checkpoint_with_count(
        table_inputs.select(*case_keys, table.alias("table"))
    )
    end_states = _compute_end_states(
        join_counted(later_blocks, tables, n_tables, case_keys, "inner"), n_blocks
    )
    return end_states.join(tables, case_keys).selectExpr(
        "label", "table.accepts[state] AS accepted", "1L AS count"
    )


def replay_cases(
    log: DataFrame,
    case_labels: DataFrame,
    with_tree: Callable[[DataFrame], DataFrame],
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Replay cases and return ``n_cases``, ``n_accepted`` and ``fitness`` (the fraction accepted) per ``label``.

    ``case_labels`` maps cases to labels. ``with_tree`` adds a ``tree`` column with the JSON tree for each row's label.
    """
    events = scan_events(
        log, {"place": position(), "n_events": group_size()}, lifecycle
    )
    by_block = events.groupBy(
        CASE, "n_events", F.expr(f"(place - 1) DIV {BLOCK_EVENTS} AS block")
    )
    blocks, metrics = checkpoint_with_metrics(
        by_block.agg(_collect_ordered(EVENT).alias("names")).withColumnRenamed(
            "block", "place"
        ),
        n_rows=F.count("*"),
        last_place=F.max("place"),
    )
    labelled = salted_join(
        blocks,
        case_labels,
        [CASE],
        heavy=find_heavy_keys(blocks, [CASE], n_rows=metrics["n_rows"]),
    )
    is_long = F.col("n_events") > BLOCK_EVENTS
    traces = with_tree(labelled.where(~is_long).groupBy("label", "names").count())
    results = traces.select(
        "label",
        F.pandas_udf(_accepts, "boolean")("tree", "names").alias("accepted"),
        "count",
    )
    if metrics["last_place"]:
        first_blocks = with_tree(labelled.where(is_long & (F.col("place") == 0)))
        results = results.union(
            _replay_long_cases(
                first_blocks, labelled.where("place > 0"), metrics["last_place"] + 1
            )
        )
    n_accepted = sum_or_zero(F.expr("IF(accepted, count, 0)"))
    counts = results.groupBy("label").agg(
        F.sum("count").alias("n_cases"), n_accepted.alias("n_accepted")
    )
    return counts.withColumn("fitness", F.col("n_accepted") / F.col("n_cases"))


def replay_tree(
    log: DataFrame, tree: Tree, by: str, lifecycle: Sequence[str] = LIFECYCLE
) -> DataFrame:
    """Count the cases whose full trace ``tree`` accepts. A case is counted once per distinct non-null ``by`` value."""
    tree_json = F.lit(json.dumps(tree.as_nested()))
    case_labels = log.select(CASE, F.col(by).alias("label")).dropna().distinct()
    counts = replay_cases(
        log, case_labels, lambda df: df.withColumn("tree", tree_json), lifecycle
    )
    return counts.withColumnRenamed("label", by)
