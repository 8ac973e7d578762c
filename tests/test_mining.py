"""Check analyses that cannot be expressed in SQL against brute-force reference implementations."""

import math
import random
import re
from collections import Counter
from datetime import timedelta
from functools import cache, reduce
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tendertrace.mining import maps, replay
from tendertrace.mining.alignment import Phase, alignment_costs
from tendertrace.mining.discovery import discover_trees, build_tree_from_nodes
from tendertrace.mining.process_tree import Tree
from tendertrace.operators import ordered
from tendertrace.plans import mining
from tendertrace.plans.definitions import load_sql_definitions
from tendertrace.procurement import LIFECYCLE, TYPE
from tests.comparing import assert_same_table, run_sql
from tests.made_up import (
    create_log_df,
    group_events_by_case,
    make_edge_case_tables,
    make_trace_rows,
)

CASES = group_events_by_case(make_edge_case_tables(seed=1)["saved_log"])
TRACES = {case: [name for _, name in events] for case, events in CASES.items()}
TYPED_TRACES = f"""
    SELECT list(event_name ORDER BY event_timestamp, list_position({list(LIFECYCLE)}, event_name), event_name) AS trace,
           (SELECT any_value({TYPE} ORDER BY event_timestamp, {TYPE}) FROM saved_log WHERE case_id = e.case_id) AS type
    FROM (SELECT DISTINCT case_id, event_name, event_timestamp FROM saved_log) AS e GROUP BY case_id
"""

# Automaton for the standard lifecycle: each state maps an activity to the next state. States 4 and 5 are accepting.
MODEL_TRANSITIONS = [
    {"TENDER_NOTICE": 1},
    {"PUBLICATIONS-EU": 1, "PUBLICATIONS-IT": 1, "AWARDS": 2},
    {"CONTRACT_START": 3},
    {**dict.fromkeys(LIFECYCLE[5:10], 3), "CONTRACT_END": 4},
    {"TESTING": 5},
    {},
]


def edit_distance(trace: list[str]) -> int:
    @cache
    def min_cost(position: int, state: int) -> int:
        costs = [
            1 + min_cost(position, target)
            for target in MODEL_TRANSITIONS[state].values()
            if target != state
        ]
        if position == len(trace):
            return 0 if state >= 4 else min(costs)
        if trace[position] in MODEL_TRANSITIONS[state]:
            costs.append(
                min_cost(position + 1, MODEL_TRANSITIONS[state][trace[position]])
            )
        return min([1 + min_cost(position + 1, state), *costs])

    return min_cost(0, 0)


@pytest.mark.parametrize("block_rows", [3, 4096])
def test_alignment_cost_equals_edit_distance(
    spark, odd_dir, eager_slicing, monkeypatch, block_rows
):
    monkeypatch.setattr(ordered, "BLOCK_ROWS", block_rows)
    actual = {
        case: rest
        for case, *rest in mining.lifecycle_alignment_cost(spark, odd_dir).collect()
    }
    assert actual == {
        case: [
            len(trace),
            edit_distance(trace),
            pytest.approx(1 - edit_distance(trace) / (len(trace) + 4)),
        ]
        for case, trace in TRACES.items()
    }


def test_alignment_cost_is_zero_iff_trace_is_accepted(spark):
    traces = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abcd", repeat=length)
    ]
    log_df = create_log_df(
        spark, [row for trace in traces for row in make_trace_rows(trace, trace)]
    )
    costs_df = alignment_costs(
        log_df,
        [Phase(["a"], "at most once"), Phase(["b", "c"], "any number"), Phase(["d"])],
    )
    accepted = {trace for trace in traces if re.fullmatch("a?[bc]*d", trace)}
    assert {row.case_id for row in costs_df.where("cost = 0").collect()} == accepted


def test_expected_remaining_steps_and_days_satisfy_markov_equations(
    spark, odd_dir, eager_slicing
):
    actual = {
        row.event_name: row
        for row in mining.expected_remaining_path(spark, odd_dir).collect()
    }
    steps, days = Counter(), Counter()
    for (start, name), (end, next_activity) in (
        step for events in CASES.values() for step in pairwise(events)
    ):
        steps[name] += 1 + actual[next_activity].expected_steps
        days[name] += (end - start) / timedelta(1) + actual[next_activity].expected_days
    counts = Counter(name for trace in TRACES.values() for name in trace)
    assert {name: tuple(row[1:]) for name, row in actual.items()} == {
        name: pytest.approx((n, steps[name] / n, days[name] / n))
        for name, n in counts.items()
    }


def test_surprise_is_mean_negative_log_likelihood_per_step(
    spark, odd_dir, eager_slicing
):
    paths = {
        case: list(pairwise([None, *trace, None])) for case, trace in TRACES.items()
    }
    step_counts = Counter(step for path in paths.values() for step in path)
    source_counts = Counter(source for source, _ in step_counts.elements())
    surprise = {
        case: sum(
            -math.log(
                (step_counts[step] + 1) / (source_counts[step[0]] + len(source_counts))
            )
            for step in path
        )
        / len(path)
        for case, path in paths.items()
    }
    actual = mining.score_unusual_cases(spark, odd_dir, top_percent=7).collect()
    assert {row.case_id: row.surprise for row in actual} == pytest.approx(surprise)
    assert all(row.n_events == len(TRACES[row.case_id]) for row in actual)
    flagged = sorted(row.surprise for row in actual if row.is_unusual)
    assert flagged == pytest.approx(
        sorted(surprise.values())[-math.ceil(len(paths) * 7 / 100) :]
    )


def test_eventually_follows_is_independent_of_block_size(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(maps, "_PLACES_PER_BLOCK", 5)
    expected = run_sql(load_sql_definitions()["eventually_follows_graph"], odd_dir)
    assert_same_table(mining.eventually_follows_graph(spark, odd_dir), expected)


@pytest.fixture(scope="module")
def many_activities(spark):
    """Return traces and their log DataFrame for 3,000 activities, with a long chain of cases plus random cases."""
    rng = random.Random(1)
    traces = [list(range(start, min(start + 11, 3000))) for start in range(0, 3000, 10)]
    traces += [rng.choices(range(3000), k=rng.randint(1, 9)) for _ in range(1000)] + [
        [5, 2995] * 100
    ]
    rows = [
        row
        for case, trace in enumerate(traces)
        for row in make_trace_rows(str(case), map(str, trace))
    ]
    return traces, create_log_df(spark, rows)


def test_eventually_follows_handles_thousands_of_activities(many_activities):
    traces, log_df = many_activities
    pair_counts = Counter(pair for trace in traces for pair in combinations(trace, 2))
    case_counts = Counter(
        pair for trace in traces for pair in set(combinations(trace, 2))
    )
    actual = {
        (int(a), int(b)): counts
        for a, b, *counts in maps.eventually_follows(log_df).collect()
    }
    assert actual == {pair: [n, case_counts[pair]] for pair, n in pair_counts.items()}


def test_remaining_path_estimates_handle_thousands_of_activities(many_activities):
    traces, log_df = many_activities
    transitions = np.zeros((3000, 3000))
    np.add.at(
        transitions,
        tuple(zip(*(step for trace in traces for step in pairwise(trace)))),
        1,
    )
    steps = np.linalg.solve(
        np.diag(np.bincount(np.concatenate(traces))) - transitions,
        transitions.sum(axis=1),
    )
    actual = sorted(
        maps.estimate_remaining_steps_and_days(log_df).collect(),
        key=lambda row: int(row.event_name),
    )
    np.testing.assert_allclose(
        [row[2:] for row in actual],
        np.column_stack([steps, steps / 24]),
        rtol=1e-9,
        atol=1e-9,
    )


def enumerate_traces(tree: Tree, max_length: int) -> set[str]:
    """Return all traces up to `max_length` for a tree of single-letter activities."""

    def interleave(left: str, right: str) -> set[str]:
        if not (left and right):
            return {left + right}
        orderings = ((left, right), (right, left))
        return {
            leading[0] + rest
            for leading, other in orderings
            for rest in interleave(leading[1:], other)
        }

    def combine(left_traces: set[str], right_traces: set[str]) -> set[str]:
        pairs = (
            (left, right)
            for left in left_traces
            for right in right_traces
            if len(left + right) <= max_length
        )
        if tree.operator == "parallel":
            return {trace for pair in pairs for trace in interleave(*pair)}
        return set(map("".join, pairs))

    first, *others = [
        enumerate_traces(child, max_length) for child in tree.children
    ] or [{tree.activity or ""}]
    if tree.operator == "choice":
        return first.union(*others)
    if tree.operator == "loop":
        others = [{"", *combine(set().union(*others), first)}] * max_length
    return reduce(combine, others, first)


@pytest.mark.parametrize(
    "nested",
    [
        [
            "sequence",
            "a",
            ["parallel", "b", ["loop", "c", None]],
            ["choice", "a", None],
        ],
        [
            "loop",
            ["parallel", ["choice", "a", None], ["sequence", "b", "b"]],
            "c",
            None,
        ],
        ["loop", ["choice", None, "a"], ["loop", None, ["sequence", "b", "c"]]],
        [
            "parallel",
            ["sequence", "a", "b"],
            ["sequence", "a", "c"],
            ["loop", None, "b"],
        ],
    ],
)
@pytest.mark.parametrize("block_events", [2, 1024])
def test_replay_accepts_exactly_the_traces_of_a_tree(
    spark, monkeypatch, nested, block_events
):
    monkeypatch.setattr(replay, "BLOCK_EVENTS", block_events)
    monkeypatch.setattr(replay, "_EVENTS_FROM_ALL_STATES", 1)
    traces = [
        "".join(letters)
        for length in range(1, 6)
        for letters in product("abc", repeat=length)
    ] + ["abzc"]
    log_df = create_log_df(
        spark,
        [
            row
            for trace in traces
            for row in make_trace_rows(trace, trace, **{TYPE: trace})
        ],
    )
    accepted = (
        replay.replay_tree(log_df, Tree.of(nested), TYPE)
        .where("n_accepted = 1")
        .collect()
    )
    assert {row[TYPE] for row in accepted} == enumerate_traces(Tree.of(nested), 5) - {
        ""
    }


def test_replays_wide_parallel_block_without_enumerating_states(spark):
    names = [f"step{index}" for index in range(40)]
    tree = Tree.of(["parallel", *names, ["loop", "x", None]])
    traces = {
        "short": ["x", *names[::-1]],
        "long": [*names[3:], *"x" * 3000, *names[:3]],
        "lacking": ["x"] * 3000,
    }
    log_df = create_log_df(
        spark,
        [
            row
            for case, trace in traces.items()
            for row in make_trace_rows(case, trace, **{TYPE: "W"})
        ],
    )
    assert replay.replay_tree(log_df, tree, TYPE).first()[1:3] == (3, 2)


@pytest.mark.parametrize(
    "nested",
    [["loop", "a"], ["sequence"], ["either", "a", "b"], ["silent", "a"], [], 7],
)
def test_malformed_tree_is_rejected(nested):
    with pytest.raises(ValueError):
        Tree.of(nested)


def test_case_with_only_valid_steps_can_still_be_rejected(spark):
    traces = enumerate(
        Counter({"abcd": 49, "acbd": 49, "abd": 1, "abcbd": 1}).elements()
    )
    log_df = create_log_df(
        spark,
        [
            row
            for case, trace in traces
            for row in make_trace_rows(str(case), trace, **{TYPE: "W"})
        ],
    )
    nodes = discover_trees(log_df, TYPE).collect()
    assert (nodes[0].step_fitness, nodes[0].fitness) == (1.0, 0.98)
    assert build_tree_from_nodes(nodes) == Tree.of(
        ["sequence", "a", ["parallel", "b", "c"], "d"]
    )


def accepts(tree: Tree, trace: tuple[str, ...]) -> bool:
    """Return whether the tree accepts the trace by trying every split. Activities must be unique within the tree."""
    if not tree.children or not set(trace) <= tree.activities:
        return not tree.children and trace == tuple(tree.activities)
    if tree.operator == "choice":
        return any(accepts(child, trace) for child in tree.children)
    if tree.operator == "loop":
        body = tree.children[0]
        redo = Tree("choice", tree.children[1:])
        reachable = {(0, 0)}
        for end, _, phase in product(range(len(trace) + 1), range(2), range(2)):
            starts = (
                start for start in range(end, -1, -1) if (start, phase) in reachable
            )
            if any(accepts((body, redo)[phase], trace[start:end]) for start in starts):
                reachable.add((end, 1 - phase))
        return (len(trace), 1) in reachable
    subtraces = [
        tuple(filter(child.activities.__contains__, trace)) for child in tree.children
    ]
    return (tree.operator == "parallel" or sum(subtraces, ()) == trace) and all(
        map(accepts, tree.children, subtraces)
    )


def test_discovered_fitness_matches_reference_replay(spark, small_dir):
    typed_traces = run_sql(TYPED_TRACES, small_dir).to_pylist()
    nodes = mining.discover_process_model(spark, small_dir).collect()
    for label in ("W", "S", "U"):
        tree_nodes = [node for node in nodes if node[TYPE] == label]
        tree = build_tree_from_nodes(tree_nodes)
        traces = [
            tuple(case["trace"]) for case in typed_traces if case["type"] == label
        ]
        assert tree_nodes[0].fitness == np.mean(
            [accepts(tree, trace) for trace in traces]
        )


def test_discovery_recovers_generating_trees_and_ignores_noise(spark):
    trace_counts = {
        "branching": {"abcef": 20, "acbef": 20, "adef": 20, "ade": 20},
        "looping": {"abd": 30, "abcbd": 20, "abcbcbd": 10},
        "noisy": {"abc": 97, "cba": 1, "abzc": 1, "a" + "b" * 500 + "c": 1},
    }
    log_df = create_log_df(
        spark,
        [
            row
            for label, traces in trace_counts.items()
            for index, trace in enumerate(Counter(traces).elements())
            for row in make_trace_rows(f"{label}{index}", trace, **{TYPE: label})
        ],
    )
    roots = discover_trees(log_df, TYPE).where("parent_id IS NULL").collect()
    assert {row[TYPE]: (row.model, row.n_cases, row.fitness) for row in roots} == {
        "branching": (
            "sequence(a, choice(parallel(b, c), d), e, choice(f, silent))",
            80,
            1.0,
        ),
        "looping": ("sequence(a, loop(b, c), d)", 60, 1.0),
        "noisy": ("sequence(a, b, c)", 100, 0.97),
    }


@pytest.mark.parametrize("folder", ["odd_dir", "medium_dir"])
def test_discovered_nodes_form_trees_with_unique_activities(spark, request, folder):
    nodes = mining.discover_process_model(
        spark, request.getfixturevalue(folder)
    ).collect()
    for label in ("W", "S", "U"):
        tree = {node.node_id: node for node in nodes if node[TYPE] == label}
        child_counts = Counter(node.parent_id for node in tree.values())
        activities = [
            node.event_name for node in tree.values() if node.operator == "activity"
        ]
        assert child_counts[None] == 1 and len(set(activities)) == len(activities) > 5
        for node_id, node in tree.items():
            assert (
                child_counts[node_id] == 0
                if node.operator in ("activity", "silent")
                else child_counts[node_id] >= 2
            )
        if folder == "medium_dir":
            assert (
                tree[0].model.startswith("sequence(TENDER_NOTICE")
                and tree[0].step_fitness > 0.75
            )
            assert 0.5 < tree[0].fitness <= tree[0].step_fitness
