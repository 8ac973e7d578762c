"""Process tree discovery by recursively cutting a directly-follows graph (Leemans, Fahland and van der Aalst, 2015).

A graph is a weighted adjacency matrix whose last row and column represent an artificial start/end node.
Edges from that node start a case, edges to it end one, and its self-loop counts empty traces.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np

SEQUENCE = "sequence"
CHOICE = "choice"
PARALLEL = "parallel"
LOOP = "loop"
ACTIVITY = "activity"
SILENT = "silent"

Cut = tuple[str, list[list[int]]]


@dataclass(frozen=True)
class Tree:
    """A block-structured process model, sound by construction.

    A loop runs its first child (the body) and repeats it after any other child (a redo branch) runs.
    """

    operator: str
    children: tuple[Tree, ...] = ()
    activity: str | None = None

    def __post_init__(self) -> None:
        min_children = {
            SEQUENCE: 1,
            CHOICE: 1,
            PARALLEL: 1,
            LOOP: 2,
            ACTIVITY: 0,
            SILENT: 0,
        }.get(self.operator)
        if (
            min_children is None
            or len(self.children) < min_children
            or self.children
            and not min_children
        ):
            raise ValueError(
                f"a process tree has no {self.operator!r} with {len(self.children)} children"
            )
        if not (
            isinstance(self.children, tuple)
            and all(isinstance(child, Tree) for child in self.children)
        ):
            raise ValueError(
                f"the children of a {self.operator} must be a tuple of trees"
            )
        if isinstance(self.activity, str) != (self.operator == ACTIVITY):
            raise ValueError(
                "activities, and nothing else in a process tree, must have a name"
            )

    @classmethod
    def of(cls, nested: Tree | Sequence | str | None) -> Tree:
        """Deserialize a JSON-compatible tree: a string is an activity, None is silent, a list is ``[operator, *children]``."""
        if isinstance(nested, (list, tuple)) and nested:
            return cls(str(nested[0]), tuple(map(cls.of, nested[1:])))
        return (
            nested
            if isinstance(nested, Tree)
            else cls(SILENT if nested is None else ACTIVITY, activity=nested)
        )

    def as_nested(self) -> list | str | None:
        """Serialize the tree to the nested format accepted by ``of``."""
        return (
            [self.operator, *(child.as_nested() for child in self.children)]
            if self.children
            else self.activity
        )

    def __str__(self) -> str:
        if self.children:
            return f"{self.operator}({', '.join(map(str, self.children))})"
        return self.activity if self.operator == ACTIVITY else SILENT

    def walk(
        self, path: tuple[int, ...] = ()
    ) -> Iterator[tuple[tuple[int, ...], Tree]]:
        yield path, self
        for position, child in enumerate(self.children, 1):
            yield from child.walk((*path, position))

    @property
    def activities(self) -> set[str]:
        return {node.activity for _, node in self.walk() if node.operator == ACTIVITY}

    @property
    def steps(self) -> set[tuple[str | None, str | None]]:
        """The directly-follows pairs that the tree allows, with None for the start/end node."""
        if not self.children:
            return {(None, self.activity), (self.activity, None)}
        child_steps = [child.steps for child in self.children]
        if self.operator == CHOICE:
            return set().union(*child_steps)
        if self.operator == PARALLEL:
            cross_steps = (
                product(left.activities, right.activities)
                for left, right in permutations(self.children, 2)
            )
            return set().union(*child_steps, *cross_steps) - {
                (None, None)
            } | set.intersection(*child_steps)
        if self.operator == LOOP:
            body = child_steps[0]
            redo = set().union(*child_steps[1:])
            return body | _sequence_edges([body, redo, body, redo, body])
        return _sequence_edges(child_steps)


SKIP = Tree(SILENT)


def _sequence_edges(parts: Sequence[set]) -> set:
    steps = {(None, None)}
    for part in parts:
        cross_steps = {
            (last, first)
            for last, target in steps
            if target is None
            for source, first in part
            if source is None
        }
        inner_steps = {step for step in steps if step[1] is not None} | {
            step for step in part if step[0] is not None
        }
        steps = inner_steps | cross_steps
    return steps


def _transitive_closure(edges: np.ndarray) -> np.ndarray:
    reachable = edges | np.eye(len(edges), dtype=bool)
    for _ in range(len(edges).bit_length()):
        reachable = reachable @ reachable
    return reachable


def _connected_components(adjacency: np.ndarray) -> list[list[int]]:
    component_ids = _transitive_closure(adjacency | adjacency.T).argmax(axis=1)
    return [
        list(np.flatnonzero(component_ids == component_id))
        for component_id in np.unique(component_ids)
    ]


def _find_cut(edges: np.ndarray) -> Cut | None:
    inner = edges[:-1, :-1]
    is_start = edges[-1, :-1]
    is_end = edges[:-1, -1]
    if len(parts := _connected_components(inner)) > 1:
        return CHOICE, parts
    reachable = _transitive_closure(inner)
    if len(parts := _connected_components(reachable == reachable.T)) > 1:
        return SEQUENCE, sorted(
            parts, key=lambda part: -reachable[part].any(axis=0).sum()
        )
    parts = _connected_components(~(inner & inner.T))
    branches = [part for part in parts if is_start[part].any() and is_end[part].any()]
    if len(branches) > 1:
        return PARALLEL, [
            branches[0]
            + [node for part in parts if part not in branches for node in part],
            *branches[1:],
        ]
    is_boundary = is_start | is_end
    redo = [
        part
        for part in _connected_components(inner & np.outer(~is_boundary, ~is_boundary))
        if not (
            is_boundary[part].any()
            or inner[is_boundary & ~is_end][:, part].any()
            or inner[part][:, is_boundary & ~is_start].any()
        )
    ]
    if redo and is_boundary.any():
        return LOOP, [
            [
                node
                for node in range(len(inner))
                if not any(node in part for part in redo)
            ],
            *redo,
        ]
    return None


def _find_activity_concurrent_cut(edges: np.ndarray) -> Cut | None:
    """Find an activity whose removal exposes a cut, and place it in parallel with the remaining activities."""
    for node in range(len(edges) - 1):
        others = [other for other in range(len(edges)) if other != node]
        if _find_cut(edges[np.ix_(others, others)]):
            return PARALLEL, [others[:-1], [node]]
    return None


def _project(weights: np.ndarray, nodes: Sequence[int]) -> np.ndarray:
    """Project the graph onto ``nodes``, redirecting each removed node's incoming edges to its successors."""
    weights = weights.copy()
    for node in sorted(set(range(len(weights) - 1)) - set(nodes)):
        weights[node, node] = 0
        if weights[node].any():
            weights += np.outer(weights[:, node], weights[node] / weights[node].sum())
        weights[:, node] = 0
    return weights[np.ix_([*nodes, -1], [*nodes, -1])]


def _extract_subgraph(
    weights: np.ndarray, operator: str, parts: list[list[int]], part: list[int]
) -> np.ndarray:
    """Extract the subgraph for one part of a cut, collapsing the other parts into the start/end node."""
    others = [node for node in range(len(weights)) if node not in part]
    subgraph = np.pad(weights[np.ix_(part, part)], (0, 1))
    if operator == PARALLEL:
        # Activities in a branch still follow each other when events from another branch are interleaved.
        subgraph = np.where(np.eye(len(subgraph)), subgraph, _project(weights, part))
    subgraph[-1, :-1] = weights[np.ix_(others, part)].sum(axis=0)
    subgraph[:-1, -1] = weights[np.ix_(part, others)].sum(axis=1)
    if operator == SEQUENCE:
        predecessors = sum(parts[: parts.index(part)], [-1])
        successors = sum(parts[parts.index(part) + 1 :], [-1])
        subgraph[-1, -1] = weights[np.ix_(predecessors, successors)].sum()
    elif operator == PARALLEL:
        subgraph[-1, -1] = max(0, weights[-1].sum() - subgraph[-1].sum())
    return subgraph


def _build_flattened_node(operator: str, *children: Tree) -> Tree:
    """Build a node, flattening children with the same operator and removing duplicates unless it is a loop."""
    if operator != LOOP:
        children = [
            subtree
            for child in children
            for subtree in (child.children if child.operator == operator else [child])
        ]
        children = dict.fromkeys(children)
    return Tree(operator, tuple(children))


def drop_rare_activities(
    names: Sequence[str], weights: np.ndarray, min_frequency: float
) -> tuple[list[str], np.ndarray]:
    """Drop activities that are entered less than ``min_frequency`` times per case."""
    entry_counts = (weights.sum(axis=0) - weights.diagonal())[:-1]
    frequent_nodes = np.flatnonzero(
        entry_counts >= min(min_frequency * weights[-1].sum(), entry_counts.max())
    )
    return [names[node] for node in frequent_nodes], _project(weights, frequent_nodes)


def find_tree(names: Sequence[str], weights: np.ndarray, noise: float) -> Tree:
    """Discover a process tree by recursively cutting the graph.

    Steps and skips whose weight is at most ``noise`` times that of their alternatives are ignored. If no cut
    is found, fall back to a flower model, which allows the activities in any order and any number of times.
    """
    weights = weights.copy()
    is_optional = weights[-1, -1] > noise * weights[-1].sum()
    weights[-1, -1] = 0
    edges = weights > noise * np.minimum.outer(weights.max(axis=1), weights.max(axis=0))
    leaves = [Tree(ACTIVITY, activity=name) for name in names]
    if len(names) == 1:
        tree = (
            _build_flattened_node(LOOP, leaves[0], SKIP) if edges[0, 0] else leaves[0]
        )
    elif cut := _find_cut(edges) or _find_activity_concurrent_cut(edges):
        operator, parts = cut
        subgraphs = (
            (
                [names[node] for node in part],
                _extract_subgraph(weights, operator, parts, part),
            )
            for part in parts
        )
        tree = _build_flattened_node(
            operator, *(find_tree(*subgraph, noise) for subgraph in subgraphs)
        )
    else:
        tree = _build_flattened_node(LOOP, _build_flattened_node(CHOICE, *leaves), SKIP)
    return _build_flattened_node(CHOICE, tree, SKIP) if is_optional else tree
