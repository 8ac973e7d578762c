"""Convert a process tree to a deterministic automaton that needs one lookup per event.

A state is the set of trees that may remain to be executed (Antimirov partial derivatives). The number of
states doubles with each branch of a parallel block, so states are built lazily as traces reach them.
"""

from collections.abc import Iterable

from tendertrace.mining.process_tree import (
    ACTIVITY,
    CHOICE,
    LOOP,
    PARALLEL,
    SEQUENCE,
    SKIP,
    Tree,
)

TABLE_TYPE = (
    "struct<alphabet: array<string>, moves: array<array<int>>, accepts: array<boolean>>"
)
REJECTED, START_STATE = 0, 1

State = frozenset[Tree]


def _accepts_empty_trace(tree: Tree) -> bool:
    if tree.operator == CHOICE:
        return any(map(_accepts_empty_trace, tree.children))
    required_children = tree.children[:1] if tree.operator == LOOP else tree.children
    return tree.operator != ACTIVITY and all(
        map(_accepts_empty_trace, required_children)
    )


def _build_operator_node(operator: str, *operands: Tree) -> Tree:
    children = [
        child
        for operand in operands
        for child in (operand.children if operand.operator == operator else [operand])
    ]
    children = tuple(child for child in children if child != SKIP)
    return Tree(operator, children) if len(children) > 1 else next(iter(children), SKIP)


def _derivatives(tree: Tree, activity: str) -> list[Tree]:
    """Return the partial derivatives of a tree: the trees that can remain after consuming ``activity``."""
    if tree.operator == ACTIVITY:
        return [SKIP] if tree.activity == activity else []
    if tree.operator == LOOP:
        body = tree.children[0]
        redo = Tree(CHOICE, tree.children[1:])
        optional_repeat = Tree(CHOICE, (SKIP, Tree(SEQUENCE, (redo, tree))))
        expansions = (
            [(body, optional_repeat), (redo, tree)]
            if _accepts_empty_trace(body)
            else [(body, optional_repeat)]
        )
        return [
            _build_operator_node(SEQUENCE, derivative, tail)
            for head, tail in expansions
            for derivative in _derivatives(head, activity)
        ]
    derivatives = []
    for index, child in enumerate(tree.children):
        left_siblings = tree.children[:index] if tree.operator == PARALLEL else ()
        for derivative in _derivatives(child, activity):
            operands = (*left_siblings, derivative, *tree.children[index + 1 :])
            derivatives.append(
                derivative
                if tree.operator == CHOICE
                else _build_operator_node(tree.operator, *operands)
            )
        if tree.operator == SEQUENCE and not _accepts_empty_trace(child):
            break
    return derivatives


class Automaton:
    """Replays traces against a process tree, caching state transitions."""

    def __init__(self, tree: Tree) -> None:
        self.tree = tree
        self._start = frozenset([tree])
        self._states = {self._start: self._start}
        self._moves: dict[tuple[State, str], State] = {}

    def _after(self, state: State, activities: Iterable[str]) -> State:
        for activity in activities:
            if (state, activity) not in self._moves:
                next_state = frozenset(
                    derivative
                    for tree in state
                    for derivative in _derivatives(tree, activity)
                )
                self._moves[state, activity] = self._states.setdefault(
                    next_state, next_state
                )
            state = self._moves[state, activity]
        return state

    def accepts(self, trace: Iterable[str]) -> bool:
        return any(map(_accepts_empty_trace, self._after(self._start, trace)))

    def table_after(
        self, prefix: Iterable[str], suffix_activities: Iterable[str]
    ) -> dict:
        """Build the transition table ``moves[state][symbol]`` over ``suffix_activities``, starting after ``prefix``.

        Symbols are 1-based indices into ``alphabet``, and 0 represents any other activity.
        """
        alphabet = sorted(self.tree.activities.intersection(suffix_activities))
        states = [frozenset(), self._after(self._start, prefix)]
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        transitions = []
        for state in states:
            next_states = [self._after(state, [activity]) for activity in alphabet]
            for target in next_states:
                if state_ids.setdefault(target, len(states)) == len(states):
                    states.append(target)
            transitions.append([REJECTED, *map(state_ids.get, next_states)])
        return {
            "alphabet": alphabet,
            "moves": transitions,
            "accepts": [any(map(_accepts_empty_trace, state)) for state in states],
        }
