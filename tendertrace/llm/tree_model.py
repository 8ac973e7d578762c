"""A tree-structured graphical model over DOM nodes, with exact inference by sum-product message passing.

Each node is clutter (boilerplate), a wrapper around the article, or content. The parent-child potential is
the product of two learned terms. The transition term models the child's state given its features and the
parent's state. The evidence term scores how well the child's features fit both states. It is weighted by the
child's fraction of the page text, so that many comment nodes cannot outweigh the element marking them as comments.

Pages are batched into one forest, and message passing is vectorized over all nodes at the same depth.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tendertrace.llm.dom import FEATURE_SIZES, Page

CLUTTER, WRAPPER, CONTENT = range(3)

# Rows are parent states and columns child states. Clutter contains only clutter, and content contains no wrappers.
_ALLOWED_TRANSITIONS = np.array([[1, 0, 0], [1, 1, 1], [1, 0, 1]])
_ROOT_STATE_MASK = np.array([0.0, 1.0, 1.0])
_LEARNING_RATE = 0.5
_FEATURE_OFFSETS = np.cumsum((0, *FEATURE_SIZES[:-1]))
_PARENT, _DEPTH, _CHARS, _PAGE_CHARS, _FEATURES = range(5)
TABLE_WIDTH = _FEATURES + len(FEATURE_SIZES)


def build_node_table(page: Page) -> np.ndarray:
    """Encode a page as model input, with one row of integers per node."""
    rows = []
    for node, features in zip(page.nodes, page.features()):
        depth = rows[node.parent][_DEPTH] + 1 if rows else 0
        rows.append((node.parent, depth, node.chars, page.nodes[0].chars, *features))
    return np.array(rows)


def label_nodes(page: Page, main_text: str) -> np.ndarray:
    """Label a page's nodes from its main text. Content extends up to the lowest element containing all of it."""
    blocks = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    n_blocks = [int(node.text in blocks) for node in page.nodes]
    child_has_all_blocks = [False] * len(page.nodes)
    total_blocks = sum(n_blocks)
    for index in range(len(page.nodes) - 1, 0, -1):
        node = page.nodes[index]
        n_blocks[node.parent] += n_blocks[index]
        child_has_all_blocks[node.parent] |= (
            n_blocks[index] == total_blocks and not node.text
        )
    states = np.where(
        n_blocks, np.where(child_has_all_blocks, WRAPPER, CONTENT), CLUTTER
    )
    states[0] = max(states[0], WRAPPER)
    return states


class Forest:
    """The concatenated node tables of a batch of pages."""

    def __init__(self, tables: Sequence[np.ndarray]) -> None:
        sizes = np.array([len(table) for table in tables])
        self._table = np.concatenate(tables)
        self.parents = self._table[:, _PARENT] + np.repeat(
            np.cumsum(sizes) - sizes, sizes
        )
        self.shares = (
            self._table[:, _CHARS] / np.maximum(self._table[:, _PAGE_CHARS], 1)
        )[:, None, None]
        # Most nodes share their features with others, so compute potentials once per distinct feature row.
        codes = np.ravel_multi_index(self._table[:, _FEATURES:].T, FEATURE_SIZES)
        _, first_indices, self.profile_of = np.unique(
            codes, return_index=True, return_inverse=True
        )
        self.profiles = self._table[first_indices, _FEATURES:] + _FEATURE_OFFSETS

    @cached_property
    def levels(self) -> list[np.ndarray]:
        """Node indices grouped by depth, starting with the roots."""
        depths = self._table[:, _DEPTH]
        return np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )

    def by_feature(self, node_values: np.ndarray) -> np.ndarray:
        """Sum a per-node array, grouped by feature value."""
        columns = node_values.reshape(len(node_values), -1).T
        profile_totals = np.column_stack(
            [np.bincount(self.profile_of, column) for column in columns]
        )
        totals = np.zeros((sum(FEATURE_SIZES), profile_totals.shape[1]))
        np.add.at(totals, self.profiles, profile_totals[:, None])
        return totals.reshape(-1, *node_values.shape[1:])


def _normalize(weights: np.ndarray) -> np.ndarray:
    return weights / weights.sum(axis=-1, keepdims=True)


def _stable_exp(log_weights: np.ndarray) -> np.ndarray:
    """Exponentiate log weights, subtracting the maximum and clipping to avoid overflow and underflow."""
    return np.exp(
        np.maximum(log_weights - log_weights.max(axis=-1, keepdims=True), -200)
    )


@dataclass(frozen=True)
class TreeModel:
    """Transition and evidence weights, each indexed by feature value, parent state and child state."""

    transition_weights: np.ndarray
    evidence_weights: np.ndarray

    def transitions(self, forest: Forest) -> np.ndarray:
        profile_weights = (
            _stable_exp(self.transition_weights[forest.profiles].sum(axis=1))
            * _ALLOWED_TRANSITIONS
        )
        return _normalize(profile_weights)[forest.profile_of]

    def potentials(self, forest: Forest) -> np.ndarray:
        """Return each node's potential for every (parent state, node state) pair."""
        evidence = self.evidence_weights[forest.profiles].sum(axis=1)[forest.profile_of]
        return self.transitions(forest) * np.exp(forest.shares * evidence)

    def marginals(self, forest: Forest) -> tuple[np.ndarray, np.ndarray]:
        """Return the node marginals and the pairwise parent-child marginals (zero for roots)."""
        roots, *levels = forest.levels
        edge_beliefs = self.potentials(forest)
        log_child_messages = np.zeros(edge_beliefs.shape[:2])
        for nodes in reversed(levels):
            weighted_potentials = (
                edge_beliefs[nodes] * _stable_exp(log_child_messages[nodes])[:, None, :]
            )
            upward_messages = weighted_potentials.sum(axis=2)
            np.add.at(
                log_child_messages, forest.parents[nodes], np.log(upward_messages)
            )
            edge_beliefs[nodes] = weighted_potentials / upward_messages[:, :, None]

        node_beliefs = np.empty_like(log_child_messages)
        node_beliefs[roots], edge_beliefs[roots] = (
            _normalize(_ROOT_STATE_MASK * _stable_exp(log_child_messages[roots])),
            0,
        )
        for nodes in levels:
            # The downward message is the parent's belief divided by this child's upward message (divided out above).
            edge_beliefs[nodes] *= node_beliefs[forest.parents[nodes], :, None]
            node_beliefs[nodes] = edge_beliefs[nodes].sum(axis=1)
        return node_beliefs, edge_beliefs

    def gradients(self, forest: Forest, labels: np.ndarray) -> np.ndarray:
        """Return the log-likelihood gradients with respect to the transition and evidence weights."""
        one_hot = np.eye(3)[labels]
        residuals = (
            one_hot[forest.parents, :, None] * one_hot[:, None, :]
            - self.marginals(forest)[1]
        )
        residuals[forest.levels[0]] = 0
        transition_grads = residuals - residuals.sum(
            axis=2, keepdims=True
        ) * self.transitions(forest)
        return np.stack(
            [
                forest.by_feature(transition_grads),
                forest.by_feature(residuals * forest.shares),
            ]
        )

    @classmethod
    def fit(
        cls,
        examples: Iterable[tuple[np.ndarray, np.ndarray]],
        n_steps: int = 100,
        l2_penalty: float = 0.1,
    ) -> TreeModel:
        """Maximize the L2-penalized likelihood of (node table, labels) pairs using Adam with learning rate decay."""
        tables, labels = zip(*examples)
        forest = Forest(tables)
        labels = np.concatenate(labels)
        weights, first_moment, second_moment = np.zeros(
            (3, 2, sum(FEATURE_SIZES), 3, 3)
        )
        for learning_rate in np.linspace(_LEARNING_RATE, 0, n_steps, endpoint=False):
            grad = cls(*weights).gradients(forest, labels) - l2_penalty * weights
            first_moment += 0.2 * (grad - first_moment)
            second_moment += 0.1 * (grad**2 - second_moment)
            weights += learning_rate * first_moment / np.sqrt(second_moment + 1e-8)
        return cls(*weights)
