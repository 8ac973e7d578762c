"""Discover a process model for each group of cases and measure its fitness against all cases in the group."""

import json
from collections.abc import Iterable, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from tendertrace.columns import CASE
from tendertrace.functions.numbers import sum_or_zero
from tendertrace.functions.ordering import earliest_value
from tendertrace.mining.maps import FROM, TO, extract_steps_with_boundaries
from tendertrace.mining.process_tree import Tree, find_tree, drop_rare_activities
from tendertrace.mining.replay import replay_cases
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import LIFECYCLE
from tendertrace.workspace import checkpoint, checkpoint_with_count

_NODE_COLUMNS = ("node_id", "parent_id", "position", "operator", "event_name", "model")
_NODES = (
    "label string, node_id int, parent_id int, position int, operator string, event_name string, model string, "
    f"activities array<string>, allowed array<struct<{FROM}: string, {TO}: string>>, tree string"
)


def _count_footprints(
    log: DataFrame, labels: DataFrame, lifecycle: Sequence[str]
) -> DataFrame:
    """Count cases by label and set of distinct steps. These sets stay small even for the longest cases."""
    distinct_steps = F.sort_array(F.collect_set(F.struct(FROM, TO)))
    cases = (
        extract_steps_with_boundaries(log, lifecycle)
        .groupBy(CASE)
        .agg(distinct_steps.alias("steps"))
    )
    return (
        cases.join(labels, CASE).groupBy("label", "steps").agg(F.count("*").alias("n"))
    )


def _tree_nodes(
    steps: pd.DataFrame, noise: float, min_frequency: float
) -> pd.DataFrame:
    names = pd.Index(sorted(steps[TO].dropna().unique()))
    weights = np.zeros((len(names) + 1, len(names) + 1))
    weights[names.get_indexer(steps[FROM]), names.get_indexer(steps[TO])] = steps["n"]
    nodes = dict(
        find_tree(
            *drop_rare_activities(list(names), weights, min_frequency), noise
        ).walk()
    )
    node_ids = {path: index for index, path in enumerate(nodes)}
    return pd.DataFrame(
        {
            "label": steps["label"].iloc[0],
            "node_id": node_ids[path],
            "parent_id": node_ids[path[:-1]] if path else None,
            "position": path[-1] if path else 1,
            "operator": node.operator,
            "event_name": node.activity,
            "model": str(node),
            "activities": sorted(node.activities),
            "allowed": (
                []
                if path
                else [{FROM: source, TO: target} for source, target in node.steps]
            ),
            "tree": None if path else json.dumps(node.as_nested()),
        }
        for path, node in nodes.items()
    )


def discover_trees(
    log: DataFrame,
    by: str,
    noise: float = 0.1,
    min_frequency: float = 0.02,
    lifecycle: Sequence[str] = LIFECYCLE,
) -> DataFrame:
    """Group cases by their earliest value of ``by`` and discover a process tree for each group.

    Returns one row per node, with node 0 as the root. ``model`` is the node's subtree as a string and
    ``n_cases`` counts the cases containing any of its activities. ``fitness`` is the fraction of the
    group's cases that the whole tree accepts on replay. ``step_fitness``, an upper bound on ``fitness``,
    is the fraction in which the tree allows every pair of consecutive events.

    Steps are counted once per case so that long cases do not dominate the model. Activities entered
    less than ``min_frequency`` times per case are dropped, as are steps whose weight is below ``noise``
    times that of their alternatives.
    """
    labels = checkpoint(
        log.dropna(subset=[by]).groupBy(CASE).agg(earliest_value(by).alias("label"))
    )
    footprints = checkpoint(_count_footprints(log, labels, lifecycle))
    steps = (
        footprints.select("label", "n", F.inline("steps"))
        .groupBy("label", FROM, TO)
        .agg(F.sum("n").alias("n"))
    )
    trees = steps.groupBy("label").applyInPandas(
        lambda graph: _tree_nodes(graph, noise, min_frequency), _NODES
    )
    nodes, n_nodes = checkpoint_with_count(trees)
    visits_node = F.arrays_overlap(f"steps.{TO}", "activities")
    all_steps_allowed = (F.col("node_id") == 0) & (
        F.size(F.array_except("steps", "allowed")) == 0
    )
    node_footprints = join_counted(
        footprints, nodes.drop("tree"), n_nodes, ["label"], "inner"
    )
    node_metrics = node_footprints.groupBy("label", *_NODE_COLUMNS).agg(
        sum_or_zero(F.when(visits_node, F.col("n"))).alias("n_cases"),
        (sum_or_zero(F.when(all_steps_allowed, F.col("n"))) / F.sum("n")).alias(
            "step_fitness"
        ),
    )
    roots = nodes.where("node_id = 0").select("label", "tree")
    with_tree = partial(
        join_counted, lookup=roots, n_lookup_rows=n_nodes, keys=["label"], how="inner"
    )
    replay_results = replay_cases(log, labels, with_tree, lifecycle)
    scored_nodes = node_metrics.withColumn(
        "step_fitness", F.max("step_fitness").over(Window.partitionBy("label"))
    )
    return scored_nodes.join(
        replay_results.select("label", "fitness"), "label"
    ).withColumnRenamed("label", by)


def build_tree_from_nodes(nodes: Iterable[Row]) -> Tree:
    """Rebuild one group's tree from its ``discover_trees`` rows, so that other cases can be replayed on it."""
    nodes = sorted(nodes, key=lambda node: node.position)

    def build_children(parent_id: int | None) -> tuple[Tree, ...]:
        child_nodes = (node for node in nodes if node.parent_id == parent_id)
        return tuple(
            Tree(node.operator, build_children(node.node_id), node.event_name)
            for node in child_nodes
        )

    if (
        len({node.node_id for node in nodes}) < len(nodes)
        or len(roots := build_children(None)) != 1
    ):
        raise ValueError("the rows are not those of exactly one tree")
    return roots[0]
