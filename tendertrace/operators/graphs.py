"""Chain root resolution and connected components for graphs of arbitrary size and depth.

Each iteration is staged in the shared directory, and joins are salted to handle skew from high-degree nodes.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import find_heavy_keys, join_counted, salted_join
from tendertrace.workspace import (
    checkpoint,
    checkpoint_with_count,
    stage_with_count,
    stage_with_condition_counts,
)

_ARROW_BATCHES_AT_ONCE = 50
_LINKS_PER_PARTITION = 250_000


def _join_by_size(
    rows: DataFrame,
    max_rows: int,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Run ``salted_join``, skipping heavy key sampling when ``max_rows`` is small."""
    return salted_join(
        rows, lookup, keys, how, find_heavy_keys(rows, keys, n_rows=max_rows)
    )


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Follow ``parent`` to find each ``node``'s ``root`` and ``depth``; both are null if the chain reaches a cycle.

    Pointer jumping doubles the distance covered each iteration, so the iteration count is logarithmic in the longest
    chain. Every iteration resolves the shallowest pending chain; if none is resolved, all the rest lead to cycles.
    """
    initial_state = edges.selectExpr(
        "node", "parent", "parent AS root", "1L AS depth", "false AS ended"
    )
    pending, n_pending = checkpoint_with_count(initial_state)
    resolved = []
    while n_pending:
        ancestors = union_all([pending, *resolved]).selectExpr(
            "node AS root",
            "root AS next_root",
            "depth AS next_depth",
            "ended AS next_ended",
        )
        updated = _join_by_size(
            pending, n_pending, ancestors, ["root"], "left"
        ).selectExpr(
            "node",
            "parent",
            "coalesce(next_root, root) AS root",
            "depth + coalesce(next_depth, 0) AS depth",
            "coalesce(next_ended, true) AS ended",
        )
        updated, counts = stage_with_condition_counts(
            updated, "chains", ended=F.col("ended")
        )
        if not counts["ended"]:
            break
        resolved.append(updated.where("ended"))
        pending = updated.where("NOT ended")
        n_pending = n_pending - counts["ended"]
    return union_all([pending, *resolved]).selectExpr(
        "node",
        "parent",
        "IF(ended, root, NULL) AS root",
        "int(IF(ended, depth, NULL)) AS depth",
    )


def local_connected_components(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Label each node with the smallest zero-based node index in its component. The edges must fit in one task."""
    labels = np.arange(n_nodes)
    while (labels[left] != labels[right]).any():
        np.minimum.at(
            labels,
            np.maximum(labels[left], labels[right]),
            np.minimum(labels[left], labels[right]),
        )
        while (labels != labels[labels]).any():
            labels = labels[labels]
    return labels


def _to_star_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Within each bounded chunk of edges, replace every component with a star centred on its lowest-ranked node."""
    while chunk := list(islice(batches, _ARROW_BATCHES_AT_ONCE)):
        edges = pd.concat(chunk)
        endpoints = np.concatenate([edges.a, edges.b])
        ranks = np.concatenate([edges.rank_a, edges.rank_b])
        nodes = pd.Index(pd.unique(endpoints[np.argsort(ranks)]))
        centres = nodes[
            local_connected_components(
                nodes.get_indexer(edges.a), nodes.get_indexer(edges.b), len(nodes)
            )
        ]
        yield pd.DataFrame({"a": nodes, "b": centres})[nodes != centres]


def _contract_graph(edges: DataFrame, seed: int) -> tuple[DataFrame, int, DataFrame]:
    """Merge each node into its lowest-ranked neighbour. Return the leader mapping, its size and the remaining edges."""
    ranked = edges.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    star_edges = checkpoint(ranked.mapInPandas(_to_star_edges, edges.schema))
    neighbours = star_edges.selectExpr("explode(array(a, b)) AS node", "b AS centre")
    leaders, n_nodes = checkpoint_with_count(
        neighbours.groupBy("node").agg(
            F.expr(f"min_by(centre, xxhash64(centre, {seed})) AS leader")
        )
    )
    merged = star_edges
    for endpoint in ("b", "a"):
        merged = join_counted(
            merged,
            leaders.toDF(endpoint, f"leader_{endpoint}"),
            n_nodes,
            [endpoint],
            "inner",
        )
    merged = merged.where("leader_a != leader_b")
    remaining = merged.selectExpr(
        "least(leader_a, leader_b) AS a", "greatest(leader_a, leader_b) AS b"
    )
    return leaders, n_nodes, remaining.distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node``'s ``component`` (its smallest node) and component ``size`` for undirected edges ``a``-``b``.

    Randomized contraction re-ranks the nodes and merges a constant fraction of them each iteration, so the
    iteration count is logarithmic even for long paths. Each task first compresses paths among its local edges.
    """
    edges, n_edges = checkpoint_with_count(edges.select("a", "b"))
    contractions = []
    while n_edges:
        # Coalesce small partitions, since local path compression is more effective with more edges per task.
        leaders, n_nodes, remaining = _contract_graph(
            edges.coalesce(n_edges // _LINKS_PER_PARTITION + 1), seed=len(contractions)
        )
        contractions.append((leaders, n_nodes))
        edges, n_edges = stage_with_count(remaining, "links")

    members, n_members = (
        contractions.pop() if contractions else (edges.toDF("node", "leader"), 0)
    )
    for leaders, _ in reversed(contractions):
        resolved = join_counted(
            leaders, members.toDF("leader", "final"), n_members, ["leader"], "left"
        )
        members, n_members = checkpoint_with_count(
            resolved.selectExpr("node", "coalesce(final, leader) AS leader")
        )
    components = members.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return join_counted(
        members, *checkpoint_with_count(components), ["leader"], "inner"
    ).drop("leader")
