"""Multi-source shortest path lengths across many graphs of arbitrary size and depth.

Edges are weighted, and a null source is a virtual origin at distance 0. A graph too large for one task is contracted
iteratively. Each iteration settles nodes whose distance is final and replaces an independent set of low-degree
nodes with shortcut edges. This removes a constant fraction of the nodes in chains, trees and ladder graphs of any
depth. Dijkstra's algorithm runs on the remainder, and contracted nodes get their distances from their predecessors.
"""

import heapq
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import find_heavy_keys, join_counted, salted_join
from tendertrace.workspace import (
    checkpoint,
    checkpoint_with_condition_counts,
    stage,
    stage_with_count,
)

EDGES_PER_TASK = 200_000

_EDGE_COLUMNS = ("graph", "source", "target", "length")
_EDGES_PER_BUCKET = 2_000
# Maximum net increase in edge count allowed when contracting a node.
_MAX_ADDED_EDGES = 8


def _dijkstra(links: pd.DataFrame) -> pd.DataFrame:
    adjacency = defaultdict(list)
    queue = []
    distances = {}
    for graph, source, target, length in zip(
        links.graph, links.source, links.target, links.length
    ):
        if pd.isna(source):
            heapq.heappush(queue, (length, graph, target))
        else:
            adjacency[graph, source].append((target, length))
    while queue:
        distance, graph, node = heapq.heappop(queue)
        if (graph, node) not in distances:
            distances[graph, node] = distance
            for target, length in adjacency[graph, node]:
                heapq.heappush(queue, (distance + length, graph, target))
    return pd.DataFrame(
        [(*node, distance) for node, distance in distances.items()],
        columns=["graph", "node", "hops"],
    )


def _join_node_attributes(
    endpoint: str, links: DataFrame, max_rows: int, nodes: DataFrame
) -> DataFrame:
    """Left-join node attributes to one endpoint of each edge, prefixing the new columns with ``endpoint``."""
    attributes = nodes.toDF(
        "graph", endpoint, *(f"{endpoint}_{name}" for name in nodes.columns[2:])
    )
    return salted_join(
        links,
        attributes,
        ["graph", endpoint],
        "left",
        find_heavy_keys(links, ["graph", endpoint], n_rows=max_rows),
    )


def _classify_nodes(links: DataFrame, seed: int) -> DataFrame:
    """Return each node with ``hops`` if its distance is final, or else a random ``rank`` if it is cheap to contract.

    ``nearest`` is a lower bound on a graph's distances, so a known distance is final if no incoming edge can beat it.
    """
    endpoints = links.selectExpr(
        "*", "stack(2, target, true, source, false) AS (node, enters)"
    ).where("node IS NOT NULL")
    nodes = endpoints.groupBy("graph", "node").agg(
        F.expr("count_if(enters) AS n_in"),
        F.expr("count_if(NOT enters) AS n_out"),
        F.expr("min(IF(enters AND source IS NULL, length, NULL)) AS known"),
        F.expr(
            "min(IF(enters AND source IS NOT NULL, nearest + length, NULL)) AS otherwise"
        ),
    )
    is_contractible = (
        f"hops IS NULL AND double(n_in) * n_out - n_in - n_out <= {_MAX_ADDED_EDGES}"
    )
    rank = f"IF({is_contractible}, (least(n_in, n_out) > 0, xxhash64(node, {seed}), node), NULL) AS rank"
    final_distance = F.expr("IF(otherwise IS NULL OR known <= otherwise, known, NULL)")
    return nodes.withColumn("hops", final_distance).selectExpr(
        "graph", "node", "hops", rank
    )


def _shrink(links: DataFrame, n_links: int, seed: int) -> tuple[DataFrame, DataFrame]:
    """Run one contraction step. Return the remaining edges and those needed to recover removed nodes' distances."""
    nodes = checkpoint(_classify_nodes(links, seed))
    for endpoint in ("source", "target"):
        links = _join_node_attributes(endpoint, links, n_links, nodes)
    source = F.expr("IF(source_hops IS NULL, source, NULL)")
    length = F.expr("length + coalesce(source_hops, 0)")
    links = checkpoint(
        links.where("target_hops IS NULL").withColumns(
            {"source": source, "length": length}
        )
    )
    conflicts = links.dropna(subset=["source_rank", "target_rank"])
    excluded_nodes = conflicts.selectExpr(
        "graph", "IF(source_rank > target_rank, source, target) AS node"
    ).distinct()
    contracted_nodes = nodes.where("rank IS NOT NULL").join(
        excluded_nodes, ["graph", "node"], "left_anti"
    )
    links = links.select(*_EDGE_COLUMNS)
    for endpoint in ("source", "target"):
        links = _join_node_attributes(
            endpoint,
            links,
            n_links,
            contracted_nodes.selectExpr("graph", "node", "true AS bridged"),
        )
    links = checkpoint(links)

    incoming_edges = links.where("target_bridged").select(*_EDGE_COLUMNS)
    predecessors = incoming_edges.select("graph", "target", "source", "length")
    edge_pairs = _join_node_attributes(
        "source", links.where("source_bridged"), n_links, predecessors
    ).dropna(subset=["source_length"])
    shortcuts = edge_pairs.selectExpr(
        "graph", "source_source", "target", "source_length + length"
    )
    remaining = (
        links.where("source_bridged IS NULL AND target_bridged IS NULL")
        .select(*_EDGE_COLUMNS)
        .union(shortcuts)
    )
    settled = nodes.where("hops IS NOT NULL").selectExpr(
        "graph", "NULL", "node", "hops"
    )
    shortest_edges = remaining.groupBy("graph", "source", "target").agg(
        F.min("length").alias("length")
    )
    return shortest_edges, incoming_edges.union(settled)


def shortest_path_lengths(
    links: DataFrame, origins: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return the minimum hop count from an origin to each ``node`` of each ``graph``, or null if unreachable.

    ``links`` has columns ``graph``, ``source`` and ``target``; ``origins`` has ``graph`` and ``node``.
    """
    unit_edges = links.selectExpr("graph", "source", "target", "1L AS length")
    origin_edges = origins.selectExpr("graph", "node AS target", "0L AS length")
    links, n_links = stage_with_count(
        union_all([unit_edges, origin_edges]).distinct(), "links"
    )
    nodes = (
        links.where("source IS NOT NULL")
        .selectExpr("graph", "explode(array(source, target)) AS node")
        .distinct()
    )
    schema = links.selectExpr("graph", "target AS node", "length AS hops").schema
    contractions = []
    while True:
        graphs = links.groupBy("graph").agg(
            (F.count("*") > edges_per_task).alias("is_large"),
            F.expr("min(IF(source IS NULL, length, NULL)) AS nearest"),
        )
        graphs, counts = checkpoint_with_condition_counts(
            graphs.dropna(), graphs=F.lit(True), large=F.col("is_large")
        )
        edges_with_stats = join_counted(
            links.where("NOT source <=> target"),
            graphs,
            counts["graphs"],
            ["graph"],
            "inner",
        )
        bucket = F.pmod(
            F.xxhash64("graph"), F.lit(n_links // _EDGES_PER_BUCKET + 1)
        ).alias("bucket")
        distances = (
            edges_with_stats.where("NOT is_large")
            .groupBy(bucket)
            .applyInPandas(_dijkstra, schema)
        )
        if not counts["large"]:
            break
        remaining, removed = _shrink(
            edges_with_stats.where("is_large"), n_links, seed=len(contractions)
        )
        contractions.append((distances, removed, n_links))
        links, n_links = stage_with_count(remaining, "links")

    for small_graph_distances, removed, n_links in reversed(contractions):
        min_distance = F.expr("min(length + IF(source IS NULL, 0, source_hops))")
        restored = (
            _join_node_attributes("source", removed, n_links, distances)
            .groupBy("graph", "target")
            .agg(min_distance)
        )
        distances = stage(
            distances.union(restored).union(small_graph_distances), "distances"
        )
    return nodes.join(
        distances.withColumn("hops", F.col("hops").cast("int")),
        ["graph", "node"],
        "left",
    )
