import random
from collections import defaultdict

import pytest

from tendertrace.operators import distances, graphs
from tendertrace.operators.distances import shortest_path_lengths
from tendertrace.operators.graphs import find_chain_roots, connected_components


def test_chains_resolve_to_root_unless_they_reach_a_cycle(spark, eager_slicing):
    chain_parents = {f"c{n}": f"c{n - 1}" for n in range(1, 150)}
    leaf_parents = {f"f{n}": "c70" for n in range(200)}
    tail_parents = {f"t{n}": f"t{n - 1}" for n in range(1, 9)}
    cycle_parents = {
        "self": "self",
        "r0": "r1",
        "r1": "r2",
        "r2": "r0",
        "t0": "r0",
        **tail_parents,
    }
    edges = spark.createDataFrame(
        list({**chain_parents, **leaf_parents, **cycle_parents}.items()),
        "node string, parent string",
    )
    assert {
        row.node: (row.root, row.depth) for row in find_chain_roots(edges).collect()
    } == {
        **{node: ("c0", int(node[1:])) for node in chain_parents},
        **dict.fromkeys(leaf_parents, ("c0", 71)),
        **dict.fromkeys(cycle_parents, (None, None)),
    }


def test_connected_components_of_paths_stars_and_pairs_across_partitions(
    spark, eager_slicing, monkeypatch
):
    monkeypatch.setattr(graphs, "_ARROW_BATCHES_AT_ONCE", 1)
    monkeypatch.setattr(graphs, "_LINKS_PER_PARTITION", 30)
    rng = random.Random(1)
    nodes = [f"{i:04d}" for i in rng.sample(range(5000), 720)]
    path = nodes[:400]
    star = nodes[400:700]
    pairs = list(zip(nodes[700:710], nodes[710:]))
    edges = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:]), *pairs]
    rng.shuffle(edges)
    actual = connected_components(
        spark.createDataFrame(edges, "a string, b string").repartition(24)
    ).collect()
    expected = [
        (node, min(component), len(component))
        for component in (path, star, *pairs)
        for node in component
    ]
    assert sorted(map(tuple, actual)) == sorted(expected)


@pytest.mark.parametrize("links_per_task", [1000, 10], ids=["in tasks", "by joins"])
def test_shortest_paths_are_computed_per_graph(spark, eager_slicing, links_per_task):
    large_graph_edges = [
        ("w", "a"),
        ("a", "b"),
        ("b", "c"),
        ("c", "a"),
        ("w", "b"),
        ("c", "w"),
        ("x", "x"),
        ("x", "a"),
        ("w", "a"),
    ]
    large_graph_edges += [("c", f"leaf{i}") for i in range(100)]
    edges = [("large", *edge) for edge in large_graph_edges] + [
        ("small", "a", "w"),
        ("unawarded", "w", "a"),
    ]
    source_nodes = [
        ("large", "w"),
        ("large", "idle"),
        ("small", "a"),
        ("small", "w"),
        ("unlinked", "w"),
    ]
    actual = shortest_path_lengths(
        spark.createDataFrame(edges, "graph string, source string, target string"),
        spark.createDataFrame(source_nodes, "graph string, node string"),
        links_per_task,
    ).collect()
    large_graph_hops = {
        "w": 0,
        "a": 1,
        "b": 1,
        "c": 2,
        "x": None,
        **{f"leaf{i}": 3 for i in range(100)},
    }
    assert sorted(map(tuple, actual)) == sorted(
        [("large", *item) for item in large_graph_hops.items()]
        + [
            ("small", "a", 0),
            ("small", "w", 0),
            ("unawarded", "a", None),
            ("unawarded", "w", None),
        ]
    )


def compute_bfs_distances(edges: list[tuple[int, int]]) -> dict[int, int | None]:
    adjacency = defaultdict(list)
    for source, target in edges:
        adjacency[source].append(target)
    hops, queue = {0: 0}, [0]
    for node in queue:
        for target in adjacency[node]:
            if target not in hops:
                hops[target] = hops[node] + 1
                queue.append(target)
    return {node: hops.get(node) for edge in edges for node in edge}


CHAIN_EDGES = [(n, n + 1) for n in range(5000)]
CYCLE_EDGES = [(-1 - n, -1 - (n + 1) % 999) for n in range(999)]
GRAPH_TOPOLOGIES = {
    "chain with leaves": CHAIN_EDGES + [(n % 5000, 5001 + n) for n in range(45_000)],
    "chain in both directions": CHAIN_EDGES + [(b, a) for a, b in CHAIN_EDGES],
    "ladder beside a ring": CHAIN_EDGES
    + [(n, n + 2) for n in range(5000)]
    + CYCLE_EDGES,
    "dense": [(n // 8, random.Random(n).randrange(1000)) for n in range(8000)],
}


@pytest.mark.parametrize(
    "shape, links_per_task",
    [*((shape, 2000) for shape in GRAPH_TOPOLOGIES), ("chain with leaves", None)],
)
def test_shortest_paths_on_deep_graphs_use_bounded_iterations(
    spark, monkeypatch, shape, links_per_task
):
    def shrink_with_iteration_limit(
        edges, n_edges, seed, original_shrink=distances._shrink
    ):
        assert seed < (15 if links_per_task else 0)
        return original_shrink(edges, n_edges, seed)

    monkeypatch.setattr(distances, "_shrink", shrink_with_iteration_limit)
    edges = spark.createDataFrame(
        GRAPH_TOPOLOGIES[shape], "source long, target long"
    ).selectExpr("'g' AS graph", "*")
    source_nodes = spark.createDataFrame([("g", 0)], "graph string, node long")
    actual = shortest_path_lengths(
        edges, source_nodes, links_per_task or distances.EDGES_PER_TASK
    ).collect()
    assert sorted((row.node, row.hops) for row in actual) == sorted(
        compute_bfs_distances(GRAPH_TOPOLOGIES[shape]).items()
    )
