import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tendertrace.llm import simhash
from tendertrace.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import (
    tokenize_ascii,
    sorted_rows,
    make_edge_case_documents,
    prose,
    random_words,
    table,
)


def signed(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def fingerprint(text: str | None) -> int:
    tokens = tokenize_ascii(text)
    shingles = [
        b" ".join(tokens[start : start + 4])
        for start in range(max(len(tokens) - 3, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return signed(
        sum(
            1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
        )
    )


def find_connected_components(nodes, edges) -> dict[int, frozenset]:
    component_by_node = {node: frozenset([node]) for node in nodes}
    for left, right in edges:
        if right not in component_by_node[left]:
            merged = component_by_node[left] | component_by_node[right]
            component_by_node.update(dict.fromkeys(merged, merged))
    return component_by_node


def find_components_within_distance(
    nodes, max_distance: int = 4
) -> dict[int, frozenset]:
    return find_connected_components(
        nodes, ((a, b) for a in nodes for b in nodes if distance(a, b) <= max_distance)
    )


def brute_force_near_duplicates(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = find_components_within_distance({bits for _, bits in fingerprints})
    return sorted_rows(
        (
            doc_id,
            bits,
            min(
                (
                    other_id
                    for other_id, other_bits in fingerprints
                    if other_bits in components[bits] and other_id is not None
                ),
                default=None,
            ),
        )
        for doc_id, bits in fingerprints
    )


def test_edge_case_fingerprints_and_clusters_match_brute_force(odd_docs):
    assert collect_sorted_rows(
        find_near_duplicates(odd_docs)
    ) == brute_force_near_duplicates(make_edge_case_documents())


def test_incrementally_edited_texts_are_clustered_transitively(
    spark, without_broadcasts
):
    rng = random.Random(1)
    words = random_words(rng, 1500)
    texts = [prose(rng, 50) for _ in range(20)]
    for position in range(0, 1500, 25):
        words[position] = "changed"
        texts.append(" ".join(words))
    actual = collect_sorted_rows(find_near_duplicates(table(spark, enumerate(texts))))
    assert actual == brute_force_near_duplicates(list(enumerate(texts)))
    assert any(distance(a[1], b[1]) > 4 for a in actual for b in actual if a[2] == b[2])


@pytest.mark.parametrize(
    "max_distance, bucket_size", [(4, 2048), (4, 60), (2, 12), (0, 1)]
)
def test_splitting_oversized_buckets_preserves_connected_components(
    spark, max_distance, bucket_size
):
    rng = random.Random(2)
    base_hash = rng.getrandbits(64)
    similar_hashes = {
        base_hash ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 7)))
        for _ in range(300)
    }
    nodes = set(map(signed, similar_hashes | {rng.getrandbits(64) for _ in range(100)}))
    fingerprints = table(spark, zip(nodes), "fingerprint long")
    edges = find_near_duplicate_edges(fingerprints, max_distance, bucket_size).collect()
    assert find_connected_components(nodes, edges) == find_components_within_distance(
        nodes, max_distance
    )


def test_buckets_respect_size_limit(spark):
    buckets = simhash._build_buckets(
        spark.range(1 << 10).toDF("fingerprint"), n_blocks=3, bucket_size=64
    )
    assert buckets.agg(F.max(F.size("members"))).first()[0] <= 64


def test_deduplication_keeps_smallest_id_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id in (1, 4, 5, 7, 7, 8, 9, 9, -10, None)
    )


def test_empty_input_returns_no_clusters(no_docs):
    assert find_near_duplicates(no_docs).collect() == []


def test_rejects_bucket_size_too_small_to_split(no_docs):
    with pytest.raises(ValueError):
        find_near_duplicate_edges(no_docs, max_distance=4, bucket_size=15)
