"""Group near-duplicate texts by the Hamming distance between their SimHash fingerprints.

By the pigeonhole principle, if the bits are split into ``max_distance + 1`` blocks, two fingerprints within
``max_distance`` match on at least one block. Fingerprints are therefore bucketed by block, and Hamming
distances are verified only within a bucket. Oversized buckets are split recursively in the same way, on the
bits where their members differ. This bounds the group size per task without losing any edges.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.ragged import RaggedArray, summarize_lists
from tendertrace.llm.tables import (
    document_key,
    join_materialized_lookup,
    select_documents,
)
from tendertrace.llm.text import shingles, words
from tendertrace.operators.filters import union_all
from tendertrace.operators.graphs import (
    connected_components,
    local_connected_components,
)
from tendertrace.operators.skew import join_counted
from tendertrace.workspace import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
BUCKET_SIZE = 2048


def _majority_bits(hashes: RaggedArray) -> list[np.ndarray]:
    hash_bytes = hashes.values.view(np.uint8).reshape(-1, 8)
    majority = np.zeros((len(hashes.lengths), 8), np.uint8)
    for bit in range(8):
        votes = hashes.sums((hash_bytes >> bit) & 1, np.int32)
        majority |= (votes > hashes.lengths[:, None] // 2).astype(np.uint8) << bit
    return [majority.view(np.int64).ravel()]


def _with_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Compute each ``fingerprint`` as the bits set in more than half of the text's XXH64 shingle hashes."""
    hashes = shingles(words("text"), shingle_words, F.xxhash64)
    hashed = docs.select(document_key().alias("document"), hashes.alias("hashes"))
    return summarize_lists(hashed, "hashes", _majority_bits, "fingerprint long")


def _block_masks(free_bits: Column, n_blocks: int) -> Column:
    """Assign the free bits to blocks round-robin. Each mask covers one block plus all fixed bits."""
    bit_masks = F.expr("transform(sequence(0, 63), bit -> shiftleft(1L, bit))")
    free_bit_masks = F.filter(bit_masks, lambda bit: free_bits.bitwiseAND(bit) != 0)

    def build_mask(block: Column) -> Column:
        block_bits = F.filter(
            free_bit_masks, lambda _, index: index % n_blocks == block
        )
        return F.aggregate(
            block_bits, F.bitwise_not(free_bits), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), build_mask)


def _explode_blocks(fingerprints: DataFrame, masks: Column | str) -> DataFrame:
    exploded = fingerprints.select("fingerprint", F.explode(masks).alias("mask"))
    return exploded.withColumn("block", F.expr("fingerprint & mask"))


def _build_buckets(
    fingerprints: DataFrame, n_blocks: int, bucket_size: int
) -> DataFrame:
    """Build buckets of 2 to ``bucket_size`` fingerprints such that every near-duplicate pair shares a bucket."""
    bucket_keys = ["mask", "block"]
    initial_masks = (
        fingerprints.sparkSession.range(1)
        .select(_block_masks(F.expr("-1L"), n_blocks))
        .first()[0]
    )
    pending = _explode_blocks(fingerprints, F.lit(initial_masks).cast("array<long>"))
    finalized = []
    while True:
        sizes = pending.groupBy(*bucket_keys).agg(
            F.count("*").alias("size"),
            F.expr("bit_or(fingerprint) ^ bit_and(fingerprint)").alias("free_bits"),
        )
        split_masks = _block_masks(F.col("free_bits"), n_blocks).alias("masks")
        oversized, n_oversized = checkpoint_with_count(
            sizes.where(F.col("size") > bucket_size).select(*bucket_keys, split_masks)
        )
        if not n_oversized:
            break
        joined = join_counted(pending, oversized, n_oversized, bucket_keys, "left")
        finalized.append(joined.where("masks IS NULL").drop("masks"))
        pending = checkpoint(_explode_blocks(joined, "masks").distinct())
    levels = union_all(
        entries.withColumn("level", F.lit(level))
        for level, entries in enumerate([*finalized, pending])
    )
    buckets = levels.groupBy("level", *bucket_keys).agg(
        F.collect_list("fingerprint").alias("members")
    )
    return buckets.where(F.size("members") > 1).select("members")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return edges (``a``, ``b``) over distinct fingerprints with the same connectivity as all near-duplicate pairs.

    Each bucket emits at most one edge per member rather than every pair. ``bucket_size`` affects only the query plan.
    """
    if not 0 <= max_distance < bucket_size.bit_length():
        raise ValueError(
            "max_distance must not be negative, and bucket_size must be at least 2 ** max_distance"
        )

    def verify_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            edges = [np.empty((0, 2), np.int64)]
            for members in map(np.sort, batch.members):
                bits = members.view(np.uint64)
                left, right = np.nonzero(
                    np.bitwise_count(bits[:, None] ^ bits) <= max_distance
                )
                if len(left) > len(members):
                    roots = members[
                        local_connected_components(left, right, len(members))
                    ]
                    edges.append(np.column_stack([members, roots])[members != roots])
            yield pd.DataFrame(
                np.concatenate(edges), columns=["a", "b"]
            ).drop_duplicates()

    return _build_buckets(fingerprints, max_distance + 1, bucket_size).mapInPandas(
        verify_candidates, "a long, b long"
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document``, ``fingerprint`` and ``leader``, the smallest document key in its group."""
    fingerprinted = checkpoint(_with_fingerprints(docs, shingle_words))
    nulls_last = F.struct(
        F.col("document.doc_id").isNull().alias("unnamed"), "document"
    )
    agg_exprs = [F.min(nulls_last).alias("first"), F.count("*").alias("n_rows")]
    fingerprint_stats = checkpoint(fingerprinted.groupBy("fingerprint").agg(*agg_exprs))
    components = connected_components(
        find_near_duplicate_edges(fingerprint_stats.select("fingerprint"), max_distance)
    )
    duplicates = checkpoint(
        fingerprint_stats.join(
            components.selectExpr("node AS fingerprint", "component"),
            "fingerprint",
            "left",
        )
        .where("n_rows > 1 OR component IS NOT NULL")
        .selectExpr(
            "fingerprint", "first", "coalesce(component, fingerprint) AS component"
        )
    )
    representatives = duplicates.groupBy("component").agg(
        F.min("first")["document"].alias("leader")
    )
    lookup = join_materialized_lookup(
        duplicates, representatives, ["component"]
    ).select("fingerprint", "leader")
    return join_materialized_lookup(
        fingerprinted, lookup, ["fingerprint"], "left"
    ).withColumn("leader", F.coalesce("leader", "document"))


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest ID in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Null and blank texts have
    fingerprint zero and are matched like any other. ``component_id`` is null only if all IDs in the component are
    null. Duplicate rows get identical results. Every shingle counts towards the bitwise majority, and ties
    resolve to 0. Other columns are ignored, and empty input produces empty output.
    """
    assignments = _with_representatives(docs, shingle_words, max_distance)
    return assignments.select(
        "document.doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ID in each group, including all rows with the same ID and text."""
    duplicates = _with_representatives(docs, shingle_words, max_distance).where(
        "document != leader"
    )
    return select_documents(docs, duplicates, keep=False)
