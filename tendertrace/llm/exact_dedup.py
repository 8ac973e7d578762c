"""Find exact duplicate texts in stages: length, then prefix hash, then full hash.

Most texts have a unique length and prefix, so they are never hashed in full. Each stage passes its
duplicate keys to the next as a bounded-size Bloom filter, which avoids shuffling texts for a join.
A false positive only costs an extra hash; the text is still reported as unique.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import quoted
from tendertrace.llm.tables import (
    BLOOM_FILTER_BITS,
    join_materialized_lookup,
    with_bloom_filter_flag,
)
from tendertrace.llm.text import or_empty
from tendertrace.workspace import checkpoint

PREFIX_CHARS = 128


def _find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).count().where("count > 1")


def hash_duplicate_candidates(
    docs: DataFrame,
    prefix_chars: int = PREFIX_CHARS,
    sieve_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Return each input ``row`` as a struct with its text's SHA-256 ``digest``, null if not a duplicate candidate."""
    text = or_empty("row.text")
    keyed_df = docs.select(F.struct("*").alias("row")).withColumns(
        {
            "length": F.octet_length(text),
            "prefix": F.xxhash64(F.substring(text, 1, prefix_chars)),
        }
    )
    keys_df = checkpoint(keyed_df.select("length", "prefix"))
    same_length_df = with_bloom_filter_flag(
        keys_df, _find_duplicate_keys(keys_df, ["length"]), ["length"], sieve_bits
    ).where("passes")
    duplicate_keys_df = checkpoint(
        _find_duplicate_keys(same_length_df, ["length", "prefix"])
    )
    flagged_df = with_bloom_filter_flag(
        keyed_df, duplicate_keys_df, ["length", "prefix"], sieve_bits
    )
    return flagged_df.select(
        "row",
        F.when(F.col("passes"), F.unhex(F.sha2(text, 256))).alias("digest"),
        "passes",
    )


def find_exact_duplicates(
    docs: DataFrame, carry: Sequence[str] = (), **hash_options: int
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns for every input row.

    Texts of any length must be byte-identical to match, with null treated as empty. Each group keeps its largest
    id; null ids rank last. Duplicate rows each count towards ``group_size`` and get the same result.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    projected_row = F.struct("row.doc_id", *(f"row.{quoted(name)}" for name in carry))
    flagged_df = checkpoint(
        hash_duplicate_candidates(docs, **hash_options).withColumn("row", projected_row)
    )
    candidates_df = flagged_df.where("passes")
    groups_df = candidates_df.groupBy("digest").agg(
        F.max("row.doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    unique_df = flagged_df.where("NOT passes").withColumns(
        {"keep_id": F.col("row.doc_id"), "group_size": F.lit(1)}
    )
    result_df = join_materialized_lookup(
        candidates_df, groups_df, ["digest"]
    ).unionByName(unique_df)
    is_kept = F.col("row.doc_id").eqNullSafe(F.col("keep_id")).alias("kept")
    return result_df.select(
        "row.doc_id",
        "keep_id",
        "group_size",
        is_kept,
        *(f"row.{quoted(name)}" for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame, **hash_options: int) -> DataFrame:
    """Deduplicate by text, returning one full copy of each row that ``find_exact_duplicates`` keeps.

    Only duplicate candidates are shuffled, after a map-side aggregation reduces each group to its top-ranked row.
    """
    flagged_df = hash_duplicate_candidates(docs, **hash_options)
    sort_key = F.struct(
        "row.doc_id",
        F.col("row.text").isNotNull(),
        F.to_json(F.col("row").dropFields("text")),
    )
    deduplicated_df = (
        flagged_df.where("passes")
        .groupBy("digest")
        .agg(F.max_by("row", sort_key).alias("row"))
    )
    return (
        flagged_df.where("NOT passes")
        .select("row")
        .union(deduplicated_df.select("row"))
        .select("row.*")
    )
