"""Helpers to key, sample and filter documents while avoiding shuffles of the text column."""

import json
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.operators.skew import fits_broadcast, join_counted, salted_join
from tendertrace.workspace import checkpoint_with_count

BLOOM_FILTER_BITS = 1 << 28

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def limit_batch_bytes(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes unless already configured. A row limit alone does not bound memory use."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def document_key(id_column: str = "doc_id") -> Column:
    """Build a compact, non-null join key that distinguishes different texts with the same id."""
    return F.struct(id_column, F.xxhash64("text").alias("text_hash"))


def uniform(*cols: Column | str) -> Column:
    """Hash the columns to a deterministic pseudo-random number in the open interval (0, 1)."""
    return (F.shiftrightunsigned(F.xxhash64(*cols), 12) + 0.5) / float(1 << 52)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. Null ids match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def nested_literal(value: Sequence | Mapping, data_type: str) -> Column:
    """Encode a nested Python value as a single literal, regardless of its size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame from literal rows without requiring Python workers on the executors."""
    return spark.range(1, numPartitions=1).select(
        F.inline(nested_literal(rows, f"array<struct<{schema}>>"))
    )


def join_materialized_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Materialize and count a narrow lookup table, then use a broadcast join if it is small or salt skewed keys."""
    return join_counted(df, *checkpoint_with_count(lookup), keys, how)


def with_bloom_filter_flag(
    df: DataFrame,
    members_df: DataFrame,
    keys: Sequence[str],
    n_bits: int = BLOOM_FILTER_BITS,
) -> DataFrame:
    """Add a ``passes`` flag that is true for all rows whose keys are in ``members_df``, plus a few false positives.

    The Bloom filter is broadcast as a bit set of at most ``n_bits / 64`` rows regardless of the member count,
    so ``df`` is never shuffled. The false positive rate is at most the member count divided by ``n_bits``.
    """
    bit_index = F.pmod(F.xxhash64(*keys), F.lit(n_bits))
    word_index = F.shiftright(bit_index, 6)
    bit_offset = (bit_index % 64).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit_offset)
    bit_set_df = members_df.groupBy(word_index.alias("sieve_word")).agg(
        F.bit_or(mask).alias("sieve_bits")
    )
    joined_df = df.join(
        F.broadcast(bit_set_df), word_index == F.col("sieve_word"), "left"
    )
    return joined_df.withColumn(
        "passes", F.getbit("sieve_bits", bit_offset).eqNullSafe(1)
    ).drop(*bit_set_df.columns)


def select_documents(docs: DataFrame, keys_df: DataFrame, keep: bool) -> DataFrame:
    """Keep or drop the documents whose ``document_key`` is in the ``document`` column of ``keys_df``.

    If there are too many keys to broadcast, only the documents that pass a Bloom filter are shuffled for the join.
    """
    keys_df, n_keys = checkpoint_with_count(keys_df.select("document").distinct())
    keyed_docs_df = docs.select(
        document_key().alias("document"), F.struct("*").alias("row")
    )
    how = "left_semi" if keep else "left_anti"
    if fits_broadcast(n_keys):
        return keyed_docs_df.join(F.broadcast(keys_df), "document", how).select("row.*")
    flagged_df = with_bloom_filter_flag(keyed_docs_df, keys_df, ["document"])
    joined_df = salted_join(flagged_df.where("passes"), keys_df, ["document"], how)
    return (
        joined_df if keep else joined_df.union(flagged_df.where("NOT passes"))
    ).select("row.*")


def balanced_sample(
    examples_df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Draw a stratified sample of up to roughly ``n_rows`` rows by key hash, with an equal quota per ``label``.

    The added ``turn`` column approximates a row's rank within its label, so sorting by it interleaves the labels.
    """
    label_counts_df, n_labels = checkpoint_with_count(
        examples_df.groupBy("label").agg(F.count("*").alias("n_examples"))
    )
    with_counts_df = join_counted(
        examples_df, label_counts_df, n_labels, ["label"], "inner"
    )
    ranked_df = with_counts_df.withColumn(
        "turn", uniform(*keys) * F.col("n_examples")
    ).drop("n_examples")
    return ranked_df.where(F.col("turn") * n_labels < n_rows)
