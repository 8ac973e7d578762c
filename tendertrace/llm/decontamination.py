"""Find short benchmark items inside long documents: size-partitioned MinHash search, then exact containment.

An item's containment in a document is the fraction of its distinct word shingles that occur in the document.
Fixed-length Jaccard signatures cannot detect a short text in a much longer one, so signature length scales with size:

* Items are partitioned by shingle count, in powers of two. An item's signature is its bottom-k MinHash,
  with k chosen per partition to exceed the number of shingles that a match may be missing.
* A document's signature also consists of its lowest hashes: all those up to the maximum hash used by the
  partitions whose items are small enough to be contained in it. It therefore grows with the document.
* Pairs whose signatures share enough values are candidates, and are verified by comparing shingles as text.

A match cannot be missing an item's entire signature, so the search finds every pair that brute force finds.

An item with fewer words than the shingle width becomes a single shorter shingle. Documents are shingled at
exactly the widths that occur among the items.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tendertrace.llm.tables import (
    document_key,
    join_materialized_lookup,
    select_documents,
    with_bloom_filter_flag,
)
from tendertrace.llm.text import computed_once, shingles, terms
from tendertrace.operators.skew import join_counted, salted_join
from tendertrace.workspace import checkpoint, checkpoint_with_count

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8

# A candidate pair must share at least this many signature values, if the item has enough, so that a single
# boilerplate phrase does not produce a candidate.
_EXTRA_SIGNATURE_VALUES = 2
_COMMON_SHINGLE_THRESHOLD = 16
_ROUNDING_TOLERANCE = 1e-9


def _all_shingles(
    widths: Sequence[int], encode: Callable[[Column], Column] = lambda shingle: shingle
) -> Column:
    return computed_once(
        terms("text"),
        lambda tokens: F.concat(*(shingles(tokens, width, encode) for width in widths)),
    )


def _shingle_set(*widths: int) -> Column:
    return F.array_distinct(_all_shingles(widths))


def _get_shingle_widths(items: DataFrame) -> list[int]:
    """Return the distinct widths, in words, of the items' shingles."""
    width = F.size(F.split(F.get("item_shingles", 0), " "))
    return sorted(items.agg(F.collect_set(width)).first()[0])


def _min_shared_shingles(size: Column, min_containment: float) -> Column:
    """Return the minimum number of shingles that a document must share with an item of this size."""
    return F.ceil(size * min_containment - _ROUNDING_TOLERANCE)


def _build_signatures(items: DataFrame, min_containment: float) -> DataFrame:
    """Return one row per item and MinHash ``value``, with the number of values that a match must share.

    Shingles common to many items are ranked last. Otherwise they would pair all of those items with every
    document that contains them.
    """
    size = F.col("size")
    values = items.select(
        "item",
        F.size("item_shingles").alias("size"),
        F.explode("item_shingles").alias("value"),
    )
    values = values.withColumn("value", F.xxhash64("value"))
    common_hashes = (
        values.groupBy("value")
        .agg(F.count("*").alias("n_items"))
        .where(F.col("n_items") > _COMMON_SHINGLE_THRESHOLD)
    )
    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.asc_nulls_first("n_items"), "value")
    )

    partition = F.ceil(F.log2(size))
    max_size = F.pow(2, partition)
    k = F.least(
        size,
        max_size
        - _min_shared_shingles(max_size, min_containment)
        + _EXTRA_SIGNATURE_VALUES,
    ).cast("int")
    bottom_k = (
        join_materialized_lookup(values, common_hashes, ["value"], "left")
        .withColumn("rank", rank)
        .where(F.col("rank") <= k)
    )
    return bottom_k.select(
        "item",
        partition.alias("partition"),
        _min_shared_shingles(size, min_containment).alias("needed_shingles"),
        (k - size + _min_shared_shingles(size, min_containment)).alias("needed_values"),
        "value",
    )


def _find_candidate_pairs(
    docs: DataFrame, signatures: DataFrame, widths: Sequence[int]
) -> DataFrame:
    index, n_values = checkpoint_with_count(signatures)
    # Safe to collect: an array has fewer than 2 ** 31 elements, so there are at most 32 size partitions.
    partitions = (
        index.groupBy("partition")
        .agg(F.min("needed_shingles"), F.max("value"))
        .collect()
    )
    upper_bounds = [
        F.when(F.size("hashes") >= min_shingles, max_hash)
        for _, min_shingles, max_hash in partitions
    ]
    hashes = _all_shingles(widths, F.xxhash64)
    doc_hashes = (
        docs.select(document_key().alias("document"), hashes.alias("hashes"))
        .withColumn("ceiling", F.array_max(F.array(*upper_bounds).cast("array<long>")))
        .select("document", "ceiling", F.explode_outer("hashes").alias("value"))
        .where("value <= ceiling")
    )
    bloom_hits = checkpoint(
        with_bloom_filter_flag(doc_hashes, index, ["value"])
        .where("passes")
        .select("document", "value")
        .distinct()
    )
    hashes_by_pair = join_counted(
        bloom_hits, index, n_values, ["value"], "inner"
    ).groupBy("document", "item", "needed_values")
    return (
        hashes_by_pair.count()
        .where("count >= needed_values")
        .select("document", "item")
    )


def _count_shared_shingles(
    docs: DataFrame, items: DataFrame, pairs: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the item's ``n_shingles`` and the exact number of shared shingles for each candidate pair.

    Document shingles are Bloom-filtered map-side, so only those that may occur in an item are shuffled.
    """
    items_with_size = items.select(
        "item",
        F.size("item_shingles").cast("long").alias("n_shingles"),
        "item_shingles",
    )
    item_shingles = items_with_size.withColumn(
        "shingle", F.explode("item_shingles")
    ).drop("item_shingles")
    candidate_docs = select_documents(docs.select("doc_id", "text"), pairs, keep=True)
    doc_shingles = candidate_docs.select(
        document_key().alias("document"), "text"
    ).select("document", F.explode(_shingle_set(*widths)).alias("shingle"))
    bloom_hits = with_bloom_filter_flag(doc_shingles, item_shingles, ["shingle"]).where(
        "passes"
    )
    shared_shingles = salted_join(pairs, item_shingles, ["item"]).join(
        bloom_hits, ["document", "shingle"], "left_semi"
    )
    return shared_shingles.groupBy("document", "item", "n_shingles").agg(
        F.count("*").alias("n_shared")
    )


def _find_matches(
    docs: DataFrame, items: DataFrame, shingle_words: int, min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    items = items.select("item_id", "text").distinct()
    items = items.select(
        document_key("item_id").alias("item"),
        _shingle_set(shingle_words).alias("item_shingles"),
    )
    items = checkpoint(items).where(F.size("item_shingles") > 0)
    widths = _get_shingle_widths(items) or [shingle_words]
    pairs = checkpoint(
        _find_candidate_pairs(docs, _build_signatures(items, min_containment), widths)
    )
    overlap_counts = _count_shared_shingles(docs, items, pairs, widths)
    return overlap_counts.where(
        F.col("n_shared") >= _min_shared_shingles(F.col("n_shingles"), min_containment)
    )


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document-item match: ``doc_id``, ``item_id``, ``n_shingles``, ``n_shared``, ``containment``.

    ``items`` has ``item_id`` and ``text``. Case, punctuation and whitespace are ignored, and ``min_containment``
    is inclusive. A text without words matches nothing. An item shorter than a shingle matches wherever all its
    words appear consecutively. Duplicate rows in either input count once, and null ids are reported as null.
    Documents are searched in full. Other columns are ignored, and the result is empty if either input is empty.
    """
    return _find_matches(docs, items, shingle_words, min_containment).selectExpr(
        "document.doc_id",
        "item.item_id",
        "n_shingles",
        "n_shared",
        "n_shared / n_shingles AS containment",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return the rows of ``docs``, including duplicates, in which ``find_contamination`` finds no item."""
    return select_documents(
        docs, _find_matches(docs, items, shingle_words, min_containment), keep=False
    )
