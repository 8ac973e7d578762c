from collections import defaultdict

import pytest

from tendertrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    hash_duplicate_candidates,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import sorted_rows, make_edge_case_documents, table

COMMON_PREFIX = "the same opening " * 20
SIMILAR_DOCUMENTS = list(
    enumerate(
        [
            "alone in its length",
            "abc",
            "abd",
            "ABC",
            COMMON_PREFIX + "x",
            COMMON_PREFIX + "y",
            COMMON_PREFIX + "y",
            "é",
            "é",
            "abc ",
        ]
    )
)


def brute_force_exact_duplicates(rows: list[tuple]) -> list[tuple]:
    ids_by_text = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_text[text or ""].append(doc_id)
    return sorted_rows(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids in ids_by_text.values()
        for keep_id in [
            max((doc_id for doc_id in ids if doc_id is not None), default=None)
        ]
        for doc_id in ids
    )


def test_duplicate_groups_match_brute_force_on_edge_cases(odd_docs):
    assert collect_sorted_rows(
        find_exact_duplicates(odd_docs)
    ) == brute_force_exact_duplicates(make_edge_case_documents())


@pytest.mark.parametrize("sieve_bits", [1, 1 << 28], ids=["saturated", "sparse"])
def test_only_identical_texts_match_regardless_of_prefilter_size(
    spark, without_broadcasts, sieve_bits
):
    assert collect_sorted_rows(
        find_exact_duplicates(table(spark, SIMILAR_DOCUMENTS), sieve_bits=sieve_bits)
    ) == brute_force_exact_duplicates(SIMILAR_DOCUMENTS)


def test_only_texts_that_share_length_and_prefix_are_hashed_in_full(spark):
    hashed_df = hash_duplicate_candidates(table(spark, SIMILAR_DOCUMENTS)).where(
        "digest IS NOT NULL"
    )
    assert collect_sorted_rows(hashed_df.select("row.doc_id")) == [(4,), (5,), (6,)]


def test_deduplication_keeps_one_full_row_per_text(odd_docs):
    deduplicated_df = drop_exact_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(deduplicated_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id in (2, 3, 4, 6, 7, 8, 9, 9, -10, None)
    )
    assert deduplicated_df.where("doc_id = 6").first().source == "b"


def test_skewed_duplicates_form_a_single_group(spark, without_broadcasts):
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 0, 'copy', string(id)) AS text"
    )
    groups_df = (
        find_exact_duplicates(docs)
        .where("group_size > 1")
        .groupBy("keep_id", "group_size")
        .count()
    )
    assert collect_sorted_rows(groups_df) == [(29_997, 10_000, 10_000)]


def test_empty_input_has_no_duplicates(no_docs):
    assert (
        find_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )
