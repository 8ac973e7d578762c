import random
import re

import pytest

from tendertrace.llm import decontamination, queries
from tendertrace.llm.decontamination import drop_contaminated, find_contamination
from tests.comparing import assert_same_table, collect_sorted_rows, run_sql
from tests.llm.made_up import (
    sorted_rows,
    make_edge_case_documents,
    prose,
    random_words,
    table,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def shingle_set(text: str | None) -> set[tuple]:
    words = re.findall(r"\w+", (text or "").lower())
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, bool(words)))
    }


def brute_force_contamination(
    docs: list[tuple], items: list[tuple], min_containment: float
) -> list[tuple]:
    shingled_docs, shingled_items = (
        [(row_id, shingle_set(text)) for row_id, text in rows] for rows in (docs, items)
    )
    return sorted_rows(
        (doc_id, item_id, len(item), len(item & doc), len(item & doc) / len(item))
        for doc_id, doc in shingled_docs
        for item_id, item in shingled_items
        if item and len(item & doc) / len(item) >= min_containment
    )


@pytest.mark.parametrize("min_containment", [0.5, 0.8, 1.0])
def test_find_contamination_matches_brute_force(
    spark, without_broadcasts, min_containment
):
    rng = random.Random(1)
    items = list(
        enumerate(
            prose(rng, n_words)
            for n_words in (5, 6, 9, 14, 20, 21, 37, 70, 140, 600)
            for _ in range(2)
        )
    )
    texts = []
    for _, item in items * 12:
        words = item.split()
        excerpt = words[rng.randint(0, len(words) // 3) :]
        excerpt[rng.randrange(len(excerpt))] += rng.choice(["", "", "x"])
        prefix = random_words(rng, rng.choice([0, 10, 2000]))
        suffix = random_words(rng, rng.randrange(9))
        texts.append(" ".join(prefix + excerpt + suffix))
    docs = list(enumerate(texts))
    expected = brute_force_contamination(docs, items, min_containment)
    assert 10 < len(expected) < len(docs)
    assert (
        collect_sorted_rows(
            find_contamination(
                table(spark, docs),
                table(spark, items, ITEMS_SCHEMA),
                5,
                min_containment,
            )
        )
        == expected
    )


def test_ignores_case_and_punctuation_and_threshold_is_inclusive(spark):
    items = table(spark, [(1, "a b c d e f g h i")], ITEMS_SCHEMA)
    texts = [
        "So: A, B;\nC (d) e... F g h i!",
        "a b c d e f g h",
        "a b c d e f g",
        "i h g f e d c b a",
    ]
    docs = table(spark, enumerate(texts))
    assert collect_sorted_rows(
        find_contamination(docs, items).select("doc_id", "containment")
    ) == [(0, 1.0), (1, 0.8)]


def test_items_shorter_than_a_shingle_are_found_inside_longer_documents(
    spark, tmp_path
):
    item_texts = ["a", "b c", "d e f", "g h i j", "k l m n o p"]
    texts = [
        "A x x x x x x",
        "x x x B, c x x b c",
        "x x x x d e f",
        "x g h i j k l m n o p a",
        "x b c",
    ]
    near_misses = ["x aa c b x b x c", "d e x f g h i x h i j", "k l m n", "d e", None]
    docs = table(spark, enumerate(texts + near_misses))
    items = table(spark, enumerate(item_texts, 1), ITEMS_SCHEMA)
    docs.toPandas().to_parquet(tmp_path / "documents.parquet")
    items.toPandas().to_parquet(tmp_path / "benchmark.parquet")
    matches_df = find_contamination(docs, items)
    short_item_matches = [
        (doc_id, item_id, 1, 1, 1.0)
        for doc_id, item_id in [(0, 1), (1, 2), (2, 3), (3, 1), (3, 4), (4, 2)]
    ]
    assert collect_sorted_rows(matches_df) == sorted_rows(
        [*short_item_matches, (3, 5, 2, 2, 1.0)]
    )
    assert_same_table(
        matches_df,
        run_sql(queries.sql_definitions()["benchmark_contamination"], str(tmp_path)),
    )
    assert {row.text for row in drop_contaminated(docs, items).collect()} == set(
        near_misses
    )


def test_common_prompt_does_not_produce_shared_signatures(spark):
    rng = random.Random(2)
    prompt = "which of the following statements is true"
    items = list(
        enumerate([prompt, *(f"{prompt} {prose(rng, 12)}" for _ in range(100))])
    )
    shingled_df = table(spark, items, ITEMS_SCHEMA).select(
        "item_id", decontamination._shingle_set(5)
    )
    indexed_df = shingled_df.toDF("item", "item_shingles")
    assert (
        collect_sorted_rows(
            decontamination._build_signatures(indexed_df, 0.8)
            .groupBy("value")
            .count()
            .where("count > 1")
        )
        == []
    )
    docs = [(1, f"{prompt} nobody knows"), (2, items[7][1])]
    assert collect_sorted_rows(
        find_contamination(table(spark, docs), table(spark, items, ITEMS_SCHEMA))
    ) == brute_force_contamination(docs, items, 0.8)


@pytest.mark.parametrize("joins", ["spark", "without_broadcasts"])
def test_handles_edge_case_documents_and_items(spark, odd_docs, request, joins):
    request.getfixturevalue(joins)
    texts = {doc_id: text for doc_id, text, *_ in make_edge_case_documents()}
    suffix_item = (1, " ".join(texts[8].split()[-12:]))
    rows = [suffix_item] * 2 + [
        (2, texts[7]),
        (None, texts[5]),
        (3, None),
        (4, " ?"),
        (5, "one"),
        (6, "12"),
    ]
    items = with_clashing_columns(table(spark, rows, ITEMS_SCHEMA))
    matches_df = find_contamination(odd_docs, items).select("doc_id", "item_id")
    assert collect_sorted_rows(matches_df) == sorted_rows(
        [(8, 1), (7, 2), (5, None), (6, None), (None, None), (-10, 5), (4, 6)]
    )
    clean_df = drop_contaminated(odd_docs, items)
    assert clean_df.dtypes == odd_docs.dtypes
    assert collect_sorted_rows(clean_df.select("doc_id")) == sorted_rows(
        (doc_id,) for doc_id in (1, 2, 3, 9, 9, None)
    )


def test_handles_empty_documents_or_items(spark, odd_docs, no_docs):
    assert (
        find_contamination(
            no_docs, table(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    assert (
        drop_contaminated(odd_docs, table(spark, [], ITEMS_SCHEMA)).count()
        == odd_docs.count()
    )
