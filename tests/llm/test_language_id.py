import random

import numpy as np
import pandas as pd
import pytest

from tendertrace.llm.language_id import (
    CharNgramHasher,
    fit_language_model,
    identify_languages,
    filter_by_language,
)
from tests.comparing import collect_sorted_rows
from tests.llm.made_up import sorted_rows, prose, table

# Synthetic languages. The first two share an alphabet and differ only in character order.
SYLLABLES = {
    "up": ["abc", "cde", "efa"],
    "down": ["cba", "edc", "afe"],
    "far": ["жук", "мир", "да"],
}


def make_sentence(rng: random.Random, language: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def corpus(seed: int, n_rows: int) -> list[tuple]:
    rng = random.Random(seed)
    languages = rng.choices(list(SYLLABLES), [20, 3, 1], k=n_rows)
    return [
        (doc_id, make_sentence(rng, lang, rng.randint(1, 30)), lang)
        for doc_id, lang in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        table(spark, corpus(1, 900)), max_examples=150, n_landmarks=30
    )


def test_kernel_equals_normalized_shared_ngram_count():
    texts = ["banana bread", "bandana", "ñ😀", "a"]
    hasher = CharNgramHasher(longest=3, slot_bits=20)
    ngram_sets = [
        {
            text[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(text) - n + 1)
        }
        for text in texts
    ]
    expected = [
        [len(a & b) / (len(a) * len(b)) ** 0.5 for b in ngram_sets] for a in ngram_sets
    ]
    np.testing.assert_allclose(
        hasher.kernels(pd.Series(texts), hasher.presence(texts)), expected, rtol=1e-5
    )


@pytest.mark.parametrize("n_chars", [1, 63, 64, 65, 129, 5000])
def test_passages_preserve_all_ngrams(n_chars):
    def extract_ngrams(text: str) -> set[str]:
        return {
            text[start : start + n] for n in (1, 2, 3, 4) for start in range(len(text))
        }

    text = prose(random.Random(6), n_chars)[:n_chars]
    passages = list(CharNgramHasher(longest=4, slot_bits=8).passages(text))
    assert (
        set().union(*map(extract_ngrams, passages)) == extract_ngrams(text)
        and max(map(len, passages)) <= 64 + 3
    )


def test_long_text_kernel_is_mean_over_passages_regardless_of_batching():
    rng = random.Random(7)
    hasher = CharNgramHasher(slot_bits=8)
    texts = [prose(rng, n_words) for n_words in (3, 6000, 40)]
    landmarks = hasher.presence(["abc def", "ghi"])
    means = [hasher.kernels(pd.Series([text]), landmarks)[0] for text in texts]
    features = hasher.presence(list(hasher.passages(texts[1]))).astype(float)
    means[1] = (
        features
        @ landmarks.T
        / np.sqrt(np.outer(features.sum(axis=1), landmarks.sum(axis=1)))
    ).mean(axis=0)
    np.testing.assert_allclose(
        hasher.kernels(pd.Series([*texts, None]), landmarks),
        [*means, [0, 0]],
        rtol=1e-4,
    )


def test_identifies_held_out_texts_without_using_labels(spark, model):
    rows = corpus(2, 400)
    predictions_df = identify_languages(
        table(spark, [(doc_id, text, "up") for doc_id, text, _ in rows]), model
    )
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred")
    ) == sorted_rows((doc_id, lang) for doc_id, _, lang in rows)
    assert len(model.landmarks) <= 30


def test_long_text_is_not_truncated(spark, model):
    text = "1 " * 1_000_000 + make_sentence(random.Random(3), "far", 20).upper()
    assert (
        identify_languages(table(spark, [(1, text)]), model).first().lang_pred == "far"
    )


def test_identifies_long_texts_with_large_character_sets(spark):
    rng = random.Random(4)
    first_code_points = {"han": 0x4E00, "hangul": 0xAC00}

    def make_text(language: str, n_chars: int) -> str:
        """Generate synthetic text by sampling characters of a real script from a Zipf distribution."""
        ranks = rng.choices(
            range(3000), [1 / rank for rank in range(1, 3001)], k=n_chars
        )
        return "".join(chr(first_code_points[language] + rank) for rank in ranks)

    model = fit_language_model(
        table(
            spark,
            [
                (0, make_text(lang, 60_000), lang)
                for lang in list(first_code_points) * 8
            ],
        )
    )
    rows = [
        (n_chars, make_text(lang, n_chars), lang)
        for lang in first_code_points
        for n_chars in (300, 30_000, 500_000)
    ]
    predictions_df = identify_languages(table(spark, rows), model).where("score > 0.9")
    assert collect_sorted_rows(
        predictions_df.select("doc_id", "lang_pred")
    ) == sorted_rows((doc_id, lang) for doc_id, _, lang in rows)


def test_predicts_dominant_language_of_mixed_text(spark, model):
    rng = random.Random(5)
    text = " ".join(
        [
            make_sentence(rng, "far", 60),
            make_sentence(rng, "down", 20_000),
            make_sentence(rng, "up", 60),
        ]
    )
    prediction = identify_languages(table(spark, [(1, text)]), model).first()
    assert prediction.lang_pred == "down" and prediction.score > 0.9


def test_filter_drops_non_alphabetic_texts_and_unknown_or_excluded_languages(
    spark, model
):
    docs = table(spark, enumerate([None, "", "42 ?", "νύχτα", "abccde efa", "жук мир"]))
    assert collect_sorted_rows(filter_by_language(docs, model).select("doc_id")) == [
        (4,),
        (5,),
    ]
    assert collect_sorted_rows(
        filter_by_language(docs, model, languages=["far"]).select("doc_id")
    ) == [(5,)]


def test_fits_and_predicts_on_edge_case_rows(odd_docs):
    model = fit_language_model(odd_docs)
    predictions = identify_languages(odd_docs, model).collect()
    assert model.languages == ["en", "fr"] and len(predictions) == odd_docs.count()
    assert {row.doc_id: row.score for row in predictions if row.lang_pred == "und"} == {
        1: 0,
        2: 0,
        3: 0,
        4: 0,
    }
    assert all(0 <= row.score <= 1 for row in predictions)
    assert filter_by_language(odd_docs, model).dtypes == odd_docs.dtypes


def test_breaks_ties_alphabetically(spark):
    docs = table(spark, [(1, "same", "xx"), (2, "same", "aa")])
    assert collect_sorted_rows(identify_languages(docs, fit_language_model(docs))) == [
        (1, "aa", 0.5),
        (2, "aa", 0.5),
    ]


def test_predicts_undetermined_without_training_data(odd_docs, no_docs, model):
    predictions_df = identify_languages(odd_docs, fit_language_model(no_docs))
    assert collect_sorted_rows(predictions_df.drop("doc_id").distinct()) == [
        ("und", 0.0)
    ]
    assert identify_languages(no_docs, model).collect() == []
