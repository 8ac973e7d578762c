import math
import random
from collections import Counter
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tendertrace.llm.lm_scoring import (
    ClassModel,
    ClusteringConfig,
    Vocabulary,
    score_documents,
)
from tendertrace.llm.word_classes import END, RARE, best_classes
from tests.llm.made_up import tokenize_ascii, make_edge_case_documents, table

ROLES = ("who", "does", "what")
CLUSTERING = ClusteringConfig(n_classes=5, min_count=3, n_leading=18, n_passes=2)


def make_sentences(seed: int, n_rows: int) -> list[tuple]:
    """Generate texts from a synthetic grammar with role-prefixed words, plus occasional singleton words."""
    rng = random.Random(seed)

    def make_text() -> str:
        words = [
            f"{role}_{rng.choices(range(12), range(24, 12, -1))[0]}"
            for role in ROLES * rng.randint(1, 5)
        ]
        return " ".join(words + [f"once{rng.random()}"] * (rng.random() < 0.2))

    return [(doc_id, make_text()) for doc_id in range(n_rows)]


@pytest.fixture(scope="module")
def model(spark):
    docs = table(spark, make_sentences(1, 600))
    vocabulary = Vocabulary.of(docs, CLUSTERING)
    return ClassModel.fit(vocabulary, vocabulary.encode(docs, F.lit(False)), CLUSTERING)


def test_best_classes_maximizes_likelihood():
    rng = np.random.default_rng(1)
    tokens = rng.integers(0, 9, 400)
    classes = np.array([0, 1, 2, 3, 2, 3, 1, 2, 3])
    bigrams = np.zeros((9, 9))
    np.add.at(bigrams, (np.roll(tokens, 1), tokens), 1)

    def count_class_bigrams(assignments: np.ndarray) -> np.ndarray:
        return np.eye(4)[assignments].T @ bigrams @ np.eye(4)[assignments]

    def log_likelihood(word: int, target_class: int) -> float:
        assignments = np.where(np.arange(9) == word, target_class, classes)
        counts = count_class_bigrams(assignments)
        token_classes = assignments[tokens]
        return np.log(
            counts[np.roll(token_classes, 1), token_classes]
            / counts.sum(axis=0)[token_classes] ** 2
        ).sum()

    off_diagonal = bigrams - np.diag(bigrams.diagonal())
    predecessor_counts = off_diagonal.T @ np.eye(4)[classes]
    successor_counts = off_diagonal @ np.eye(4)[classes]
    actual = best_classes(
        count_class_bigrams(classes),
        classes,
        predecessor_counts,
        successor_counts,
        bigrams.diagonal(),
    )
    assert list(actual[2:]) == [
        max((1, 2, 3), key=lambda class_id: log_likelihood(word, class_id))
        for word in range(2, 9)
    ]


def test_exchange_clustering_assigns_one_class_per_role(model):
    assignments = zip(model.vocabulary.lexicon.to_pylist()[2:], model.classes[2:])
    role_classes = {(word.split("_")[0], class_id) for word, class_id in assignments}
    assert (
        len(model.classes) == 38
        and len(role_classes) == len({class_id for _, class_id in role_classes}) == 3
    )


def test_out_of_lexicon_words_are_clustered_by_role(spark, model):
    docs = table(spark, make_sentences(1, 600))
    clustering = replace(CLUSTERING, lexicon_size=20)
    vocabulary = Vocabulary.of(docs, clustering)
    small_model = ClassModel.fit(
        vocabulary, vocabulary.encode(docs, F.lit(False)), clustering
    )
    assert (
        len(vocabulary.lexicon) == 22
        and (small_model.class_bigrams == model.class_bigrams).all()
    )
    actual = dict(
        [
            *zip(vocabulary.lexicon.to_pylist(), small_model.classes),
            *small_model.spelled_classes.collect(),
        ]
    )
    assert actual == dict(zip(model.vocabulary.lexicon.to_pylist(), model.classes))
    held_out_df = table(spark, make_sentences(2, 30))
    scores = [
        sorted(lm.score(lm.vocabulary.encode(held_out_df, F.lit(True))).collect())
        for lm in (small_model, model)
    ]
    assert [row.score for row in scores[0]] == pytest.approx(
        [row.score for row in scores[1]]
    )


@pytest.mark.parametrize("lexicon_size, n_passes", [(3, 1), (25, 3)])
def test_scores_are_independent_of_lexicon_size(
    spark, eager_slicing, lexicon_size, n_passes
):
    rng = random.Random(3)
    # Synthetic texts with Zipf-distributed words, some of which appear twice in a row.
    samples = (
        rng.choices(
            range(400), [1 / rank for rank in range(1, 401)], k=rng.randrange(25)
        )
        for _ in range(300)
    )
    docs = table(
        spark,
        enumerate(
            "".join(f"w{word} " * rng.choice([1, 1, 1, 2]) for word in sample)
            for sample in samples
        ),
    )
    full_lexicon_config = ClusteringConfig(
        n_classes=7, min_count=3, n_leading=12, n_passes=n_passes
    )
    actual, expected = (
        {
            row.doc_id: row.score
            for row in score_documents(
                docs, F.col("doc_id") % 7 == 2, clustering
            ).collect()
        }
        for clustering in (
            replace(full_lexicon_config, lexicon_size=lexicon_size),
            full_lexicon_config,
        )
    )
    assert len(actual) == 300 and actual == pytest.approx(expected)


def test_scores_are_class_transitions_times_word_emissions(spark, model, eager_slicing):
    class_by_word = dict(zip(model.vocabulary.lexicon.to_pylist(), model.classes))
    training_texts = [["", *text.split(), ""] for _, text in make_sentences(1, 600)]
    word_counts = Counter(word for text in training_texts for word in text[1:])
    transition_counts = Counter(
        (class_by_word.get(a, RARE), class_by_word.get(b, RARE))
        for text in training_texts
        for a, b in pairwise(text)
    )
    class_counts = Counter({RARE: 1 + sum(n == 1 for n in word_counts.values())})
    class_counts.update(
        class_by_word.get(word, RARE) for word in word_counts.elements()
    )

    def bigram_probability(previous_word: str, word: str) -> float:
        source = class_by_word.get(previous_word, RARE)
        target = class_by_word.get(word, RARE)
        n_outgoing = sum(
            n for (start, _), n in transition_counts.items() if start == source
        )
        transition = (
            transition_counts[source, target]
            + 50 * class_counts[target] / class_counts.total()
        ) / (n_outgoing + 50)
        return transition * max(word_counts[word], 1) / class_counts[target]

    rows = list(
        enumerate(text for _, text in make_sentences(1, 30) + make_sentences(2, 30))
    )
    results = model.score(
        model.vocabulary.encode(table(spark, rows), F.lit(True))
    ).collect()
    assert {row.doc_id: row.score for row in results} == pytest.approx(
        {
            doc_id: sum(
                math.log10(bigram_probability(*bigram))
                for bigram in pairwise(["", *text.split(), ""])
            )
            for doc_id, text in rows
        }
    )
    for previous_word in ("", "who_1", "unknown"):
        unseen_mass = model.unseen_count * bigram_probability(previous_word, "unknown")
        assert sum(
            bigram_probability(previous_word, word) for word in word_counts
        ) + unseen_mass == pytest.approx(1)
    assert model.class_counts[END] == 600


def test_word_order_affects_class_model_but_not_unigram_baseline(spark, model):
    docs = table(spark, [(1, "who_1 does_2 what_3"), (2, "what_3 does_2 who_1")])
    ordered_row, reversed_row = sorted(
        model.score(model.vocabulary.encode(docs, F.lit(True))).collect()
    )
    assert ordered_row.base_score == pytest.approx(reversed_row.base_score)
    assert reversed_row.score < ordered_row.base_score < ordered_row.score
    assert ordered_row.perplexity == pytest.approx(10 ** (-ordered_row.score / 4))


@pytest.mark.parametrize(
    "clustering",
    [ClusteringConfig(), ClusteringConfig(lexicon_size=30, min_count=1, n_leading=5)],
)
def test_counts_all_tokens_in_edge_case_rows_regardless_of_lexicon(
    odd_docs, clustering
):
    tokenized_docs = [
        (doc_id, [*tokenize_ascii(text), b""])
        for doc_id, text, *_ in make_edge_case_documents()
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if doc_id not in (5, 9)
        for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            doc_id in (5, 9),
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )
        for doc_id, tokens in tokenized_docs
        for base_score in [
            sum(math.log10((counts[token] + 1) / smoothed_total) for token in tokens)
        ]
    ]
    actual = score_documents(odd_docs, F.col("doc_id").isin(5, 9), clustering).collect()
    assert sorted((row[:6] for row in actual), key=repr) == [
        pytest.approx(row) for row in sorted(expected, key=repr)
    ]
    assert all(-math.inf < row.score < 0 for row in actual)


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    (row,) = score_documents(table(spark, [(1, "two words")]), F.lit(True)).collect()
    assert tuple(row) == pytest.approx(
        (1, True, 3, 0, 0, 0.0, 3 * math.log10(0.5), 2.0)
    )
    assert score_documents(no_docs, F.lit(False)).collect() == []
