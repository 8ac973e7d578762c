import random

import numpy as np
import pytest

from tendertrace.llm.ragged import RaggedArray
from tendertrace.llm.toxicity import (
    FactorizationMachine,
    TrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.made_up import prose, random_words, table, with_clashing_columns

LABELS_SCHEMA = "doc_id long, toxic int"
FILLER_WORDS = random_words(random.Random(0), 200)


def fit_model(
    spark, examples: list[tuple[str, int]], config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    docs = table(spark, [(doc_id, text) for doc_id, (text, _) in enumerate(examples)])
    labels = table(
        spark,
        [(doc_id, label) for doc_id, (_, label) in enumerate(examples)],
        LABELS_SCHEMA,
    )
    return fit_toxicity_model(docs, labels, config)


def predict_labels(spark, model: FactorizationMachine, texts: list[str]) -> list[int]:
    return [
        row.predicted
        for row in sorted(
            score_toxicity(table(spark, enumerate(texts)), model).collect()
        )
    ]


def make_labelled_comments(seed: int, n_rows: int) -> list[tuple[str, int]]:
    """Generate synthetic comments whose label depends on a word pair, so no single word predicts toxicity."""
    rng = random.Random(seed)
    label_by_pair = {
        "rotten gnomes": 1,
        "rotten apples": 0,
        "little apples": 1,
        "little gnomes": 0,
    }
    return [
        (" ".join([pair, *rng.sample(FILLER_WORDS, 6)]), label_by_pair[pair])
        for pair in rng.choices(list(label_by_pair), k=n_rows)
    ]


@pytest.fixture
def small_machine():
    rng = np.random.default_rng(1)
    return FactorizationMachine(
        8, np.arange(5), rng.normal(size=1), rng.normal(size=5), rng.normal(size=(5, 3))
    )


def test_linear_time_interaction_term_matches_pairwise_sum(small_machine):
    terms = [0, 2, 3, 4]
    pairwise_sum = sum(
        small_machine.factors[a] @ small_machine.factors[b]
        for a in terms
        for b in terms
        if a < b
    )
    logits = small_machine.bias + [
        0,
        small_machine.weights[terms].sum() + pairwise_sum / 4,
    ]
    actual = small_machine.probabilities(RaggedArray(np.array(terms), np.array([0, 4])))
    np.testing.assert_allclose(actual, 1 / (1 + np.exp(-logits)))


def test_gradients_match_finite_differences(small_machine):
    features = RaggedArray(np.array([0, 1, 2, 1, 3, 4]), np.array([3, 0, 3]))
    labels = np.array([1, 0, 0])

    def compute_log_loss() -> float:
        return -np.log(
            np.abs(1 - labels - small_machine.probabilities(features))
        ).mean()

    parameters = (small_machine.bias, small_machine.weights, small_machine.factors)
    for parameter, gradient in zip(
        parameters, small_machine.gradients(features, labels)
    ):
        baseline_loss = compute_log_loss()
        parameter.flat[-1] += 1e-7
        assert (compute_log_loss() - baseline_loss) / 1e-7 == pytest.approx(
            gradient.flat[-1], abs=1e-5
        )


@pytest.mark.parametrize(
    "factor_penalty, least, most",
    [(2.0, 0.97, 1.0), (1e9, 0.3, 0.7)],
    ids=["pairs", "linear"],
)
def test_learns_pairwise_interactions_that_linear_model_misses(
    spark, factor_penalty, least, most
):
    model = fit_model(
        spark,
        make_labelled_comments(1, 800),
        TrainingConfig(factor_penalty=factor_penalty),
    )
    texts, labels = zip(*make_labelled_comments(2, 300))
    assert (
        least <= np.mean(np.equal(predict_labels(spark, model, texts), labels)) <= most
    )


def test_model_trained_on_sample_detects_insult_at_end_of_long_text(spark):
    # "Blockhead" is a placeholder for an insult.
    rng = random.Random(3)
    examples = [
        (" ".join(rng.sample(FILLER_WORDS, 20)) + " blockhead" * toxic, toxic)
        for toxic in [0, 0, 0, 1] * 300
    ]
    model = fit_model(spark, examples, TrainingConfig(max_examples=100))
    long_text = prose(rng, 60_000)
    assert predict_labels(
        spark, model, [long_text, long_text + " BLOCKHEAD!", "", None]
    ) == [0, 1, 0, 0]


def test_toxic_word_pair_is_flagged_when_adjacent_but_not_when_distant(spark):
    rng = random.Random(4)
    label_by_phrase = {"rotten gnomes": 1, "rotten": 0, "gnomes": 0, "": 0}
    model = fit_model(
        spark,
        [
            (" ".join([phrase, *rng.sample(FILLER_WORDS, 20)]), label_by_phrase[phrase])
            for phrase in list(label_by_phrase) * 150
        ],
    )
    # Place the pair at each offset around the boundary between the first two passages.
    adjacent_pair_texts = [
        " ".join([*["so"] * offset, "rotten gnomes", *["so"] * (2046 - offset)])
        for offset in range(1020, 1028)
    ]
    distant_pair_text = " ".join(["rotten", *["so"] * 5000, "gnomes"])
    assert predict_labels(spark, model, [*adjacent_pair_texts, distant_pair_text]) == [
        1
    ] * len(adjacent_pair_texts) + [0]


def test_passages_cover_each_text_and_deduplicate_terms():
    passages, first_passage_indices = RaggedArray(
        np.array([5, 5, 4, 3, 2, 1, 0, 9]), np.array([7, 0, 1])
    ).parts(most=3, overlap=1)
    terms = passages.distinct()
    assert [list(passage) for passage in np.split(terms.values, terms.starts[1:])] == [
        [4, 5],
        [2, 3, 4],
        [0, 1, 2],
        [],
        [9],
    ]
    assert list(first_passage_indices) == [0, 3, 4]


def test_handles_edge_case_documents_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (5, 0),
        (6, None),
        (7, 1),
        (7, 1),
        (8, 0),
        (9, 0),
        (9, 1),
        (None, 1),
        (99, 1),
        (4, 7),
    ]
    model = fit_toxicity_model(
        odd_docs, with_clashing_columns(table(spark, label_rows, LABELS_SCHEMA))
    )
    scores = score_toxicity(odd_docs, model).collect()
    assert len(scores) == odd_docs.count()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in scores
    )
    assert [row.doc_id for row in scores if row.predicted] == [7, 7]
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_handles_empty_documents_or_labels(spark, odd_docs, no_docs):
    model = fit_toxicity_model(odd_docs, table(spark, [], LABELS_SCHEMA))
    assert [
        row.score for row in score_toxicity(odd_docs, model).collect()
    ] == pytest.approx([1 / 3] * odd_docs.count())
    assert (
        score_toxicity(
            no_docs, fit_toxicity_model(no_docs, table(spark, [(1, 1)], LABELS_SCHEMA))
        ).collect()
        == []
    )
