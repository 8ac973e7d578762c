"""Score toxicity with a factorization machine over hashed terms.

Each term has a linear weight and a short vector of latent factors, and each pair of terms contributes the
dot product of their factors. An insult combined with the mention of a group can therefore score higher than
the two separately, which a linear model cannot express. The pairwise sum is computed in linear time.

Linear weights are not normalized by text length. The interaction sum is divided by the number of
terms, since two terms are less likely to be related in a long text than in a short one.

A long text gets the maximum score of its passages. Scoring it as a whole could accumulate many weak
signals into a false positive, or dilute a toxic passage with benign text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.ragged import RaggedArray, summarize_lists
from tendertrace.llm.tables import balanced_sample, join_materialized_lookup
from tendertrace.llm.text import terms

HASH_BITS = 24
PASSAGE_TERMS = 1024

# Passages overlap so that two terms from the same sentence always co-occur in at least one passage.
_OVERLAP_TERMS = 64
_ROWS_PER_LABEL = 128
_INITIAL_FACTOR_SIZE = 0.05
# Damps early updates and updates to rare terms, which would otherwise take full-size steps.
_INITIAL_ADAGRAD_ACCUMULATOR = 1e-4


def hashed_terms(text: Column | str, hash_bits: int = HASH_BITS) -> Column:
    """Map each term of a text to its hash slot, preserving order."""
    return F.transform(
        terms(text), lambda term: F.pmod(F.hash(term), F.lit(1 << hash_bits))
    )


@dataclass(frozen=True)
class FactorizationMachine:
    """Model with a weight and a factor vector for each of the sorted hash ``slots``, and a one-element bias array."""

    hash_bits: int
    slots: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def known(self, texts: RaggedArray) -> RaggedArray:
        """Map each text's hash slots to model row indices, dropping out-of-vocabulary slots."""
        indices = np.searchsorted(self.slots, texts.values)
        return RaggedArray(indices, texts.lengths).where(
            np.append(self.slots, -1)[indices] == texts.values
        )

    def probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the positive-class probability of each text, given as model row indices."""
        factors = self.factors[texts.values]
        interactions = (
            (texts.sums(factors) ** 2).sum(axis=1)
            - texts.sums(np.einsum("ij,ij->i", factors, factors))
        ) / 2
        logits = (
            self.bias
            + texts.sums(self.weights[texts.values])
            + interactions / np.maximum(texts.lengths, 1)
        )
        return (1 + np.tanh(logits / 2)) / 2

    def gradients(self, texts: RaggedArray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradients of the mean log loss with respect to the bias, weights and factors."""
        errors = (self.probabilities(texts) - labels) / len(labels)
        text_indices = np.repeat(np.arange(len(labels)), texts.lengths)
        factors = self.factors[texts.values]
        other_factor_sums = texts.sums(factors)[text_indices] - factors
        interaction_errors = (errors / np.maximum(texts.lengths, 1))[text_indices]

        def sum_by_term(grads: np.ndarray) -> np.ndarray:
            return np.bincount(texts.values, grads, len(self.slots))

        factor_grads = np.column_stack(
            [
                sum_by_term(interaction_errors * factor_sum)
                for factor_sum in other_factor_sums.T
            ]
        )
        return [
            errors.sum(keepdims=True),
            sum_by_term(errors[text_indices]),
            factor_grads,
        ]


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for training with proximal AdaGrad on class-balanced minibatches.

    Training uses at most ``max_examples`` labelled texts, split evenly by label where possible, and keeps terms
    found in at least ``min_texts`` of them. Relative to the summed log loss, ``factor_penalty`` is an L2 penalty and
    ``weight_penalty`` an adaptive L1 penalty, which zeroes the weights of terms spuriously correlated with a label.
    """

    max_examples: int = 20_000
    min_texts: int = 2
    hash_bits: int = HASH_BITS
    n_factors: int = 4
    weight_penalty: float = 0.05
    factor_penalty: float = 2.0
    learning_rate: float = 0.5
    n_steps: int = 600
    seed: int = 0


def _compute_association_shortfall(
    texts: RaggedArray, labels: np.ndarray, n_terms: int
) -> np.ndarray:
    """Return the squared ratio of the largest G-statistic expected by chance to each term's G-statistic."""
    counts_by_label = np.bincount(
        2 * texts.values + np.repeat(labels, texts.lengths), minlength=2 * n_terms
    ).reshape(-1, 2)
    observed = (
        np.stack(
            [counts_by_label, np.bincount(labels, minlength=2) - counts_by_label],
            axis=1,
        )
        + 0.5
    )
    expected = (
        observed.sum(axis=1, keepdims=True)
        * observed.sum(axis=2, keepdims=True)
        / (len(labels) + 2)
    )
    g_statistic = 2 * (observed * np.log(observed / expected)).sum(axis=(1, 2))
    return (2 * np.log(n_terms + 1) / np.maximum(g_statistic, 0.1)) ** 2


def _fit(
    texts: RaggedArray, labels: np.ndarray, config: TrainingConfig
) -> FactorizationMachine:
    rng = np.random.default_rng(config.seed)
    slots, doc_freqs = np.unique(texts.values, return_counts=True)
    slots = slots[doc_freqs >= config.min_texts]
    bias = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 2)])
    factors = rng.normal(0, _INITIAL_FACTOR_SIZE, (len(slots), config.n_factors))
    model = FactorizationMachine(
        config.hash_bits, slots, bias, np.zeros(len(slots)), factors
    )
    if not len(labels):
        return model

    texts = model.known(texts)
    weight_penalties = config.weight_penalty * _compute_association_shortfall(
        texts, labels, len(slots)
    )
    parameters = [
        (model.bias, 0, 0),
        (model.weights, weight_penalties, 0),
        (factors, 0, config.factor_penalty),
    ]
    accumulators = [
        np.full(values.shape, _INITIAL_ADAGRAD_ACCUMULATOR)
        for values, _, _ in parameters
    ]
    indices_by_label = [np.flatnonzero(labels == label) for label in np.unique(labels)]
    rows_per_label = min(_ROWS_PER_LABEL, len(labels))
    for _ in range(config.n_steps):
        batch = np.concatenate(
            [
                np.resize(rng.permutation(indices), rows_per_label)
                for indices in indices_by_label
            ]
        )
        grads = model.gradients(texts.take(batch), labels[batch])
        for (values, l1, l2), accumulator, grad in zip(parameters, accumulators, grads):
            accumulator += grad**2
            step_size = config.learning_rate / np.sqrt(accumulator)
            values -= step_size * grad
            values -= np.clip(
                values, -step_size * l1 / len(labels), step_size * l1 / len(labels)
            )
            values /= 1 + step_size * l2 / len(labels)
    return model


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> FactorizationMachine:
    """Train on the documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Labels are sampled first, so only the sampled texts are tokenized. Null ids and null labels are ignored,
    and labels are deduplicated. With no training examples, every text scores 1/3.
    """
    valid_labels_df = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").selectExpr(
        "doc_id", "int(toxic) AS label"
    )
    matched_labels_df = valid_labels_df.distinct().join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sample_df = balanced_sample(matched_labels_df, ["doc_id"], config.max_examples)
    examples = (
        join_materialized_lookup(docs.select("doc_id", "text"), sample_df, ["doc_id"])
        .select(
            "turn",
            "label",
            F.array_distinct(hashed_terms("text", config.hash_bits)).alias("slots"),
        )
        .orderBy("turn", "label", "slots")
        .limit(config.max_examples)
        .toArrow()
    )
    return _fit(
        RaggedArray.of(examples["slots"].combine_chunks()),
        examples["label"].to_numpy(),
        config,
    )


def score_toxicity(
    docs: DataFrame, model: FactorizationMachine, passage_terms: int = PASSAGE_TERMS
) -> DataFrame:
    """Return ``doc_id``, a ``score`` in [0, 1] and ``predicted`` (1 if score >= 0.5) per row, including duplicates.

    Texts are never truncated. Each is split into passages of up to roughly ``passage_terms`` terms, and the
    maximum passage score is used. A null or empty text is scored from the bias alone.
    Null ids are preserved and other columns are ignored. Empty input produces empty output.
    """

    def compute_max_passage_score(texts: RaggedArray) -> list[np.ndarray]:
        passages, text_offsets = texts.parts(passage_terms, _OVERLAP_TERMS)
        return [
            np.maximum.reduceat(
                model.probabilities(model.known(passages.distinct())), text_offsets
            )
        ]

    hashed_df = docs.select(
        "doc_id", hashed_terms("text", model.hash_bits).alias("slots")
    )
    scored_df = summarize_lists(
        hashed_df, "slots", compute_max_passage_score, "score double"
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
