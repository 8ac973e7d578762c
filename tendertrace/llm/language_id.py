"""Identify languages with a string kernel and one-versus-rest kernel ridge regression.

The blended-spectrum presence kernel counts the character n-grams, up to a maximum length, that two texts
share, normalized so that self-similarity is 1. N-grams are hashed into a fixed number of buckets, so the
kernels for a batch of texts take one matrix product. The Nystrom approximation compares each text with
only a few landmark texts, which keeps the model size independent of the training data.

A book would saturate the buckets, as would an article in a script with thousands of characters. Long texts
are therefore split into passages and their kernels averaged. This also weights the languages of a
multilingual text by their proportion, which binary presence features alone cannot capture.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import islice
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.tables import balanced_sample, limit_batch_bytes
from tendertrace.workspace import checkpoint

UNDETERMINED = "und"
MIN_SCORE = 0.5

_PASSAGES_PER_BATCH = 256
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Ridge targets are 0 and 1. At this scale, a margin of 0.5 over three other languages gives a score of 0.95.
_SCORE_SCALE = 8.0


def _normalize_text(text_col: str) -> Column:
    """Return the lowercased words, separated and padded by single spaces, or null if the text has no letters."""
    normalized = F.regexp_replace(
        F.concat(F.lit(" "), F.lower(text_col), F.lit(" ")), r"[^\p{L}\p{M}]+", " "
    )
    return F.when(F.col(text_col).rlike(r"\p{L}"), normalized)


@dataclass(frozen=True)
class CharNgramHasher:
    """Hashes n-grams of 1 to ``longest`` characters into ``2 ** slot_bits`` buckets."""

    longest: int = 4
    slot_bits: int = 14

    def passages(self, text: str | None) -> Iterator[str]:
        """Split text evenly into passages of at most about one n-gram per bucket, overlapping so no n-gram is lost."""
        if text:
            step = ceil(
                len(text) / ceil(len(text) * self.longest / (1 << self.slot_bits))
            )
            yield from (
                text[start : start + step + self.longest - 1]
                for start in range(0, len(text), step)
            )

    def presence(self, passages: Sequence[str]) -> np.ndarray:
        """Return a boolean matrix with one row per passage, marking the hash buckets of its n-grams."""
        features = np.zeros((len(passages), 1 << self.slot_bits), bool)
        for buckets, passage in zip(features, passages):
            code_points = np.frombuffer(passage.encode("utf-32-le"), np.uint32)
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            for offset in range(self.longest):
                hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
                buckets[(hashes >> (32 - self.slot_bits)).astype(np.intp)] = True
        return features

    def landmark(self, text: str) -> np.ndarray:
        """Return the presence vector of the passage with the most nonzero buckets."""
        return max(
            (self.presence([passage])[0] for passage in self.passages(text)),
            key=np.count_nonzero,
        )

    def kernels(self, texts: pd.Series, landmarks: np.ndarray) -> np.ndarray:
        """Compute the kernel matrix between texts and landmark presence vectors. Null texts get a row of zeros."""
        totals = np.zeros((len(texts), len(landmarks)))
        n_passages = np.zeros(len(texts))
        unit_landmarks = (landmarks / _norms(landmarks)).astype(np.float32).T
        indexed_passages = (
            (row, passage)
            for row, text in enumerate(texts)
            for passage in self.passages(text)
        )
        while batch := list(islice(indexed_passages, _PASSAGES_PER_BATCH)):
            text_indices, passages = zip(*batch)
            rows, starts, counts = np.unique(
                text_indices, return_index=True, return_counts=True
            )
            features = self.presence(passages)
            totals[rows] += np.add.reduceat(
                features.astype(np.float32) @ unit_landmarks / _norms(features), starts
            )
            n_passages[rows] += counts
        return totals / np.maximum(n_passages, 1)[:, None]


def _norms(features: np.ndarray) -> np.ndarray:
    return np.sqrt([max(np.count_nonzero(buckets), 1) for buckets in features]).astype(
        np.float32
    )[:, None]


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier holding landmark presence vectors and one ridge coefficient per landmark and language."""

    spectrum: CharNgramHasher
    languages: Sequence[str]
    landmarks: np.ndarray
    coefficients: np.ndarray

    def prediction(self, text_col: str = "text") -> Column:
        """Return a struct of ``lang_pred`` and ``score``, the highest softmax probability over the ridge outputs."""
        if not self.languages:
            return F.struct(
                F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
            )

        def predict(texts: pd.Series) -> pd.DataFrame:
            outputs = self.spectrum.kernels(texts, self.landmarks) @ self.coefficients
            scores = 1 / np.exp(
                _SCORE_SCALE * (outputs - outputs.max(axis=1, keepdims=True))
            ).sum(axis=1)
            labels = np.where(
                texts.notna(),
                np.array(self.languages, object)[outputs.argmax(axis=1)],
                UNDETERMINED,
            )
            return pd.DataFrame(
                {"lang_pred": labels, "score": np.where(texts.notna(), scores, 0.0)}
            )

        return F.pandas_udf(predict, "lang_pred string, score double")(
            _normalize_text(text_col)
        )


def _select_landmarks(
    examples_df: DataFrame, hasher: CharNgramHasher, n_landmarks: int
) -> np.ndarray:
    def pack_landmarks(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [np.packbits(hasher.landmark(text)).tobytes() for text in texts],
            dtype=object,
        )

    landmarks_df = (
        examples_df.orderBy("turn")
        .limit(n_landmarks)
        .select(F.pandas_udf(pack_landmarks, "binary")("letters"))
    )
    packed = b"".join(sorted({bytes(row[0]) for row in landmarks_df.collect()}))
    return (
        np.unpackbits(np.frombuffer(packed, np.uint8))
        .reshape(-1, 1 << hasher.slot_bits)
        .astype(bool)
    )


def _compute_normal_equations(
    examples_df: DataFrame,
    hasher: CharNgramHasher,
    landmarks: np.ndarray,
    languages: Sequence[str],
) -> list[np.ndarray]:
    """Compute K'K and K'Y for kernel matrix K and one-versus-rest targets Y from per-partition partial sums."""
    shape = (len(landmarks), len(landmarks) + len(languages))

    def compute_partial_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(shape)
        for batch in batches:
            kernels = hasher.kernels(batch.letters, landmarks)
            total += kernels.T @ np.hstack(
                [
                    kernels,
                    batch.label.to_numpy()[:, None] == np.array(languages, object),
                ]
            )
        nonzero_indices = np.flatnonzero(total)
        yield pd.DataFrame(
            {"cell": nonzero_indices, "part": total.flat[nonzero_indices]}
        )

    coalesced_df = examples_df.coalesce(
        examples_df.sparkSession.sparkContext.defaultParallelism
    )
    sums = (
        coalesced_df.mapInPandas(compute_partial_sums, "cell long, part double")
        .groupBy("cell")
        .sum("part")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[sums[0].to_numpy()] = sums[1].to_numpy()
    return np.hsplit(total, [len(landmarks)])


def fit_language_model(
    docs: DataFrame,
    max_examples: int = 20_000,
    n_landmarks: int = 256,
    reg_param: float = 0.01,
    hasher: CharNgramHasher = CharNgramHasher(),
) -> LanguageModel:
    """Train on ``text`` and ``lang`` from a language-balanced sample of up to roughly ``max_examples`` rows.

    Duplicate texts count once, and rows with a null ``lang`` or no letters are dropped. If no rows remain, the model
    always predicts ``und``. Landmarks are sampled evenly across languages; allow about 12 per language.
    """
    limit_batch_bytes(docs.sparkSession)
    labelled_df = docs.where("lang IS NOT NULL").selectExpr("text", "lang AS label")
    sample_df = balanced_sample(labelled_df, ["text"], max_examples).distinct()
    examples_df = checkpoint(
        sample_df.select("label", "turn", _normalize_text("text").alias("letters"))
    ).dropna()
    languages = sorted(
        row.label for row in examples_df.select("label").distinct().collect()
    )
    landmarks = _select_landmarks(examples_df, hasher, n_landmarks)
    if not languages:
        return LanguageModel(hasher, languages, landmarks, np.empty((0, 0)))
    gram, correlations = _compute_normal_equations(
        examples_df, hasher, landmarks, languages
    )
    unit_landmarks = landmarks / _norms(landmarks)
    coefficients = np.linalg.lstsq(
        gram + reg_param * (unit_landmarks @ unit_landmarks.T),
        correlations,
        rcond=1e-10,
    )[0]
    return LanguageModel(hasher, languages, landmarks, coefficients)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for every row, including duplicates.

    The full text is scored. Null texts and texts without letters get ``und`` with score 0. Ties go to the language
    that sorts first. Null ids are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    limit_batch_bytes(docs.sparkSession)
    return docs.select("doc_id", model.prediction().alias("prediction")).select(
        "doc_id", "prediction.*"
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` (default: all model languages) with at least ``min_score``."""
    limit_batch_bytes(docs.sparkSession)
    predictions_df = docs.select(
        F.struct("*").alias("row"), model.prediction().alias("prediction")
    )
    is_target_language = F.col("prediction.lang_pred").isin(
        *(model.languages if languages is None else languages)
    )
    return predictions_df.where(
        is_target_language & (F.col("prediction.score") >= min_score)
    ).select("row.*")
