"""Train the paragraph classifier for license scanning: sparse logistic regression on word n-grams.

Examples come from a catalogue of license templates, augmented with word dropout so the model does not rely on
any single n-gram. The ``unknown`` class is trained on non-license sentences that use license vocabulary and on
sparse word samples from the notices themselves. Probabilities are then calibrated on held-out variants.
"""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from importlib.resources import files
from itertools import product

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.llm.tables import create_literal_df, uniform
from tendertrace.llm.text import computed_once, terms
from tendertrace.workspace import checkpoint

UNKNOWN = "unknown"

# N-grams made up entirely of English stop words carry no license signal and are excluded from the vocabulary.
_STOP_WORDS = "a an and are as at be by for from in is it of on or that the this to was with".split()
_N_VARIANTS, _N_HELD_OUT = 12, 3
_KEPT_IN_VARIANT, _KEPT_IN_SCATTER = 0.9, 0.2
# Calibration search grid: a scale factor for all logits and an offset for the unknown class logit.
_SCALES = (0.5, 0.7, 1.0, 1.4, 2.0, 2.8)
_OFFSETS = (-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0)


def built_in_catalogue() -> dict:
    """Load the catalogue of common software and content licenses. Use the same format for custom catalogues."""
    return json.loads(
        files(__package__)
        .joinpath("license_templates.json")
        .read_text(encoding="utf-8")
    )


def license_terms(text: Column | str) -> Column:
    """Tokenize text, normalizing the British spelling "licence" to "license"."""
    return terms(F.replace(F.lower(text), F.lit("licenc"), F.lit("licens")))


def word_ngrams(tokens: Column) -> Column:
    """Return word unigrams and bigrams. The last unigram appears twice."""

    def append_bigrams(words: Column) -> Column:
        return F.concat(
            words,
            F.transform(
                words,
                lambda word, index: F.concat_ws(" ", word, F.get(words, index + 1)),
            ),
        )

    return computed_once(tokens, append_bigrams)


def softmax_share(logits: Column, logit: Column) -> Column:
    """Return the softmax probability of the class with the given logit."""
    return 1 / F.aggregate(logits, F.lit(0.0), lambda acc, x: acc + F.exp(x - logit))


@dataclass(frozen=True)
class LicenseModel:
    """A calibrated classifier and its templates. Model size depends only on the catalogue.

    ``weights`` has one row per n-gram and one column per class, with ``unknown`` first. Each entry in
    ``templates`` has a ``family``, a ``license`` and the ``features`` of its text, as indices into ``ngrams``.
    ``fallbacks`` lists the families that apply only when no other is declared.
    """

    classes: Sequence[str]
    ngrams: Sequence[str]
    weights: Sequence[Sequence[float]]
    intercepts: Sequence[float]
    templates: Sequence[Mapping]
    fallbacks: Sequence[str]


def _get_passages(entry: Mapping) -> list[str]:
    return [
        *entry["passages"],
        *([f"SPDX-License-Identifier: {entry['id']}"] if entry["names"] else []),
    ]


def _build_examples(
    spark: SparkSession, catalogue: Mapping, classes: Sequence[str]
) -> DataFrame:
    """Build augmented examples with ``label``, ``variant`` and ``ngrams``. Variant 0 is the original text."""
    sentences = [{"label": 0, "text": text} for text in catalogue["look_alikes"]]
    for entry in catalogue["licenses"]:
        notices = [
            template.format(name)
            for template, name in product(catalogue["frames"], entry["names"])
        ]
        passages = _get_passages(entry) * (len(catalogue["frames"]) // 2)
        sentences += [
            {"label": classes.index(entry["family"]), "text": text}
            for text in notices + passages
        ]
    rows = [
        {"number": sentence_id, **sentence}
        for sentence_id, sentence in enumerate(sentences)
    ]
    variants_df = create_literal_df(
        spark, rows, "number int, label int, text string"
    ).withColumn("variant", F.explode(F.lit(list(range(_N_VARIANTS)))))

    def sample_tokens(fraction: Column) -> Column:
        return F.filter(
            license_terms("text"),
            lambda _, index: uniform("number", "variant", index) < fraction,
        )

    augmented_ngrams = word_ngrams(
        sample_tokens(F.when(F.col("variant") == 0, 1).otherwise(_KEPT_IN_VARIANT))
    )
    negatives_df = variants_df.select(
        F.lit(0), "variant", sample_tokens(F.lit(_KEPT_IN_SCATTER))
    )
    return (
        variants_df.select("label", "variant", augmented_ngrams.alias("ngrams"))
        .union(negatives_df)
        .coalesce(1)
    )


def _fit_calibration(held_out_df: DataFrame) -> tuple[float, float]:
    """Grid search for the scale and offset that minimize log loss on ``label`` and ``logits``."""
    grid_df = held_out_df.withColumn("scale", F.explode(F.lit(list(_SCALES))))
    grid_df = grid_df.withColumn("shift", F.explode(F.lit(list(_OFFSETS))))
    adjusted_logits = F.expr(
        "transform(logits, (logit, class) -> scale * logit + IF(class = 0, shift, 0))"
    )
    loss = computed_once(
        adjusted_logits,
        lambda logits: -F.log(softmax_share(logits, F.get(logits, "label"))),
    )
    losses_df = grid_df.groupBy("scale", "shift").agg(F.avg(loss).alias("loss"))
    return losses_df.orderBy("loss", "scale", "shift").first()[:2]


def _build_templates(
    spark: SparkSession, catalogue: Mapping, vocabulary: Sequence[str]
) -> list[dict]:
    rows = [
        {"family": entry["family"], "license": entry["id"], "text": text}
        for entry in catalogue["licenses"]
        for text in (*entry["names"], *_get_passages(entry))
    ]
    templates_df = create_literal_df(
        spark, rows, "family string, license string, text string"
    )
    ngram_to_index = {ngram: index for index, ngram in enumerate(vocabulary)}
    return [
        {
            "family": family,
            "license": license_id,
            "features": sorted(
                ngram_to_index[ngram] for ngram in ngram_to_index.keys() & ngrams
            ),
        }
        for family, license_id, ngrams in templates_df.withColumn(
            "text", word_ngrams(license_terms("text"))
        ).collect()
    ]


def fit_license_model(
    spark: SparkSession, catalogue: Mapping | None = None, reg_param: float = 1e-4
) -> LicenseModel:
    """Train and calibrate a license family classifier. Uses the built-in catalogue by default."""
    catalogue = catalogue or built_in_catalogue()
    classes = [UNKNOWN, *sorted({entry["family"] for entry in catalogue["licenses"]})]
    examples_df = checkpoint(_build_examples(spark, catalogue, classes))
    ngram_rows = (
        examples_df.where("variant = 0")
        .select(F.explode("ngrams"))
        .distinct()
        .collect()
    )
    vocabulary = sorted(
        ngram for (ngram,) in ngram_rows if not set(ngram.split()) <= set(_STOP_WORDS)
    )

    features_df = CountVectorizerModel.from_vocabulary(
        vocabulary, "ngrams", "features", binary=True
    ).transform(examples_df)
    is_held_out = F.col("variant") >= _N_VARIANTS - _N_HELD_OUT
    lr = LogisticRegression(
        family="multinomial", regParam=reg_param, standardization=False, maxIter=60
    )
    lr_model = lr.fit(features_df.where(~is_held_out))
    held_out_df = lr_model.transform(features_df.where(is_held_out))
    scale, offset = _fit_calibration(
        held_out_df.select("label", vector_to_array("rawPrediction").alias("logits"))
    )

    intercepts = scale * lr_model.interceptVector.toArray()
    intercepts[0] += offset
    weights = (scale * lr_model.coefficientMatrix.toArray().T).round(3)
    templates = _build_templates(spark, catalogue, vocabulary)
    fallbacks = catalogue.get("fallbacks", [])
    return LicenseModel(
        classes, vocabulary, weights.tolist(), intercepts.tolist(), templates, fallbacks
    )
