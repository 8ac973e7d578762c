"""Scan documents for licenses: classify every paragraph, then confirm the family against its templates.

The classifier is sparse, so paragraphs are reduced to in-vocabulary n-grams before any shuffle.
Paragraphs with none are treated as ``unknown`` and skipped. Everything runs as Spark SQL.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.llm.license_model import (
    UNKNOWN,
    LicenseModel,
    license_terms,
    softmax_share,
    word_ngrams,
)
from tendertrace.llm.tables import nested_literal, document_key

MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.8

# A blank line, or a line break after the end of a sentence. Other line breaks are treated as line wrapping.
_PARAGRAPH_BREAK = r"\n(?:[ \t\r]*\n|(?<=[.!?]\r?\n))"


def _classify_paragraphs(docs: DataFrame, model: LicenseModel) -> DataFrame:
    """Predict the most likely class for each paragraph with at least one in-vocabulary n-gram."""
    paragraphs_df = docs.select(document_key().alias("document"), "text").select(
        "document",
        F.posexplode(F.split("text", _PARAGRAPH_BREAK)).alias("paragraph", "passage"),
    )
    ngrams_df = paragraphs_df.select(
        "document",
        "paragraph",
        F.explode(word_ngrams(license_terms("passage"))).alias("ngram"),
    )
    vocabulary_df = docs.sparkSession.range(1).select(
        F.posexplode(nested_literal(model.ngrams, "array<string>"))
    )
    by_paragraph = ngrams_df.join(
        F.broadcast(vocabulary_df.toDF("feature", "ngram")), "ngram"
    ).groupBy("document", "paragraph")

    def add_weights(logits: Column, feature: Column) -> Column:
        weights = F.get(nested_literal(model.weights, "array<array<double>>"), feature)
        return F.zip_with(logits, weights, lambda logit, weight: logit + weight)

    return (
        by_paragraph.agg(F.sort_array(F.collect_set("feature")).alias("features"))
        .withColumn(
            "logits",
            F.aggregate("features", F.lit(list(model.intercepts)), add_weights),
        )
        .withColumn("highest", F.array_max("logits"))
        .withColumn(
            "family",
            F.element_at(
                F.lit(list(model.classes)),
                F.expr("int(array_position(logits, highest))"),
            ),
        )
        .withColumn("probability", softmax_share(F.col("logits"), F.col("highest")))
    )


def _closest_template(model: LicenseModel) -> Column:
    """Select the predicted family's template with the highest fraction of its n-grams matched; the longest wins ties."""

    def score_template(template: Column) -> Column:
        size = F.size(template["features"])
        similarity = F.try_divide(
            F.size(F.array_intersect(template["features"], "features")), size
        )
        match = F.struct(
            similarity.alias("similarity"),
            size.alias("size"),
            template["license"].alias("license"),
        )
        return F.when(template["family"] == F.col("family"), match)

    templates = nested_literal(
        model.templates,
        "array<struct<family string, license string, features array<int>>>",
    )
    return F.array_max(F.transform(templates, score_template))


def _find_license_matches(
    docs: DataFrame, model: LicenseModel, min_probability: float, min_similarity: float
) -> DataFrame:
    is_licensed = (F.col("family") != UNKNOWN) & (
        F.col("probability") >= min_probability
    )
    # Use a generator instead of a filter to avoid predicate pushdown, which would recompute the logits.
    matches = F.when(is_licensed, F.array(_closest_template(model)))
    matches_df = _classify_paragraphs(docs, model).select(
        "document", "paragraph", "family", "probability", F.inline(matches)
    )
    return matches_df.drop("size").withColumn(
        "confirmed", F.col("similarity") >= min_similarity
    )


def scan_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return one row per paragraph classified into a license family, for review.

    Columns are ``doc_id``, ``paragraph`` (zero-based), ``family``, its ``probability``, the closest template's
    ``similarity`` and ``license``, and whether that template ``confirmed`` the family. Duplicate rows count once.
    """
    return (
        _find_license_matches(docs, model, min_probability, min_similarity)
        .select("document.doc_id", "*")
        .drop("document")
    )


def scan_licenses(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the first declared license and all confirmed ``families`` for every row, including duplicates.

    Columns are ``doc_id``, ``family``, ``license``, ``probability``, ``similarity``, ``paragraph``, ``families`` and
    ``n_unconfirmed``, the number of paragraphs classified as a license that match no template. The first confirmed
    match wins, since license texts often mention other licenses later, but any grant overrides "All rights reserved".
    If no paragraph is confirmed (e.g. null or empty text), the family is ``unknown``, ``families``
    is empty and the other match columns are null. All paragraphs are scanned regardless of text length.
    Null ids are preserved. Other columns are ignored. Empty input returns an empty DataFrame.
    """
    confirmed_match = F.when(
        F.col("confirmed"),
        F.struct("family", "license", "probability", "similarity", "paragraph"),
    )
    sort_key = F.when(
        F.col("confirmed"),
        F.struct(~F.col("family").isin(*model.fallbacks), -F.col("paragraph")),
    )
    doc_licenses_df = (
        _find_license_matches(docs, model, min_probability, min_similarity)
        .groupBy("document")
        .agg(
            F.max_by(confirmed_match, sort_key).alias("best"),
            F.sort_array(F.collect_set(confirmed_match["family"])).alias("families"),
            F.count_if(~F.col("confirmed")).alias("n_unconfirmed"),
        )
    )
    result_df = docs.select(document_key().alias("document")).join(
        doc_licenses_df, "document", "left"
    )
    columns = [
        "document.doc_id",
        "best.*",
        "coalesce(families, array()) AS families",
        "n_unconfirmed",
    ]
    return result_df.selectExpr(*columns).fillna(
        {"family": UNKNOWN, "n_unconfirmed": 0}
    )
