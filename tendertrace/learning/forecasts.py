"""Forecast durations and variant risk with MLlib regression models.

Each job trains on the cases that start before a cutoff and holds out the later ones. It saves the model,
reloads it to score the holdout cases, and writes evaluation metrics next to it as ``metrics.json``.
"""

import json
import logging
import sys
from collections.abc import Sequence
from datetime import datetime

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import days_between
from tendertrace.learning.features import (
    ACTUAL_DAYS,
    CATEGORIES,
    TRAINING,
    build_event_examples,
    build_signing_examples,
    build_start_examples,
    centered_log_amount,
    with_feature_vector,
)
from tendertrace.operators.cases import START
from tendertrace.operators.quantiles import exact_quantiles
from tendertrace.operators.skew import salted_join
from tendertrace.procurement import TYPE
from tendertrace.sources import files
from tendertrace.workspace import checkpoint_with_condition_counts, run_concurrently

MODEL, METRICS = "model", "metrics.json"
PREDICTED_DAYS = "predicted_days"

_RIDGE_PENALTY = 0.01
# The label is ln(days + 30): the log makes effects multiplicative, and the offset keeps near-zero durations
# from dominating the fit.
_DAYS_OFFSET = 30

logger = logging.getLogger(__name__)


def save_metrics(spark: SparkSession, output_dir: str, metrics: dict) -> None:
    files.write_text(spark, f"{output_dir}/{METRICS}", json.dumps(metrics, indent=2))
    logger.info("%s: %s", output_dir, metrics)


def _fit_and_reload(
    estimator: Estimator, train_df: DataFrame, output_dir: str
) -> Model:
    path = f"{output_dir}/{MODEL}"
    files.require_replaceable(train_df.sparkSession, path, own=("data", "metadata"))
    model = estimator.fit(train_df)
    model.write().overwrite().save(path)
    return type(model).load(path)


def _forecast_days(
    examples: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[Column],
    output_dir: str,
) -> DataFrame:
    """Fit on ``actual_days`` and score the holdout set. Cases are weighted equally, regardless of example count."""
    spark = examples.sparkSession
    is_labeled_training = F.col(TRAINING) & F.isnotnull(ACTUAL_DAYS)
    examples, counts = checkpoint_with_condition_counts(
        examples, training=is_labeled_training
    )
    holdout_df = examples.where(~F.col(TRAINING))
    if not counts["training"]:
        return holdout_df.withColumn(PREDICTED_DAYS, F.lit(None).cast("double"))

    train_df = examples.where(is_labeled_training)
    cases = train_df.groupBy(CASE).agg(
        (1 / F.count("*")).alias("weight"), F.avg(ACTUAL_DAYS).alias("mean_days")
    )
    weighted_df = salted_join(train_df, cases, [CASE]).withColumn(
        "label", F.log(F.col(ACTUAL_DAYS) + _DAYS_OFFSET)
    )
    regression = GeneralizedLinearRegression(
        regParam=_RIDGE_PENALTY, weightCol="weight"
    )
    model, (baseline_days,) = run_concurrently(
        spark,
        [
            lambda: _fit_and_reload(
                regression,
                with_feature_vector(weighted_df, categorical_cols, numeric_cols),
                output_dir,
            ),
            lambda: exact_quantiles(
                cases.groupBy("mean_days").count(),
                [],
                "mean_days",
                "count",
                {"median": 0.5},
            ).first(),
        ],
    )

    # The upper bound only keeps the forecast finite if the exponential overflows.
    forecast = F.greatest(
        F.least(F.exp("prediction") - _DAYS_OFFSET, F.lit(sys.float_info.max)), F.lit(0)
    )
    holdout_df = model.transform(
        with_feature_vector(holdout_df, categorical_cols, numeric_cols)
    ).withColumn(PREDICTED_DAYS, forecast)
    predictions = {
        "model_error_days": F.col(PREDICTED_DAYS),
        "baseline_error_days": F.lit(baseline_days),
    }
    errors = holdout_df.groupBy(CASE).agg(
        *(
            F.avg(F.abs(prediction - F.col(ACTUAL_DAYS))).alias(name)
            for name, prediction in predictions.items()
        )
    )
    save_metrics(
        spark,
        output_dir,
        errors.agg(*(F.avg(name).alias(name) for name in predictions)).first().asDict(),
    )
    return holdout_df


def forecast_duration(log: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Predict the days from start to contract end for each holdout case, using features as of its start."""
    scored = _forecast_days(
        build_start_examples(log, cutoff),
        CATEGORIES,
        [centered_log_amount()],
        output_dir,
    )
    return scored.select(CASE, ACTUAL_DAYS, PREDICTED_DAYS)


def forecast_remaining_time(
    log: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Predict the remaining days at each holdout event before the contract end, using features as of that event."""
    in_progress = build_event_examples(log, cutoff).where(
        F.isnull(ACTUAL_DAYS) | (F.col(ACTUAL_DAYS) > 0)
    )
    examples = in_progress.drop("previous_event", "actual_next").withColumn(
        "event_of_type", F.concat_ws("/", EVENT, TYPE)
    )
    since_start = days_between(START, TIME)
    since_signing = days_between("signed", TIME)
    numeric_cols = [
        centered_log_amount(),
        F.log1p(since_start),
        F.log1p(since_signing),
        F.log1p(since_signing) ** 2,
        F.log("position"),
    ]
    scored = _forecast_days(
        examples, [*CATEGORIES, EVENT, "event_of_type"], numeric_cols, output_dir
    )
    return scored.select(CASE, EVENT, TIME, ACTUAL_DAYS, PREDICTED_DAYS)


def forecast_variant(log: DataFrame, cutoff: datetime, output_dir: str) -> DataFrame:
    """Predict the probability of a variant for each signed holdout case, using features as of signing."""
    is_holdout = ~F.col(TRAINING)
    had_variant = F.col("had_variant")
    examples, counts = checkpoint_with_condition_counts(
        build_signing_examples(log, cutoff),
        training=~is_holdout,
        positives=is_holdout & had_variant,
        negatives=is_holdout & ~had_variant,
    )
    if not counts["training"]:
        return examples.where(is_holdout).select(
            CASE, had_variant, F.lit(None).cast("double").alias("risk")
        )

    numeric_cols = [centered_log_amount(), F.log1p(days_between(START, "signed"))]
    examples = with_feature_vector(examples, CATEGORIES, numeric_cols).withColumn(
        "label", had_variant.cast("double")
    )
    regression = LogisticRegression(
        family="binomial", regParam=_RIDGE_PENALTY, tol=1e-4
    )
    model = _fit_and_reload(regression, examples.where(~is_holdout), output_dir)
    scored = model.transform(examples.where(is_holdout)).withColumn(
        "risk", vector_to_array("probability")[1]
    )
    has_both_classes = counts["positives"] and counts["negatives"]
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(scored)
        if has_both_classes
        else None
    )
    save_metrics(log.sparkSession, output_dir, {"area_under_roc": auc})
    return scored.select(CASE, had_variant, "risk")
