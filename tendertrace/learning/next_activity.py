"""Predict a case's next activity with a frequency-based backoff model.

A context consists of the current activity, its bucketed position in the case, the previous activity and the
contract type. Prediction uses the longest context prefix with enough training examples, so a case longer than
any in the training set is not mistaken for a short case of the same type. The model is a lookup table.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.learning.features import END_OF_CASE, TRAINING, build_event_examples
from tendertrace.learning.forecasts import MODEL, save_metrics
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import TYPE
from tendertrace.sources.files import write_parquet
from tendertrace.workspace import checkpoint

MIN_EXAMPLES = 100

_CONTEXT_LENGTH = 4


def _fit(examples: DataFrame) -> DataFrame:
    """Return the most frequent next activity per context as ``guess``. The empty context predicts ``END``.

    Raw relative frequency overestimates the top activity's probability in a sparse context, so the
    confidence uses add-one (Laplace) smoothing.
    """
    prefixes = F.explode(
        F.array(
            *(F.slice("context", 1, length) for length in range(_CONTEXT_LENGTH + 1))
        )
    )
    counts = (
        examples.groupBy("context", "actual_next")
        .agg(F.count("*").alias("n"))
        .withColumn("context", prefixes)
        .groupBy("context", "actual_next")
        .agg(F.sum("n").alias("n"))
    )
    is_eligible = (F.size("context") > 0) | (F.col("actual_next") == END_OF_CASE)
    most_frequent = F.min_by(
        F.struct("actual_next", "n"),
        F.when(is_eligible, F.struct(-F.col("n"), "actual_next")),
    )
    return (
        counts.groupBy("context")
        .agg(
            most_frequent.alias("best"),
            F.sum("n").alias("n"),
            F.count("*").alias("n_outcomes"),
        )
        .where((F.size("context") <= 1) | (F.col("n") >= MIN_EXAMPLES))
        .withColumn("confidence", F.expr("(best.n + 1) / (n + n_outcomes)"))
        .selectExpr(
            "context", "struct(best.actual_next AS predicted_next, confidence) AS guess"
        )
    )


def forecast_next_activity(
    log: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Predict the next activity (or ``END``) and its probability for each event of a holdout case."""
    context = F.array(
        EVENT, F.floor(F.log2("position")).cast("string"), "previous_event", TYPE
    ).alias("context")
    examples = checkpoint(
        build_event_examples(log, cutoff).select(
            CASE, EVENT, TIME, "actual_next", TRAINING, context
        )
    )

    model = write_parquet(_fit(examples.where(TRAINING)), f"{output_dir}/{MODEL}")
    n_contexts = model.count()

    holdout_df = examples.where(~F.col(TRAINING))
    prediction_cols = {
        length: f"guess_{length}" for length in range(_CONTEXT_LENGTH, -1, -1)
    }
    for length, prediction_col in prediction_cols.items():
        prefix_df = holdout_df.withColumn("context", F.slice("context", 1, length))
        holdout_df = join_counted(
            prefix_df,
            model.toDF("context", prediction_col),
            n_contexts,
            ["context"],
            "left",
        )
    holdout_df = holdout_df.withColumn("guess", F.coalesce(*prediction_cols.values()))

    accuracies = holdout_df.selectExpr(
        "avg(int(guess.predicted_next = actual_next)) AS model_accuracy",
        "avg(int(coalesce(guess_1, guess_0).predicted_next = actual_next)) AS baseline_accuracy",
    )
    save_metrics(log.sparkSession, output_dir, accuracies.first().asDict())
    return holdout_df.select(CASE, EVENT, TIME, "actual_next", "guess.*")
