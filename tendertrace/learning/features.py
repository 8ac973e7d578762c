"""Build model examples from point-in-time case features.

To prevent data leakage, features exclude rows after the prediction time and ``case_len``, which reveals a
case's final length. Cases that start before the cutoff are flagged as ``training``; later cases are scored.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE, EVENT, TIME
from tendertrace.functions.dates import days_between, timestamp_literal
from tendertrace.functions.ordering import first_time_of, last_time_of, latest_value
from tendertrace.operators.cases import START, group_cases_in_event_order
from tendertrace.operators.ordered import (
    following,
    last_non_null,
    group_aggregate,
    position,
    previous,
    running_min,
)
from tendertrace.operators.skew import salted_join
from tendertrace.procurement import (
    AMOUNT,
    CONTRACT_END,
    CONTRACT_START,
    DIVISION,
    PROCEDURE,
    REGION,
    TYPE,
    VARIANT,
)

TRAINING = "training"
ACTUAL_DAYS = "actual_days"
END_OF_CASE = "END"
CATEGORIES = (TYPE, REGION, PROCEDURE, DIVISION)

_HASHED_FEATURES = 512
# Amounts are log-transformed and centered on a typical lot's value, which is also imputed for null or invalid amounts.
_TYPICAL_LOG_AMOUNT = 12


def centered_log_amount() -> Column:
    is_valid = (F.col(AMOUNT) >= 1) & (F.col(AMOUNT) < float("inf"))
    return F.when(is_valid, F.log(AMOUNT) - _TYPICAL_LOG_AMOUNT).otherwise(0.0)


def with_feature_vector(
    examples: DataFrame, categorical_cols: Sequence[str], numeric_cols: Sequence[Column]
) -> DataFrame:
    """Add a ``features`` vector. Categoricals are hashed, which needs no fitting and handles null and unseen values."""
    categorical_inputs = {
        f"_category_{index}": F.coalesce(column, F.lit(""))
        for index, column in enumerate(categorical_cols)
    }
    numeric_inputs = {
        f"_number_{index}": F.coalesce(column.cast("double"), F.lit(0.0))
        for index, column in enumerate(numeric_cols)
    }
    hasher = FeatureHasher(
        numFeatures=_HASHED_FEATURES,
        inputCols=list(categorical_inputs),
        outputCol="_hashed",
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_inputs, "_hashed"], outputCol="features"
    )
    hashed = hasher.transform(
        examples.withColumns({**categorical_inputs, **numeric_inputs})
    )
    return assembler.transform(hashed).drop(
        "_hashed", *categorical_inputs, *numeric_inputs
    )


def _with_attributes_as_of(
    log: DataFrame, cases: DataFrame, as_of_col: str
) -> DataFrame:
    """Add to ``cases`` the latest value of each attribute at or before the timestamp in ``as_of_col``."""
    attributes = (*CATEGORIES, AMOUNT)
    history = salted_join(log.select(CASE, TIME, *attributes), cases, [CASE]).where(
        F.col(TIME) <= F.col(as_of_col)
    )
    return history.groupBy(*cases.columns).agg(*map(latest_value, attributes))


def build_start_examples(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per case, labeled with the days until its first contract end, if any."""
    cases = log.groupBy(CASE).agg(
        F.min(TIME).alias(START),
        days_between(F.min(TIME), first_time_of(CONTRACT_END)).alias(ACTUAL_DAYS),
    )
    return _with_attributes_as_of(log, cases, START).withColumn(
        TRAINING, F.col(START) < timestamp_literal(cutoff)
    )


def build_signing_examples(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per signed case, labeled with whether a variant occurred after signing."""
    signed_at = first_time_of(CONTRACT_START)
    cases = log.groupBy(CASE).agg(
        F.min(TIME).alias(START),
        signed_at.alias("signed"),
        F.coalesce(last_time_of(VARIANT) > signed_at, F.lit(False)).alias(
            "had_variant"
        ),
    )
    return _with_attributes_as_of(log, cases, "signed").withColumn(
        TRAINING, F.col(START) < timestamp_literal(cutoff)
    )


def build_event_examples(log: DataFrame, cutoff: datetime) -> DataFrame:
    """Build one example per event, labeled with the next activity and the days until the first contract end."""
    attributes = (*CATEGORIES, AMOUNT)
    events = log.groupBy(CASE, EVENT, TIME).agg(
        *(F.max(name).alias(f"_{name}") for name in attributes)
    )
    measures = {
        **{name: last_non_null(f"_{name}") for name in attributes},
        START: running_min(TIME),
        "signed": running_min(F.when(F.col(EVENT) == CONTRACT_START, F.col(TIME))),
        "position": position(),
        "previous_event": previous(EVENT),
        "_next": following(EVENT),
        "_ends": group_aggregate(
            F.min, F.when(F.col(EVENT) == CONTRACT_END, F.col(TIME))
        ),
    }
    return (
        group_cases_in_event_order(log)
        .scan(events, measures)
        .select(
            CASE,
            EVENT,
            TIME,
            *(name for name in measures if not name.startswith("_")),
            F.coalesce("_next", F.lit(END_OF_CASE)).alias("actual_next"),
            days_between(TIME, "_ends").alias(ACTUAL_DAYS),
            (F.col(START) < timestamp_literal(cutoff)).alias(TRAINING),
        )
    )
