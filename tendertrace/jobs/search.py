"""Build the id list for stage two by searching texts, such as EU notices, for a log's case ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import CASE
from tendertrace.functions.missing import missing_as_null
from tendertrace.procurement import LISTED_ID
from tendertrace.sources.delimited import write_delimited
from tendertrace.workspace import checkpoint

FOUND_IDS = "listed_ids.csv"


def count_mentions(texts: DataFrame, log: DataFrame) -> DataFrame:
    """Count the matching rows and total occurrences of each case id that appears as a token in ``text``.

    A token is a maximal run of ASCII letters and digits. Tokens are aggregated before the join with the ids,
    so even a very frequent token contributes only one row to the join.
    """
    tokens = texts.select(
        F.regexp_extract_all("text", F.lit("[A-Za-z0-9]+"), 0).alias("words")
    )
    stacked_tokens = tokens.selectExpr(
        "stack(2, words, false, array_distinct(words), true) AS (words, once)"
    )
    counts = (
        stacked_tokens.select(F.explode("words").alias(LISTED_ID), "once")
        .groupBy(LISTED_ID)
        .agg(
            F.count_if("once").alias("n_texts"),
            F.count_if(~F.col("once")).alias("n_mentions"),
        )
    )
    case_ids = missing_as_null(
        log.select(F.col(CASE).cast("string").alias(LISTED_ID)).distinct()
    )
    return counts.join(case_ids, LISTED_ID, "left_semi")


def save_mentioned_ids(texts: DataFrame, log: DataFrame, output_dir: str) -> DataFrame:
    """Write the mentioned ids in the format ``read_id_list`` expects, and return the ``count_mentions`` result."""
    mentions = checkpoint(count_mentions(texts, log))
    write_delimited(mentions.select(LISTED_ID), f"{output_dir}/{FOUND_IDS}", ",")
    return mentions
