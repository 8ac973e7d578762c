"""Synthetic test data. Words are generated from random letters; no text comes from a real document."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string"

# Output and intermediate column names used by the operators, plus two names that need quoting.
CLASHING_NAMES = (
    "row document key label turn score prediction lang_pred digest length prefix passes kept keep_id fingerprint "
    "leader hashes value item item_id size pool copies target weight bin words tokens held_out slots toxic predicted "
    "host path rule verdict family paragraph n_chars count sieve_word a.b x`y"
).split()


def table(spark: SparkSession, rows, schema: str = DOCUMENTS) -> DataFrame:
    """Create a DataFrame with three partitions, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit("extra") for name in CLASHING_NAMES if name not in df.columns
    }
    return df.withColumns(
        {**extra_columns, "tags": F.create_map(F.lit("kind"), F.lit(1))}
    )


def random_words(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> list[str]:
    return ["".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)]


def prose(
    rng: random.Random, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    return " ".join(random_words(rng, n_words, alphabet))


def make_edge_case_documents() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, and duplicate texts, rows and IDs."""
    rng = random.Random(0)
    duplicate_text = prose(rng, 40)
    duplicate_row = (7, prose(rng, 30), "en", "b")
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b\x0c\r", "en", None),
        (4, "12 + 34 = 46", "en", None),
        (5, duplicate_text, "en", "a"),
        (6, duplicate_text, "en", "b"),
        duplicate_row,
        duplicate_row,
        (8, prose(rng, 60_000), "en", "b"),
        (9, "ÀÉ İstanbul STRAẞE x 😀 Zz", "fr", "é"),
        (9, prose(rng, 25), None, "é"),
        (-10, "One", "en", "Z"),
        (None, prose(rng, 20), "en", "a"),
        (None, duplicate_text, None, None),
    ]


def sorted_rows(rows) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def tokenize_ascii(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()
