"""Normalise missing values to null."""

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from tendertrace.columns import to_sql_literals, quoted

# Placeholder strings that spreadsheets and DataFrame libraries write for missing values.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_MARKER_SET = to_sql_literals(",".join(MISSING_MARKERS))
_LONGEST_MARKER = max(map(len, MISSING_MARKERS))


def _null_if_missing_sql(field: StructField, markers: bool) -> str:
    name = quoted(field.name)
    if isinstance(field.dataType, (DoubleType, FloatType)):
        # Adding zero normalises -0.0 to 0.0, so equal amounts have the same string representation.
        return f"IF(isnan({name}), NULL, {name} + 0F) AS {name}"
    if markers and isinstance(field.dataType, StringType):
        is_marker = f"octet_length({name}) <= {_LONGEST_MARKER} AND find_in_set({name}, {_MARKER_SET}) > 0"
        return f"IF({is_marker}, NULL, {name}) AS {name}"
    return name


def missing_as_null(df: DataFrame) -> DataFrame:
    """Replace missing-value markers in string columns and NaN in numeric columns with null."""
    return df.selectExpr(
        *(_null_if_missing_sql(field, markers=True) for field in df.schema)
    )


def nan_as_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null, leaving strings unchanged. Spark treats NaN as greater than any threshold."""
    return df.selectExpr(
        *(_null_if_missing_sql(field, markers=False) for field in df.schema)
    )
