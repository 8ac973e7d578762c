"""Read and write delimited text, preserving quotes, line breaks, surrounding whitespace and leading zeros."""

from collections.abc import Mapping, Sequence
from contextlib import closing
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tendertrace.columns import quoted
from tendertrace.config import TextFormat
from tendertrace.functions.missing import missing_as_null, nan_as_null
from tendertrace.sources import files
from tendertrace.sources.records import (
    DelimitedSyntax,
    find_parts,
    iter_records,
    read_records,
    strip_line_ending,
)

_CORRUPT_RECORD = "_misfit"


def _cast_or_null(column: Column, dtype: str) -> Column:
    if dtype in ("int", "bigint"):
        # DataFrame libraries write integers as "12.0" when the column contains nulls.
        return F.regexp_replace(column, r"\.0+$", "").try_cast(dtype)
    if dtype == "double":
        # The JVM would otherwise parse "12d" and "12f" as numbers.
        return F.when(~column.rlike(r"[\d.][dDfF]\s*$"), column.try_cast(dtype))
    return column.try_cast(dtype)


def _cast_or_fail(name: str, dtype: str, path: str) -> Column:
    column = F.col(quoted(name))
    error_message = F.concat(
        F.lit(f"{path}: column {name} holds text that is not {dtype}: "), column
    )
    return F.when(
        column.isNotNull(),
        F.coalesce(_cast_or_null(column, dtype), F.raise_error(error_message)),
    )


def apply_types(
    raw_df: DataFrame, column_types: Mapping[str, str], path: str
) -> DataFrame:
    """Convert missing-value markers to null and cast columns by name. Invalid values fail the job when read."""
    casts = {
        name: _cast_or_fail(name, column_types[name], path)
        for name in raw_df.columns
        if column_types.get(name, "string") != "string"
    }
    return nan_as_null(missing_as_null(raw_df).withColumns(casts))


def _parse_records(
    records_df: DataFrame, names: Sequence[str], syntax: DelimitedSyntax
) -> DataFrame:
    """Split records into string columns. Missing fields are padded with nulls, and extra fields fail the job."""
    # Filters are not pushed below a generator, so each record is split once regardless of how its columns are used.
    fields_df = records_df.select(
        "file", F.explode(F.array(syntax.fields(F.col("record")))).alias("fields")
    )
    error = F.raise_error(
        F.concat(
            "file",
            F.lit(": a row has more fields than the header: "),
            F.to_json("fields"),
        )
    )
    valid_df = fields_df.where(
        F.when(F.size("fields") <= len(names), True).otherwise(error)
    )
    return valid_df.selectExpr(
        *(f"get(fields, {index}) AS {quoted(name)}" for index, name in enumerate(names))
    )


def read_delimited(
    spark: SparkSession, path: str, text_format: TextFormat
) -> DataFrame:
    """Read a delimited file or a directory of part files, each with a header.

    Types are not inferred, so IDs keep their leading zeros. Part files may use different line endings.
    An unclosed quote raises an error that names the file.
    """
    syntax = DelimitedSyntax(text_format.separator)
    parts = find_parts(spark, path, syntax)
    raw_df = _parse_records(
        read_records(spark, parts, syntax), parts[0].column_names(syntax), syntax
    )
    return apply_types(raw_df, text_format.column_types, path)


def stream_delimited(
    reader: DataStreamReader, path: str, names: Sequence[str], text_format: TextFormat
) -> DataFrame:
    """Stream a table's existing and new files as string columns. Each file's header must match ``names``.

    As in ``read_delimited``, missing fields are padded with nulls. A row with extra fields, or with too few
    because of an unclosed quote, raises an error that names the file.
    """
    syntax = DelimitedSyntax(text_format.separator)
    corrupt_record = F.col(_CORRUPT_RECORD)
    schema = ", ".join(f"{quoted(name)} string" for name in [*names, _CORRUPT_RECORD])
    # With column pruning, Spark would count only the fields a query uses and miss rows with the wrong field count.
    df = (
        reader.schema(schema)
        .option("columnPruning", False)
        .csv(
            path,
            header=True,
            enforceSchema=False,
            sep=text_format.separator,
            escape='"',
            multiLine=text_format.multiline,
            columnNameOfCorruptRecord=_CORRUPT_RECORD,
        )
    )

    def fail_with(reason: str) -> Column:
        return F.raise_error(
            F.concat(F.col("_metadata.file_path"), F.lit(f": {reason}"))
        )

    is_valid = (
        F.when(
            syntax.ends_inside(corrupt_record, starts_inside=False),
            fail_with("a quote is never closed"),
        )
        .when(
            F.size(syntax.fields(corrupt_record)) > len(names),
            fail_with("a row has more fields than the header"),
        )
        .otherwise(True)
    )
    return df.where(is_valid).select(*map(quoted, names))


def read_first_rows(
    spark: SparkSession, path: str, text_format: TextFormat, limit: int
) -> DataFrame:
    """Read the first ``limit`` rows and deduplicate them, for a trial run on a large table.

    Part files are read sequentially in name order until the limit is reached, so the result is deterministic.
    As with ``DataFrame.take``, the rows are loaded on the driver and must fit in its memory.
    """
    syntax = DelimitedSyntax(text_format.separator)
    parts, rows = find_parts(spark, path, syntax), []
    for part in parts:
        with closing(iter_records(spark, part.path, syntax, part.line_end)) as records:
            data_records = islice(records, 1, 1 + limit - len(rows))
            rows += [
                {"file": part.path, "record": strip_line_ending(record)}
                for record in data_records
            ]
        if len(rows) == limit:
            break
    schema = pa.schema({"file": pa.string(), "record": pa.string()})
    records = spark.createDataFrame(pa.Table.from_pylist(rows, schema))
    return apply_types(
        _parse_records(records, parts[0].column_names(syntax), syntax),
        text_format.column_types,
        path,
    ).distinct()


def delimited_writer(df: DataFrame, separator: str = ";") -> DataFrameWriter:
    """Return a CSV writer that writes a header, quotes only where needed and escapes quotes by doubling them.

    Timestamps include fractional seconds only when they are nonzero.
    """
    timestamp_casts = {
        name: F.col(quoted(name)).cast("string")
        for name, dtype in df.dtypes
        if dtype == "timestamp_ntz"
    }
    return (
        df.withColumns(timestamp_casts)
        .write.format("csv")
        .options(
            header=True,
            sep=separator,
            escape='"',
            emptyValue="",
            ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False,
            **files.MARK_SUCCESS,
        )
    )


def write_delimited(
    df: DataFrame, path: str, separator: str = ";", split_by: Sequence[str] = ()
) -> None:
    """Write CSV part files, overwriting any previous output. Sort order is preserved across files in name order."""
    files.require_replaceable(df.sparkSession, path)
    writer = delimited_writer(df, separator).partitionBy(*split_by)
    writer.save(path, mode="overwrite", partitionOverwriteMode="static")
