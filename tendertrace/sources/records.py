"""Parse delimited files into records and fields, using the same rules regardless of file size.

A quote starts a quoted field only as the field's first character, and is escaped by doubling inside that field.
Any other quote is literal. Each file's line ending (LF, CRLF or CR) is detected from its header.
Blank lines are skipped.

Files are read as lines, block by block. Whether a line ends inside quotes depends on whether it starts inside
them, so its state transition is computed for both cases. The transitions are then composed within each block
and across the blocks of each file.
"""

import csv
import io
import re
from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from tendertrace.operators.filters import union_all
from tendertrace.operators.skew import join_counted
from tendertrace.sources import files
from tendertrace.workspace import (
    checkpoint_with_condition_counts,
    run_concurrently,
    stage,
)

_QUOTED_TEXT = '(?:[^"]++|"")*+'


class MalformedTextError(ValueError):
    """Raised when a delimited file cannot be parsed unambiguously."""


@dataclass(frozen=True)
class DelimitedSyntax:
    """Parsing patterns for a given separator. The regexes behave the same in Python and on the JVM."""

    separator: str

    @property
    def _field(self) -> str:
        return f'(?:"{_QUOTED_TEXT}"|(?!"))(?:(?!{re.escape(self.separator)}).)*+'

    @property
    def left_open(self) -> str:
        """Regex matching text that starts outside quotes and ends inside a quoted field."""
        return (
            f'(?s)^(?:{self._field}{re.escape(self.separator)})*+"{_QUOTED_TEXT}(?!.)'
        )

    def ends_inside(self, line: Column, starts_inside: bool) -> Column:
        normalized_line = F.concat(F.lit('"'), line) if starts_inside else line
        return F.when(
            line.contains('"'), normalized_line.rlike(self.left_open)
        ).otherwise(starts_inside)

    def fields(self, record: Column) -> Column:
        """Split a record into an array of unquoted field values."""

        def unquote(field: Column) -> Column:
            content, suffix = (
                F.regexp_extract(field, f'(?s)^"({_QUOTED_TEXT})"(.*)', group)
                for group in (1, 2)
            )
            unescaped = F.replace(content, F.lit('""'), F.lit('"'))
            return F.when(field.startswith('"'), F.concat(unescaped, suffix)).otherwise(
                field
            )

        separator = re.escape(self.separator)
        field_pattern = F.lit(f"(?s){separator}({self._field})")
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self.separator), record), field_pattern
        )
        return F.when(record.contains('"'), F.transform(raw_fields, unquote)).otherwise(
            F.split(record, separator)
        )


@dataclass(frozen=True)
class PartFile:
    """A table's part file, with its raw header and the last character of its line ending."""

    path: str
    header: str
    line_end: str

    def column_names(self, syntax: DelimitedSyntax) -> list[str]:
        """Parse column names from the header, appending the column index to empty or duplicate names."""
        names = next(csv.reader([self.header], delimiter=syntax.separator))
        return [
            name if name and names.count(name) == 1 else f"{name or '_c'}{i}"
            for i, name in enumerate(names)
        ]


def iter_records(
    spark: SparkSession, path: str, syntax: DelimitedSyntax, line_end: str = ""
) -> Iterator[str]:
    """Lazily yield records from the start of a file, including their line endings."""
    with io.TextIOWrapper(
        files.open_bytes(spark, path), "utf-8-sig", "replace", newline=line_end
    ) as stream:
        lines = []
        for line in stream:
            lines.append(line)
            if not re.match(syntax.left_open, line if len(lines) == 1 else f'"{line}'):
                if strip_line_ending(record := "".join(lines)):
                    yield record
                lines = []
    if lines:
        raise MalformedTextError(f"{path}: a quote is never closed")


def strip_line_ending(record: str) -> str:
    return record.removesuffix("\n").removesuffix("\r")


def _inspect_part(
    spark: SparkSession, path: str, syntax: DelimitedSyntax
) -> PartFile | None:
    with closing(iter_records(spark, path, syntax)) as records:
        header = next(records, None)
    return header and PartFile(
        path, strip_line_ending(header), "\r" if header.endswith("\r") else "\n"
    )


def find_parts(
    spark: SparkSession, path: str, syntax: DelimitedSyntax
) -> list[PartFile]:
    """Return a table's non-blank part files in name order. All of them must have the same columns."""
    tasks = (
        partial(_inspect_part, spark, file, syntax)
        for file in files.list_data_files(spark, path)
    )
    parts = list(filter(None, run_concurrently(spark, tasks)))
    if not parts:
        raise FileNotFoundError(f"no data file with a header at {path}")
    for part in parts:
        if part.column_names(syntax) != parts[0].column_names(syntax):
            raise MalformedTextError(
                f"{part.path}: the header differs from that of {parts[0].path}"
            )
    return parts


def _read_lines(spark: SparkSession, parts: Sequence[PartFile]) -> DataFrame:
    def read_with_line_ending(line_end: str) -> DataFrame:
        paths = [
            files.escape_glob(part.path) for part in parts if part.line_end == line_end
        ]
        columns = [
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS block",
        ]
        return (
            spark.read.text(paths, lineSep=line_end)
            .selectExpr(*columns)
            .withColumn("line_end", F.lit(line_end))
        )

    return union_all(
        map(read_with_line_ending, sorted({part.line_end for part in parts}))
    )


def _with_start_states(segments_df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose the quote-state transitions of consecutive text segments (0 is outside quotes, 1 is inside).

    ``ends`` holds a segment's end state, indexed by its own start state. The added ``starts`` column holds its
    start state, indexed by the start state of the first segment. A segment preserves, toggles or sets the state,
    so it is enough to track the last state that was set and the number of toggles since.
    """
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        segments_df.withColumn(
            "flips", F.count_if(F.expr("ends[0] > ends[1]")).over(preceding)
        )
        .withColumn(
            "set",
            F.last(F.expr("IF(ends[0] = ends[1], ends[0] + flips, NULL)"), True).over(
                preceding
            ),
        )
        .withColumn(
            "starts",
            F.array(
                *(
                    F.expr(f"int((coalesce(set, {state}) + flips) % 2)")
                    for state in (0, 1)
                )
            ),
        )
        .drop("flips", "set")
    )


def _compute_block_start_states(lines_df: DataFrame) -> tuple[DataFrame, int]:
    """Return each block's start ``state`` and the number of records started before it, plus the total block count."""
    file_window = Window.partitionBy("file").orderBy("block")
    blocks_df = lines_df.groupBy("file", "block").agg(
        F.max_by(F.expr("array(ends[starts[0]], ends[starts[1]])"), "line").alias(
            "ends"
        ),
        F.max_by("n_begun", "line").alias("n_begun"),
    )
    n_started = F.expr("n_begun[starts[0]]")
    states_df = _with_start_states(blocks_df, file_window).select(
        "file",
        "block",
        F.col("starts")[0].alias("state"),
        (F.sum(n_started).over(file_window) - n_started).alias("n_before"),
        (
            F.lead("block").over(file_window).isNull() & F.expr("ends[starts[0]] = 1")
        ).alias("unclosed"),
    )
    states_df, counts = checkpoint_with_condition_counts(
        states_df, blocks=F.lit(True), unclosed=F.col("unclosed")
    )
    if counts["unclosed"]:
        raise MalformedTextError(
            f"{states_df.where('unclosed').first().file}: a quote is never closed"
        )
    return states_df, counts["blocks"]


def _reassemble_records(df: DataFrame, syntax: DelimitedSyntax) -> DataFrame:
    """Reassemble lines into records, skipping each file's header. Only multiline records are aggregated."""
    block_window = Window.partitionBy("file", "block").orderBy("line")
    end_states = F.array(
        *(
            syntax.ends_inside(F.col("value"), in_quotes).cast("int")
            for in_quotes in (False, True)
        )
    )
    is_blank = F.col("value").isin("", "\r")
    n_started = (
        F.count_if((F.col("starts")[state] == 0) & ~is_blank).over(block_window)
        for state in (0, 1)
    )
    df = _with_start_states(
        df.withColumns({"line": F.monotonically_increasing_id(), "ends": end_states}),
        block_window,
    )
    # Block boundaries depend on the cluster size at scan time, so stage the lines to give later steps the same scan.
    df = stage(df.withColumn("n_begun", F.array(*n_started)), "lines")

    indexed_df = join_counted(
        df, *_compute_block_start_states(df), ["file", "block"], "inner"
    )
    indexed_df = indexed_df.withColumn(
        "record", F.expr("n_before + n_begun[state]")
    ).where("record > 1")
    is_single_line = F.expr("starts[state] = 0 AND ends[0] = 0")
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("block", "line", "ended")))["ended"], ""
    )
    fragments_df = indexed_df.where(~is_single_line).withColumn(
        "ended", F.expr("value || IF(ends[starts[state]] = 1, line_end, '')")
    )
    multiline_df = fragments_df.groupBy("file", "record").agg(
        record_text.alias("value")
    )
    return (
        indexed_df.where(is_single_line)
        .select("file", "value")
        .union(multiline_df.select("file", "value"))
    )


def read_records(
    spark: SparkSession, parts: Sequence[PartFile], syntax: DelimitedSyntax
) -> DataFrame:
    """Read each ``record`` of a table with its source ``file``, excluding headers.

    An initial scan checks, for each file, whether every line is a complete record and only one line matches the
    header. Such files take a fast path that uses their lines directly, without shuffling or staging them.
    """
    lines_df = _read_lines(spark, parts)
    record = F.expr(r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)")
    matches_header = record.isin(*{part.header for part in parts})
    is_simple = (F.count_if(syntax.ends_inside(F.col("value"), False)) == 0) & (
        F.count_if(matches_header) == 1
    )
    files_to_reassemble = [
        row.file
        for row in lines_df.groupBy("file")
        .agg(is_simple.alias("plain"))
        .where("NOT plain")
        .collect()
    ]
    df = lines_df.where(~matches_header)
    if files_to_reassemble:
        needs_reassembly = F.col("file").isin(files_to_reassemble)
        df = (
            df.where(~needs_reassembly)
            .select("file", "value")
            .union(_reassemble_records(lines_df.where(needs_reassembly), syntax))
        )
    return df.select("file", record.alias("record")).where("record != ''")
