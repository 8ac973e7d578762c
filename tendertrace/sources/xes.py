"""Read and write event logs in XES (IEEE 1849), the XML interchange format for process-mining tools.

A trace is never materialized as a single value: it is written as consecutive sorted lines and read event by event.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tendertrace.columns import (
    CASE,
    CASE_LEN,
    EVENT,
    TIME,
    get_attribute_columns,
    quoted,
)
from tendertrace.functions.ordering import ascending, lifecycle_rank
from tendertrace.functions.text import replace_all
from tendertrace.operators.cases import (
    group_cases_in_event_order,
    select_event_columns,
    get_first_values,
)
from tendertrace.operators.filters import union_all
from tendertrace.operators.ordered import OrderedGroups, first_non_null
from tendertrace.operators.skew import join_counted
from tendertrace.procurement import LIFECYCLE
from tendertrace.sizing import (
    read_in_splits,
    shuffle_partitions,
    rows_per_task,
    max_unbuffered_partitions,
)
from tendertrace.sources import files
from tendertrace.sources.schemas import LOG_SCHEMA
from tendertrace.workspace import checkpoint, checkpoint_with_count

_FILE, _IN_FILE = "_file", "_in_file"
_NAME = "concept:name"
_TIMESTAMP = "time:timestamp"
_TRACE_TAG = r"<trace\s*>"
_EVENT_TAG = r"<event\s*>"
_XES_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?><log xes.version="1849-2016" xmlns="http://www.xes-standard.org/">'
    '<extension name="Concept" prefix="concept" uri="http://www.xes-standard.org/concept.xesext"/>'
    '<extension name="Time" prefix="time" uri="http://www.xes-standard.org/time.xesext"/>'
)
# Maps Spark types to XES elements. Unlisted types are written as strings.
_XES_TAGS_BY_TYPE = {
    "double": "float",
    "int": "int",
    "bigint": "int",
    "boolean": "boolean",
    "timestamp_ntz": "date",
}
# Escape sequences for attribute values, and the characters that XML 1.0 forbids.
_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}
_INVALID_XML_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}]"
# With a single column and quoting disabled, the CSV writer emits plain lines and allows the .xes file extension.
_LINE_WRITER_OPTIONS = {
    "sep": "\x01",
    "quote": "",
    "escapeQuotes": False,
    "extension": "xes",
    "maxRecordsPerFile": 0,
}
# Conservative size estimate, including amortized trace attributes. Underestimating only makes a file slower to read.
_BYTES_PER_EVENT = 256
_MIN_BLOCK_BYTES = 1024


def _attribute_xml(key: str, column: str, dtype: str = "string") -> Column:
    """Serialize a column as an XES attribute element, or null if the value is null."""
    text = F.col(quoted(column)).cast("string")
    if dtype == "timestamp_ntz":
        text = F.concat(replace_all(text, [(" ", "T")]), F.lit("Z"))
    elif dtype == "double":
        text = replace_all(text, [("Infinity", "INF")])
    else:
        text = replace_all(
            F.regexp_replace(text, _INVALID_XML_CHARS, "\N{REPLACEMENT CHARACTER}"),
            _ESCAPES.items(),
        )
    prefix = f'<{_XES_TAGS_BY_TYPE.get(dtype, "string")} key="{key.translate(str.maketrans(_ESCAPES))}" value="'
    return F.concat(F.lit(prefix), text, F.lit('"/>'))


def _trace_start_xml(log: DataFrame) -> Column:
    dtypes = dict(log.dtypes)
    attributes = (
        _attribute_xml(name, name, dtypes[name]) for name in get_attribute_columns(log)
    )
    return F.concat_ws("", F.lit("<trace>"), _attribute_xml(_NAME, CASE), *attributes)


def _event_xml() -> Column:
    attributes = [
        _attribute_xml(_NAME, EVENT),
        _attribute_xml(_TIMESTAMP, TIME, "timestamp_ntz"),
    ]
    return F.concat_ws("", F.lit("<event>"), *attributes, F.lit("</event>"))


def _partition_into_files(df: DataFrame, case_column: str, n_files: int) -> DataFrame:
    """Hash-partition by case, one partition per file, adding header and footer rows that sort by ``_IN_FILE``."""
    file_id = F.pmod(F.xxhash64(case_column), F.lit(n_files)).cast("int")
    markers = df.sparkSession.range(n_files).selectExpr(
        f"int(id) AS {_FILE}", f"explode(array(-1, 1)) AS {_IN_FILE}"
    )
    body = df.select(file_id.alias(_FILE), F.lit(0).alias(_IN_FILE), "*")
    return union_all([body, markers]).repartitionById(n_files, _FILE)


def _with_header_and_footer(text: Column) -> Column:
    """Return the header or footer for the rows added by ``_partition_into_files``, and ``text`` for the rest."""
    return (
        F.when(F.col(_IN_FILE) < 0, _XES_HEADER)
        .when(F.col(_IN_FILE) > 0, "</log>")
        .otherwise(text)
        .alias("text")
    )


def _serialize_regular_traces(
    log: DataFrame, lifecycle: Sequence[str], n_files: int
) -> DataFrame:
    """Serialize cases that fit in one task. Deduplication, first-value lookup and sorting share one shuffle."""
    attributes = get_attribute_columns(log)
    # Pack the case-level columns into one struct so the repeated values compress well in the shuffle.
    packed = log.select(
        TIME, F.struct(CASE, *map(quoted, attributes)).alias("_case"), EVENT
    )
    partitioned = _partition_into_files(packed, f"_case.{CASE}", n_files).select(
        _FILE,
        _IN_FILE,
        "_case.*",
        EVENT,
        TIME,
        lifecycle_rank(lifecycle).alias("_rank"),
    )
    order = ascending([F.col(TIME), F.col("_rank"), F.col(EVENT), *attributes])
    window = Window.partitionBy(_FILE, _IN_FILE, CASE).orderBy(*order)
    event = F.struct(EVENT, TIME)
    windowed = partitioned.select(
        _IN_FILE,
        CASE,
        EVENT,
        TIME,
        F.lag(event).over(window).alias("_before"),
        F.isnull(F.lead(_FILE).over(window)).alias("_closes"),
        F.struct(
            *(
                first_non_null(quoted(name)).within(window).alias(name)
                for name in attributes
            )
        ).alias("_first"),
    )
    is_new = ~F.col("_before").eqNullSafe(event)
    lines = [
        F.when(F.isnull("_before"), _trace_start_xml(log)),
        F.when(is_new, _event_xml()),
        F.when(F.col("_closes"), "</trace>"),
    ]
    text = F.when(F.col(_IN_FILE) == 0, F.array(*lines)).otherwise(
        F.array(_with_header_and_footer(F.lit(None)))
    )
    return (
        windowed.select("*", "_first.*").select(F.explode(text).alias("text")).dropna()
    )


def _serialize_heavy_traces(
    log: DataFrame, lifecycle: Sequence[str], cases: OrderedGroups
) -> DataFrame:
    """Serialize heavy cases. Events are sorted into blocks in parallel, so each file's task only sorts the blocks."""
    blocks = cases.blocks(select_event_columns(log), [EVENT, TIME]).withColumn(
        "in_trace", F.lit(0)
    )
    tags = F.stack(
        F.lit(2), F.lit(-1), _trace_start_xml(log), F.lit(1), F.lit("</trace>")
    ).alias("in_trace", "tag")
    fragments = union_all([blocks, get_first_values(log, lifecycle).select(CASE, tags)])
    # Use at least two files, since a union may merge single-partition inputs.
    ordered = _partition_into_files(
        fragments, CASE, len(cases.heavy.slices) + 1
    ).sortWithinPartitions(_IN_FILE, CASE, "in_trace", "place")
    lines = ordered.select(_IN_FILE, "tag", F.inline_outer(F.arrays_zip(EVENT, TIME)))
    return lines.select(_with_header_and_footer(F.coalesce("tag", _event_xml())))


def _max_block_bytes(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def _n_files(spark: SparkSession, n_tasks: int) -> int:
    """Return enough files for each to fit one input split, or one per task if that many would force buffering."""
    n_blocks = n_tasks * math.ceil(
        rows_per_task(spark) * _BYTES_PER_EVENT / _max_block_bytes(spark)
    )
    return max(
        shuffle_partitions(spark),
        n_blocks if n_blocks <= max_unbuffered_partitions(spark) else n_tasks,
    )


def write_xes(log: DataFrame, path: str, lifecycle: Sequence[str] = LIFECYCLE) -> None:
    """Write a log's distinct events as one well-formed XES file per task, overwriting any previous export.

    Each trace gets the first non-null attribute values of its case. A trace cannot span files, so one task
    writes all events of a case. Heavy (skewed) cases are written to separate files.
    """
    spark = log.sparkSession
    files.require_replaceable(spark, path)
    cases = group_cases_in_event_order(log, lifecycle)
    is_heavy = cases.heavy.contain_row() if cases.heavy else F.lit(False)
    lines = _serialize_regular_traces(
        log.where(~is_heavy), lifecycle, _n_files(spark, cases.heavy.n_tasks or 0)
    )
    if cases.heavy:
        # Checkpoint the heavy cases first, since their events and attributes are computed in separate passes.
        lines = _serialize_heavy_traces(
            checkpoint(log.where(is_heavy).drop(CASE_LEN)), lifecycle, cases
        ).union(lines)
    lines.write.options(**_LINE_WRITER_OPTIONS, **files.MARK_SUCCESS).csv(
        path, mode="overwrite"
    )


def _parse_attributes(fragment: Column) -> Column:
    """Parse the attribute elements of an XML fragment into a key-value map."""
    elements = sorted({"string", "id", *_XES_TAGS_BY_TYPE.values()})
    schema = ", ".join(
        f"`{element}` array<struct<_key: string, _value: string>>"
        for element in elements
    )
    options = {
        "mode": "FAILFAST",
        "ignoreSurroundingSpaces": "false",
        "valueTag": "_text",
    }
    parsed = F.from_xml(
        F.concat(F.lit("<all>"), fragment, F.lit("</all>")), schema, options
    )

    def to_map(attributes: Column) -> Column:
        return F.map_from_entries(
            F.flatten(F.array_compact(F.array(*map(attributes.getField, elements))))
        )

    # Bind the result to a lambda argument so the XML is parsed once, not once per element type.
    return F.transform(F.array(parsed), to_map)[0]


def _to_utc(timestamp_text: Column) -> Column:
    zone = F.coalesce(
        F.regexp_substr(timestamp_text, F.lit(r"[+-]\d\d:\d\d$")), F.lit("UTC")
    )
    return F.convert_timezone(zone, F.lit("UTC"), timestamp_text.cast("timestamp_ntz"))


def _block_size(spark: SparkSession, path: str) -> int:
    """Return the input split size: total bytes divided by the default parallelism, capped at the session's limit."""
    bytes_per_core = math.ceil(
        files.glob_size(spark, path) / spark.sparkContext.defaultParallelism
    )
    return min(_max_block_bytes(spark), max(bytes_per_core, _MIN_BLOCK_BYTES))


def _pieces(spark: SparkSession, path: str, block_size: int) -> DataFrame:
    """Read one XML fragment per event, in order, with its ``file``, file ``size`` and ``block`` (split offset)."""

    def read(reader: DataFrameReader) -> DataFrame:
        text = reader.text(path, lineSep="</event>")
        # Pin the split size on this cloned session. Spark would derive it from the input files, which vary by scan.
        text.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", str(block_size))
        return text.selectExpr(
            "value",
            "_metadata.file_path AS file",
            "_metadata.file_size AS size",
            "_metadata.file_block_start AS block",
        )

    return read_in_splits(spark, 1, read).where(F.col("value").rlike(_EVENT_TAG))


def _parse_trace_start(trace_fields: Sequence[StructField]) -> Column:
    """Parse the id and attributes of the trace that starts in a fragment, or return null if none does."""
    header = F.regexp_extract("value", f"(?s)^.*{_TRACE_TAG}(.*?){_EVENT_TAG}", 1)

    def to_struct(attrs: Column) -> Column:
        keys = (_NAME if field.name == CASE else field.name for field in trace_fields)
        return F.struct(
            *(
                attrs[key].cast(field.dataType).alias(field.name)
                for key, field in zip(keys, trace_fields)
            )
        )

    return F.when(
        F.col("value").rlike(_TRACE_TAG),
        F.transform(F.array(_parse_attributes(header)), to_struct)[0],
    )


def _find_open_traces(
    fragments: DataFrame, trace_fields: Sequence[StructField]
) -> DataFrame:
    """Return the trace still ``open`` at the start of each block, and its event count in earlier blocks."""
    is_start = F.col("value").rlike(_TRACE_TAG)
    indexed = fragments.withColumns(
        {
            "piece": F.monotonically_increasing_id(),
            "value": F.when(is_start, F.col("value")),
        }
    )
    start_index = F.when(F.isnotnull("value"), F.col("piece"))
    blocks = indexed.groupBy("file", "block").agg(
        F.max_by("value", start_index).alias("value"),
        (F.max("piece") - F.coalesce(F.max(start_index), F.min("piece")) + 1).alias(
            "n_last"
        ),
    )
    by_file, by_trace = (
        Window.partitionBy(*keys).orderBy("block")
        for keys in (["file"], ["file", "n_opened"])
    )
    block_ends = blocks.withColumns(
        {
            "trace": _parse_trace_start(trace_fields),
            "n_opened": F.count("value").over(by_file),
        }
    ).select(
        "file",
        "block",
        F.first("trace").over(by_trace).alias("trace"),
        F.sum("n_last").over(by_trace).alias("n"),
    )
    return block_ends.select(
        "file",
        "block",
        F.lag("trace").over(by_file).alias("open"),
        F.lag("n", 1, 0).over(by_file).alias("n_before"),
    )


def _forward_fill_traces(events: DataFrame) -> DataFrame:
    """Forward-fill ``trace`` and number each trace's events within a block, without a shuffle."""

    def forward_fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_row = []
        for batch in filter(len, batches):
            rows = pa.concat_batches([*last_row, batch])
            is_start = np.array(rows["trace"].is_valid())
            for name in ("file", "block"):
                is_start[1:] |= np.array(pc.not_equal(rows[name][1:], rows[name][:-1]))
            index = np.arange(len(rows))
            start_index = np.maximum.accumulate(np.where(is_start, index, 0))
            position = pa.array(
                rows["position"].to_numpy()[start_index] + index - start_index
            )
            rows = pa.record_batch(
                [*rows.columns[:-2], rows["trace"].take(start_index), position],
                schema=rows.schema,
            )
            yield rows.slice(len(last_row))
            last_row = [rows.slice(len(rows) - 1)]

    with_position = events.select(
        "file", "block", EVENT, TIME, "trace", F.lit(1).cast("bigint").alias("position")
    )
    return with_position.mapInArrow(forward_fill, with_position.schema)


def read_xes(
    spark: SparkSession, path: str, schema: StructType = LOG_SCHEMA
) -> DataFrame:
    """Read XES files as one row per event, with its ``position`` in the trace and the trace's id and attributes.

    ``schema`` defines the attribute names and types. Timestamps are converted to UTC. Files are split at event
    boundaries, so even one trace is read in parallel; XML comments containing trace or event tags are not supported.
    Events are not shuffled: for multi-block files, an initial scan finds the trace open at the start of each block.
    """
    files.require_no_partial_write(spark, path)
    trace_fields = [
        field for field in schema if field.name not in (EVENT, TIME, CASE_LEN)
    ]
    block_size = _block_size(spark, path)
    fragments = _pieces(spark, path, block_size)
    parsed = fragments.withColumn(
        "event",
        _parse_attributes(F.regexp_extract("value", f"(?s){_EVENT_TAG}(.*)", 1)),
    )
    name = F.col("event")[_NAME]
    time = _to_utc(F.col("event")[_TIMESTAMP])
    events = _forward_fill_traces(
        parsed.withColumns(
            {EVENT: name, TIME: time, "trace": _parse_trace_start(trace_fields)}
        )
    )
    open_traces = _find_open_traces(
        fragments.where(F.col("size") > block_size), trace_fields
    )
    joined = join_counted(
        events, *checkpoint_with_count(open_traces), ["file", "block"], "left"
    )
    resolved = joined.withColumns(
        {
            "position": F.expr("position + IF(trace IS NULL, n_before, 0)"),
            "trace": F.coalesce("trace", "open"),
        }
    )
    case_id, *attributes = (f"trace.{quoted(field.name)}" for field in trace_fields)
    return resolved.select(case_id, "position", EVENT, TIME, *attributes)
