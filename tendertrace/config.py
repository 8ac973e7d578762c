"""Configuration for the log build and downstream stages, loaded from JSON and validated before any job starts.

A configuration is specified by preset name or JSON file path. It can inherit from another one through
``extends``, in which case its sections override the parent's key by key. Table names are case-insensitive.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from tendertrace.columns import CASE, CASE_LEN, EVENT, TIME

PRESETS = Path(__file__).with_name("presets")
COLUMN_TYPES = ("string", "int", "bigint", "double", "boolean", "date", "timestamp_ntz")


class ConfigError(ValueError):
    """Raised when the configuration is malformed or references something missing from the data."""


def _require(condition: object, message: str) -> None:
    if not condition:
        raise ConfigError(message)


def _is_string_list(values: object) -> bool:
    return isinstance(values, (list, tuple)) and all(
        isinstance(value, str) for value in values
    )


def _require_string_lists(section: object, section_name: str) -> None:
    _require(
        isinstance(section, Mapping) and all(map(_is_string_list, section.values())),
        f"{section_name} must map each name to a list of texts",
    )


def require_columns(
    table: str, available_columns: Sequence[str], required_columns: Iterable[str]
) -> None:
    """Raise ``ConfigError`` with the table and column names if any required columns are missing."""
    missing_columns = sorted(set(required_columns) - set(available_columns))
    _require(
        not missing_columns, f"table {table} has no column {', '.join(missing_columns)}"
    )


@dataclass(frozen=True)
class TextFormat:
    """Format options for delimited files. Columns without a declared type are read as strings.

    ``multiline`` tells streaming readers to expect line breaks in quoted fields, so each file is read by one task.
    Batch jobs detect this automatically.
    """

    separator: str = ";"
    multiline: bool = True
    column_types: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _require(
            isinstance(self.separator, str) and len(self.separator) == 1,
            "the separator must be one character",
        )
        for name, data_type in self.column_types.items():
            _require(
                data_type in COLUMN_TYPES,
                f"column {name}: type {data_type!r} is not one of {COLUMN_TYPES}",
            )


@dataclass(frozen=True)
class CleaningRules:
    """Derived columns and label replacements for one table, keyed by output column."""

    prefixes: Mapping[str, tuple[str, int]] = field(default_factory=dict)
    presence_flags: Mapping[str, str] = field(default_factory=dict)
    replacements: Mapping[str, Sequence[tuple[str, str]]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for name, rule in self.prefixes.items():
            _require(
                list(map(type, rule)) == [str, int],
                f"prefix {name} needs a column and a length",
            )
        for name, pairs in self.replacements.items():
            _require(
                all(_is_string_list(pair) and len(pair) == 2 for pair in pairs),
                f"replacements of {name} must be pairs of old and new text",
            )

    @property
    def inputs(self) -> list[str]:
        return [source for source, _ in self.prefixes.values()] + [
            *self.presence_flags.values(),
            *self.replacements,
        ]

    @property
    def outputs(self) -> list[str]:
        return [*self.prefixes, *self.presence_flags, *self.replacements]


@dataclass(frozen=True)
class EventSource:
    """The source table and date column of an activity, and the case attributes it provides.

    ``case`` is only needed when the table's case id column differs from ``LogMapping.case``.
    """

    name: str
    table: str
    time: str
    features: Sequence[str] = ()
    case: str | None = None

    def __post_init__(self) -> None:
        fields = [self.name, self.table, self.time]
        _require(
            _is_string_list(fields) and all(fields),
            f"an event needs a name, a table and a time column: {fields}",
        )
        _require(
            _is_string_list(self.features),
            f"features of {self.name} must be a list of columns",
        )


@dataclass(frozen=True)
class LogMapping:
    """Mapping from source tables to an event log.

    Cases are selected by applying the ``keep`` filter to ``main_table``. ``events`` are listed in lifecycle order,
    which breaks timestamp ties. If ``start_event`` is set, cases must begin with it. Rows with an attribute value
    in ``drop`` are filtered out last. Dates are parsed as ISO strings unless ``date_format`` is set.
    Columns in ``exclude`` are dropped from all tables first, so rows that differ only in them are deduplicated.
    """

    main_table: str
    case: str
    events: Sequence[EventSource]
    keep: Mapping[str, Sequence[str]] = field(default_factory=dict)
    start_event: str | None = None
    drop: Mapping[str, Sequence[str]] = field(default_factory=dict)
    date_format: str | None = None
    exclude: Sequence[str] = ()

    def __post_init__(self) -> None:
        _require(
            _is_string_list([self.main_table, self.case]),
            "main_table and case must be names",
        )
        _require(
            len(set(self.lifecycle)) == len(self.events), "event names must differ"
        )
        _require(
            self.main_events, f"no event comes from the main table {self.main_table}"
        )
        _require(
            self.start_event in (None, *self.lifecycle),
            f"start_event {self.start_event} is not mapped",
        )
        _require_string_lists(self.keep, "keep")
        _require_string_lists(self.drop, "drop")
        _require(set(self.drop) <= set(self.features), "drop may only name features")
        _require(_is_string_list(self.exclude), "exclude must be a list of columns")

    @property
    def lifecycle(self) -> tuple[str, ...]:
        return tuple(event.name for event in self.events)

    @property
    def main_events(self) -> list[str]:
        return [event.name for event in self.events_of(self.main_table)]

    @property
    def tables(self) -> list[str]:
        return list(dict.fromkeys(event.table for event in self.events))

    @property
    def features(self) -> list[str]:
        """The log's attribute columns, excluding features whose names collide with the standard log columns."""
        feature_names = dict.fromkeys(
            name for event in self.events for name in event.features
        )
        return [
            name for name in feature_names if name not in (CASE, EVENT, TIME, CASE_LEN)
        ]

    @property
    def inputs(self) -> list[str]:
        """The source columns used by the ``keep`` filter and the event mappings."""
        columns = [
            name
            for event in self.events
            for name in (event.case or self.case, event.time, *event.features)
        ]
        return [*self.keep, *columns]

    def events_of(self, table: str) -> list[EventSource]:
        return [event for event in self.events if event.table == table]


@dataclass(frozen=True)
class Threshold:
    """The amount in euros above which a contract type falls under EU procurement rules.

    ``label`` is the contract type as written in notices, and ``contract_type`` is its code in the log.
    """

    label: str
    contract_type: str
    amount: float

    def __post_init__(self) -> None:
        _require(
            isinstance(self.amount, (int, float)) and self.amount > 0,
            f"threshold {self.label} must be positive",
        )


@dataclass(frozen=True)
class Folders:
    """Default input and output paths for the CLI. Command-line options take precedence."""

    catalog: str | None = None
    listed_ids: str | None = None
    output: str | None = None


@dataclass(frozen=True)
class Config:
    """Top-level job configuration for a catalogue."""

    log: LogMapping
    text: TextFormat = field(default_factory=TextFormat)
    cleaning: Mapping[str, CleaningRules] = field(default_factory=dict)
    profiled_columns: Mapping[str, Sequence[str]] = field(default_factory=dict)
    thresholds: Sequence[Threshold] = ()
    regions: Sequence[str] = ()
    central_regions: Sequence[str] = ()
    folders: Folders = field(default_factory=Folders)
    description: str = ""

    def __post_init__(self) -> None:
        _require_string_lists(self.profiled_columns, "profiled_columns")
        _require(
            _is_string_list(self.regions) and _is_string_list(self.central_regions),
            "regions must be lists of texts",
        )
        cleaning_inputs = [
            name for table in self.log.tables for name in self.cleaning_of(table).inputs
        ]
        conflicts = sorted(set(self.log.exclude) & {*self.log.inputs, *cleaning_inputs})
        _require(
            not conflicts,
            f"the build needs {', '.join(conflicts)}, which cannot be excluded",
        )

    def cleaning_of(self, table: str) -> CleaningRules:
        return _get_table_setting(self.cleaning, table, CleaningRules())

    def profiled_columns_of(self, table: str) -> Sequence[str]:
        return _get_table_setting(self.profiled_columns, table, ())


def _get_table_setting(section: Mapping, table: str, default):
    return next(
        (value for name, value in section.items() if name.lower() == table.lower()),
        default,
    )


def parse_config(document: Mapping) -> Config:
    """Validate a JSON document and convert it to a ``Config``."""
    try:
        log = document["log"]
        sections = {
            "log": LogMapping(
                **{
                    **log,
                    "events": tuple(EventSource(**event) for event in log["events"]),
                }
            ),
            "text": TextFormat(**document.get("text", {})),
            "cleaning": {
                table: CleaningRules(**rules)
                for table, rules in document.get("cleaning", {}).items()
            },
            "thresholds": tuple(
                Threshold(**entry) for entry in document.get("thresholds", ())
            ),
            "folders": Folders(**document.get("folders", {})),
        }
        return Config(**{**document, **sections})
    except (AttributeError, KeyError, TypeError) as error:
        raise ConfigError(f"malformed configuration: {error!r}") from error


def _read_document(
    source: str, base_dir: Path, visited_paths: tuple[Path, ...] = ()
) -> dict:
    preset_path = PRESETS / f"{source}.json"
    path = (preset_path if preset_path.is_file() else base_dir / source).resolve()
    _require(path not in visited_paths, f"configuration {source} extends itself")
    try:
        document = json.loads(path.read_text(encoding="utf-8"))
    except (OSError, json.JSONDecodeError) as error:
        raise ConfigError(f"cannot read configuration {source}: {error}") from error
    _require(
        isinstance(document, dict), f"configuration {source} must be a JSON object"
    )
    if "extends" not in document:
        return document
    merged = _read_document(
        document.pop("extends"), path.parent, (*visited_paths, path)
    )
    for name, section in document.items():
        both_dicts = isinstance(section, dict) and isinstance(merged.get(name), dict)
        merged[name] = {**merged[name], **section} if both_dicts else section
    return merged


def load_config(source: str) -> Config:
    """Load a preset by name, or a JSON file by path."""
    return parse_config(_read_document(source, Path.cwd()))
