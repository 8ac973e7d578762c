"""Synthetic test tables. All IDs, companies and malformed dates are fictitious."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tendertrace.procurement import LIFECYCLE
from tendertrace.sources.schemas import LOG_SCHEMA, SOURCE_SCHEMAS

_REGISTER_COLUMNS = {
    "economic_operator": "cig codice_fiscale denominazione ruolo tipo_soggetto",
    "work_category": "cig id_categoria descrizione cod_tipo_categoria descrizione_tipo_categoria",
    "contracting_authorities": "codice_fiscale denominazione natura_giuridica_codice natura_giuridica_descrizione",
}
SCHEMAS = {
    **{
        name: pa.schema(dict.fromkeys(columns.split(), pa.string()))
        for name, columns in _REGISTER_COLUMNS.items()
    },
    **{name: to_arrow_schema(schema) for name, schema in SOURCE_SCHEMAS.items()},
    "saved_log": to_arrow_schema(LOG_SCHEMA),
    "listed_ids": pa.schema([("cig_ted", pa.string())]),
}
FRAMEWORK_AGREEMENT_ID = "00UMBRELLA"
NAN = float("nan")

_TENDER_IDS = [f"{i:07d}ABC" for i in range(60)]
_UNMATCHED_IDS = [
    None,
    "",
    "NA",
    "0000001abc",
    " 0000002ABC ",
    "0000000000",
    "ÀÉ😀",
    "ﬀ",
]
_FIRM_IDS = [f"F{i:02d}" for i in range(25)] + [None, "n/a"]
_AMOUNTS = [
    None,
    NAN,
    0.0,
    -0.0,
    -5.0,
    0.005,
    120000.0,
    212850.0,
    214999.99,
    215000.0,
    215000.01,
    5382000.0,
    9e9,
]
_BAD_DATES = [
    None,
    "",
    "NULL",
    "2019-02-29",
    "17/03/2020",
    "2018-7-4",
    "2021",
    "9999-12-31",
    "1677-12-31",
    " 2020-01-01",
    "2020-01-01\n",
    "2020-01-01T10:00:00",
    "2020-01-01 24:00:00",
    "2020-01-01 10:00:00.5",
]
_TEXTS = [
    None,
    "None",
    "plain",
    'a;b "c"',
    "line\nbreak",
    " edge ",
    "back\\slash",
    "007",
    "è",
    "è",
]
_NOTICE_VALUES = {
    "cig_accordo_quadro": [None] * 150 + ["NaN", "UNKNOWN"] * 3 + _TENDER_IDS[:30],
    "cf_amministrazione_appaltante": ["B1", "B1", "B2", None],
    "oggetto_principale_contratto": ["LAVORI", "SERVIZI", "FORNITURE"] * 3
    + ["LAVORI E SERVIZI", "lavori", None],
    "settore": ["SETTORI ORDINARI"] * 12 + ["SETTORI SPECIALI", None],
    "sezione_regionale": [
        "SEZIONE REGIONALE LAZIO",
        "SEZIONE REGIONALE CENTRALE",
        "SEZIONE REGIONALE  PROVINCIA AUTONOMA DI TRENTO",
        "NON CLASSIFICATO",
        "SEZIONE REGIONALE ",
        None,
    ],
    "cod_tipo_scelta_contraente": ["1", "24"] * 8 + ["01", "24.0"],
    "cod_modalita_realizzazione": ["1", "11"] * 8 + [None],
    "cod_cpv": ["45233140-2", "03110000-5", "NA123", "7", None],
    "anno_pubblicazione": ["2020"] * 15 + ["2015"],
}
_LOG_VALUES = {
    "oggetto_principale_contratto": ["W", "S", "U"] * 2 + ["S ", "NA", None],
    "accordo_quadro": ["0", "1", None],
    "importo_lotto": _AMOUNTS,
    "cpv_division": ["03", "45", "", 'q";\n', None],
    "sezione_regionale": [
        "LAZIO",
        "LAZIO",
        "CENTRALE",
        "PA TRENTO",
        " PROVINCIA AUTONOMA DI BOLZANO",
        "Lazio",
        None,
    ],
    "cod_tipo_scelta_contraente": ["1", "24", None],
    "cod_modalita_realizzazione": ["1", None],
}


def _random_timestamp(rng: random.Random, start: datetime) -> datetime:
    """Return a random timestamp biased towards ties, month ends, rule boundaries and daylight saving gaps."""
    edge_cases = [
        datetime(2020, 1, 31),
        datetime(2020, 2, 29),
        datetime(2021, 3, 28, 2, 30),
        datetime(2099, 12, 31),
    ]
    if rng.random() < 0.03:
        return rng.choice(edge_cases)
    days = rng.choice(
        [0, 1, 29, 30, 60, 90, 180, 365, rng.randrange(900), rng.randrange(900)]
    )
    return start + timedelta(
        days=days, seconds=rng.choice([0, 0, 0, 1, rng.randrange(86400)])
    )


def _make_source_row(rng: random.Random, table_name: str) -> dict:
    def make_value(column: pa.Field):
        if column.name in _NOTICE_VALUES:
            return rng.choice(_NOTICE_VALUES[column.name])
        if column.name == "cig":
            return rng.choice(
                _TENDER_IDS + _UNMATCHED_IDS + [FRAMEWORK_AGREEMENT_ID] * 30
            )
        if column.name.startswith("data_"):
            start = (
                datetime(2020, 1, 1)
                if table_name == "tender_notice"
                else datetime(2020, 1, 31)
            )
            return (
                rng.choice(_BAD_DATES)
                if rng.random() < 0.15
                else str(_random_timestamp(rng, start)).removesuffix(" 00:00:00")
            )
        if column.name in ("codice_fiscale", "cf_subappaltante"):
            return rng.choice(_FIRM_IDS)
        return rng.choice(
            {"double": _AMOUNTS, "int64": [*range(40), *[7] * 20]}.get(
                str(column.type), _TEXTS
            )
        )

    return {column.name: make_value(column) for column in SCHEMAS[table_name]}


def _make_case_rows(
    rng: random.Random, case_id: str, n_random_events: int
) -> list[dict]:
    start = datetime(rng.choice([2016, 2019, 2020, 2021, 2022]), rng.choice([1, 3]), 1)
    base_attributes = {name: rng.choice(values) for name, values in _LOG_VALUES.items()}
    events = [
        (rng.choice([*LIFECYCLE, "APPEAL", "audit"]), _random_timestamp(rng, start))
        for _ in range(n_random_events)
    ]
    events += [("TENDER_NOTICE", start)] * (rng.random() < 0.8)
    events += [("CONTRACT_END", start + timedelta(days=1000, microseconds=5))] * (
        rng.random() < 0.4
    )
    return [
        {
            "case_id": case_id,
            "event_name": name,
            "event_timestamp": timestamp,
            "case_len": rng.choice([3, 3, 3, 4]),
        }
        | {
            column: rng.choice([value] * 6 + [None, rng.choice(_LOG_VALUES[column])])
            for column, value in base_attributes.items()
        }
        for name, timestamp in events
    ]


def make_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate small tables with nulls, missing-value markers, duplicates, ties and skew (one tender has a third of the rows)."""
    rng = random.Random(seed)
    tables = {
        name: [_make_source_row(rng, name) for _ in range(150)]
        for name in SOURCE_SCHEMAS
    }
    case_ids = [
        *_TENDER_IDS[40:],
        *(f"{i:07d}LOG" for i in range(70)),
        "NA",
        "ÀÉ😀",
        "ﬀ",
        "0000003log",
    ]
    tables["saved_log"] = _make_case_rows(rng, FRAMEWORK_AGREEMENT_ID, 250)
    tables["saved_log"] += [
        row
        for case_id in case_ids
        for row in _make_case_rows(rng, case_id, rng.choice([0, 1, 2, 5, 12]))
    ]
    candidate_ids = [
        *_TENDER_IDS,
        *case_ids,
        *_UNMATCHED_IDS,
        " 0000003Log",
        "0000004log",
        *[FRAMEWORK_AGREEMENT_ID] * 30,
    ]
    tables["listed_ids"] = [{"cig_ted": rng.choice(candidate_ids)} for _ in range(220)]
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 10)
        rng.shuffle(rows)
    tables |= {
        name: [_make_source_row(rng, name) for _ in range(150)] * 2
        for name in _REGISTER_COLUMNS
    }
    for row in tables["work_category"]:
        row["cod_tipo_categoria"] = rng.choice(["P", "P", "S", "p", None])
    for row in tables["contracting_authorities"]:
        row["codice_fiscale"] = rng.choice(["B1", " B2", "B3", None])
    return tables


def write_part(path: Path, table_name: str, rows: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, SCHEMAS[table_name]), path)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    for name, rows in tables.items():
        write_part(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def make_log_rows(*events: tuple) -> list[dict]:
    """Build event log rows from ``(case_id, activity, ISO timestamp)`` tuples with an optional trailing attribute dict."""
    return [
        {
            "case_id": case_id,
            "event_name": name,
            "event_timestamp": datetime.fromisoformat(timestamp),
            "case_len": 1,
        }
        | dict(*attributes)
        for case_id, name, timestamp, *attributes in events
    ]


def make_trace_rows(
    case: str, names, start: datetime = datetime(2020, 1, 1), **attributes
) -> list[dict]:
    """Build event log rows for a single case, with activities one hour apart."""
    return make_log_rows(
        *(
            (case, name, str(start + timedelta(hours=hour)), attributes)
            for hour, name in enumerate(names)
        )
    )


def create_log_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, SCHEMAS["saved_log"]), LOG_SCHEMA
    )


def group_events_by_case(rows: list[dict]) -> dict[str, list[tuple[datetime, str]]]:
    """Return the deduplicated, sorted events for each case, computed without Spark."""
    lifecycle_rank = {name: position for position, name in enumerate(LIFECYCLE)}
    events_by_case = {}
    for row in rows:
        events_by_case.setdefault(row["case_id"], set()).add(
            (row["event_timestamp"], row["event_name"])
        )
    return {
        case_id: sorted(
            events,
            key=lambda event: (
                event[0],
                lifecycle_rank.get(event[1], len(lifecycle_rank)),
                event[1],
            ),
        )
        for case_id, events in events_by_case.items()
    }
