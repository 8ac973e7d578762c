"""Explicit schemas for saved event logs and for streaming sources, whose files cannot be inspected in advance."""

from collections.abc import Mapping

from pyspark.sql import types
from pyspark.sql.types import StructField, StructType

from tendertrace.columns import CASE, CASE_LEN, EVENT, TIME
from tendertrace.config import Config
from tendertrace.procurement import PROCUREMENT

_SPARK_TYPES = {
    "string": types.StringType(),
    "int": types.IntegerType(),
    "bigint": types.LongType(),
    "double": types.DoubleType(),
    "boolean": types.BooleanType(),
    "date": types.DateType(),
    "timestamp_ntz": types.TimestampNTZType(),
}


def _build_schema(
    *names: str, declared: Mapping[str, str] = PROCUREMENT.text.column_types
) -> StructType:
    return StructType(
        [
            StructField(name, _SPARK_TYPES[declared.get(name, "string")])
            for name in names
        ]
    )


def column_types(schema: StructType) -> dict[str, str]:
    return {field.name: field.dataType.simpleString() for field in schema}


def log_schema(config: Config = PROCUREMENT) -> StructType:
    """Return the event log schema for the given config."""
    declared_types = config.text.column_types
    log_types = {
        CASE: declared_types.get(config.log.case, "string"),
        TIME: "timestamp_ntz",
        CASE_LEN: "bigint",
    }
    return _build_schema(
        CASE,
        EVENT,
        TIME,
        *config.log.features,
        CASE_LEN,
        declared={**declared_types, **log_types}
    )


LOG_SCHEMA = log_schema()

SOURCE_SCHEMAS = {
    "tender_notice": _build_schema(
        "cig",
        "cig_accordo_quadro",
        "cf_amministrazione_appaltante",
        "oggetto_lotto",
        "importo_lotto",
        "oggetto_principale_contratto",
        "stato",
        "settore",
        "sezione_regionale",
        "cod_tipo_scelta_contraente",
        "tipo_scelta_contraente",
        "cod_modalita_realizzazione",
        "modalita_realizzazione",
        "cod_cpv",
        "descrizione_cpv",
        "flag_prevalente",
        "anno_pubblicazione",
        "data_pubblicazione",
    ),
    "publications": _build_schema("cig", "data_guce", "data_guri"),
    "awards": _build_schema(
        "cig",
        "id_aggiudicazione",
        "data_aggiudicazione_definitiva",
        "criterio_aggiudicazione",
        "asta_elettronica",
        "importo_aggiudicazione",
        "codice_fiscale",
    ),
    "contract_start": _build_schema(
        "cig",
        "id_aggiudicazione",
        "data_stipula_contratto",
        "data_termine_contrattuale",
    ),
    "subcontracts": _build_schema(
        "cig",
        "data_autorizzazione",
        "cf_subappaltante",
        "codice_fiscale",
        "cod_categoria",
        "descrizione_categoria",
    ),
    "progress_states": _build_schema(
        "cig", "progressivo_sal", "data_emissione_sal", "importo_sal"
    ),
    "suspensions": _build_schema(
        "cig", "data_sospensione", "data_ripresa", "descrizione_motivo"
    ),
    "variants": _build_schema(
        "cig", "data_approvazione_variante", "cod_motivo_variante", "motivo_variante"
    ),
    "contract_end": _build_schema(
        "cig",
        "id_aggiudicazione",
        "data_effettiva_ultimazione",
        "cod_motivo_risoluzione",
        "motivo_risoluzione",
        "cod_motivo_interruzione_anticipata",
        "motivo_interruzione_anticipata",
    ),
    "testing": _build_schema("cig", "data_cert_collaudo", "esito_collaudo"),
}
