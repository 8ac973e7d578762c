"""Standard columns shared by all event logs, and SQL quoting helpers."""

from pyspark.sql import DataFrame

CASE = "case_id"
EVENT = "event_name"
TIME = "event_timestamp"
CASE_LEN = "case_len"


def get_attribute_columns(log: DataFrame) -> list[str]:
    """Return the log's case attribute columns, in schema order."""
    return [name for name in log.columns if name not in (CASE, EVENT, TIME, CASE_LEN)]


def quoted(name: str) -> str:
    """Quote a column name with backticks so that names with dots, spaces or dashes resolve."""
    return "`" + name.replace("`", "``") + "`"


def to_sql_literals(*values: str) -> str:
    """Format strings as comma-separated SQL literals. Wide plans use SQL fragments, which cost one JVM call each."""
    return ", ".join(
        "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'" for value in values
    )
