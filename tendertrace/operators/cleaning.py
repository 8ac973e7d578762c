"""Row-wise cleaning of source tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendertrace.columns import quoted
from tendertrace.config import Config, require_columns
from tendertrace.functions.text import (
    code_prefix,
    flag_as_int,
    presence_flag,
    replace_all,
)


def clean_table(table: DataFrame, table_name: str, config: Config) -> DataFrame:
    """Add the configured derived columns and apply label replacements. No rows are dropped or merged."""
    rules = config.cleaning_of(table_name)
    require_columns(table_name, table.columns, rules.inputs)
    cleaned_columns = {
        **{
            target: code_prefix(quoted(source), length)
            for target, (source, length) in rules.prefixes.items()
        },
        **{
            target: presence_flag(quoted(source))
            for target, source in rules.presence_flags.items()
        },
        **{
            column: replace_all(F.col(quoted(column)), pairs)
            for column, pairs in rules.replacements.items()
        },
    }
    return table.withColumns(cleaned_columns) if cleaned_columns else table


def normalize_flag(table: DataFrame, column: str) -> DataFrame:
    """Convert a yes/no column to 0 or 1. Unrecognized values become null and are saved in ``rejected_text``."""
    text = F.col(quoted(column))
    flag = flag_as_int(text)
    return table.withColumns(
        {column: flag, "rejected_text": F.when(flag.isNull(), text)}
    )
