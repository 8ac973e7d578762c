"""Column expressions for codes, flags, labels, JSON serialisation and row hashing."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tendertrace.columns import quoted

DIGEST_TYPE = StructType().add("high", "long").add("low", "long")

# Accepted boolean flag values; the decimal forms come from tools that stored the flag as a float.
_FLAG_OFF = ("0", "0.0")
_FLAG_ON = ("1", "1.0")


def code_prefix(code: Column | str, length: int) -> Column:
    """Return the prefix of a hierarchical code, which identifies its group."""
    return F.substring(code, 1, length)


def presence_flag(value: Column | str) -> Column:
    """Return ``"1"`` if the value is not null, otherwise ``"0"``."""
    return F.when(F.isnull(value), "0").otherwise("1")


def replace_all(text: Column, replacements: Iterable[tuple[str, str]]) -> Column:
    """Apply literal, case-sensitive replacements to every occurrence, in the order given."""
    for old, new in replacements:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def flag_as_int(flag: Column) -> Column:
    """Parse a string flag as 0 or 1. Null becomes 0, and unrecognised values become null."""
    return F.when(flag.isNull() | flag.isin(*_FLAG_OFF), 0).when(
        flag.isin(*_FLAG_ON), 1
    )


def canonical_id(identifier: Column | str) -> Column:
    """Normalise an id to fix common data-entry errors: trim spaces and upper-case ASCII letters only."""
    return F.translate(
        F.trim(identifier), string.ascii_lowercase, string.ascii_uppercase
    )


def to_exact_json(value: Column) -> Column:
    """Serialise a value to JSON, preserving microsecond precision in timestamps."""
    return F.to_json(value, {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"})


def row_as_json(columns: Iterable[str]) -> Column:
    return to_exact_json(F.expr(f"struct({', '.join(map(quoted, columns))})"))


def row_digest(columns: Iterable[str]) -> Column:
    """Compute a 128-bit row hash for deduplication, so that unused columns need not be shuffled.

    The hash is independent of column order. Spark's hash skips nulls, so each column gets an explicit null flag.
    """
    hash_args = ", ".join(
        f"{name}, {name} IS NULL" for name in map(quoted, sorted(columns))
    )
    return F.expr(
        f"named_struct('high', xxhash64(1, {hash_args}), 'low', xxhash64(2, {hash_args}))"
    )
