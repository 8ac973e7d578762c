"""Native column expressions for tokenizing text into words, terms and shingles."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# In Java regexes, whitespace is the space plus the five control characters from tab to carriage return.
_WORD = r"\S+"
_TERM = r"[\p{L}\p{N}\p{M}]+"


def or_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def computed_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, preventing the optimizer from inlining an expensive value into an array loop."""
    return F.get(F.transform(F.array(value), lambda x: func(x)), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def words(text: Column | str) -> Column:
    """Split text on ASCII whitespace and lowercase ASCII letters. Punctuation stays attached."""
    return F.regexp_extract_all(ascii_lower(or_empty(text)), F.lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    return F.regexp_count(or_empty(text), F.lit(_WORD)).cast("long")


def terms(text: Column | str) -> Column:
    """Extract lowercase Unicode alphanumeric tokens, for matching that ignores case and punctuation."""
    return F.regexp_extract_all(F.lower(or_empty(text)), F.lit(_TERM), 0)


def shingles(
    tokens: Column,
    width: int,
    encode: Callable[[Column], Column] = lambda shingle: shingle,
) -> Column:
    """Return encoded, space-joined n-grams of ``width`` tokens. Shorter input yields one, and empty input none."""

    def build_shingles(token_array: Column) -> Column:
        def build_shingle_at(start: Column) -> Column:
            return encode(
                F.concat_ws(
                    " ",
                    *(F.get(token_array, start + offset) for offset in range(width))
                )
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(token_array) - width, F.lit(0)))
        return F.when(
            F.size(token_array) > 0, F.transform(starts, build_shingle_at)
        ).otherwise(F.array())

    return computed_once(tokens, build_shingles)
