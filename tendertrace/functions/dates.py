"""Date and duration helpers for ``timestamp_ntz`` columns. Results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
DAYS_PER_MONTH = 30

_ISO_DATE = r"\A\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
# Full years within the nanosecond timestamp range, so that desktop process-mining tools can load the log.
_FIRST_YEAR, _LAST_YEAR = "1678", "2261"


def _to_column(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def timestamp_literal(timestamp: datetime) -> Column:
    """Return a wall-clock time as a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(num_days: int) -> Column:
    """Return an interval of ``num_days`` days, each exactly 86400 seconds long."""
    return F.make_dt_interval(F.lit(num_days))


def parse_time(text: Column | str, date_format: str | None = None) -> Column:
    """Parse a string as a timestamp, returning null for invalid dates.

    By default, accept only real dates in the supported years, as exactly ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
    If ``date_format`` (a Spark datetime pattern) is given, accept any value that matches it.
    """
    text = _to_column(text)
    if date_format is not None:
        pattern = F.lit(date_format)
        return F.when(
            F.try_to_timestamp(text, pattern).isNotNull(),
            F.to_timestamp_ntz(text, pattern),
        )
    is_iso_in_range = F.substring(text, 1, 4).between(
        _FIRST_YEAR, _LAST_YEAR
    ) & text.rlike(_ISO_DATE)
    return F.when(is_iso_in_range, text.try_cast("timestamp_ntz"))


def parse_day(text: Column | str) -> Column:
    """Parse a string as a date, returning null if it is invalid."""
    return parse_time(text).cast("date")


def truncate_to_month(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the first day of its month."""
    return F.trunc(_to_column(timestamp).cast("date"), "month")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed seconds as an exact decimal."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18, 6)")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional days."""
    return seconds_between(start, end).cast("double") / SECONDS_PER_DAY


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time truncated to whole days."""
    return F.extract(F.lit("DAY"), _to_column(end) - _to_column(start))


def day_bucket(timestamp: Column | str, bucket_days: int) -> Column:
    """Return a timestamp's bucket index, using buckets of ``bucket_days`` calendar days."""
    return F.floor(F.unix_date(_to_column(timestamp).cast("date")) / bucket_days)


def duration_thirtieths(start: Column | str, end: Column | str) -> Column:
    """Return ``duration_months`` times 30 as an integer, so that sums and comparisons are exact."""
    start, end = _to_column(start), _to_column(end)
    month_diff = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    exceeds_end = start + F.make_ym_interval(months=month_diff) > end
    months = month_diff - exceeds_end.cast("int")
    return months * DAYS_PER_MONTH + whole_days_between(
        start + F.make_ym_interval(months=months), end
    )


def duration_months(start: Column | str, end: Column | str) -> Column:
    """Return the whole calendar months from start to end, plus the remaining whole days / 30.

    Adding months clamps to the end of the month, so 31 January to 29 February is 1.0. This differs from
    ``months_between``, which returns 1.0 for 28 February to 31 March, whereas this function returns 1.1.
    """
    return duration_thirtieths(start, end) / DAYS_PER_MONTH
