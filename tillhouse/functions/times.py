"""Date and time parsers that return null for malformed input instead of failing the job.

Spark's casts are too permissive: they accept ``2025`` as a date and ``08:33:18`` as a time today,
and ignore padding. Each parser therefore validates the format first and leaves only calendar checks
to the cast. Instants are ``timestamp_ntz`` values in UTC, independent of the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted input formats; year zero is invalid. In Java, \d matches an ASCII digit, and repeating
# it is about twice as fast as using a {n} quantifier.
_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_DATE_PATTERN = _YEAR_PATTERN + r"-\d\d?-\d\d?"
_DAY_FIRST_DATE_PATTERN = r"\d\d?/\d\d?/" + _YEAR_PATTERN
_TIME_PATTERN = r"[ T]\d\d?:\d\d?:\d\d?(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[-+]\d\d:\d\d"


def safe_date(text: Column) -> Column:
    """Parse ``yyyy-M-d`` as a date. Input with a time component returns null."""
    return F.when(_is_full_match(text, _DATE_PATTERN), text.try_cast("date"))


def safe_datetime(text: Column) -> Column:
    """Parse a date and optional time as ``timestamp_ntz``. Input with a time zone returns null."""
    return F.when(
        _is_full_match(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN})?"),
        text.try_cast("timestamp_ntz"),
    )


def parse_timestamp(text: Column, day_first: bool = False) -> Column:
    """Parse an ISO 8601 timestamp and convert it to UTC. A missing time zone is treated as UTC.

    With ``day_first``, ``d/M/yyyy`` is also accepted and parsed as midnight.
    """
    local_ts = text.try_cast("timestamp_ntz")
    utc_ts = F.convert_timezone(F.substring(text, -6, 6), F.lit("UTC"), local_ts)
    parsed = F.when(
        _is_full_match(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?"), local_ts
    ).when(
        _is_full_match(text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN),
        utc_ts,
    )
    if not day_first:
        return parsed
    year_first = F.array_join(F.reverse(F.split(text, "/")), "-")
    return parsed.when(
        _is_full_match(text, _DAY_FIRST_DATE_PATTERN),
        year_first.try_cast("timestamp_ntz"),
    )


def truncate_to_day(timestamp: Column) -> Column:
    """Return the calendar date of a parsed timestamp."""
    return timestamp.cast("date")


def truncate_to_month(timestamp: Column) -> Column:
    """Return the first day of the month for a date or parsed timestamp."""
    return F.trunc(truncate_to_day(timestamp), "month")


def epoch_micros(timestamp: Column) -> Column:
    """Convert a parsed timestamp to microseconds since the Unix epoch."""
    elapsed = timestamp - F.lit("1970-01-01").cast("timestamp_ntz")
    return (elapsed.cast("decimal(19,6)") * 1_000_000).cast("bigint")


def _is_full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")
