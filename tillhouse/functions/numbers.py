"""Parse numbers from free text and compute exact percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Number format in the source data: digits with at most one decimal point or comma.
UNSIGNED_NUMBER_PATTERN = r"[0-9]+(?:[.,][0-9]+)?"
SIGNED_NUMBER_PATTERN = r"[-+]?" + UNSIGNED_NUMBER_PATTERN


def extract_first_number(text: Column, signed: bool = True) -> Column:
    """Extract the first number as a string with ``.`` as the decimal separator; null if none.

    Thousands separators are not supported: ``2.345,60`` returns ``2.345``.
    """
    match = F.regexp_substr(
        text, F.lit(SIGNED_NUMBER_PATTERN if signed else UNSIGNED_NUMBER_PATTERN)
    )
    return F.replace(match, F.lit(","), F.lit("."))


def parse_amount(text: Column) -> Column:
    """Parse an amount such as ``41.90 BRL`` or ``-7,5`` as a double."""
    return extract_first_number(text).cast("double")


def parse_price(text: Column) -> Column:
    """Parse a web page price as a double. A leading dash is punctuation, not a minus sign."""
    return extract_first_number(text, signed=False).cast("double")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite: false for NaN and infinities, null for null."""
    return F.abs(number.cast("double")) < float("inf")


def percent(count: Column, total: Column) -> Column:
    """Return ``count`` as a percentage of ``total``, rounded half up to two decimal places.

    Both inputs are counts, and a ``total`` of 0 returns null. Uses integer division, because
    floating-point error can round a tie the wrong way and flip a threshold check.
    """
    basis_points = F.call_function(
        "div", count * 20_000 + total, F.nullif(total * 2, F.lit(0))
    )
    return basis_points / 100
