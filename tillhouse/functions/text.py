"""Parse booleans, labels and names from source data and format them for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The catalogue's two boolean encodings: digits, and Sim / Não.
TRUE_VALUES = ("1", "S")
FALSE_VALUES = ("0", "N")

# Labels shown in the marts.
ACTIVE = "Ativo"
INACTIVE = "Inativo"
NOT_STATED = "Não informado"
UNKNOWN = "(desconhecido)"

# Unicode whitespace, including the no-break space, matching Python's str.strip.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"
# One line of text, whitespace, and a final parenthesized group with no nested parentheses.
_TRAILING_LABEL_PATTERN = rf"\A([^\n]*){_WHITESPACE_PATTERN}\(([^()]+)\)\z"


def parse_boolean(text: Column) -> Column:
    """Parse an exact match of a known boolean value; return null for anything else."""
    return F.when(text.isin(*TRUE_VALUES), True).when(text.isin(*FALSE_VALUES), False)


def fill_null_label(text: Column, label: str = NOT_STATED) -> Column:
    """Replace null with ``label``. Empty strings are preserved."""
    return F.coalesce(text, F.lit(label))


def status_label(active: Column) -> Column:
    """Map a nullable active flag to its display label."""
    return fill_null_label(F.when(active, ACTIVE).when(~active, INACTIVE))


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace. Spark's ``trim`` only removes spaces."""
    return F.regexp_replace(
        text,
        rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z",
        "",
    )


def split_trailing_label(text: Column) -> tuple[Column, Column]:
    """Split ``Name (Label)`` at its last parenthesized group, so names may contain parentheses.

    Without a trailing group, the entire text is the name and the label is null.
    """
    has_label = text.rlike(_TRAILING_LABEL_PATTERN)
    name, label = (
        F.regexp_extract(text, _TRAILING_LABEL_PATTERN, group) for group in (1, 2)
    )
    return strip(F.when(has_label, name).otherwise(text)), F.when(
        has_label, strip(label)
    )


def name_key(name: Column) -> Column:
    """Normalize a product name's case and spacing. Accents are preserved."""
    collapsed = F.when(
        name.contains("  "), F.regexp_replace(name, "  +", " ")
    ).otherwise(name)
    return F.lower(F.trim(collapsed))


def digit_shape(text: Column) -> Column:
    """Return a value's format mask by replacing every ASCII digit with 9."""
    no_mask = F.lit(None).cast("string")
    is_ascii = F.octet_length(text) == F.length(text)
    # mask is faster than regexp_replace, but it would also replace non-ASCII digits.
    return F.when(
        is_ascii, F.mask(text, no_mask, no_mask, F.lit("9"), no_mask)
    ).otherwise(F.regexp_replace(text, "[0-9]", "9"))
