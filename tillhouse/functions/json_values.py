"""Type-checked accessors for JSON values stored in variant columns.

A cast would silently coerce ``"12"`` to 12 and ``12.7`` to 12. These functions return null for a
value of the wrong JSON type instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import parse_amount


def json_kind(value: Column) -> Column:
    """Return a value's JSON type: null, string, boolean, array, object or number."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "STRING", "string")
        .when(spark_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), "number")
        .when(spark_type == "VOID", "null")
        .otherwise(F.lower(F.substring_index(spark_type, "<", 1)))
    )


def json_text(value: Column) -> Column:
    """Return the unescaped value of a JSON string, or null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def json_integer(value: Column, integer_type: str = "bigint") -> Column:
    """Return a JSON integer as ``integer_type``, or null on overflow or a type mismatch."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(integer_type))


def json_amount(value: Column) -> Column:
    """Parse an amount from a JSON number or a string such as ``41.90 BRL``."""
    spark_type = F.schema_of_variant(value)
    return F.when(spark_type == "STRING", parse_amount(value.cast("string"))).when(
        spark_type != "BOOLEAN", value.try_cast("double")
    )
