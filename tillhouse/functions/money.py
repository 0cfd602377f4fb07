"""Fixed-point money arithmetic. Sums of doubles depend on row order and are not reproducible."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.numbers import extract_first_number

# An int quantity times PRICE_TYPE fits TOTAL_TYPE exactly; a wider price type would lose scale.
PRICE_TYPE = "decimal(27,9)"
TOTAL_TYPE = "decimal(38,9)"

# Below this, a whole number of cents has at most 15 digits, all of which a double preserves.
_EXACT_CENTS_LIMIT = 1e13
# At or above this, Java before version 19 formats a double with more digits than it needs.
_EXTRA_DIGITS_THRESHOLD = 1e16
# Line amounts below this are summed as bigint cents; 900 billion of them fit without overflow.
_FAST_PATH_LIMIT = 1e5


def exact_money(price: Column) -> Column:
    """Convert a double's shortest decimal form to PRICE_TYPE, or null if it does not fit.

    Rounds half up to nine places. Whole cents (nearly all prices) skip Spark's slow string path.
    """
    decimal_price = price.try_cast(PRICE_TYPE)
    candidates = [F.round(decimal_price, -places) for places in (3, 2, 1)]
    shortest = F.coalesce(
        *(F.when(value.cast("double") == price, value) for value in candidates),
        decimal_price,
    )
    return (
        F.when(
            _is_whole_cents(price),
            _from_cents(_to_cents(price), digits=16).cast(PRICE_TYPE),
        )
        .when(F.abs(price) < _EXTRA_DIGITS_THRESHOLD, decimal_price)
        .otherwise(shortest.try_cast(PRICE_TYPE))
    )


def comparable_money(price: Column) -> Column:
    """Return a double with the equality, ordering and PRICE_TYPE value of ``exact_money(price)``.

    Taking the minimum or sorting is much cheaper on doubles than on 27-digit decimals.
    """
    return F.when(_is_whole_cents(price), price).otherwise(
        exact_money(price).cast("double")
    )


def is_positive_money(price: Column) -> Column:
    """Check ``exact_money(price) > 0`` in a form that supports Parquet predicate pushdown."""
    return (price >= 5e-10) & (price < 1e18)


def parse_list_price(text: Column) -> Column:
    """Parse catalogue text such as ``R$ 41,90`` directly to PRICE_TYPE; null without a number."""
    return extract_first_number(text).try_cast(PRICE_TYPE)


def line_revenue(quantity: Column, price: Column) -> Column:
    """Multiply quantity by a PRICE_TYPE price. A null quantity is 0; a null price returns null."""
    return (F.coalesce(quantity, F.lit(0)) * price).cast(TOTAL_TYPE)


def sum_revenue(quantity: Column, raw_price: Column) -> Column:
    """Compute a faster equivalent of ``sum(line_revenue(quantity, exact_money(raw_price)))``.

    Small lines with whole-cent prices are summed as bigint cents, the rest as 38-digit decimals.
    """
    units = F.coalesce(quantity, F.lit(0))
    is_fast_path = _is_whole_cents(raw_price) & (
        F.abs(units * raw_price) < _FAST_PATH_LIMIT
    )
    cents = F.sum(F.when(is_fast_path, units * _to_cents(raw_price)))
    fast_path_total = _from_cents(cents, digits=19).cast(TOTAL_TYPE)
    slow_path_total = F.sum(
        F.when(~is_fast_path, line_revenue(quantity, exact_money(raw_price)))
    )
    return F.coalesce(
        add_totals(fast_path_total, slow_path_total), fast_path_total, slow_path_total
    )


def add_totals(left: Column, right: Column) -> Column:
    """Add two TOTAL_TYPE values. A plain ``+`` would drop the ninth decimal place for a carry."""
    return left.cast("decimal(37,9)") + right.cast("decimal(37,9)")


def total_or_zero(total: Column) -> Column:
    """Replace a null TOTAL_TYPE value with 0."""
    return F.coalesce(total, F.lit(0).cast(TOTAL_TYPE))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two amounts as doubles, returning null if the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def _is_whole_cents(price: Column) -> Column:
    return (F.abs(price) < _EXACT_CENTS_LIMIT) & (F.rint(price * 100) / 100 == price)


def _to_cents(price: Column) -> Column:
    return F.rint(price * 100).cast("bigint")


def _from_cents(cents: Column, digits: int) -> Column:
    return cents.cast(f"decimal({digits},0)") * F.lit(Decimal("0.01"))
