import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Context, Decimal

import pytest
from pyspark.sql import functions as F

from tillhouse.functions import money, numbers, text, times

NAN, INF = float("nan"), float("inf")
HIGH_PRECISION_CONTEXT = Context(prec=60)


@pytest.fixture
def apply(frame):
    """Evaluate a column function on each value and return the results in order."""

    def evaluate(function, values, data_type="string"):
        df = frame(enumerate(values), f"place int, value {data_type}").repartition(2)
        return [
            row[1]
            for row in sorted(df.select("place", function(F.col("value"))).collect())
        ]

    return evaluate


@pytest.fixture
def check(apply):
    def assert_cases(function, cases):
        assert dict(zip(cases, apply(function, cases))) == cases

    return assert_cases


def test_parse_amount_extracts_first_signed_number(check):
    cases = {
        "41.90 BRL": 41.9,
        "-7,5": -7.5,
        "- 7": 7.0,
        "2.345,60": 2.345,
        "x+3.": 3.0,
        ".5": 5.0,
    }
    check(
        numbers.parse_amount,
        cases | {"a combinar": None, "": None, "٣": None, None: None},
    )


def test_parse_price_ignores_sign(check):
    check(numbers.parse_price, {"-5,5": 5.5, "R$ 199,90": 199.9, "grátis": None})


def test_parse_list_price_returns_exact_decimal(check):
    cases = {
        "R$ 41,90": Decimal("41.9"),
        "0.0000000005": Decimal("1e-9"),
        "9" * 19: None,
        "": None,
    }
    check(money.parse_list_price, cases)


def test_parse_boolean_requires_exact_match(check):
    cases = {
        "1": True,
        "S": True,
        "0": False,
        "N": False,
        "s": None,
        " 1": None,
        None: None,
    }
    check(text.parse_boolean, cases)


def test_status_labels(apply):
    labels = apply(text.status_label, [True, False, None], "boolean")
    assert labels == ["Ativo", "Inativo", "Não informado"]


def test_split_trailing_label_extracts_last_parenthesized_group(check):
    cases = {
        "Trena (Jardim)": ("Trena", "Jardim"),
        "Trena (refil) (Jardim)": ("Trena (refil)", "Jardim"),
        "Pá  ( Casa )": ("Pá", "Casa"),
        "Trena(Jardim)": ("Trena(Jardim)", None),
        "Trena (a (b))": ("Trena (a (b))", None),
        "Pá ()": ("Pá ()", None),
        " Pá ": ("Pá", None),
    }
    check(lambda value: F.struct(*text.split_trailing_label(value)), cases)


def test_name_normalization_and_digit_masking(check):
    check(text.name_key, {"  PÁ   de  Jardim ": "pá de jardim", "a\tb": "a\tb"})
    check(text.digit_shape, {"R$ 10,5x": "R$ 99,9x", "é٣1": "é٣9", "": ""})


def test_safe_date_requires_valid_format_and_calendar_date(check):
    invalid = [
        "2025",
        "2025-02-30",
        " 2025-01-02",
        "2025-01-02\n",
        "2025-01-02 10:00:00",
        "0000-01-01",
    ]
    check(times.safe_date, {"2025-1-2": date(2025, 1, 2)} | dict.fromkeys(invalid))


def test_safe_datetime_rejects_time_zones_and_partial_times(check):
    invalid = [
        "08:33:18",
        "2025-01-02 10:00",
        "2025-01-02 24:00:00",
        "2025-01-02T10:00:00Z",
    ]
    valid = {
        "2025-1-2": datetime(2025, 1, 2),
        "2025-03-09T2:30:0.25": datetime(2025, 3, 9, 2, 30, 0, 250000),
    }
    check(times.safe_datetime, valid | dict.fromkeys(invalid))


def test_parse_timestamp_converts_to_utc(check):
    cases = {
        "2025-12-31T23:30:00-03:00": datetime(2026, 1, 1, 2, 30),
        "2025-01-01 00:00:00.5+05:30": datetime(2024, 12, 31, 18, 30, 0, 500000),
        "2025-01-01T10:00:00Z": datetime(2025, 1, 1, 10),
        "2025-01-01T10:00:00+25:00": None,
        "31/2/2025": None,
    }
    check(times.parse_timestamp, cases | {"1/2/2025": None})
    cases["1/2/2025"] = datetime(2025, 2, 1)
    check(lambda value: times.parse_timestamp(value, day_first=True), cases)


def test_percent_rounds_half_up(frame):
    df = frame([(201, 20_000), (1, 3), (0, 0)], "part bigint, whole bigint")
    result = df.select(numbers.percent(F.col("part"), F.col("whole")))
    assert [row[0] for row in result.collect()] == [1.01, 33.33, None]


def reference_exact_money(value):
    if value is None or not abs(value) < 1e18:
        return None
    return Decimal(repr(value)).quantize(
        Decimal("1e-9"), ROUND_HALF_UP, HIGH_PRECISION_CONTEXT
    )


def generate_edge_case_doubles():
    rng = random.Random(7)
    values = [
        None,
        NAN,
        INF,
        -INF,
        0.0,
        -0.0,
        5e-10,
        4.9e-10,
        0.1 + 0.2,
        1e18,
        1e308,
        1e18 - 128,
    ]
    values += [
        rng.randrange(-(10**digits), 10**digits) / 100 for digits in range(1, 19)
    ] * 5
    values += [
        float(f"{rng.uniform(-10, 10):.{rng.randrange(17)}f}e{exponent}")
        for exponent in range(-11, 19)
        for _ in range(200)
    ]
    return values


def test_exact_money_uses_shortest_decimal_representation_of_double(apply):
    values = generate_edge_case_doubles()
    expected = [reference_exact_money(value) for value in values]
    assert apply(money.exact_money, values, "double") == expected
    round_tripped = apply(
        lambda value: money.exact_money(money.comparable_money(value)), values, "double"
    )
    assert round_tripped == expected
    positive_flags = apply(money.is_positive_money, values, "double")
    assert list(map(bool, positive_flags)) == [
        amount is not None and amount > 0 for amount in expected
    ]


def test_fast_revenue_sum_is_exact(frame):
    rng = random.Random(3)
    quantities = [None, 0, 1, -3, 17, 99_999]
    rows = [
        (rng.randrange(40), rng.choice(quantities), price)
        for price in generate_edge_case_doubles()
    ]
    rows += [
        (100, 2, None),
        (100, 2, NAN),
        (101, None, 9.99),
        (102, 2**31 - 1, 9e17),
        (103, 3, 0.1),
    ]
    expected = dict.fromkeys(group for group, _, _ in rows)
    for group, quantity, price in rows:
        if (amount := reference_exact_money(price)) is not None:
            expected[group] = HIGH_PRECISION_CONTEXT.fma(
                quantity or 0, amount, expected[group] or 0
            )
    grouped = frame(rows, "id int, quantity int, price double").groupBy("id")
    result = grouped.agg(
        money.sum_revenue(F.col("quantity"), F.col("price")).alias("total")
    )
    assert dict(result.dtypes)["total"] == money.TOTAL_TYPE
    assert dict(map(tuple, result.collect())) == expected
