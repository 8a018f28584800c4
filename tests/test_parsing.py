"""Check field parsing against Python's decimals and dates. All inputs are synthetic, some deliberately malformed."""

from __future__ import annotations

import random
import re
from datetime import date
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pyarrow as pa
import pytest
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, LongType, StringType

from tallyhouse.functions import parsing
from tallyhouse.functions.dates import (
    date_key,
    date_from_key,
    quarter_label,
    quarter_label_from_key,
)
from tallyhouse.functions.money import format_currency, format_number

TEXT_COLUMN = "text"
INVALID_NUMBERS = [
    "",
    " ",
    "N/A",
    "NaN",
    "Infinity",
    "$5",
    "1,000",
    "1 0",
    "\t1",
    "1\n",
]
UNSUPPORTED_NOTATIONS = ["1d", "0x1", "e1", ".", "١", "--1"]
BOUNDARY_VALUES = [
    "99999999.994",
    "99999999.995",
    "9223372036854775807.4",
    "9223372036854775807.5",
    f"{-(2**63)}.4",
]


def evaluate(spark, texts: list[str | None], expression: Column) -> dict:
    df = spark.createDataFrame(
        pa.table({TEXT_COLUMN: pa.array(texts, pa.string())})
    ).repartition(1)
    return dict(df.select(TEXT_COLUMN, expression).collect())


def random_numbers(count: int) -> list[str]:
    rng = random.Random(1)

    def generate_digits() -> str:
        return "".join(rng.choices("0045599", k=rng.choice([0, 1, 2, 3, 8, 19, 45])))

    def generate_number() -> str:
        exponent = rng.choice(["", "", f"e{rng.randint(-50, 50)}", "E+01"])
        return (
            rng.choice(["", "-", " +"])
            + generate_digits()
            + rng.choice([".", ""])
            + generate_digits()
            + exponent
        )

    return [generate_number() for _ in range(count)]


def round_within_bounds(
    text: str, scale: int, lowest: Decimal | int, highest: Decimal | int
) -> Decimal | None:
    if not re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII):
        return None
    with localcontext(prec=300):
        value = Decimal(text).quantize(Decimal(10) ** -scale, ROUND_HALF_UP)
    return value if lowest <= value <= highest else None


@pytest.mark.parametrize(
    "data_type, scale, lowest, highest",
    [
        (DecimalType(10, 2), 2, Decimal("-99999999.99"), Decimal("99999999.99")),
        (LongType(), 0, -(2**63), 2**63 - 1),
    ],
)
def test_parse_number_rounds_half_away_from_zero_or_returns_null(
    spark, data_type, scale, lowest, highest
):
    texts = [
        *random_numbers(3000),
        *INVALID_NUMBERS,
        *UNSUPPORTED_NOTATIONS,
        *BOUNDARY_VALUES,
    ]
    parsed = parsing.parse_number(F.col(TEXT_COLUMN), data_type)
    # Evaluate the null check in a separate query, where the optimizer is free to rewrite it.
    is_rounded = parsed.isNotNull() & parsing.has_digits_beyond(
        F.col(TEXT_COLUMN), scale
    )

    expected = {
        text: round_within_bounds(text, scale, lowest, highest) for text in texts
    }
    assert evaluate(spark, texts, parsed) == expected
    assert evaluate(spark, texts, is_rounded) == {
        text: number is not None and number != Decimal(text)
        for text, number in expected.items()
    }


def test_parse_number_handles_huge_exponents_without_expanding_them(spark):
    expected = {
        "1e999999999": None,
        "1e-999999999": 0,
        "0e99999999999": 0,
        "-5e-99999999999999999999": 0,
    }
    expected |= {
        "7" + "0" * 100_000 + "e-100000": 7,
        "0." + "0" * 100_000 + "42e100002": 42,
    }
    assert (
        evaluate(
            spark, list(expected), parsing.parse_number(F.col(TEXT_COLUMN), LongType())
        )
        == expected
    )


def test_parse_date_accepts_month_day_year_or_returns_null(spark):
    valid_dates = {
        "2/5/2010": date(2010, 2, 5),
        "02/05/2010": date(2010, 2, 5),
        "2/29/2024": date(2024, 2, 29),
    }
    invalid_dates = [
        "13/45/2010",
        "2/29/2023",
        "2010-02-05",
        "2/5/10",
        " 2/5/2010",
        "2/5/2010 10:00",
        "0/1/2020",
        None,
    ]
    expected = valid_dates | dict.fromkeys(invalid_dates)
    assert (
        evaluate(spark, list(expected), parsing.parse_date(F.col(TEXT_COLUMN)))
        == expected
    )


def test_parse_holiday_requires_exact_uppercase_true(spark):
    expected = {"TRUE": True} | dict.fromkeys(
        ["true", "TRUE ", "1", "FALSE", "NA", None], False
    )
    assert (
        evaluate(spark, list(expected), parsing.parse_holiday(F.col(TEXT_COLUMN)))
        == expected
    )


def test_null_tokens_require_exact_match(spark):
    expected = dict.fromkeys(["", "NULL", "null", "NA"]) | {
        text: text for text in ("Null", "na", " NA")
    }
    assert (
        evaluate(
            spark, list(expected), parsing.parse_field(F.col(TEXT_COLUMN), StringType())
        )
        == expected
    )


def test_amount_formatting_rounds_half_to_even(spark):
    amount = F.col(TEXT_COLUMN).cast("decimal(28,3)")
    expected = {
        "1234567.5": ["$1,234,568", "1,234,567.50"],
        "-2.5": ["$-2", "-2.50"],
        "0.125": ["$0", "0.12"],
        None: ["-", "-"],
    }
    assert (
        evaluate(
            spark,
            list(expected),
            F.array(format_currency(amount), format_number(amount)),
        )
        == expected
    )


def test_date_keys_round_trip_to_dates_and_quarters(spark):
    dates_df = spark.range(-800, 800).select(
        F.date_from_unix_date(F.col("id").cast("int")).alias("day")
    )
    keyed_df = dates_df.withColumn("key", date_key("day"))
    round_trip_matches = (date_from_key("key") == F.col("day")) & (
        quarter_label_from_key("key") == quarter_label("day")
    )
    assert keyed_df.agg(F.every(round_trip_matches), F.min("key")).first() == (
        True,
        19671024,
    )
