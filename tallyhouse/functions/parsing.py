"""Parse CSV fields into typed values. These expressions never raise on malformed input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DataType, DateType, DecimalType, NumericType

# Tokens that the source uses for nulls, holiday weeks and non-holiday weeks.
NULL_TOKENS = ["", "NULL", "null", "NA"]
HOLIDAY_TEXT = "TRUE"
REGULAR_TEXT = "FALSE"

_SIGN = r"\A *+[+-]?"
_DIGITS = r"(?:\d++\.?\d*+|\.\d++)"
_END = r" *+\z"
_NUMBER = rf"{_SIGN}{_DIGITS}(?:[eE][+-]?\d++)?{_END}"
_PLAIN_NUMBER = rf"{_SIGN}{_DIGITS}{_END}"
_ZERO_MANTISSA = rf"{_SIGN}[0.]++[eE]"
_MAX_PRECISION = 38

_DATE_PATTERN = r"\A(\d{1,2})/(\d{1,2})/(?!0000)(\d{4})\z"


def nullify_tokens(text: Column) -> Column:
    """Replace any of the ``NULL_TOKENS`` with null."""
    return F.when(~text.isin(NULL_TOKENS), text)


def is_number(text: Column) -> Column:
    """Return whether the text is ASCII digits with optional sign, decimal point, exponent and surrounding spaces."""
    return text.rlike(_NUMBER)


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a number, rounding half away from zero to the type's scale; return null on invalid input or overflow."""
    # Cast integers back to string after rounding: Spark 4.1 treats a decimal-to-integer try_cast as non-nullable.
    rounded = (
        text
        if isinstance(data_type, DecimalType)
        else text.try_cast("decimal(19,0)").cast("string")
    )
    number = rounded.try_cast(data_type)
    zero = F.lit(0).cast(data_type)
    # Casting 1e-999999999 would compute a power of ten with a billion digits. If the exponent shifts every digit out of
    # decimal range, skip the cast: a negative exponent underflows to zero and a positive one overflows to null.
    max_exponent = F.length(text) + _MAX_PRECISION
    scientific_value = F.when(
        text.rlike(_ZERO_MANTISSA) | (_extract_exponent(text) < -max_exponent), zero
    )
    scientific_value = scientific_value.when(
        _extract_exponent(text) <= max_exponent, number
    )
    return F.when(text.rlike(_PLAIN_NUMBER), number).when(
        is_number(text), scientific_value
    )


def has_digits_beyond(number_text: Column, scale: int) -> Column:
    """Return whether rounding to ``scale`` decimals loses precision. Checks the text, so it is exact at any length."""
    mantissa = F.regexp_extract(number_text, r"[\d.]+", 0)
    digits = F.translate(mantissa, ".", "")
    last_nonzero_position = F.length(F.rtrim(digits, F.lit("0")))
    integer_digits = F.length(F.substring_index(mantissa, ".", 1))
    exponent = F.coalesce(_extract_exponent(number_text), F.lit(0.0))
    exceeds_scale = (last_nonzero_position > 0) & (
        last_nonzero_position - integer_digits - exponent > scale
    )
    has_exponent = number_text.contains("e") | number_text.contains("E")
    return F.when(has_exponent, exceeds_scale).otherwise(
        number_text.rlike(rf"\.\d{{{scale}}}0*+[1-9]")
    )


def parse_date(text: Column) -> Column:
    """Parse a date in ``M/d/yyyy`` format; return null for other formats and invalid dates."""
    return F.when(
        text.rlike(_DATE_PATTERN),
        F.regexp_replace(text, _DATE_PATTERN, "$3-$1-$2").try_cast("date"),
    )


def parse_holiday(text: Column) -> Column:
    """Return true for exactly ``TRUE`` and false for everything else, including null."""
    return text.eqNullSafe(HOLIDAY_TEXT)


def parse_field(text: Column, data_type: DataType) -> Column:
    """Parse a field as the given type. Null tokens already fail number and date parsing, so need no check there."""
    if isinstance(data_type, NumericType):
        return parse_number(text, data_type)
    if isinstance(data_type, DateType):
        return parse_date(text)
    if isinstance(data_type, BooleanType):
        return parse_holiday(text)
    return nullify_tokens(text)


def _extract_exponent(number_text: Column) -> Column:
    return F.regexp_extract(number_text, r"[eE]([+-]?\d+)", 1).try_cast("double")
