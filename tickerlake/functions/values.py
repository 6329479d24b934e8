"""Safe casts for untrusted strings. Malformed input returns null regardless of ANSI mode."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA_PATTERN = r"^[+-]?(?:\d++(?:\.\d*+)?|\.\d++)"
_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d++)?\z"
_SHORT_EXPONENT_NUMBER_PATTERN = _MANTISSA_PATTERN + r"(?:[eE][+-]?\d{1,3})?\z"
_INTEGER_PATTERN = r"^[+-]?\d++\z"
_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_PHONE_PATTERN = r"^\d{1,18}(?=(?:\.0+)?\z)"


def numeric(text: Column) -> Column:
    """Parse a finite double. Stricter than a cast, which accepts `NaN`, `1d` and surrounding whitespace."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(value) < math.inf), value)


def whole_number(text: Column) -> Column:
    """Parse a bigint without losing precision. Accepts `12.0` and `1.2e1`, but not `12.5`."""
    as_decimal = text.try_cast("decimal(38,18)")
    is_whole = text.rlike(_SHORT_EXPONENT_NUMBER_PATTERN) & (
        as_decimal == F.floor(as_decimal)
    )
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint")).when(
        is_whole, as_decimal.try_cast("bigint")
    )


def real_date(text: Column) -> Column:
    """Parse a valid calendar date in strict yyyy-MM-dd format."""
    return F.when(text.rlike(_DATE_PATTERN), text.try_cast("date"))


def phone_number(text: Column) -> Column:
    """Parse a phone number as a bigint. The feed often formats these as floats, e.g. `15550100.0`."""
    return F.regexp_substr(text, F.lit(_PHONE_PATTERN)).cast("bigint")
