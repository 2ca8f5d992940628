"""Numeric parsing. Invalid strings return null instead of raising an error.

Spark's casts accept input that is invalid in a bank file: leading or trailing control characters,
non-ASCII digits, ``12d`` and ``0x1p3``. Each cast is therefore guarded by a regex. Matching is
slower than casting, so it is skipped for common formats where cast and regex are known to agree.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgermart.functions.text import is_ascii

_MANTISSA = r"[+-]?+(?:\d++\.?+\d*+|\.\d++)"
_INTEGER = r"\A\s*+[+-]?+\d++\s*+\z"
_NUMBER = rf"\A\s*+{_MANTISSA}(?:[eE][+-]?\d+)?\s*+\z"
# The decimal cast expands the exponent into digits, so limit the size of the exponent.
_BOUNDED_EXPONENT_NUMBER = rf"\A\s*+{_MANTISSA}(?:[eE][+-]?0*\d{{1,4}})?\s*+\z"


def _is_unpadded(text: Column) -> Column:
    """Check for a leading sign, point or digit and a trailing digit, so a cast trims nothing."""
    last_byte = F.substring(text.cast("binary"), -1, 1)
    return (
        (text >= "+") & (text < ":") & F.lit(string.digits.encode()).contains(last_byte)
    )


def _parse_integral(text: Column, data_type: str) -> Column:
    return F.when(
        _is_unpadded(text) | is_integer_string(text), text.try_cast(data_type)
    )


def is_integer_string(text: Column) -> Column:
    """Return whether the string consists of digits with an optional sign.

    Failed casts are slow, so check this first when many values may be invalid.
    """
    return text.rlike(_INTEGER)


def read_integer(text: Column) -> Column:
    """Parse a 32-bit integer from ASCII digits with an optional sign and surrounding whitespace."""
    return _parse_integral(text, "int")


def read_id(text: Column) -> Column:
    """Parse an id as a 64-bit integer. Ids are compared numerically, so ``007`` equals 7."""
    return _parse_integral(text, "bigint")


def parse_double(text: Column) -> Column:
    """Parse a number with an optional decimal point and exponent as a double."""
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def read_decimal(text: Column, precision: int, scale: int) -> Column:
    """Parse an exact decimal, rounding half away from zero. Return null on overflow."""
    decimal_type = f"decimal({precision},{scale})"
    use_fast_path = (
        _is_unpadded(text) & is_ascii(text) & ~text.contains("e") & ~text.contains("E")
    )
    return F.coalesce(
        F.when(
            use_fast_path | text.rlike(_BOUNDED_EXPONENT_NUMBER),
            text.try_cast(decimal_type),
        ),
        F.when(parse_double(text) == 0, F.lit(0).cast(decimal_type)),
    )


def read_money(text: Column) -> Column:
    """An amount of money as decimal(12,2)."""
    return read_decimal(text, 12, 2)


def normalize_numeric_id(text: Column) -> Column:
    """Normalize an identifier that was converted to floating point upstream.

    ``0012``, ``12.0`` and ``1.2E+1`` all become ``12``; fractions are rounded half to even. Zero
    marks a missing id and becomes null, as do non-numeric strings and values that overflow 64 bits.
    """
    number = text.try_cast("double")
    # The cast to bigint rejects every other overflow, but would clamp 2^63 itself.
    is_valid = text.rlike(_NUMBER) & ~number.isin(0.0, 2.0**63)
    return F.when(is_valid, F.rint(number).try_cast("bigint").cast("string"))
