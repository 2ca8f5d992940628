"""String trimming and normalization of missing codes."""

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# All Unicode space separators, such as the no-break space. Tabs are not included.
SPACE_SEPARATORS = "".join(
    c for c in map(chr, range(0x10000)) if unicodedata.category(c) == "Zs"
)

MISSING_CODE = "N/A"


def is_ascii(text: Column) -> Column:
    """Return whether the string contains only single-byte characters."""
    return F.length(text) == F.octet_length(text)


def trim_text(text: Column) -> Column:
    """Trim space separators from both ends, preserving tabs, inner spaces, case and nulls."""
    # Trimming a set of characters costs four times as much as trimming the ASCII space alone.
    return F.when(is_ascii(text), F.trim(text)).otherwise(
        F.btrim(text, F.lit(SPACE_SEPARATORS))
    )


def blank_to_null(text: Column) -> Column:
    """Trim the string and return null if the result is empty."""
    return F.nullif(trim_text(text), F.lit(""))


def clean_code(text: Column, missing: str = MISSING_CODE) -> Column:
    """Trim a code and replace null or blank with ``missing``, so it works as an equi-join key."""
    return F.coalesce(blank_to_null(text), F.lit(missing))


def sql_literal(text: str) -> str:
    """Quote a string as a SQL literal, escaping braces to prevent ``${x}`` substitution."""
    return "'" + re.sub(r"[\\'{]", r"\\\g<0>", text) + "'"
