"""Deterministic surrogate keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The separator between key parts and the placeholder hashed for a null part. Changing either
# would break compatibility with keys already stored elsewhere.
KEY_SEPARATOR = "-"
NULL_KEY_PART = "_dbt_utils_surrogate_key_null_"


def surrogate_key(*columns: str) -> Column:
    """Return the MD5 hex digest of typed business keys, which is stable across rebuilds."""
    parts = [
        F.coalesce(F.col(name).cast("string"), F.lit(NULL_KEY_PART)) for name in columns
    ]
    return F.md5(F.concat_ws(KEY_SEPARATOR, *parts))
