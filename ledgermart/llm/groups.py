"""Salted joins between rows and their group aggregates, for heavily skewed keys.

Each row gets one of 64 salts. A group's aggregate records the salts in use as a bitmask and is
replicated only for those, so small groups add no overhead and large groups are split 64 ways.
Both sides of the join are plain shuffles, so adaptive query execution (AQE) can split a partition
further if it is still too large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY_TYPE = "struct<id: bigint, text_hash: bigint>"
SALTS = "lanes"
_SALT = "lane"
_SALT_COUNT = 64


def collect_salts(salt_by: str) -> Column:
    """Aggregate the salts derived from column ``salt_by`` into the ``SALTS`` bitmask."""
    salt_bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), _salt(salt_by))
    return F.bit_or(salt_bit).alias(SALTS)


def salted_join(
    rows: DataFrame,
    groups_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join on key and salt. ``groups_df`` must include the ``collect_salts`` bitmask for ``rows``."""
    exploded_df = groups_df.withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), F.lit(_SALT_COUNT - 1)))
    )
    salted_df = exploded_df.filter(F.bit_get(SALTS, _SALT) == 1).drop(SALTS)
    return (
        rows.withColumn(_SALT, _salt(salt_by))
        .join(salted_df, [join_key, _SALT], how)
        .drop(_SALT)
    )


def with_group_aggregates(
    rows: DataFrame,
    group_key: str,
    salt_by: str,
    aggregates: Sequence[Column],
    having: Column | str,
) -> DataFrame:
    """Add group aggregates to each row, keeping only the groups that satisfy ``having``.

    Works like a window aggregate without moving a group to one partition. ``rows`` is read twice.
    """
    groups_df = (
        rows.groupBy(group_key).agg(*aggregates, collect_salts(salt_by)).filter(having)
    )
    return salted_join(rows, groups_df, group_key, salt_by)


def document_key(id_column: str, text_column: str) -> Column:
    """Build a composite ``key`` of id and text hash to distinguish documents with null or duplicate ids."""
    # Match the stored key type exactly so that joins need no cast and preserve partitioning.
    return F.struct(id_column, F.xxhash64(text_column)).cast(KEY_TYPE).alias("key")


def filter_documents_by_keys(
    docs: DataFrame, keys_df: DataFrame, id_column: str, text_column: str
) -> DataFrame:
    """Deterministically select one row of ``docs`` for each ``document_key`` in ``keys_df``.

    Rows that share a key, such as duplicates with null ids, are deduplicated within each task
    before the shuffle. The join then reuses that shuffle.
    """
    keyed_df = docs.select(
        document_key(id_column, text_column), F.struct("*").alias("row")
    )
    tiebreaker = F.col("row").withField(text_column, F.lit("")).cast("string")
    row_number = F.row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    deduped_df = keyed_df.withColumn("copy", row_number).filter(F.col("copy") == 1)
    # Avoid a semi join: Spark would push it below the window and shuffle every duplicate.
    return deduped_df.join(keys_df.select("key").distinct(), "key").select("row.*")


def unpack_row(rows: DataFrame, **columns: Column | str) -> DataFrame:
    """Expand the ``row`` struct into the original input columns, adding or replacing ``columns``."""
    original = {name: F.col("row")[name] for name in rows.schema["row"].dataType.names}
    added = {
        name: F.col(column) if isinstance(column, str) else column
        for name, column in columns.items()
    }
    by_name = {
        name.lower(): value.alias(name)
        for name, value in [*original.items(), *added.items()]
    }
    return rows.select(*by_name.values())


def _salt(salt_by: str) -> Column:
    return F.pmod(F.xxhash64(salt_by), F.lit(_SALT_COUNT)).cast("int")
