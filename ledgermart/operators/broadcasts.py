"""Broadcast lookups whose size is checked or bounded, regardless of the source table's size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgermart.session import BROADCAST_BYTES, get_setting
from ledgermart.sources.scratch import checkpoint

# Approximate size of a small row in a hash table.
_SLOT_BYTES = 128
# Bloom filter layout: the number of 64-bit words per page, and the minimum number of pages.
_PAGE_WORDS, _MIN_PAGES = 64, 64
# Average number of keys per row of a paged lookup.
_KEYS_PER_PAGE = 16


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether ``df`` fits the session's broadcast threshold, scanning only up to that size.

    Each row counts as one slot, plus one per ``_SLOT_BYTES`` of its string representation. The
    table fits if no slots remain after skipping as many as the threshold allows.
    """
    extra_slots = F.floor(F.octet_length(F.struct("*").cast("string")) / _SLOT_BYTES)
    slots = df.select(F.explode(F.sequence(F.lit(0), extra_slots))).select()
    return slots.offset(
        get_setting(df.sparkSession, BROADCAST_BYTES) // _SLOT_BYTES
    ).isEmpty()


def flag_possible_members(
    df: DataFrame, members: DataFrame, flag_col: str
) -> DataFrame:
    """Flag rows that may match ``members``, allowing false positives but no false negatives.

    ``members`` must be distinct and non-null. It is broadcast directly if it fits, otherwise as a
    size-bounded Bloom filter whose false positive rate rises as it fills. ``df`` is not shuffled.
    """
    keys = members.columns
    if fits_broadcast(members):
        joined = df.join(
            F.broadcast(members.withColumn(flag_col, F.lit(True))), keys, "left"
        )
        return joined.select(*df.columns, F.isnotnull(flag_col).alias(flag_col))

    page_budget = get_setting(df.sparkSession, BROADCAST_BYTES) // (
        8 * _PAGE_WORDS + _SLOT_BYTES
    )
    page, word, mask = _bloom_address(F.xxhash64(*keys), max(page_budget, _MIN_PAGES))
    by_word = members.groupBy(page.alias("_page"), word.alias("word"))
    words = by_word.agg(F.bit_or(mask).alias("bits"))
    pages = words.groupBy("_page").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("filled")
    )
    dense_words_sql = f"transform(sequence(0, {_PAGE_WORDS - 1}), word -> nvl(filled[word], 0L)) AS _words"
    bloom_filter = F.broadcast(checkpoint(pages.selectExpr("_page", dense_words_sql)))
    might_contain = F.col("_words")[word].bitwiseAND(mask).eqNullSafe(mask)
    joined = df.withColumn("_page", page).join(bloom_filter, "_page", "left")
    return joined.select(*df.columns, might_contain.alias(flag_col))


def with_packed_number(
    df: DataFrame, lookup: DataFrame, key: str, value_col: str, max_value: int
) -> DataFrame | None:
    """Add ``value_col`` (0 to ``max_value``) from a bit-packed lookup without shuffling ``df``.

    ``lookup`` must have unique keys; unmatched keys get 0. It is broadcast as one row per block of
    64 consecutive keys, with one bitmap per bit of the value. Return None if the keys are not
    integers or the packed lookup is still too large to broadcast.
    """
    if not isinstance(lookup.select(key).schema[0].dataType, IntegralType):
        return None
    block_id = F.expr(f"shiftright(bigint(`{key}`), 6)")
    offset_sql = f"int(`{key}` & 63)"
    bit_positions = range(max(max_value.bit_length(), 1))
    bitmaps = [
        F.expr(
            f"bit_or(shiftleft(bigint(getbit(`{value_col}`, {n})), {offset_sql})) AS _digit_{n}"
        )
        for n in bit_positions
    ]
    packed = checkpoint(
        lookup.dropna(subset=key).groupBy(block_id.alias("_keys")).agg(*bitmaps)
    )
    if not fits_broadcast(packed):
        return None
    unpack_sql = " | ".join(
        f"shiftleft(int(getbit(_digit_{n}, {offset_sql})), {n})" for n in bit_positions
    )
    joined = df.join(F.broadcast(packed), block_id == F.col("_keys"), "left")
    return joined.select(*df.columns, F.expr(f"nvl({unpack_sql}, 0)").alias(value_col))


def with_paged_value(
    df: DataFrame, lookup: DataFrame, key: str, value_col: str
) -> DataFrame | None:
    """Add ``value_col`` from a lookup of small values (null if unmatched) without shuffling ``df``.

    ``lookup`` must have unique keys of the same type as in ``df``. Each broadcast row maps several
    keys, so far more fit even if they are sparse. Return None if it is still too large to broadcast.
    """
    non_null_lookup = lookup.dropna(subset=key)
    page = F.pmod(F.xxhash64(key), F.lit(non_null_lookup.count() // _KEYS_PER_PAGE + 1))
    entries = F.map_from_entries(F.collect_list(F.struct(key, value_col))).alias(
        "_entries"
    )
    pages = checkpoint(non_null_lookup.groupBy(page.alias("_page")).agg(entries))
    if not fits_broadcast(pages):
        return None
    joined = df.withColumn("_page", page).join(F.broadcast(pages), "_page", "left")
    return joined.select(
        *df.columns, F.try_element_at("_entries", key).alias(value_col)
    )


def _bloom_address(key_hash: Column, num_pages: int) -> tuple[Column, Column, Column]:
    """Map a hash to its Bloom filter page, word index within that page, and two-bit mask."""
    word, *bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int") for n in range(3)
    )
    first_bit, second_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), pos)
        for pos in bit_positions
    )
    return (
        F.shiftrightunsigned(key_hash, 18) % num_pages,
        word,
        first_bit.bitwiseOR(second_bit),
    )
