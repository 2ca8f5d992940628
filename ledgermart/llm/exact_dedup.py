"""Exact deduplication in Spark SQL using a binomial tree merge of sorted digest runs.

Each input partition maps to one leaf, whose distinct digests form sorted runs. Each merge step
combines the runs of ``fan_in`` adjacent nodes into the first node and keeps one entry per digest,
holding the smallest identifier and the row count. Digests are range-partitioned with one tree per
range, which keeps runs short and avoids a single-task bottleneck at the root.

Texts are read once and never shuffled. A duplicate group of any size takes one entry per run.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermart.llm.groups import (
    SALTS,
    document_key,
    salted_join,
    filter_documents_by_keys,
    collect_salts,
)
from ledgermart.sources.scratch import materialize


def mark_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    keep_largest: bool = False,
    fan_in: int = 4,
    levels: int = 3,
    run_length: int = 1024,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row per
    duplicate group is marked ``kept``, even among identical rows: one with the smallest id, or the
    largest if ``keep_largest`` is set. A null id is kept only if the group has no non-null id.
    Empty input returns no rows.

    The tree has ``fan_in ** levels`` leaves, and a fully merged run has about ``run_length``
    entries. These three parameters affect performance only, not the result.
    """
    marked_df = _compute_duplicate_marks(
        docs, id_column, text_column, keep_largest, fan_in, levels, run_length
    )
    return marked_df.select(F.col("key.id").alias(id_column), *marked_df.columns[1:])


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    *,
    keep_largest: bool = False,
    fan_in: int = 4,
    levels: int = 3,
    run_length: int = 1024,
) -> DataFrame:
    """Return the rows marked ``kept`` by ``mark_exact_duplicates``, with all columns unchanged."""
    marked_df = _compute_duplicate_marks(
        docs, id_column, text_column, keep_largest, fan_in, levels, run_length
    )
    return filter_documents_by_keys(
        docs, marked_df.filter("kept"), id_column, text_column
    )


def _compute_duplicate_marks(
    docs: DataFrame,
    id_column: str,
    text_column: str,
    keep_largest: bool,
    fan_in: int,
    levels: int,
    run_length: int,
) -> DataFrame:
    if fan_in < 2 or levels < 1 or run_length < 1:
        raise ValueError(
            "The fan-in must be 2 or more, and levels and run length 1 or more."
        )
    digests_df = materialize(
        docs.select(
            document_key(id_column, text_column),
            _normalize_text(text_column).alias("text"),
            F.spark_partition_id().alias("partition"),
            F.monotonically_increasing_id().alias("serial"),
        ).select("key", "partition", "serial", _digest("text").alias("digest")),
        "digests",
    )
    runs_df = _leaf_runs(
        digests_df, keep_largest, fan_in**levels, 1 + digests_df.count() // run_length
    )
    for level in range(1, levels + 1):
        runs_df = _merge_runs(runs_df, fan_in**level)

    # Use an outer generator, or Spark would merge every run again just to check that it is non-empty.
    duplicates_df = runs_df.select(F.inline_outer("run")).filter(F.col("size") > 1)
    is_unique = F.col("size").isNull()
    return salted_join(digests_df, duplicates_df, "digest", "serial", "left").select(
        "key",
        F.when(is_unique, F.col("key.id"))
        .otherwise(F.col("first.id"))
        .alias("keep_id"),
        F.coalesce("size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("first.serial") == F.col("serial"))).alias("kept"),
        F.lower(F.hex("digest.sha256")).alias("text_sha256"),
    )


def _normalize_text(text_column: str) -> Column:
    lowercased = F.translate(
        text_column, string.ascii_uppercase, string.ascii_lowercase
    )
    return F.coalesce(lowercased, F.lit("")).cast("binary")


def _digest(text_column: str) -> Column:
    """Build a SHA-256 digest, plus a length and independent checksum to guard merges against collisions."""
    return F.struct(
        F.unhex(F.sha2(text_column, 256)).alias("sha256"),
        F.length(text_column).alias("bytes"),
        F.xxhash64(text_column).alias("checksum"),
    )


def _leaf_runs(
    digests_df: DataFrame, keep_largest: bool, num_leaves: int, num_ranges: int
) -> DataFrame:
    """Build ``(range, node, run)`` rows; each run lists ``(digest, first, size, lanes)`` sorted by digest."""
    doc_id = F.col("key.id")
    # Build the sort key so that the row to keep always sorts first.
    sort_key = F.struct(
        doc_id.isNull().alias("unnamed"),
        (F.bitwise_not(doc_id) if keep_largest else doc_id).alias("order"),
        doc_id.alias("id"),
        "serial",
    )
    entries_df = digests_df.groupBy(
        (F.col("partition") % num_leaves).alias("node"), "digest"
    ).agg(
        F.min(sort_key).alias("first"),
        F.count("*").alias("size"),
        collect_salts("serial"),
    )
    hash_fraction = (
        F.conv(F.hex(F.substring("digest.sha256", 1, 6)), 16, 10).cast("bigint") / 2**48
    )
    run = F.sort_array(F.collect_list(F.struct("digest", "first", "size", SALTS)))
    return entries_df.groupBy(
        F.floor(hash_fraction * num_ranges).alias("range"), "node"
    ).agg(run.alias("run"))


def _merge_runs(runs_df: DataFrame, span: int) -> DataFrame:
    """Merge the runs of every ``span`` adjacent leaves into one run assigned to the first leaf."""
    parent_node = (F.col("node") - F.col("node") % span).alias("node")
    # The JVM's sort detects the presorted runs in the concatenation, so this is a multiway merge.
    merged_df = runs_df.groupBy("range", parent_node).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("entries")
    )
    entries = F.col("entries")
    group_starts = F.col("heads")

    def is_group_start(index: Column) -> Column:
        return ~F.get(entries, index)["digest"].eqNullSafe(
            F.get(entries, index - 1)["digest"]
        )

    def merge_entries(acc: Column, entry: Column) -> Column:
        combined = acc.withField("size", acc["size"] + entry["size"])
        return combined.withField(SALTS, acc[SALTS].bitwiseOR(entry[SALTS]))

    def reduce_group(start: Column, group_index: Column) -> Column:
        end = F.coalesce(F.get(group_starts, group_index + 1), F.size(entries))
        return F.aggregate(
            F.slice(entries, start + 2, end - start - 1),
            F.get(entries, start),
            merge_entries,
        )

    indices = F.sequence(F.lit(0), F.size(entries) - 1)
    grouped_df = merged_df.withColumn("heads", F.filter(indices, is_group_start))
    return grouped_df.select(
        "range", "node", F.transform(group_starts, reduce_group).alias("run")
    )
