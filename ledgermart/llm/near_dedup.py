"""Near-duplicate detection using MinHash LSH, star-shaped candidates and exact Jaccard checks.

1. Texts with the same words are collapsed into one node, so exact duplicates are never compared.
2. Nodes whose signatures match in a band share a bucket. Each is compared only with the centre of
   the bucket (a star), so a bucket of n nodes yields n - 1 candidate pairs.
3. A star misses an edge between two nodes that are both dissimilar to its centre. Nodes in buckets
   that still span several components are therefore re-bucketed by their rarest shingles (prefix
   filtering), since every similar pair shares one. Star comparisons repeat until no bucket can
   merge two components; exact overlap bounds prune most pairs before comparison.

Every edge is verified against the actual words. A false negative can only occur when the two
signatures match in no band.
"""

import itertools
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm import minhash
from ledgermart.llm.groups import (
    SALTS,
    document_key,
    salted_join,
    filter_documents_by_keys,
    collect_salts,
    with_group_aggregates,
)
from ledgermart.llm.tasks import map_chunks, limit_arrow_batch_size
from ledgermart.operators.graphs import connected_components
from ledgermart.sources.scratch import materialize

# Factor by which the number of centres per bucket grows on each iteration.
_CENTRE_GROWTH = 16
_CENTRES_PER_SAMPLE = 256
# Buckets with at most this many members are resolved in a single iteration.
_SMALL_BUCKET = 32
# Bitmap columns with one bit per shingle hash class, set if a node has an odd count in that class.
_PARITIES = [f"parity{i}" for i in range(16)]
_MEMBER_COLUMNS = ["bucket", "node", "size", "reach", "private", *_PARITIES]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and MinHash LSH parameters for candidate generation.

    A pair with Jaccard similarity s shares no bucket with probability (1 - s ** rows) ** bands.
    With the defaults, that is five in a million at the threshold and far lower above it.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    bands: int = 32
    rows: int = 4

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows) < 1
        ):
            raise ValueError(
                "The threshold must be in (0, 1], and all counts positive."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly on it."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def mark_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each row.

    ``component_id`` is the smallest id in the row's connected component. ``kept`` is true when it
    equals the row's id, so duplicate rows get the same result. A null id is chosen only if the
    component has no other. Texts that are null or have no words match nothing; a text shorter than
    the shingle size is treated as a single shingle. Empty input returns no rows.
    """
    marks = _compute_duplicate_marks(docs, similarity, id_column, text_column)
    return marks.select(
        F.col("key.id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.col("keeper.id").alias("component_id"),
        F.col("key.id").eqNullSafe(F.col("keeper.id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return exactly one unchanged row per component, from those ``mark_near_duplicates`` keeps."""
    marks = _compute_duplicate_marks(docs, similarity, id_column, text_column)
    return filter_documents_by_keys(
        docs, marks.filter("key = keeper"), id_column, text_column
    )


def _compute_duplicate_marks(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return ``(key, size, keeper)`` per row, where ``keeper`` is the key of its canonical row."""
    limit_arrow_batch_size(docs.sparkSession)
    keyed = docs.select(
        document_key(id_column, text_column), F.col(text_column).alias("text")
    )
    minhash_params = (similarity.shingle_words, similarity.bands, similarity.rows)
    sketch = map_chunks(
        F.col("text"),
        lambda texts: minhash.compute_sketches(texts, *minhash_params),
        "size bigint, digest binary, buckets array<bigint>",
    )
    sketches = keyed.withColumn("sketch", sketch).select("key", "sketch.*")
    sketches = _materialize_and_release_shuffles(
        sketches.withColumn("serial", F.monotonically_increasing_id()), "sketches"
    )

    # Collapse exact duplicates into one node, represented by the row with the smallest id.
    sort_key = F.struct(F.col("key.id").isNull().alias("unnamed"), "key").alias(
        "choice"
    )
    first_row = F.min(
        F.struct(sort_key, F.col("serial").alias("node"), "size", "buckets")
    ).alias("first")
    digest_groups = (
        sketches.filter("size > 0")
        .groupBy("digest")
        .agg(first_row, collect_salts("serial"))
    )
    nodes = _materialize_and_release_shuffles(
        digest_groups.select("digest", SALTS, "first.*"), "nodes"
    )

    node_keys = nodes.select("node", "choice", F.struct("digest", SALTS).alias("text"))
    labelled = _with_components(node_keys, _find_components(nodes, keyed, similarity))
    canonical_aggs = [F.min("choice")["key"].alias("keeper")]
    canonical_keys = with_group_aggregates(
        labelled, "component", "node", canonical_aggs, F.lit(True)
    )
    marked = salted_join(
        sketches, canonical_keys.select("text.*", "keeper"), "digest", "serial", "left"
    )
    return marked.select("key", "size", F.coalesce("keeper", "key").alias("keeper"))


def _find_components(
    nodes: DataFrame, keyed: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, component)`` for nodes with at least one near-duplicate."""
    banded = nodes.select("node", F.explode("buckets").alias("bucket"))
    bucket_aggs = [F.min("node").alias("centre"), F.count("*").alias("members")]
    shared_buckets = with_group_aggregates(
        banded, "bucket", "node", bucket_aggs, "members > 1"
    )
    candidates = _materialize_and_release_shuffles(
        shared_buckets.filter("node != centre").drop("members"), "spokes"
    )

    candidate_nodes = candidates.select(
        F.explode(F.array("node", "centre")).alias("node")
    ).distinct()
    candidate_keys = nodes.join(candidate_nodes, "node").select("choice.key", "node")
    texts = _materialize_and_release_shuffles(
        keyed.join(candidate_keys, "key").dropDuplicates(["key"]).drop("key"),
        "candidates",
    )
    components = connected_components(_confirm(candidates, texts, similarity))

    unresolved_aggs = [(F.min("component") != F.max("component")).alias("unsettled")]
    labelled = _with_components(candidates, components)
    unresolved = with_group_aggregates(
        labelled, "bucket", "node", unresolved_aggs, "unsettled"
    )
    members = _prefix_filter_buckets(texts.join(unresolved, "node", "semi"), similarity)
    for iteration in itertools.count():
        members = _materialize_and_release_shuffles(
            _filter_unresolved_members(members, components), "open-buckets"
        )
        if members.isEmpty():
            return components
        centres = _select_centres(members, _CENTRE_GROWTH**iteration - 1)
        edges = _materialize_and_release_shuffles(
            _confirm(_candidate_pairs(members, centres, similarity), texts, similarity),
            "links",
        )
        if not edges.isEmpty():
            components = connected_components(edges.union(components))
        members = members.join(centres, ["bucket", "node"], "anti")


def _confirm(
    candidates: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``(node, centre)`` pairs that meet the Jaccard threshold, as ``(source, target)``."""
    pairs = candidates.select("node", "centre").distinct()
    centres = pairs.groupBy("centre").agg(collect_salts("node"))
    centres = centres.join(
        texts.select("node", "text").toDF("centre", "centre_text"), "centre"
    )
    text_pairs = salted_join(pairs.join(texts, "node"), centres, "centre", "node")
    overlap = map_chunks(
        F.struct("text", "centre_text"),
        lambda chunk: minhash.compute_overlaps(chunk, similarity.shingle_words),
        "shared bigint, union bigint",
    )
    numerator, denominator = similarity.ratio
    overlaps = text_pairs.select("node", "centre", overlap.alias("overlap"))
    matches = overlaps.filter(
        denominator * F.col("overlap.shared") >= numerator * F.col("overlap.union")
    )
    return matches.select(
        F.col("node").alias("source"), F.col("centre").alias("target")
    )


def _prefix_filter_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return a ``_MEMBER_COLUMNS`` row per shingle that could be a match's rarest shared one.

    With shingles ordered rarest first, two sets overlap only from their rarest shared shingle
    onward. Each set needs enough shingles from that position on, and their count bounds the size
    of the other set to ``reach``. Boilerplate shared by many otherwise different texts sorts last
    in all of them and produces no bucket. ``private`` counts the shingles that occur in no other
    input set; the parity bitmaps cover the remaining shingles.
    """
    hashes = map_chunks(
        F.col("text"),
        lambda chunk: minhash.Shingles.of(chunk, similarity.shingle_words).hash_lists(),
        "array<bigint>",
    )
    shingle_sets = _materialize_and_release_shuffles(
        texts.select("node", hashes.alias("hashes")), "sets"
    )
    size = F.size("hashes").cast("bigint").alias("size")
    shingles = shingle_sets.select("node", size, F.explode("hashes").alias("bucket"))
    shared_shingles = with_group_aggregates(
        shingles, "bucket", "node", [F.count("*").alias("uses")], "uses > 1"
    )
    node_window = Window.partitionBy("node")
    bit_mask = "shiftleft(1L, int(bucket & 63))"
    parities = {
        name: F.bit_xor(
            F.expr(f"if(pmod(bucket >> 6, {len(_PARITIES)}) = {i}, {bit_mask}, 0)")
        )
        for i, name in enumerate(_PARITIES)
    }
    ranked = shared_shingles.withColumns(
        {
            "rest": F.row_number()
            .over(node_window.orderBy(F.desc("uses"), "bucket"))
            .cast("bigint"),
            "private": F.col("size") - F.count("*").over(node_window),
            **{name: parity.over(node_window) for name, parity in parities.items()},
        }
    )

    numerator, denominator = similarity.ratio
    max_match_size = F.call_function(
        "div", F.col("rest") * (numerator + denominator), F.lit(numerator)
    ) - F.col("size")
    prefixes = ranked.filter(denominator * F.col("rest") >= numerator * F.col("size"))
    return _materialize_and_release_shuffles(
        prefixes.withColumn("reach", max_match_size).select(_MEMBER_COLUMNS), "rarest"
    )


def _filter_unresolved_members(members: DataFrame, components: DataFrame) -> DataFrame:
    """Return the members that could still match another component within their bucket.

    A bucket's ``leader`` is the member with the largest ``reach``, and so the most likely match.
    """
    labelled = _with_components(members.select(_MEMBER_COLUMNS), components)
    bucket_aggs = [
        F.max(F.struct("reach", "node", "component")).alias("leader"),
        F.min("size").alias("smallest"),
        F.count("*").alias("members"),
        collect_salts("node").alias("member_lanes"),
        (F.min("component") != F.max("component")).alias("unsettled"),
    ]
    unresolved = with_group_aggregates(
        labelled, "bucket", "node", bucket_aggs, "unsettled"
    )
    return unresolved.filter("reach >= smallest AND size <= leader.reach")


def _select_centres(members: DataFrame, count: int) -> DataFrame:
    """Select each bucket's leader, and up to ``count`` members each in and outside its component.

    Centres inside the component let many other nodes merge into it at once; centres outside it
    resolve the few that remain. In small buckets, every member is selected.
    """
    # Spark applies small window limits per task before the shuffle, so split up a large limit.
    node_hash = F.xxhash64("node")
    num_samples = 1 + count // _CENTRES_PER_SAMPLE
    sample_window = Window.partitionBy(
        "bucket", F.expr("component = leader.component"), F.pmod(node_hash, num_samples)
    )
    ranked = members.withColumn(
        "turn", F.row_number().over(sample_window.orderBy(node_hash, "node"))
    )
    sampled = ranked.filter(F.col("turn") <= count // num_samples).drop("turn")
    always_selected = f"node = leader.node OR members <= {_SMALL_BUCKET}"
    return _materialize_and_release_shuffles(
        members.filter(always_selected).union(
            sampled.filter(f"NOT ({always_selected})")
        ),
        "centres",
    )


def _candidate_pairs(
    members: DataFrame, centres: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return cross-component ``(node, centre)`` pairs that pass the size and parity filters.

    The symmetric difference of two sets is at least their ``private`` shingle counts plus the
    Hamming distance between their parity bitmaps.
    """
    centre_struct = F.struct("component", *_MEMBER_COLUMNS).alias("hub")
    bucket_centres = centres.select(
        "bucket", centre_struct, F.col("member_lanes").alias(SALTS)
    )
    hamming_terms = [f"bit_count({name} ^ hub.{name})" for name in _PARITIES]
    min_difference, (numerator, denominator) = (
        " + ".join(["private", "hub.private", *hamming_terms]),
        similarity.ratio,
    )
    candidates = salted_join(members, bucket_centres, "bucket", "node").filter(
        "component != hub.component AND size <= hub.reach AND hub.size <= reach "
        f"AND {denominator + numerator} * ({min_difference}) <= {denominator - numerator} * (size + hub.size)"
    )
    # A pair of centres appears in both orders. Keep one, centred on the node with the larger bucket.
    grouped_pairs = candidates.groupBy(
        F.least("node", "hub.node"), F.greatest("node", "hub.node")
    )
    preferred_pair = F.max(
        F.struct("members", "node", F.col("hub.node").alias("centre"))
    )
    return grouped_pairs.agg(preferred_pair.alias("spoke")).select("spoke.*")


def _with_components(rows: DataFrame, components: DataFrame) -> DataFrame:
    labelled = rows.join(components, "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _materialize_and_release_shuffles(rows: DataFrame, label: str) -> DataFrame:
    return materialize(rows, label, release_shuffles=True)
