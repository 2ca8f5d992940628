"""Order steps so that each step's source matches the previous step's target.

A step is ``(step_id, source, target)``, all bigint, with unique IDs. Such an ordering is an Euler
trail through the state graph. Groups that fit in one task use Hierholzer's algorithm. Larger groups
use only joins, following Atallah and Vishkin, "Finding Euler tours in parallel" (1984).
"""

from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.operators.graphs import connected_components
from ledgermart.operators.joins import lookup_join
from ledgermart.operators.projection import union_all
from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.operators.skew import split_hot_groups
from ledgermart.sources.scratch import checkpoint, materialize

_STEP_COLUMNS = ("step_id", "source", "target")


def reorder_broken_chains(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the steps of reordered groups, with their 1-based trail ``position``.

    Only groups that have an Euler trail but do not form one in ``step_id`` order are returned.
    """
    regular_df, hot_df = split_hot_groups(steps_df, keys)
    ordered_df = _find_trails_in_tasks(regular_df, keys)
    return (
        ordered_df
        if hot_df is None
        else ordered_df.unionByName(_find_trails_by_joins(hot_df, keys))
    )


def find_euler_trail(sources: Sequence[int], targets: Sequence[int]) -> list[int]:
    """Return the step indexes in Euler trail order, or an empty list if no trail exists."""
    adjacency = defaultdict(list)
    for index in reversed(range(len(sources))):
        adjacency[sources[index]].append(index)
    excess_out_degree = Counter(sources) - Counter(targets)
    if excess_out_degree.total() > 1:
        return []
    stack = [(next(iter(excess_out_degree), sources[0]), None)]
    trail = []
    while stack:
        if out_edges := adjacency[stack[-1][0]]:
            index = out_edges.pop()
            stack.append((targets[index], index))
        else:
            trail.append(stack.pop()[1])
    return trail[-2::-1] if len(trail) > len(sources) else []


def _find_trails_in_tasks(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys)
    lagged_df = steps_df.withColumn(
        "reached", F.lag("target").over(window.orderBy("step_id"))
    )
    is_broken = F.bool_or(F.col("reached") != F.col("source")).over(window)
    flagged_df = lagged_df.withColumns(
        {"is_broken": is_broken, "size": F.count("*").over(window)}
    )
    # Two steps have only one other ordering, so skip the Python UDF if that is also invalid.
    start = F.min_by("source", "step_id").over(window)
    end = F.max_by("target", "step_id").over(window)
    candidates_df = flagged_df.withColumn(
        "hopeful", (F.col("size") > 2) | (start == end)
    )
    # No group here exceeds the hot group threshold, which bounds the size of collect_list.
    broken_df = (
        candidates_df.filter("is_broken AND hopeful")
        .groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*_STEP_COLUMNS))).alias("steps"))
    )
    schema = steps_df.select(
        *keys, *_STEP_COLUMNS, F.lit(0).cast("bigint").alias("position")
    ).schema
    return broken_df.mapInArrow(
        lambda batches: map(_find_trails_in_batch, batches), schema.toNullable()
    )


def _find_trails_in_batch(groups: pa.RecordBatch) -> pa.RecordBatch:
    """Return the steps, with keys and positions, of each group in the batch that has a trail."""
    steps = groups["steps"].flatten()
    sources, targets = (steps.field(name).to_pylist() for name in ("source", "target"))
    sizes = groups["steps"].value_lengths().to_pylist()
    trail_entries = [
        (group_index, start + index, position)
        for group_index, (start, end) in enumerate(
            pairwise(accumulate(sizes, initial=0))
        )
        for position, index in enumerate(
            find_euler_trail(sources[start:end], targets[start:end]), 1
        )
    ]
    group_indexes, step_indexes, positions = (
        np.array(trail_entries, np.int64).reshape(-1, 3).T
    )
    keys = groups.drop_columns("steps").take(group_indexes)
    columns = [*keys.columns, *steps.take(step_indexes).flatten(), pa.array(positions)]
    return pa.record_batch(
        columns, names=[*keys.column_names, *_STEP_COLUMNS, "position"]
    )


def _find_trails_by_joins(steps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    steps_df = materialize(
        steps_df.select(F.struct(*keys).alias("chain"), *_STEP_COLUMNS), "steps"
    )
    lagged_df = apply_window_scan(
        steps_df, WindowScan(["chain"], ["step_id"], previous={"reached": "target"})
    )
    broken_df = checkpoint(
        lagged_df.filter(F.col("reached") != F.col("source")).select("chain").distinct()
    )
    steps_df = lookup_join(steps_df, broken_df, ["chain"], "semi")

    closing_df = checkpoint(_build_closing_edges(steps_df))
    edges_df = union_all(
        [
            lookup_join(steps_df, closing_df.select("chain"), ["chain"], "semi"),
            closing_df,
        ]
    )
    edges_df = materialize(
        edges_df.withColumn("edge", F.monotonically_increasing_id()), "edges"
    )
    if edges_df.isEmpty():
        return edges_df.select(
            "chain.*", *_STEP_COLUMNS, F.col("edge").alias("position")
        )
    # Each tour ends at its closing edge, so the distance to that edge determines the step order.
    tours_df = _merge_cycles(_pair_edges(edges_df)).join(
        edges_df.select("edge", "step_id"), "edge"
    )
    next_edge = F.when(F.col("step_id").isNotNull(), F.col("next")).alias("next")
    ranked_df = edges_df.join(
        _distances_to_end(tours_df.select("edge", next_edge)), "edge"
    )
    lengths_df = ranked_df.groupBy("chain").agg(F.count("*").alias("length"))
    return lookup_join(
        ranked_df.dropna(subset="step_id"), lengths_df, ["chain"]
    ).select(
        "chain.*",
        *_STEP_COLUMNS,
        (F.col("length") - F.col("distance")).alias("position"),
    )


def _build_closing_edges(steps_df: DataFrame) -> DataFrame:
    """Build an end-to-start edge for each chain whose vertex degrees permit an Euler trail."""
    endpoints_df = steps_df.selectExpr(
        "chain", "stack(2, source, 1, target, -1) AS (state, change)"
    )
    degrees_df = endpoints_df.groupBy("chain", "state").agg(
        F.sum("change").alias("surplus")
    )
    state = F.col("state")
    net_degree = F.col("surplus")
    chains_df = degrees_df.groupBy("chain").agg(
        F.sum(F.abs(net_degree)).alias("imbalance"),
        F.coalesce(F.min(F.when(net_degree < 0, state)), F.min(state)).alias("source"),
        F.coalesce(F.min(F.when(net_degree > 0, state)), F.min(state)).alias("target"),
    )
    return chains_df.filter(F.col("imbalance") <= 2).drop("imbalance")


def _pair_edges(edges_df: DataFrame) -> DataFrame:
    """Pair each state's n-th incoming and outgoing edges as ``(chain, state, edge, next)``."""

    def rank_edges(endpoint_col: str, edge_alias: str) -> DataFrame:
        endpoints_df = edges_df.select(
            "chain", F.col(endpoint_col).alias("state"), F.col("edge").alias(edge_alias)
        )
        return apply_window_scan(
            endpoints_df, WindowScan(["chain", "state"], [edge_alias], position="turn")
        )

    pairs_df = rank_edges("target", "edge").join(
        rank_edges("source", "next"), ["chain", "state", "turn"]
    )
    return materialize(pairs_df.drop("turn"), "pairs")


def _merge_cycles(pairs_df: DataFrame) -> DataFrame:
    """Repeatedly merge cycles that share a state, and keep chains that reduce to one cycle."""
    state_keys = ["chain", "state"]
    while True:
        components_df = connected_components(
            pairs_df.select("edge", "next").toDF("source", "target")
        )
        pairs_df = materialize(
            pairs_df.join(components_df.toDF("edge", "cycle"), "edge"), "cycles"
        )
        state_cycles_df = checkpoint(
            pairs_df.groupBy(*state_keys, "cycle").agg(F.min("edge").alias("edge"))
        )
        min_cycles_df = state_cycles_df.groupBy(state_keys).agg(
            F.min(F.struct("cycle", "edge")).alias("host")
        )
        # Each cycle merges into one lower-ID cycle at a single state, so the merges form a forest.
        merges_df = checkpoint(
            lookup_join(state_cycles_df, min_cycles_df, state_keys)
            .filter(F.col("cycle") > F.col("host.cycle"))
            .groupBy("cycle")
            .agg(F.min(F.struct("host", "edge")).alias("splice"))
        )
        if merges_df.isEmpty():
            break
        splice_edges_df = merges_df.select(
            F.explode(F.array("splice.edge", "splice.host.edge")).alias("edge")
        )
        splice_pairs_df = checkpoint(pairs_df.join(splice_edges_df, "edge", "semi"))
        # Splice the cycles by rotating the successors of the selected edges at each state.
        shifted_df = apply_window_scan(
            splice_pairs_df,
            WindowScan(state_keys, ["edge"], following={"passed": "next"}),
        )
        first_successors_df = splice_pairs_df.groupBy(state_keys).agg(
            F.min_by("next", "edge").alias("first")
        )
        rerouted_df = lookup_join(shifted_df, first_successors_df, state_keys).select(
            "edge", F.coalesce("passed", "first").alias("rerouted")
        )
        pairs_df = pairs_df.join(rerouted_df, "edge", "left").select(
            *state_keys, "edge", F.coalesce("rerouted", "next").alias("next")
        )
        pairs_df = materialize(pairs_df, "pairs")
    connectivity_df = state_cycles_df.groupBy("chain").agg(
        (F.min("cycle") == F.max("cycle")).alias("is_whole")
    )
    return lookup_join(pairs_df, connectivity_df.filter("is_whole"), ["chain"], "semi")


def _distances_to_end(links_df: DataFrame) -> DataFrame:
    """Return ``(edge, distance)`` to the tail of each ``(edge, next)`` list by pointer jumping."""
    links_df = materialize(
        links_df.withColumn("distance", F.isnotnull("next").cast("bigint")), "links"
    )
    while not links_df.dropna(subset="next").isEmpty():
        doubled_df = links_df.join(
            links_df.toDF("next", "beyond", "further"), "next", "left"
        ).select(
            "edge",
            F.col("beyond").alias("next"),
            (F.col("distance") + F.coalesce("further", F.lit(0))).alias("distance"),
        )
        links_df = materialize(doubled_df, "links")
    return links_df.drop("next")
