"""Test generic operators against brute-force results, on both the default and hot-key paths."""

import itertools
import random
from collections import Counter, defaultdict
from datetime import date
from statistics import median_low

import pytest
from pyspark.sql import functions as F

from ledgermart.operators import duplicates, graphs, joins, trails
from ledgermart.operators.calendar import date_spine
from ledgermart.operators.medians import with_median_and_deviation
from ledgermart.operators.sequences import WindowScan, apply_window_scan
from ledgermart.operators.skew import SHARD_COLUMN, HotGroups
from ledgermart.operators.upsert import append_missing, upsert
from ledgermart.session import BROADCAST_BYTES, HOT_GROUP_ROWS
from ledgermart.sources.tables import create_small_table
from tests.support import LARGE_DATA_CONF, new_session


@pytest.fixture(params=[{}, LARGE_DATA_CONF], ids=["ordinary", "as_if_large"])
def session(request, spark):
    return new_session(spark, request.param)


def table(session, rows, schema):
    return create_small_table(session, rows, schema).repartition(3)


def collect_multiset(df):
    return Counter(map(tuple, df.collect()))


def make_skewed_rows(seed, count=400):
    """Generate ``(key, value)`` rows with tied values, null keys and one hot key."""
    rng = random.Random(seed)
    keys = [1] * 12 + [None] * 3 + list(range(2, 9))
    return [
        (rng.choice(keys), rng.choice([5] * 9 + list(range(-9, 9))))
        for _ in range(count)
    ]


def group_by_key(rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    return {key: sorted(values) for key, values in groups.items()}


def test_date_spine_excludes_end_date(spark):
    days = [
        day
        for (day,) in date_spine(spark, date(1996, 2, 28), date(1996, 3, 1)).collect()
    ]
    assert days == [date(1996, 2, 28), date(1996, 2, 29)]
    with pytest.raises(ValueError):
        date_spine(spark, date(1996, 3, 1), date(1996, 3, 1))


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_lookup_join_matches_plain_join(session, how):
    df = table(session, make_skewed_rows(1), "key int, value int")
    lookup_df = table(
        session, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, label string"
    )
    assert collect_multiset(
        joins.lookup_join(df, lookup_df, ["key"], how)
    ) == collect_multiset(df.join(lookup_df, "key", how))


def test_fits_broadcast_respects_size_limit(spark):
    session = new_session(spark, {BROADCAST_BYTES: "10000"})
    assert joins.fits_broadcast(session.range(10))
    assert not joins.fits_broadcast(session.range(1_000))
    assert not joins.fits_broadcast(
        session.range(10).select(F.array(F.repeat(F.lit("x"), 1_000)))
    )


@pytest.mark.parametrize(
    ("limit", "kept"),
    [(100_000, range(-100, 100)), (2_000, range(-112, 112)), (0, range(-900, 900))],
)
def test_prefilter_is_less_selective_at_lower_broadcast_limits(spark, limit, kept):
    session = new_session(spark, {BROADCAST_BYTES: str(limit)})
    filtered_df = joins.prefilter(
        session.range(-900, 900), session.range(-100, 100), "id"
    )
    assert collect_multiset(filtered_df) == Counter(zip(kept))


def test_hot_key_is_salted_across_shards(spark):
    df = (
        new_session(spark, LARGE_DATA_CONF)
        .range(900)
        .select("id", F.lit(1).alias("key"))
    )
    shard_counts = (
        HotGroups.find(df, ["key"]).scatter(df).groupBy(SHARD_COLUMN).count().collect()
    )
    assert len(shard_counts) == 8
    assert max(row["count"] for row in shard_counts) < 200


@pytest.mark.parametrize("broadcast_bytes", ["0", "100000000"])
def test_split_handles_many_hot_groups(spark, broadcast_bytes):
    session = new_session(
        spark, {HOT_GROUP_ROWS: "2", BROADCAST_BYTES: broadcast_bytes}
    )
    df = session.range(36_002).selectExpr("id", "id DIV 3 AS key")
    regular_df, hot_df = HotGroups.find(df, ["key"]).split(df)
    assert (regular_df.count(), hot_df.count()) == (2, 3 * 12_000)


def test_as_of_join_matches_latest_preceding_row(spark):
    left_df = table(spark, [(1, 1), (1, 5), (1, 9), (2, 5)], "key int, day int")
    right_df = table(
        spark,
        [(1, 2, "a"), (1, 5, None), (1, 7, "c")],
        "key int, day int, label string",
    )
    for inclusive, boundary_label in [(True, None), (False, "a")]:
        joined_df = joins.as_of_join(left_df, right_df, ["key"], "day", inclusive)
        assert set(collect_multiset(joined_df)) == {
            (1, 1, None),
            (1, 5, boundary_label),
            (1, 9, "c"),
            (2, 5, None),
        }


def test_window_scan_computes_row_number_lag_lead_and_running_total(session):
    rows = make_skewed_rows(2)
    scan = WindowScan(
        ["key"],
        ["value"],
        position="position",
        previous={"before": "value"},
        following={"after": "value"},
        totals={"total": "value"},
    )
    result_df = apply_window_scan(table(session, rows, "key int, value int"), scan)
    expected = [
        (
            key,
            value,
            index + 1,
            [None, *values][index],
            [*values, None][index + 1],
            total,
        )
        for key, values in group_by_key(rows).items()
        for index, (value, total) in enumerate(
            zip(values, itertools.accumulate(values))
        )
    ]
    columns = ["key", "value", "position", "before", "after", "total"]
    assert collect_multiset(result_df.select(columns)) == Counter(expected)


def test_medians_are_exact(session):
    rng = random.Random(3)
    rows = [(key, rng.randint(-30, 30)) for key, _ in make_skewed_rows(3)]
    stats_df = with_median_and_deviation(
        table(session, rows, "key int, x int"), ["key"], "x"
    )
    expected = Counter()
    for key, values in group_by_key(rows).items():
        median = median_low(values)
        deviation = median_low(abs(value - median) for value in values)
        expected.update(
            (key, value, len(values), median, deviation) for value in values
        )
    columns = ["key", "x", "group_size", "median", "median_deviation"]
    assert collect_multiset(stats_df.select(columns)) == expected


def test_distinguishes_exact_duplicates_from_key_conflicts(session):
    rows = [("1", "a")] * 70 + [
        ("2", "a"),
        ("02", "a"),
        ("02", "a"),
        ("3", None),
        ("x", "a"),
    ]
    raw_df = table(
        session, [*rows, (None, None), (None, None)], "id string, value string"
    )
    row_id = F.col("id").try_cast("bigint")
    for deduplicate in (duplicates.keyed_rows, duplicates.keyed_rows_in_place):
        assert collect_multiset(deduplicate(raw_df, row_id)) == Counter(
            [("1", "a"), ("3", None)]
        )
    assert collect_multiset(duplicates.label_duplicates(raw_df, row_id, "repeat")) == {
        ("1", "a", None): 1,
        ("1", "a", "copy"): 69,
        ("2", "a", "conflict"): 1,
        ("02", "a", "conflict"): 1,
        ("02", "a", "copy"): 1,
        ("3", None, None): 1,
        ("x", "a", None): 1,
        (None, None, None): 1,
        (None, None, "copy"): 1,
    }


def test_flags_only_id_buckets_containing_duplicates(spark):
    edge_case_ids = [-(2**63), 2**63 - 1, 2**63 - 1, None]
    ids_df = table(
        spark, zip([*range(-200, 200), -1, 127, 127, *edge_case_ids]), "id bigint"
    )
    candidate_ids = [*range(-64, 0), -1, *range(64, 128), 127, 127, *edge_case_ids[1:]]
    flagged_df = duplicates.flag_possible_duplicates(ids_df, F.col("id"), "may_repeat")
    assert collect_multiset(flagged_df.select("id")) == collect_multiset(ids_df)
    assert collect_multiset(flagged_df.filter("may_repeat").select("id")) == Counter(
        zip(candidate_ids)
    )


def test_duplicate_flag_stays_selective_when_candidates_exceed_broadcast_limit(spark):
    ids_df = new_session(spark, LARGE_DATA_CONF).range(640_000)
    duplicates_df = ids_df.filter("id % 640 = 0")
    flagged_df = duplicates.flag_possible_duplicates(
        ids_df.union(duplicates_df), F.col("id"), "may_repeat"
    )
    assert flagged_df.filter("id % 640 = 0 AND NOT may_repeat").isEmpty()
    assert 65_000 <= flagged_df.filter("may_repeat").count() < 66_000


@pytest.mark.parametrize("ends_per_task", [100_000, 40])
def test_connected_components_follow_long_chains_across_tasks(
    spark, monkeypatch, ends_per_task
):
    monkeypatch.setattr(graphs, "_EDGE_ENDS_PER_TASK", ends_per_task)
    rng = random.Random(4)
    nodes = rng.sample(range(-500, 500), 400)
    groups = [nodes[:300], nodes[300:398], nodes[398:399], nodes[399:]]
    edges = [pair for group in groups for pair in zip(group, [*group[1:], group[-1]])]
    labels_df = graphs.connected_components(
        table(spark, edges, "source bigint, target bigint")
    )
    components = group_by_key((row.component, row.node) for row in labels_df.collect())
    assert sorted(components.values()) == sorted(map(sorted, groups))


def test_pagerank_matches_reference_power_iteration(session):
    rng = random.Random(5)
    edges = [("hub", str(n), rng.randint(1, 9)) for n in range(40)]
    edges += [
        (str(n), rng.choice(["hub", "3", "sink"]), rng.randint(1, 9)) for n in range(30)
    ]
    nodes = {node for *endpoints, _ in edges for node in endpoints}
    out_weights = {
        source: sum(weights)
        for source, weights in group_by_key(e[::2] for e in edges).items()
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(3):
        dangling_mass = sum(scores[node] for node in nodes - set(out_weights))
        contributions = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for source, target, weight in edges:
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = graphs.pagerank(
        table(session, edges, "source string, target string, weight int"), 3
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-9)


@pytest.mark.parametrize("hot_group_rows", ["100", "3"])
def test_broken_chains_are_reordered_iff_valid_order_exists(spark, hot_group_rows):
    def is_valid_chain(order):
        return all(
            previous[2] == current[1] for previous, current in itertools.pairwise(order)
        )

    rng, ids = random.Random(6), itertools.count()
    groups = {
        key: [
            (next(ids), rng.randint(0, 3), rng.randint(0, 3))
            for _ in range(rng.randint(1, 6))
        ]
        for key in range(300)
    }
    session = new_session(spark, {HOT_GROUP_ROWS: hot_group_rows})
    rows = [(key, *step) for key, steps in groups.items() for step in steps]
    steps_df = table(
        session, rows, "key int, step_id bigint, source bigint, target bigint"
    )
    reordered = group_by_key(
        (row.key, (row.position, (row.step_id, row.source, row.target)))
        for row in trails.reorder_broken_chains(steps_df, ["key"]).collect()
    )
    assert set(reordered) == {
        key
        for key, steps in groups.items()
        if not is_valid_chain(steps)
        and any(map(is_valid_chain, itertools.permutations(steps)))
    }
    for key, numbered_steps in reordered.items():
        positions, order = zip(*numbered_steps)
        assert positions == tuple(range(1, len(groups[key]) + 1))
        assert is_valid_chain(order) and sorted(order) == groups[key]


def test_upsert_moves_rows_and_returns_rewritten_partitions(spark, warehouse):
    def upsert_rows(*rows, outdated=None):
        changes_df = create_small_table(spark, rows, "key int, value string, part int")
        outdated_df = outdated and create_small_table(
            spark, outdated, "key int, part int"
        )
        return upsert(
            warehouse, "marts", "things", changes_df, ["key"], "part", outdated_df
        )

    assert upsert_rows((1, "a", 10), (2, "old", 20), (3, "c", 30)) == [10, 20, 30]
    assert upsert_rows((2, "b", 20)) == [20]
    assert upsert_rows(
        (1, "moved", 20), (4, "new", 40), outdated=[(1, 10), (4, None)]
    ) == [10, 20, 40]
    assert upsert_rows() == []
    expected = {(1, "moved", 20), (2, "b", 20), (3, "c", 30), (4, "new", 40)}
    assert collect_multiset(warehouse.table("marts", "things")) == Counter(expected)


def test_append_missing_is_idempotent(spark, warehouse):
    for keys in ([1, 2], [2, 3], [2, 3]):
        df = create_small_table(spark, zip(keys), "key int")
        append_missing(warehouse, "marts", "keys", df, ["key"])
    assert collect_multiset(warehouse.table("marts", "keys")) == Counter(zip([1, 2, 3]))
