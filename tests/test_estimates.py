"""Check queries with no exact SQL specification against exact values and brute-force results."""

import bisect
import itertools
from collections import Counter, defaultdict

import pytest

from ledgermart.bank import Bank
from ledgermart.catalog import QUERIES
from ledgermart.sources.tables import RAW_COLUMNS
from ledgermart.sql_specs import SqlSpecs
from tests import banks
from tests.support import connect_duckdb, get_sample_dir, fetch_sql_rows


@pytest.fixture(params=["sample", "odd", "empty"])
def tables_dir(request, odd_dir, empty_dir):
    return {"sample": get_sample_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}[
        request.param
    ]


def is_close(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_approx_column_cardinality_is_within_tolerance(spark, tables_dir):
    report = QUERIES["approx_source_cardinality"](spark, tables_dir).collect()
    tables = Bank.open(spark, tables_dir).raw_tables()
    assert len(report) == sum(len(df.columns) for df in tables.values())
    with connect_duckdb(tables_dir) as connection:
        for table, column, non_null, estimate in report:
            count_sql = (
                f'SELECT count("{column}"), count(DISTINCT "{column}") FROM {table}'
            )
            ((exact_count, exact_distinct),) = connection.sql(count_sql).fetchall()
            assert non_null == exact_count and is_close(estimate, exact_distinct), (
                table,
                column,
            )


def test_approx_active_accounts_and_counterparties_are_within_tolerance(
    spark, tables_dir
):
    rows_by_period = defaultdict(list)
    columns = "transaction_date, account_id, partner_bank_code, partner_account"
    for day, account, *partner in fetch_sql_rows("postings", tables_dir, columns):
        for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
            rows_by_period[period].append(
                (account, None if None in partner else tuple(partner))
            )
    report = QUERIES["approx_active_counterparties"](spark, tables_dir).collect()
    assert sorted(row.period for row in report) == sorted(rows_by_period)
    for row in report:
        accounts, partners = zip(*rows_by_period[row.period])
        assert row.transactions == len(accounts)
        assert is_close(row.accounts, len(set(accounts)))
        assert is_close(row.counterparties, len(set(partners) - {None}))


def test_approx_amount_quantiles_are_within_rank_tolerance(spark, tables_dir):
    amounts_by_group = defaultdict(list)
    columns = "year(transaction_date), direction, operation_code, amount"
    for *group_key, amount in fetch_sql_rows("postings", tables_dir, columns):
        amounts_by_group[tuple(group_key)].append(amount)
    report = QUERIES["approx_amount_quantiles"](spark, tables_dir).collect()
    assert sorted(row[:3] for row in report) == sorted(amounts_by_group)
    for row in report:
        amounts = sorted(amounts_by_group[row[:3]])
        count = row.transactions
        assert (count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            min_rank = bisect.bisect_left(amounts, estimate) + 1
            max_rank = bisect.bisect(amounts, estimate)
            tol = 0.001 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tol <= quantile * count <= max_rank + tol
            )


def test_approx_frequent_counterparties_are_within_tolerance(spark, tables_dir):
    exact = Counter(
        fetch_sql_rows("transfers", tables_dir, "partner_bank_code, partner_account")
    )
    report = QUERIES["approx_frequent_counterparties"](spark, tables_dir).collect()
    total = exact.total()
    assert {row[:2] for row in report} >= {
        pair for pair, n in exact.items() if n >= 0.005 * total
    }
    for row in report:
        assert row.total_transfers == total and exact[row[:2]] >= 0.004 * total
        assert abs(row.transfers - exact[row[:2]]) <= 0.001 * total


def test_same_day_order_recovery_matches_brute_force(spark, tables_dir):
    def reconciles(order):
        return all(
            prev[2] + curr[1] == curr[2] for prev, curr in itertools.pairwise(order)
        )

    def has_valid_order(remaining, order=()):
        candidates = (txn for txn in remaining if reconciles((*order[-1:], txn)))
        return not remaining or any(
            has_valid_order(remaining - {txn}, (*order, txn)) for txn in candidates
        )

    columns = (
        "account_id, transaction_date, transaction_id, signed_amount, balance_after"
    )
    keyed_ids_sql = (
        f"SELECT transaction_id FROM ({SqlSpecs().statement('keyed_trans')})"
    )
    postings_sql = (
        f"SELECT DISTINCT {columns} FROM ({SqlSpecs().statement('postings')})"
    )
    daily_postings = defaultdict(set)
    actual = defaultdict(dict)
    with connect_duckdb(tables_dir) as connection:
        for row in connection.sql(
            f"{postings_sql} WHERE transaction_id IN ({keyed_ids_sql})"
        ).fetchall():
            daily_postings[row[:2]].add(row[2:])
    for row in QUERIES["same_day_order_recovery"](spark, tables_dir).collect():
        posting = (row.transaction_id, row.signed_amount, row.balance_after)
        actual[row[1:3]][row.sequence_no] = posting

    expected = {
        key
        for key, rows in daily_postings.items()
        if not reconciles(sorted(rows)) and has_valid_order(rows)
    }
    assert set(actual) == expected
    for key, postings_by_sequence in actual.items():
        order = [postings_by_sequence[i + 1] for i in range(len(daily_postings[key]))]
        assert reconciles(order) and set(order) == daily_postings[key]


def test_discovery_proposes_existing_warehouse_rules(spark):
    proposals = QUERIES["source_rule_discovery"](
        spark, get_sample_dir("sf0.01")
    ).collect()
    rules = {row[:4] for row in proposals}
    assert rules >= {
        ("raw_trans", "trans_id", "unique", None),
        ("raw_trans", "date", "type", "date"),
        ("raw_trans", "amount", "type", "decimal"),
        ("raw_trans", "account", "null_if", "0"),
        ("raw_trans", "k_symbol", "null_if", ""),
        ("raw_trans", "type", "accepted_values", '["PRIJEM","VYBER","VYDAJ"]'),
        ("raw_trans", "account_id", "relationships", "raw_account.account_id"),
        ("raw_account", "district_id", "relationships", "raw_district.a1"),
        ("raw_card", "disp_id", "relationships", "raw_disp.disp_id"),
        ("raw_district", "a12", "null_if", "?"),
    }
    arguments = {rule[:3]: rule[3] for rule in rules}
    assert len(arguments["raw_trans", "bank", "accepted_values"].split(",")) == 13
    assert ("raw_trans", "account_id", "unique", None) not in rules
    assert ("raw_trans", "k_symbol", "not_null", None) not in rules
    unique_keys = {
        (table, column) for table, column, rule, _ in rules if rule == "unique"
    }
    assert unique_keys == {
        (f"raw_{name}", columns[0]) for name, columns in RAW_COLUMNS.items()
    }


def test_discovery_counts_affected_rows_per_rule(spark, write_bank):
    # Synthetic errors: a duplicate ID, inconsistent casing, a placeholder and an invalid date.
    trans_rows = [banks.make_trans_row(trans_id) for trans_id in range(1, 41)]
    trans_rows += [
        banks.make_trans_row(1, type="Prijem "),
        banks.make_trans_row(41, amount="?", date=950230),
    ]
    proposals_df = QUERIES["source_rule_discovery"](
        spark, write_bank({"raw_trans": trans_rows})
    )
    assert {row[1:] for row in proposals_df.filter("affected_rows > 0").collect()} == {
        ("trans_id", "unique", None, 42, 1),
        ("type", "trim", None, 42, 1),
        ("type", "spell_as", "PRIJEM", 42, 1),
        ("type", "accepted_values", '["PRIJEM"]', 42, 1),
        ("amount", "null_if", "?", 42, 1),
        ("amount", "not_null", None, 42, 1),
        ("date", "type", "date", 42, 1),
    }


def test_discovery_proposes_no_rules_for_empty_input(spark, empty_dir):
    assert QUERIES["source_rule_discovery"](spark, empty_dir).isEmpty()
