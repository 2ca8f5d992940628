"""Test that a refresh resolves duplicate IDs once and scans the facts once per account batch."""

import pytest
from pyspark.sql import functions as F

from ledgermart.bank import Bank
from ledgermart.incremental import accounts
from ledgermart.marts.star import FACT_TABLE, Models, store_missing_marts, read_mart
from ledgermart.operators.duplicates import keyed_rows, keyed_rows_in_place
from tests import banks
from tests.support import measured, collect_sorted_rows

TRANSACTION_COUNT = 5_000
# Synthetic bad records: an exact duplicate, a key conflict, a null ID and a null account ID.
DUPLICATE_TRANSACTIONS = [banks.make_trans_row(0), banks.make_trans_row(4, amount=9)]
DUPLICATE_TRANSACTIONS += [
    banks.make_trans_row(None),
    banks.make_trans_row(-1, account_id=None),
]
LEDGER = [
    banks.make_trans_row(n, account_id=1 + n % 4) for n in range(TRANSACTION_COUNT)
] + DUPLICATE_TRANSACTIONS


def test_keyed_rows_in_place_scans_source_once_per_action(spark, write_bank):
    raw_df = Bank.open(spark, write_bank({"raw_trans": LEDGER})).raw("trans")
    row_id = F.col("trans_id").cast("bigint")
    deduplicated_df = keyed_rows_in_place(raw_df, row_id)
    with measured(spark) as metrics:
        rows = collect_sorted_rows(deduplicated_df)
    assert rows == collect_sorted_rows(keyed_rows(raw_df, row_id))
    assert keyed_rows_in_place(raw_df.limit(0), row_id).isEmpty()
    assert metrics["read"] < 1.5 * TRANSACTION_COUNT


@pytest.mark.parametrize("left_behind", [False, True])
def test_account_refresh_updates_facts_in_one_scan(
    spark, warehouse, write_bank, left_behind
):
    tables = banks.make_clean_bank() | {"raw_trans": LEDGER}
    updated_accounts = [
        banks.make_account_row(1, district_id=None),
        banks.make_account_row(2, district_id=69),
    ]
    updated_accounts += [
        banks.make_account_row(3),
        banks.make_account_row(4, district_id=69),
        banks.make_account_row(5),
    ]
    feed = [
        banks.make_feed_message(n, n, row)
        for n, row in enumerate([*updated_accounts, banks.make_account_row(None)])
    ]
    bank = Bank.open(spark, write_bank(tables | {"account_feed": feed}))
    store_missing_marts(warehouse, Models(bank))
    if left_behind:
        # Add the account to the dimension without backfilling the keys on its fact rows.
        new_account_df = bank.messages("account").filter("account_id = 3")
        accounts.merge_accounts(warehouse, new_account_df, bank.codes)
    with measured(spark) as metrics:
        accounts.refresh_accounts(warehouse, bank.messages("account"), bank.codes)
    rebuilt_df = Models(
        Bank.open(spark, write_bank(tables | {"raw_account": updated_accounts}))
    )[FACT_TABLE]
    assert collect_sorted_rows(read_mart(warehouse, FACT_TABLE)) == collect_sorted_rows(
        rebuilt_df
    )
    assert left_behind or metrics["read"] < 1.5 * TRANSACTION_COUNT
