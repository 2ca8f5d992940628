"""Test that the fact build avoids a shuffle when accounts exceed the regular broadcast limit."""

import pytest

from ledgermart.bank import Bank
from ledgermart.marts.star import FACT_TABLE, Models
from ledgermart.session import BROADCAST_BYTES
from tests import banks
from tests.support import measured, new_session, collect_sorted_rows

ACCOUNTS, TRANSACTIONS = 300, 12_000
BROADCAST_100_ROWS_CONF = {
    BROADCAST_BYTES: "12800",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def make_sparse_id_bank() -> dict[str, list[tuple]]:
    """Build source tables with sparse account IDs.

    One account has a null district, and some transactions have an unknown or null account ID.
    """
    tables = banks.make_clean_bank()
    district_ids = [row[0] for row in tables["raw_district"]]
    account_ids = [str(1_000_003 * (n - 5)) for n in range(ACCOUNTS)]
    account_rows = [
        (
            account_id,
            district_ids[n % len(district_ids)] if n else None,
            "POPLATEK MESICNE",
            "930101",
        )
        for n, account_id in enumerate(account_ids)
    ]
    join_keys = [*account_ids, "7", None]
    deposit = ("930102", "PRIJEM", "VKLAD", "1", "1", None, None, None)
    trans_rows = [
        (str(n), join_keys[n % len(join_keys)], *deposit) for n in range(TRANSACTIONS)
    ]
    return tables | {"raw_account": account_rows, "raw_trans": trans_rows}


@pytest.mark.parametrize("relisted", [None, "alike", "elsewhere"])
def test_fact_matches_baseline_and_shuffles_only_for_conflicting_accounts(
    spark, write_bank, relisted
):
    tables = make_sparse_id_bank()
    account_id, district_id, *other_fields = tables["raw_account"][1]
    if relisted:
        tables["raw_account"].append(
            (account_id, district_id if relisted == "alike" else None, *other_fields)
        )
    tables_dir = write_bank(tables)
    session = new_session(spark, BROADCAST_100_ROWS_CONF)
    with measured(session) as metrics:
        fact_rows = collect_sorted_rows(
            Models(Bank.open(session, tables_dir))[FACT_TABLE]
        )
    assert fact_rows == collect_sorted_rows(
        Models(Bank.open(spark, tables_dir))[FACT_TABLE]
    )
    assert (metrics["shuffled"] < TRANSACTIONS / 2) == (relisted != "elsewhere")
