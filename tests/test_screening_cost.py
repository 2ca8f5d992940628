"""Test that screening finds orphan rows without shuffling the ledger, even with many accounts."""

from ledgermart.bank import Bank
from ledgermart.quality import screening
from ledgermart.sources.warehouse import Warehouse
from tests.support import measured, new_session, collect_sorted_rows, fetch_sql_rows
from tests.test_many_accounts import (
    BROADCAST_100_ROWS_CONF,
    TRANSACTIONS,
    make_sparse_id_bank,
)


def test_detects_orphans_without_shuffling_ledger(spark, write_bank, tmp_path):
    tables_dir = write_bank(make_sparse_id_bank())
    session = new_session(spark, BROADCAST_100_ROWS_CONF)
    bank = Bank.open(session, tables_dir)
    warehouse = Warehouse(session, str(tmp_path))
    with measured(session) as metrics:
        screening.screen(warehouse, bank.raw_tables(), bank.codes)
    counts = collect_sorted_rows(screening.count_outcomes(warehouse))
    assert counts == sorted(fetch_sql_rows("screen_delivery", tables_dir))
    assert ("raw_trans", "orphan", 118) in counts
    assert metrics["shuffled"] < TRANSACTIONS / 2
