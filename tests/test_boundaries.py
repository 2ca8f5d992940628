"""Boundary tests for reports, using small synthetic inputs and hand-calculated expected results."""

import hashlib
from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgermart.catalog import QUERIES
from tests.banks import (
    FEED_START,
    make_account_row,
    make_district_row,
    make_feed_message,
    make_trans_row,
)
from tests.support import collect_sorted_rows

OUTGOING_TRANSFER_FIELDS = {"type": "VYDAJ", "bank": "AB", "account": 12}


@pytest.fixture
def report(spark, write_bank):
    return lambda name, **tables: QUERIES[name](spark, write_bank(tables))


def key(natural_key) -> str:
    return hashlib.md5(str(natural_key).encode()).hexdigest()


def test_duplicate_account_fans_out_to_four_fact_rows(report):
    fact_df = report(
        "fact_transaction",
        raw_district=[make_district_row(1)],
        raw_account=[make_account_row(1), make_account_row("01", district_id=404)],
        raw_trans=[
            make_trans_row(1, type="VYDAJ", amount=-5),
            make_trans_row(2, account_id=9, date=990101),
        ],
    )
    assert collect_sorted_rows(
        fact_df.select(*fact_df.columns[:4], "signed_amount")
    ) == [
        *[(1, 19950115, key(1), key(1), 5)] * 2,
        *[(1, 19950115, key(1), None, 5)] * 2,
        (2, None, None, None, 100),
    ]


def test_final_balance_orders_by_date_then_id(report):
    ledger = [
        make_trans_row(1, date=950101, amount=100, balance=100),
        make_trans_row(2, date=950301, type="VYBER", amount=30, balance="80.10"),
        make_trans_row(3, date=950201, amount=10, balance=110),
        make_trans_row(4, date=950401, type="MEMO", amount=999, balance=None),
        make_trans_row(5, account_id=2, date=990101, amount=7, balance=7),
    ]
    accounts = [make_account_row(1), make_account_row(2)]
    assert collect_sorted_rows(
        report("balance_reconciliation", raw_trans=ledger, raw_account=accounts)
    ) == [
        (key(1), 4, 80, Decimal("80.10"), Decimal("-0.10")),
        (key(2), 1, 7, None, None),
    ]


def test_account_is_dormant_after_181_days_but_not_180(report):
    dates = [970101, 970630, 971228, 980704]
    ledger = [make_trans_row(n, date=day, balance=n) for n, day in enumerate(dates)]
    ledger += [
        make_trans_row(8, date=971001, k_symbol="UROK"),
        make_trans_row(9, account_id=2, date=980703),
    ]
    assert collect_sorted_rows(report("dormant_periods", raw_trans=ledger)) == [
        (1, date(1997, 6, 30), date(1997, 12, 28), 181, 1),
        (1, date(1997, 12, 28), date(1998, 7, 4), 188, 2),
        (2, date(1998, 7, 3), None, 181, 100),
    ]


def test_pass_through_requires_80_to_100_percent_debit_within_five_days(report):
    debits = {
        2: (950115, 40_000),
        3: (950120, 50_000),
        4: (950116, "39999.99"),
        5: (950116, "50000.01"),
        6: (950121, 45_000),
        7: (950114, 45_000),
    }
    ledger = [
        make_trans_row(n, date=day, amount=amount, **OUTGOING_TRANSFER_FIELDS)
        for n, (day, amount) in debits.items()
    ]
    ledger += [make_trans_row(1, amount=50_000), make_trans_row(8, amount="49999.99")]
    ledger += [make_trans_row(9, type="VYDAJ", amount=45_000)]
    credit = (1, 1, date(1995, 1, 15), 50_000)
    assert collect_sorted_rows(report("pass_through_payments", raw_trans=ledger)) == [
        (*credit, 2, date(1995, 1, 15), 40_000, "AB"),
        (*credit, 3, date(1995, 1, 20), 50_000, "AB"),
    ]


def test_recurring_payment_requires_six_consecutive_months(report):
    five_months = [9401, 9402, 9403, 9404, 9405]
    six_months = [9410, 9411, 9412, 9501, 9502, 9503]
    ledger = [
        make_trans_row(
            m, date=100 * m + 28, amount=10 + m % 2, **OUTGOING_TRANSFER_FIELDS
        )
        for m in five_months + six_months
    ]
    assert collect_sorted_rows(report("recurring_payments", raw_trans=ledger)) == [
        (1, "AB", "12", "DEBIT", date(1994, 10, 1), date(1995, 3, 1), 6, 6, 63, 10)
    ]


def test_average_balance_is_day_weighted_and_rounds_half_away_from_zero(report):
    ledger = [
        make_trans_row(1, date=981129, balance=5000),
        make_trans_row(2, date=981129, balance=0),
        make_trans_row(3, date=981130, balance="-0.01"),
        make_trans_row(4, date=981231, balance="310.30"),
    ]
    cent = Decimal("0.01")
    assert collect_sorted_rows(report("average_daily_balance", raw_trans=ledger)) == [
        (1, date(1998, 11, 1), 2, -cent, -cent, 0, 1),
        (1, date(1998, 12, 1), 31, 10, -cent, Decimal("310.30"), 30),
    ]


def test_only_branch_or_frequency_change_creates_scd2_version(report):
    feed = [
        make_feed_message(1, 1, make_account_row(1, date=960101)),
        make_feed_message(2, 3, make_account_row(1, district_id=2)),
        make_feed_message(3, 3, make_account_row(1, district_id=None)),
        make_feed_message(4, 4, make_account_row(1, district_id="?")),
        make_feed_message(5, 2, make_account_row(1, district_id=5)),
        make_feed_message(6, 2, make_account_row(2)),
    ]
    history_df = report(
        "dim_account_history", raw_account=[make_account_row(1)], account_feed=feed
    )
    hour_2, hour_3 = (FEED_START + timedelta(hours=hours) for hours in (2, 3))
    assert collect_sorted_rows(history_df.drop("statement_frequency_code")) == [
        (1, 1, 1, None, hour_2, False),
        (1, 2, 5, hour_2, hour_3, False),
        (1, 3, None, hour_3, None, True),
        (2, 1, 1, hour_2, None, True),
    ]


def test_zero_balance_ends_overdraft(report):
    ledger = [
        make_trans_row(1, date=981220, balance=-5),
        make_trans_row(2, date=981221, balance=-7, amount=2, k_symbol="SANKC. UROK"),
        make_trans_row(3, date=981223, balance=0),
        make_trans_row(4, date=981224, balance=-99),
        make_trans_row(5, date=981224, balance=1),
        make_trans_row(6, date=981231, balance=-1),
    ]
    assert collect_sorted_rows(report("overdraft_episodes", raw_trans=ledger)) == [
        (1, date(1998, 12, 20), date(1998, 12, 22), 3, -7, False, 2),
        (1, date(1998, 12, 31), date(1998, 12, 31), 1, -1, True, 0),
    ]
