"""Tests for user-defined quality gates and for validating and releasing code lookups."""

from decimal import Decimal

import pytest

from ledgermart import cli
from ledgermart.bank import load_code_book
from ledgermart.catalog import QUERIES
from ledgermart.marts.star import FACT_TABLE, MART_KEYS
from ledgermart.plans import ingest
from ledgermart.plans.runs import ALERTS
from ledgermart.quality.user_tests import UserTest
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.tables import SCHEMAS, create_small_table
from ledgermart.sources.warehouse import AUDIT, MARTS, SEEDS
from ledgermart.staging.codes import CodeBook, DuplicateCodesError
from tests import banks
from tests.support import write_delivery, collect_sorted_rows

DUPLICATE_CREDIT_CODE = ("type", "PRIJEM", "In", "CREDIT")


def run_cli(warehouse, *argv) -> int:
    arguments = cli.parse_arguments([*map(str, argv), "--warehouse", warehouse.root])
    arguments.retry_delay = 0
    return cli.execute(warehouse.spark, arguments)


def with_codes(delivery, codes):
    delivery.write_lookups(
        create_small_table(delivery.spark, codes, SCHEMAS["code_lookup"])
    )
    return delivery


def make_unrelated_codes(count):
    return [
        ("type", f"T{n}", f"Name {n}", "DEBIT" if n % 2 else None) for n in range(count)
    ]


def test_user_test_is_assigned_to_most_downstream_input_layer():
    assert UserTest.of(lambda raw_loan, limit=3: raw_loan).layer == "raw"
    assert UserTest.of(lambda dim_date, stg_trans: dim_date).layer == "warehouse"
    query = "-- not dim_date\nSELECT 'fact_transaction' FROM STG_TRANS JOIN raw_card"
    assert UserTest.from_sql("mine", query).tables == ("raw_card", "stg_trans")
    with pytest.raises(ValueError, match="must read"):
        UserTest.of(lambda stg_nothing: stg_nothing)


def test_failing_sql_test_stops_build_at_its_gate(spark, warehouse, tmp_path):
    (tmp_path / "tests").mkdir()
    (tmp_path / "tests" / "passes.sql").write_text("SELECT * FROM raw_loan -- none")
    failing_sql = "WITH t AS (FROM stg_trans) SELECT * FROM t WHERE partner_bank_code RLIKE '^.{2}$';\n"
    (tmp_path / "tests" / "short_bank.sql").write_text(failing_sql)
    delivery_dir = write_delivery(
        spark, tmp_path / "files", banks.make_clean_bank()
    ).folder
    assert (
        run_cli(
            warehouse,
            "build",
            "--delivery",
            delivery_dir,
            "--tests",
            tmp_path / "tests",
        )
        == 1
    )
    alerts_df = warehouse.table(AUDIT, ALERTS).select("step", "detail")
    assert collect_sorted_rows(alerts_df) == [("test_staging", "short_bank (1)")]
    assert not warehouse.exists(MARTS, "dim_date")


def test_business_rule_violations_fail_gate_and_skip_downstream_gates(
    spark, write_bank
):
    tables = banks.make_clean_bank()
    tables["raw_district"] += [
        banks.make_district_row(77, a12="?"),
        banks.make_district_row(5, a12="?"),
    ]
    tables["raw_account"] += [
        banks.make_account_row(3, date=960101),
        banks.make_account_row(4),
    ]
    tables["raw_trans"] += [
        banks.make_trans_row(4, account_id=3, date=951231, amount=0, balance="0.50"),
        banks.make_trans_row(5, account_id=4, date=991231, amount=1, balance="1.51"),
        banks.make_trans_row(6, account_id=404, amount=-1),
    ]
    assert collect_sorted_rows(
        QUERIES["user_test_gates"](spark, write_bank(tables))
    ) == [
        (1, "amount_kept", "test_warehouse", None, "SKIPPED", None, None, None),
        (1, "balance_adds_up", "test_warehouse", None, "SKIPPED", None, None, None),
        (1, "opened_first", "test_warehouse", None, "SKIPPED", None, None, None),
        (1, "positive_amount", "test_staging", 1, "FAIL", None, None, None),
        (2, "amount_kept", "test_warehouse", 0, "PASS", 2556, 3, 5),
        (2, "balance_adds_up", "test_warehouse", 1, "FAIL", 2556, 3, 5),
        (2, "opened_first", "test_warehouse", 1, "FAIL", 2556, 3, 5),
    ]


@pytest.mark.parametrize("others", [0, 3000])
def test_duplicate_code_fails_load_for_any_lookup_size(
    spark, warehouse, tmp_path, others
):
    codes = [*banks.CODES, *make_unrelated_codes(others), DUPLICATE_CREDIT_CODE]
    with pytest.raises(DuplicateCodesError, match="type PRIJEM"):
        ingest.load_lookups(
            warehouse, with_codes(Delivery(spark, str(tmp_path)), codes)
        )
    assert not warehouse.exists(SEEDS, "operation_lookup")


def test_large_lookup_decodes_directions_and_names(spark):
    code_book = CodeBook(
        create_small_table(
            spark, banks.CODES + make_unrelated_codes(3000), SCHEMAS["code_lookup"]
        )
    )
    code_col = "transaction_type_code"
    df = create_small_table(
        spark, zip(["PRIJEM", "T2998", "T2999", "X"]), f"{code_col} string"
    )
    decoded_df = code_book.with_name(
        code_book.with_direction(df), "type", code_col, "name", "?"
    )
    assert collect_sorted_rows(decoded_df) == [
        ("PRIJEM", "CREDIT", "In"),
        ("T2998", None, "Name 2998"),
        ("T2999", "DEBIT", "Name 2999"),
        ("X", None, "?"),
    ]


def test_duplicate_code_stops_build(spark, warehouse, tmp_path):
    delivery = write_delivery(spark, tmp_path / "files", banks.make_clean_bank())
    with_codes(delivery, [*banks.CODES, DUPLICATE_CREDIT_CODE])
    assert run_cli(warehouse, "build", "--delivery", delivery.folder) == 1
    alerts_df = warehouse.table(AUDIT, ALERTS).select("step", "detail")
    assert collect_sorted_rows(alerts_df) == [
        ("load_reference_seeds", "repeated code type PRIJEM (1)")
    ]


def test_lookup_release_updates_signs_and_preserves_feed_rows(
    spark, warehouse, write_bank, tmp_path
):
    def release_lookups(name, codes):
        delivery = with_codes(Delivery(spark, str(tmp_path / name)), codes)
        return run_cli(warehouse, "release-lookups", "--delivery", delivery.folder)

    feed = [
        banks.make_feed_message(1, 0, banks.make_trans_row(9, type="MEMO", amount=4))
    ]
    tables_dir = write_bank(banks.make_clean_bank() | {"trans_feed": feed})
    QUERIES["fact_incremental_merge"](spark, tables_dir, warehouse.root, batches=1)
    revised_codes = [row for row in banks.CODES if row[1] not in ("MEMO", "VYDAJ")]
    revised_codes.append(("type", "MEMO", "Charge", "DEBIT"))
    assert release_lookups("first", revised_codes) == 0
    amounts_df = warehouse.table(MARTS, FACT_TABLE).select(
        "transaction_id", "signed_amount"
    )
    assert collect_sorted_rows(amounts_df) == [
        (1, 100),
        (2, None),
        (3, 7),
        (9, Decimal(-4)),
    ]
    names_df = warehouse.table(MARTS, "dim_transaction_profile").select(
        "transaction_type_name"
    )
    assert collect_sorted_rows(names_df) == [("Charge",), ("In",), ("Unknown",)]

    versions = [warehouse.version(MARTS, name) for name in MART_KEYS]
    assert release_lookups("second", [*banks.CODES, DUPLICATE_CREDIT_CODE]) == 1
    assert [warehouse.version(MARTS, name) for name in MART_KEYS] == versions
    assert set(collect_sorted_rows(load_code_book(warehouse).table)) == set(
        revised_codes
    )
    assert (
        run_cli(warehouse, "release-lookups", "--delivery", tmp_path / "nowhere") == 1
    )


def test_lookup_release_handles_profile_key_collisions(
    spark, warehouse, write_bank, tmp_path
):
    # Both code pairs concatenate to A-B-C with the key separator, so their surrogate keys collide.
    flipped = {"type": "A-B", "operation": "C"}
    unchanged = {"type": "A", "operation": "B-C"}
    codes = [("type", "A", "In", "CREDIT"), ("type", "A-B", "In", "CREDIT")]
    feed_rows = [
        banks.make_trans_row(3, **flipped),
        banks.make_trans_row(4, **unchanged),
    ]
    tables = {
        "raw_trans": [
            banks.make_trans_row(1, **flipped),
            banks.make_trans_row(2, **unchanged),
        ],
        "trans_feed": [
            banks.make_feed_message(n, 0, row) for n, row in enumerate(feed_rows)
        ],
        "code_lookup": codes,
    }
    tables_dir = write_bank(banks.make_clean_bank() | tables)
    QUERIES["fact_incremental_merge"](spark, tables_dir, warehouse.root, batches=1)
    revised_codes = [codes[0], ("type", "A-B", "Out", "DEBIT")]
    delivery = with_codes(Delivery(spark, str(tmp_path / "release")), revised_codes)
    assert run_cli(warehouse, "release-lookups", "--delivery", delivery.folder) == 0
    amounts_df = warehouse.table(MARTS, FACT_TABLE).select(
        "transaction_id", "signed_amount"
    )
    assert collect_sorted_rows(amounts_df) == [(1, -100), (2, 100), (3, -100), (4, 100)]
