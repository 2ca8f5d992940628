"""Test file ingestion, warehouse tables and scratch storage. All malformed files are synthetic."""

import csv
import random
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from ledgermart.bank import Bank, load_code_book
from ledgermart.catalog import QUERIES
from ledgermart.plans import ingest
from ledgermart.sources import files, scratch
from ledgermart.sources.delimited import read_delimited
from ledgermart.sources.delivery import Delivery
from ledgermart.sources.feeds import split_into_arrival_batches
from ledgermart.sources.tables import RAW_COLUMNS, create_small_table
from ledgermart.sources.warehouse import MARTS, QUARANTINE, RAW, Warehouse
from tests import banks
from tests.support import new_session, collect_sorted_rows

HEADER = ";".join(RAW_COLUMNS["trans"])


def test_read_delimited_preserves_raw_strings(spark, tmp_path):
    path = tmp_path / "table.csv"
    path.write_text(
        '"A1";a2;a3\n007;"p""q;r";?\n; ;""\n#1;back\\;ž\r\n', encoding="utf-8"
    )
    df = read_delimited(spark, str(path))
    assert df.dtypes == [("A1", "string"), ("a2", "string"), ("a3", "string")]
    assert collect_sorted_rows(df) == [
        ("#1", "back\\", "ž"),
        ("007", 'p"q;r', "?"),
        (None, " ", None),
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_line_breaks_and_control_characters_are_handled_automatically(
    spark, tmp_path, line_end, quoting
):
    rng, expected = random.Random(1), []
    # Put each edge case in its own file so that detecting one cannot mask a miss on another.
    for part_index, special_chars in enumerate(
        ["\n", "\r", "\r\n", "\0", "\x01\x1f\t", "\r\n\0\x01"]
    ):
        alphabet = ["a", "ž", ";", '"', "\\", " ", special_chars, *special_chars]
        cells = [
            "".join(rng.choices(alphabet, k=rng.randint(0, 4))) for _ in range(1500)
        ]
        rows = list(zip(cells[::3], cells[1::3], cells[2::3]))
        with open(
            tmp_path / f"part {part_index}%.csv", "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(
                file, delimiter=";", lineterminator=line_end, quoting=quoting
            )
            writer.writerows([("a", "b", "c"), *rows])
        expected += [tuple(cell or None for cell in row) for row in rows]
    expected_df = create_small_table(spark, expected, "a string, b string, c string")
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path))
    ) == collect_sorted_rows(expected_df)


def test_files_without_multiline_records_remain_splittable(spark, tmp_path):
    (tmp_path / "plain.csv").write_text("a;b\n" + 'plain;"x"\n' * 1000)
    (tmp_path / "broken.csv").write_text("a;b\n" + 'broken;"two\nli;nes"\n' * 1000)
    session = new_session(spark, {"spark.sql.files.maxPartitionBytes": "2k"})
    df = read_delimited(session, str(tmp_path)).withColumn(
        "task", F.spark_partition_id()
    )
    counts_df = df.groupBy("a", "b").agg(F.count("*"), F.count_distinct("task"))
    assert collect_sorted_rows(counts_df) == [
        ("broken", "two\nli;nes", 1000, 1),
        ("plain", "x", 1000, 5),
    ]


def test_delivery_round_trip_preserves_values(spark, warehouse, odd_dir, tmp_path):
    bank = Bank.open(spark, odd_dir)
    loaded_tables = ingest.load_tables(
        warehouse, bank.export(Delivery(spark, str(tmp_path / "files")))
    )
    for name, loaded_df in loaded_tables.items():
        raw_df = bank.raw(name)
        expected_df = raw_df.select(
            [F.nullif(F.col(column), F.lit("")) for column in raw_df.columns]
        )
        assert collect_sorted_rows(loaded_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("line", ["1", "1;2;3", '"a\nb"', '1;"never closed'])
def test_malformed_file_fails_load_and_preserves_existing_table(
    spark, warehouse, tmp_path, line
):
    delivery = Delivery(spark, str(tmp_path))
    (tmp_path / "order.csv").write_text("a;b\n1;2\n")
    ingest.load_table(warehouse, delivery, "order")
    (tmp_path / "order.csv").write_text(f"a;b\n3;4\n{line}\n")
    with pytest.raises(Exception, match="MALFORMED"):
        ingest.load_table(warehouse, delivery, "order")
    assert collect_sorted_rows(warehouse.table(RAW, "order")) == [("1", "2")]


def test_missing_file_aborts_load_and_preserves_loaded_tables(
    spark, warehouse, tmp_path
):
    for name in ("account", "client"):
        (tmp_path / f"{name}.csv").write_text("id\n1\n")
    with pytest.raises(FileNotFoundError, match="card.csv"):
        ingest.ingest(warehouse, Delivery(spark, str(tmp_path)))
    assert warehouse.exists(RAW, "account")
    assert not warehouse.exists(RAW, "client")


def test_load_lookups_falls_back_to_default_codes(spark, warehouse, tmp_path):
    ingest.load_lookups(warehouse, Delivery(spark, str(tmp_path)))
    codes = collect_sorted_rows(load_code_book(warehouse).table)
    assert len(codes) == 20
    assert ("type", "VYBER", "Cash Withdrawal", "DEBIT") in codes
    assert ("operation", "N/A", "Not specified", None) in codes


@pytest.mark.parametrize(
    ("lines", "error"),
    [
        ([HEADER, "", ";" * 8], "line 3: MALFORMED"),
        ([HEADER.upper()], "line 1: BAD_HEADER"),
    ],
)
def test_strict_parsing_reports_first_bad_line(spark, write_bank, lines, error):
    tables_dir = write_bank(
        {"trans_file_line": [(7, n, line) for n, line in enumerate(lines, 1)]}
    )
    with pytest.raises(ValueError, match=f"File 7, {error}"):
        QUERIES["csv_scan_text"](spark, tables_dir, strict=True)


def test_rejected_lines_are_quarantined_unchanged(spark, warehouse, write_bank):
    lines = [(1, 1, HEADER), (1, 2, ";" * 9), (1, 3, ' a"b '), (2, 2, ";" * 9)]
    QUERIES["csv_file_audit"](
        spark, write_bank({"trans_file_line": lines}), warehouse.root
    )
    quarantined = collect_sorted_rows(warehouse.table(QUARANTINE, "file_lines"))
    assert quarantined == [(1, 3, ' a"b ', "malformed"), (2, 2, ";" * 9, "bad_header")]


@pytest.mark.parametrize(
    ("view", "row", "column"),
    [
        ("trans", banks.make_trans_row(1, amount="1,5"), "amount"),
        ("account", banks.make_account_row(1, date=930230), "date"),
        ("district", banks.make_district_row(1, a12="?", a13="?"), "a13"),
    ],
)
def test_strict_staging_fails_on_unparseable_value(
    spark, write_bank, view, row, column
):
    tables_dir = write_bank({f"raw_{view}": [row]})
    query = QUERIES[f"stg_{view}"]
    query(spark, tables_dir)
    assert len(spark.table(f"staging.stg_{view}").collect()) == 1
    with pytest.raises(Exception, match=f"Unreadable {column}"):
        query(spark, tables_dir, strict=True).collect()


def test_overwritten_table_is_readable_in_new_session(spark, warehouse):
    warehouse.write(RAW, "order", spark.range(5))
    warehouse.write(
        RAW, "order", create_small_table(spark, [("only",)], "value string")
    )
    warehouse.write(
        MARTS, "nothing", spark.range(0).selectExpr("id", "id AS part"), "part"
    )
    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse.root).attach()
    assert collect_sorted_rows(reader_session.sql("SELECT value FROM raw.order")) == [
        ("only",)
    ]
    assert (
        collect_sorted_rows(reader_session.sql("SELECT id, part FROM marts.nothing"))
        == []
    )


def test_amendments_upsert_by_any_key_and_are_periodically_compacted(spark, warehouse):
    def amend(key, *rows):
        changes_df = create_small_table(spark, rows, "id int, owner int, value string")
        return warehouse.amend(MARTS, "things", changes_df, key)

    assert amend("id", (1, 7, "a"), (2, 7, "b"), (None, 8, "c"), (3, None, "d")) == 4
    assert amend("id", (2, 8, "moved")) == 1 and amend("id") == 0
    amend("owner", (2, 8, "both"), (None, 8, "both"))
    amend("id", (2, 9, "again"))
    expected = [(1, 7, "a"), (2, 9, "again"), (3, None, "d"), (None, 8, "both")]
    assert collect_sorted_rows(warehouse.table(MARTS, "things")) == expected
    reader_session = spark.newSession()
    Warehouse(reader_session, warehouse.root).attach()
    assert (
        collect_sorted_rows(reader_session.sql("SELECT * FROM marts.things"))
        == expected
    )

    compaction_iterations = []
    for iteration in range(14):
        amend("id", (1, 7, str(iteration)))
        compaction_iterations += (
            [] if warehouse.is_amended(MARTS, "things") else [iteration]
        )
    assert (
        compaction_iterations == [4, 12] and warehouse.row_count(MARTS, "things") == 4
    )
    assert collect_sorted_rows(warehouse.table(MARTS, "things")) == [
        (1, 7, "13"),
        *expected[1:],
    ]


def test_uncommitted_table_is_not_readable(spark, warehouse):
    spark.range(5).write.parquet(warehouse.next_location(MARTS, "partial"))
    assert not warehouse.exists(MARTS, "partial")
    with pytest.raises(FileNotFoundError):
        warehouse.table(MARTS, "partial")


def test_crash_during_commit_falls_back_to_previous_version(spark, warehouse):
    warehouse.write(MARTS, "numbers", spark.range(2))
    warehouse.write(MARTS, "numbers", spark.range(5))
    # Simulate a writer that crashes after truncating the metadata file but before rewriting it.
    file_system, metadata_path = files.resolve_path(
        spark, f"{warehouse.path(MARTS, 'numbers')}/current.json"
    )
    file_system.create(metadata_path, True).close()
    assert warehouse.table(MARTS, "numbers").count() == 2
    assert warehouse.store(MARTS, "numbers", spark.range(7)).count() == 7


def test_rejects_path_traversal_in_table_name(warehouse):
    with pytest.raises(ValueError):
        warehouse.path(RAW, "../elsewhere")


def test_scratch_uses_checkpoint_dir_and_cleanup_preserves_other_files(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    (checkpoint_dir / "foreign").write_text("belongs to someone else")
    materialized_df = scratch.materialize(spark.range(3), "numbers")
    paths = [Path(urlparse(uri).path) for uri in materialized_df.inputFiles()]
    assert all(path.is_relative_to(checkpoint_dir) and path.exists() for path in paths)
    scratch.release_scratch(spark)
    assert not any(path.exists() for path in paths)
    assert (checkpoint_dir / "foreign").exists()


def test_scratch_scope_deletes_only_tables_created_in_scope(spark, odd_dir):
    def get_input_paths(df):
        return [Path(urlparse(uri).path) for uri in df.inputFiles()]

    existing_df = scratch.materialize(spark.range(3), "numbers")
    with scratch.scratch_scope(spark):
        scoped_paths = get_input_paths(
            QUERIES["balance_continuity_breaks"](spark, odd_dir)
        )
        assert scoped_paths and all(path.exists() for path in scoped_paths)
    assert not any(path.exists() for path in scoped_paths)
    assert all(path.exists() for path in get_input_paths(existing_df))


@pytest.mark.parametrize("messages", [0, 1, 50])
def test_batches_contain_every_message_once_in_order(spark, messages):
    batches = split_into_arrival_batches(spark.range(messages).toDF("feed_id"), 3)
    assert [row for batch in batches for row in collect_sorted_rows(batch)] == list(
        zip(range(messages))
    )
