"""Test that deliveries and screened tables are written without unnecessary quoting or sorting."""

import itertools

import pytest

from ledgermart.bank import Bank
from ledgermart.quality import screening
from ledgermart.sources.delimited import read_delimited, write_delimited
from ledgermart.sources.tables import create_small_table, text_schema
from ledgermart.sources.warehouse import Warehouse
from tests.support import new_session, collect_sorted_rows

MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"


def test_fields_are_quoted_only_when_required(spark, tmp_path):
    df = create_small_table(
        spark, [("1", None, "p;q", 'x"y', " z ")], text_schema("abcde")
    )
    write_delimited(df.coalesce(1), str(tmp_path / "table"))
    (part_file,) = (tmp_path / "table").glob("*.csv")
    assert part_file.read_text() == 'a;b;c;d;e\n1;;"p;q";"x""y"; z \n'


@pytest.mark.parametrize(("columns", "odd"), [("ab", ""), ("ab", "\r\n\0"), ("a", "")])
def test_special_characters_round_trip(spark, tmp_path, columns, odd):
    # Synthetic values: every pair of characters that a parser might interpret as syntax.
    chars = ["", *'x;"\\ #\t\x01\ufeff\u2028', *odd]
    cells = ["".join(pair) or None for pair in itertools.product(chars, repeat=2)]
    df = create_small_table(
        spark, [(cell,) * len(columns) for cell in cells], text_schema(columns)
    )
    write_delimited(df, str(tmp_path / "table"))
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path / "table"))
    ) == collect_sorted_rows(df)


def test_screening_enables_concurrent_writers_and_restores_config(
    spark, clean_dir, tmp_path
):
    class SpyWarehouse(Warehouse):
        def write(self, *args, **kwargs):
            writer_limits.append(int(self.spark.conf.get(MAX_FILE_WRITERS_KEY)))
            super().write(*args, **kwargs)

    session = new_session(spark, {MAX_FILE_WRITERS_KEY: "0"})
    writer_limits = []
    bank = Bank.open(session, clean_dir)
    screening.screen(
        SpyWarehouse(session, str(tmp_path)), bank.raw_tables(), bank.codes
    )
    assert len(writer_limits) == 3 and min(writer_limits) > 2
    assert session.conf.get(MAX_FILE_WRITERS_KEY) == "0"
