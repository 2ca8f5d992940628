"""Test that CSV files with quoted newlines are split across tasks. All files are synthetic."""

import csv
import io
import random

import pytest
from pyspark.sql import functions as F

from ledgermart.sources.delimited import read_delimited
from ledgermart.sources.tables import create_small_table
from tests.support import new_session, collect_sorted_rows

FIELDS = {
    "mixed": [
        "a",
        "",
        'in"ch',
        '"x\ny"',
        '"\r\n"',
        '"""\n"""',
        '"1;2\n3;4\n"',
        '"ž;\0"',
    ],
    "same_either_way": ['"\n"'],
    "longer_than_a_split": ["plain"] * 1500 + ['"' + "1;2\n" * 5_000 + '"'],
}


@pytest.fixture(scope="module")
def session(spark):
    return new_session(spark, {"spark.sql.files.maxPartitionBytes": "9001"})


@pytest.mark.parametrize("kind", FIELDS)
def test_multiline_csv_is_parsed_correctly_across_partitions(session, tmp_path, kind):
    rng = random.Random(1)
    line_endings = ["\n", "\n", "\r\n", "\r", "\n\n"]
    records = [
        ";".join(rng.choices(FIELDS[kind], k=2)) + rng.choice(line_endings)
        for _ in range(9_000)
    ]
    text = "a;b\n" + "".join(records)
    (tmp_path / "table.csv").write_bytes(text.encode())
    _, *parsed = filter(None, csv.reader(io.StringIO(text, newline=""), delimiter=";"))
    expected = [[cell or None for cell in record] for record in parsed]

    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = read_delimited(session, str(tmp_path))
    assert collect_sorted_rows(df) == collect_sorted_rows(
        create_small_table(session, expected, "a string, b string")
    )
    partition_counts_df = df.groupBy(F.spark_partition_id()).count()
    assert partition_counts_df.agg(F.max("count")).first()[0] < len(expected) / 2


@pytest.mark.parametrize("fault", ["1", '"a"b;2', '1;"never closed'])
def test_malformed_record_mid_file_fails_read(session, tmp_path, fault):
    valid_records = 'x;"two\nlines"\n' * 2_000
    (tmp_path / "table.csv").write_text(
        f"a;b\n{valid_records}{fault}\n" + "1;2\n" * 5_000
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_delimited(session, str(tmp_path)).collect()
