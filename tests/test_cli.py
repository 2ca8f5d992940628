"""Tests for CLI commands and their exit codes."""

import json
import re
import subprocess
import sys
from pathlib import Path

import pytest

from ledgermart import cli
from ledgermart.bank import Bank
from ledgermart.catalog import QUERIES
from ledgermart.sources.warehouse import LIVE, MARTS
from ledgermart.streaming.job import Inbox
from tests import banks
from tests.support import write_delivery, collect_sorted_rows


@pytest.fixture
def command(spark, warehouse):
    """Provide a function that runs a CLI command on the test warehouse and returns its exit code."""

    def run_command(*argv) -> int:
        arguments = cli.parse_arguments(
            [*map(str, argv), "--warehouse", warehouse.root]
        )
        return cli.execute(spark, arguments)

    return run_command


def test_cli_end_to_end(spark, command, warehouse, write_bank, tmp_path, capsys):
    delivery = write_delivery(spark, tmp_path / "files", banks.make_clean_bank())
    assert command("build", "--delivery", delivery.folder) == 0
    assert [command("test", layer) for layer in ("raw", "staging", "warehouse")] == [
        0,
        0,
        0,
    ]
    assert [command("verify", layer) for layer in ("raw", "staging")] == [0, 0]
    # The test data has 2 transaction profiles (code combinations); the documented extract has 15.
    assert command("verify", "warehouse") == 1
    assert command("verify", "warehouse", "--profiles", 2) == 0

    capsys.readouterr()
    from_clause = (
        "marts.fact_transaction f JOIN staging.stg_trans USING (transaction_id)"
    )
    assert command("sql", f"SELECT sum(f.signed_amount) FROM {from_clause}") == 0
    assert "76.50" in capsys.readouterr().out

    assert (
        command("run", "monthly_balance_snapshot", "--output", tmp_path / "result") == 0
    )
    result_df = spark.read.parquet(str(tmp_path / "result"))
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        warehouse.table(MARTS, "monthly_balance_snapshot")
    )

    feed_bank = Bank.open(
        spark,
        write_bank(
            {"trans_feed": [banks.make_feed_message(1, 0, banks.make_trans_row(9))]}
        ),
    )
    Inbox(spark, str(tmp_path / "inbox")).post("trans", feed_bank.table("trans_feed"))
    assert command("stream", "fact_log", "--inbox", tmp_path / "inbox") == 0
    assert collect_sorted_rows(warehouse.table(LIVE, "fact_log").select("verdict")) == [
        ("accepted",)
    ]


def test_quality_gate_failures_return_nonzero_exit_code(command, odd_dir, tmp_path):
    assert command("export", "--tables", odd_dir, "--delivery", tmp_path / "files") == 0
    assert command("ingest", "--delivery", tmp_path / "files") == 0
    assert [command("test", layer) for layer in ("raw", "staging")] == [1, 1]
    assert command("build-models") == 1
    assert command("build", "--delivery", tmp_path / "files") == 1


def test_ingest_reports_all_row_count_mismatches_before_failing(
    spark, command, tmp_path, capsys
):
    write_delivery(spark, tmp_path / "files", banks.make_clean_bank())
    manifest = {"account": {"rows": 3}, "district": {"rows": 2}, "trans": {"rows": 4}}
    (tmp_path / "files" / "manifest.json").write_text(json.dumps(manifest))
    assert command("ingest", "--delivery", tmp_path / "files") == 1
    assert capsys.readouterr().out.count("MISMATCH") == 2


def test_missing_input_returns_nonzero_exit_code(command, tmp_path):
    assert command("ingest", "--delivery", tmp_path / "nowhere") == 1
    assert command("verify", "warehouse") == 1


def test_every_query_is_documented():
    docs_path = Path(__file__).parent.parent / "docs" / "queries.md"
    documented_queries = re.findall(
        r"^\| `(\w+)` \|", docs_path.read_text(encoding="utf-8"), re.MULTILINE
    )
    assert sorted(documented_queries) == sorted(QUERIES)


def test_module_entry_point_runs_cli():
    def run_module(*argv):
        root = Path(cli.__file__).parent.parent
        cmd = [sys.executable, "-m", "ledgermart", *argv]
        return subprocess.run(
            cmd, cwd=root, capture_output=True, text=True, timeout=120
        )

    assert [line.split()[0] for line in run_module("list").stdout.splitlines()] == list(
        QUERIES
    )
    assert run_module("verify", "attic", "--warehouse", "anywhere").returncode == 2
