"""Test each job on the sample tables against a SQL or brute-force reference."""

import hashlib
import zlib

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from sentencepiece import SentencePieceProcessor

from ledgermart.llm import queries
from ledgermart.llm.tokenization import Encoding, tokenizer_file
from ledgermart.sql_specs import SqlSpecs
from tests.llm.corpora import to_multiset
from tests.llm.test_hilbert_sharding import collect_and_validate_shards
from tests.llm.test_near_dedup import expected_marks
from tests.llm.test_packing import (
    expected_pieces,
    get_validated_sequence_loads,
    reference_token_ids,
    reference_best_fit_loads,
)
from tests.llm.test_quality_rules import COUNTS, expected_counts
from tests.llm.test_substring_dedup import expected_dedup_rows
from tests.support import get_sample_dir


@pytest.fixture(scope="module")
def tables_dir():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="module")
def rows(tables_dir):
    table = pq.read_table(f"{tables_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def reference_bpe_ids(rows, end_id):
    encoding = Encoding(tokenizer_file(queries.BYTE_PAIR_FILE), end_id)
    return dict(
        zip(
            (doc_id for doc_id, _ in rows),
            reference_token_ids(encoding, [text for _, text in rows]),
        )
    )


@pytest.mark.parametrize("name", ["url_verdicts", "exact_duplicates", "archived_pages"])
def test_job_matches_reference_sql(spark, tables_dir, name):
    result_df = getattr(queries, name)(spark, tables_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables_dir}/{table}.parquet'"
            )
        expected = connection.sql(SqlSpecs().statement(name))
        assert (result_df.columns, to_multiset(result_df)) == (
            expected.columns,
            to_multiset(expected.fetchall()),
        )


def test_token_matrices_are_densely_packed_and_preserve_token_count(
    spark, tables_dir, rows
):
    total_tokens = sum(map(len, reference_bpe_ids(rows, 50256).values()))
    sequence_lengths = [
        row.n_tokens for row in queries.token_matrices(spark, tables_dir).collect()
    ]
    assert (
        sum(sequence_lengths) == total_tokens
        and total_tokens / (2048 * len(sequence_lengths)) > 0.99
    )


def test_repeated_passages(spark, tables_dir, rows):
    expected = (
        (*counts, sha256(deduplicated_text))
        for *counts, deduplicated_text in expected_dedup_rows(rows)
    )
    assert to_multiset(
        queries.repeated_passages(spark, tables_dir).drop("removed_spans")
    ) == to_multiset(expected)


def test_sentence_piece_round_trip(spark, tables_dir, rows):
    processor = SentencePieceProcessor(
        model_file=tokenizer_file(queries.SENTENCE_PIECE_FILE)
    )

    def build_expected_row(doc_id, text):
        ids = processor.encode(text, add_eos=True)
        digests = sha256(" ".join(map(str, ids))), sha256(processor.decode(ids))
        return doc_id, len(ids), *digests, len(text.encode())

    result_df = queries.sentence_piece_round_trip(spark, tables_dir)
    assert to_multiset(result_df) == to_multiset(
        build_expected_row(*row) for row in rows
    )


def test_quality_verdicts(spark, tables_dir, rows):
    result_df = queries.quality_verdicts(spark, tables_dir)
    assert to_multiset(result_df.select("doc_id", *COUNTS)) == to_multiset(
        (doc_id, *expected_counts(text)) for doc_id, text in rows
    )
    assert result_df.filter("base_failed AND kept").isEmpty()


def test_packed_pieces(spark, tables_dir, rows):
    pieces = queries.packed_pieces(spark, tables_dir).collect()
    assert to_multiset(piece[:5] for piece in pieces) == to_multiset(
        (*metadata, zlib.crc32(np.array(piece_tokens, "<u4")))
        for doc_id, ids in reference_bpe_ids(rows, 2).items()
        for *metadata, piece_tokens in expected_pieces(doc_id, ids, 1024)
    )
    loads = get_validated_sequence_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == reference_best_fit_loads((piece.length for piece in pieces), 1024)


def test_near_duplicates(spark, tables_dir, rows):
    assert to_multiset(queries.near_duplicates(spark, tables_dir)) == to_multiset(
        expected_marks(rows)
    )


def test_curve_shards(spark, tables_dir, rows):
    sharded_rows = collect_and_validate_shards(
        queries.curve_shards(spark, tables_dir), 8
    )
    expected = (
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in rows
    )
    assert to_multiset(row[:4] for row in sharded_rows) == to_multiset(expected)
