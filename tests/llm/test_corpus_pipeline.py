"""Test the corpus pipeline, running each stage on the previous stage's output."""

import logging

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgermart.llm.queries import BYTE_PAIR_FILE, read_documents
from ledgermart.llm.tokenization import tokenizer_file
from ledgermart.sources import scratch
from ledgermart.sources.scratch import materialize
from tests.llm import corpora
from tests.llm.corpora import (
    to_multiset,
    documents,
    replace_random_words,
    generate_text,
)


def write_documents(spark, output_dir, rows):
    docs = documents(spark, rows).selectExpr(
        "*",
        "string(NULL) AS lang",
        "'web' AS source",
        "bigint(length(text)) AS n_chars",
    )
    conflicting_df = corpora.with_conflicting_columns(docs).selectExpr(
        "*", "-1 AS n_words", "0 AS kept"
    )
    conflicting_df.write.parquet(str(output_dir / "documents.parquet"))
    return str(output_dir)


def test_each_stage_filters_rows_and_preserves_clean_documents(spark, tmp_path):
    duplicate_text = generate_text(1, 100)
    original = generate_text(2, 200)
    passage = generate_text(3, 60)
    clean_rows = [
        (1, generate_text(4, 30_000)),
        (1, generate_text(5, 60)),
        (None, generate_text(6, 60)),
    ]
    rows = [
        *clean_rows,
        *[(2, None), (3, ""), (4, "spam " * 300)],
        *[(5, duplicate_text), (6, duplicate_text), (6, duplicate_text)],
        *[(7, original), (8, replace_random_words(original, 1, 2))],
        *[(9, f"{generate_text(7, 100)}\n{passage}"), (10, passage)],
    ]
    docs = read_documents(spark, write_documents(spark, tmp_path, rows))
    input_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        ids_by_stage[name] = sorted(
            row.doc_id for row in docs.filter("doc_id > 1").collect()
        )
        assert docs.dtypes == input_dtypes
    assert ids_by_stage == {
        "quality_rules": [5, 6, 6, 7, 8, 9, 10],
        "exact_dedup": [6, 7, 8, 9, 10],
        "near_dedup": [6, 7, 9, 10],
        "substring_dedup": [6, 7, 9],
    }
    expected = [
        *clean_rows,
        (6, duplicate_text),
        (7, original),
        (9, f"{generate_text(7, 100)}\n"),
    ]
    result_df = docs.select("doc_id", "text", "n_chars", "n_words")
    assert to_multiset(result_df) == to_multiset(
        (doc_id, text, len(text), -1) for doc_id, text in expected
    )
    corpora.assert_conflicting_columns_preserved(docs)


@pytest.mark.parametrize("texts", [[], [generate_text(1, 900)]])
def test_full_pipeline_packs_remaining_documents(spark, tmp_path, texts):
    tables_dir = write_documents(spark, tmp_path, enumerate([None, *texts, *texts]))
    pieces = corpus_pipeline.run(spark, tables_dir).orderBy("piece").collect()
    ids = np.frombuffer(b"".join(piece.ids for piece in pieces), "<u4").tolist()
    assert Tokenizer.from_file(tokenizer_file(BYTE_PAIR_FILE)).decode(
        ids[:-1]
    ) == "".join(texts)


@pytest.fixture
def shared(tmp_path, monkeypatch):
    monkeypatch.setattr(
        scratch, "shared_folder", lambda spark: str(tmp_path / "shared")
    )
    return tmp_path / "shared"


def count_written_tables(directory):
    return len(list(directory.rglob("_SUCCESS")))


def drop_last(spark, docs, tables_dir):
    return materialize(docs, "step").filter(f"doc_id < {docs.count() - 1}")


def test_intermediate_tables_are_cleaned_up_between_stages(
    spark, shared, monkeypatch, caplog
):
    table_counts = []

    def recording_stage(*args):
        table_counts.append(count_written_tables(shared))
        return drop_last(*args)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, recording_stage) for name in "abc"]
    )
    tables_dir = write_documents(spark, shared.parent, enumerate("vwxyz"))
    with caplog.at_level(logging.INFO, "corpus_pipeline"):
        result_df = corpus_pipeline.run(spark, tables_dir)
    assert (table_counts, count_written_tables(shared)) == ([0, 1, 1], 1)
    assert to_multiset(result_df.select("doc_id", "text")) == to_multiset(
        enumerate("vw")
    )
    assert caplog.messages == ["a gave 4 rows", "b gave 3 rows", "c gave 2 rows"]
    assert read_documents(spark, tables_dir).count() == 5


def test_cleans_up_on_failure_and_rejects_existing_output(spark, shared, monkeypatch):
    def failing_stage(*args):
        drop_last(*args)
        raise RuntimeError("made to fail")

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("a", drop_last), ("b", failing_stage)]
    )
    tables_dir = write_documents(spark, shared.parent, enumerate("xyz"))
    with pytest.raises(RuntimeError, match="made to fail"):
        corpus_pipeline.run(spark, tables_dir)
    assert count_written_tables(shared) == 0
    with pytest.raises(FileExistsError):
        corpus_pipeline.run_and_write_corpus(spark, tables_dir, tables_dir)
    assert read_documents(spark, tables_dir).count() == 3
