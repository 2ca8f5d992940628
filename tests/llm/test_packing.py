"""Test tokenization and both packing strategies against the reference tokenizer and best-fit decreasing."""

import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgermart.llm import tokenization
from ledgermart.llm.histogram_packing import (
    assemble_sequences,
    assign_slots,
    pack_documents,
    plan_slots,
)
from ledgermart.llm.token_shards import (
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from ledgermart.llm.tokenization import Encoding, tokenizer_file
from ledgermart.sources.tables import create_small_table
from tests.llm import corpora
from tests.llm.corpora import to_multiset, documents, generate_text
from tests.support import LARGE_DATA_CONF, new_session

CAPACITY = 64
LENGTHS = st.lists(st.integers(1, CAPACITY), max_size=120)


@pytest.fixture(scope="module")
def encoding():
    return Encoding(tokenizer_file("byte_bpe_50k.json"), end_id=50256, dtype="<u2")


@pytest.fixture(scope="module")
def rows():
    # " a" is one token, so with EOS these fill one or two sequences exactly or are off by one.
    boundary_rows = [(100 + count, " a" * count) for count in (62, 63, 64, 127, 128)]
    return [
        (doc_id, text and text[:20_000])
        for doc_id, text in corpora.make_edge_case_documents()
    ] + boundary_rows


def reference_token_ids(encoding, texts):
    tokenizer = Tokenizer.from_file(encoding.path)
    tokenizer.encode_special_tokens = encoding.escape_special
    encoded = (tokenizer.encode(text or "", add_special_tokens=False) for text in texts)
    return [[*result.ids, encoding.end_id] for result in encoded]


def reference_best_fit_loads(lengths, capacity=CAPACITY):
    """Return the sorted bin loads produced by best-fit decreasing."""
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=0
        )
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + length)
    return sorted(loads)


def get_validated_sequence_loads(placements):
    """Assert ``(sequence, offset, length)`` placements are contiguous and return the sorted sequence loads."""
    loads = defaultdict(int)
    for sequence, offset, length in sorted(placements):
        assert offset == loads[sequence]
        loads[sequence] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


def expected_pieces(doc_id, ids, capacity):
    starts = [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
    for piece_index, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
        yield doc_id, piece_index, start, end - start, tuple(ids[start:end])


@pytest.mark.parametrize("escape", [True, False])
@pytest.mark.parametrize("file", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(spark, file, escape):
    rng = random.Random(1)
    fragments = [
        *"aà7! \n\t\r\x0b\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
        "  ",
        "'s",
    ]
    texts = [
        "".join(rng.choices([*fragments, "<|endoftext|>"], k=12)) for _ in range(3000)
    ]
    texts += [*corpora.EDGE_CASE_TEXTS, generate_text(1, 20_000)]
    encoding = Encoding(tokenizer_file(file), end_id=2, escape_special=escape)
    ids, offsets = encoding.encoder(spark)(pa.array(texts))
    assert [
        part.tolist() for part in np.split(ids, offsets[1:-1])
    ] == reference_token_ids(encoding, texts)


def test_rejects_token_ids_that_overflow_dtype(spark, encoding):
    with pytest.raises(ValueError, match="fits"):
        Encoding(encoding.path, end_id=70_000, dtype="<u2").encoder(spark)


@given(LENGTHS)
def test_segment_tree_matches_reference_best_fit(lengths):
    bins = best_fit_decreasing(np.array(lengths, int), CAPACITY)
    assert sorted(np.bincount(bins, lengths)) == reference_best_fit_loads(lengths)


@given(LENGTHS, st.integers(1, 4))
def test_histogram_plan_matches_reference_best_fit(lengths, num_copies):
    plan = plan_slots(Counter(lengths * num_copies), CAPACITY)
    placements = [
        (
            first_sequence + i // pieces_per_sequence,
            offset + i % pieces_per_sequence * length,
            length,
        )
        for length, start, end, first_sequence, pieces_per_sequence, offset in plan
        for i in range(end - start)
    ]
    assert get_validated_sequence_loads(placements) == reference_best_fit_loads(
        lengths * num_copies
    )


def test_plan_stays_small_for_trillions_of_pieces():
    rng = random.Random(1)
    assert (
        len(plan_slots({n: rng.randint(1, 10**10) for n in range(1, 1025)}, 1024))
        < 5000
    )


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_CONF])
def test_documents_are_packed_into_planned_slots(spark, encoding, rows, settings):
    docs = corpora.with_conflicting_columns(
        documents(new_session(spark, settings), rows, 5)
    )
    packed_df = pack_documents(docs, encoding, CAPACITY)
    pieces = packed_df.withColumn("ids", encoding.id_lists(F.col("ids"))).collect()
    encoded = zip(rows, reference_token_ids(encoding, [text for _, text in rows]))
    expected = (
        p
        for (doc_id, _), ids in encoded
        for p in expected_pieces(doc_id, ids, CAPACITY)
    )
    assert to_multiset(
        (*piece[:4], tuple(piece.ids)) for piece in pieces
    ) == to_multiset(expected)
    loads = get_validated_sequence_loads(
        (piece.sequence_id, piece.offset, piece.length) for piece in pieces
    )
    assert loads == reference_best_fit_loads(piece.length for piece in pieces)

    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in pieces:
        sequence = sequences[piece.sequence_id]
        ids = np.frombuffer(sequence.ids, "<u2").tolist()
        assert ids[piece.offset : piece.offset + piece.length] == piece.ids
        assert (piece.doc_id, piece.start) in zip(sequence.doc_ids, sequence.starts)


@pytest.mark.parametrize("length", [None, 0, CAPACITY + 1])
def test_rejects_null_or_out_of_range_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        assign_slots(
            create_small_table(spark, [(1,), (length,)], "length int"), CAPACITY
        )


def test_shards_preserve_tokens_positions_and_segments(spark, encoding, rows, tmp_path):
    rows = [*rows, (50, generate_text(2, 200_000))]
    output_dir = str(tmp_path / "token shards%")
    docs = corpora.with_conflicting_columns(documents(spark, rows, 1))
    manifest_df = write_token_shards(
        docs, output_dir, encoding, CAPACITY, pad_id=0, shard_tokens=100
    )
    assert manifest_df.count() > 1
    for shard in manifest_df.collect():
        matrix = np.load(f"{output_dir}/{shard.shard}.ids.npy", mmap_mode="r")
        assert (matrix.shape, matrix.dtype) == ((shard.sequences, CAPACITY), np.uint16)

    # Simulate an orphaned shard from a failed attempt, which is not listed in the manifest.
    Path(output_dir, "shard-999999-0000.ids.npy").write_bytes(b"unfinished")
    segments = []
    for row in read_token_shards(spark, output_dir).collect():
        ids, offsets = np.frombuffer(row.input_ids, "<u2").tolist(), row.cu_seqlens
        padding = [0] * (CAPACITY - row.n_tokens)
        assert (
            offsets[0] == 0
            and offsets[-1] == row.n_tokens
            and ids[row.n_tokens :] == padding
        )
        positions = [n for size in np.diff(offsets) for n in range(size)]
        assert list(row.position_ids) == positions + padding
        segment_tokens = [
            tuple(ids[start:end]) for start, end in zip(offsets, offsets[1:])
        ]
        segments += zip(row.doc_ids, row.starts, segment_tokens, strict=True)
    assert to_multiset(segments) == to_multiset(
        (doc_id, start, tuple(ids[start : start + CAPACITY]))
        for (doc_id, _), ids in zip(
            rows, reference_token_ids(encoding, [text for _, text in rows])
        )
        for start in range(0, len(ids), CAPACITY)
    )
    with pytest.raises(FileExistsError):
        write_token_shards(docs, output_dir, encoding, CAPACITY)


def test_empty_input_produces_no_pieces_or_shards(spark, encoding, tmp_path):
    assert pack_documents(documents(spark, []), encoding, CAPACITY).collect() == []
    with pytest.raises(FileNotFoundError):
        read_token_shards(spark, str(tmp_path))
    assert write_token_shards(
        documents(spark, []), str(tmp_path), encoding, CAPACITY
    ).isEmpty()
    assert read_token_shards(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("slots", [1, 7, 2**16])
@pytest.mark.parametrize("dtype", ["<u2", "<u4"])
def test_word_cache_collisions_do_not_change_token_ids(monkeypatch, slots, dtype):
    monkeypatch.setattr(tokenization, "_CACHE_SLOTS", slots)
    encoding = Encoding(tokenizer_file("byte_bpe_50k.json"), end_id=2, dtype=dtype)
    encoder = tokenization._Encoder(
        Path(encoding.path).read_text(encoding="utf-8"), encoding
    )
    # Cover words and token ID lists around the cache slot size, and words differing only in NUL bytes.
    boundary_texts = [
        " ".join("a" + char * n for n in range(30)) for char in "a\x00\x01é😀"
    ]
    for texts in [
        corpora.EDGE_CASE_TEXTS,
        boundary_texts,
        [generate_text(1, 3000)],
        [None],
        ["x"],
        ["x"],
    ] * 2:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()))
        actual = [part.tolist() for part in np.split(ids, offsets[1:-1])]
        assert actual == reference_token_ids(encoding, texts)


def test_invalid_utf8_is_encoded_as_replacement_characters(encoding):
    # Synthetic input with an invalid byte and a truncated multibyte character.
    invalid_utf8 = b"sound \xff words \xe2\x82 sound"
    encoder = tokenization._Encoder(
        Path(encoding.path).read_text(encoding="utf-8"), encoding
    )
    for _ in range(2):
        ids, _ = encoder.encode(pa.array([invalid_utf8]).view(pa.string()))
        assert [ids.tolist()] == reference_token_ids(
            encoding, [invalid_utf8.decode(errors="replace")]
        )
