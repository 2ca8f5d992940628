"""Test token IDs and offsets against the SentencePiece library with several normalizers."""

import random
from pathlib import Path

import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ledgermart.llm.char_map import encodes_words_independently
from ledgermart.llm.sentence_pieces import PieceModel, decode_pieces, encode_pieces
from ledgermart.llm.tokenization import tokenizer_file
from ledgermart.sources.tables import create_small_table
from tests.llm import corpora
from tests.llm.corpora import documents

# Characters that the character maps expand, compose, turn into spaces or delete.
TEXT_FRAGMENTS = [
    *"aAe \t\n▁ﬁ①Ａ㍿ｶﾞ¨\u0301\u0323\u00a0\u3000\u200b\x01각😀𝒜ꙮ",
    "\u1100\u1161",
    "  ",
    "the",
]


@pytest.fixture(scope="module")
def model_path():
    return tokenizer_file("piece_bpe_32k.model")


def build_model_variant(
    model_path, char_map=None, byte_fallback=True, symbol=None, **settings
):
    """Serialize the public model with overridden settings and an optional built-in character map."""
    model = sentencepiece_model_pb2.ModelProto.FromString(Path(model_path).read_bytes())
    if char_map:
        char_map_path = (
            Path(sentencepiece.__file__).with_name("package_data") / f"{char_map}.bin"
        )
        settings["precompiled_charsmap"] = char_map_path.read_bytes()
    for name, value in settings.items():
        spec = (
            model.trainer_spec
            if hasattr(model.trainer_spec, name)
            else model.normalizer_spec
        )
        setattr(spec, name, value)
    if symbol:
        model.pieces.add(piece=symbol, type="USER_DEFINED")
    if not byte_fallback:
        model.trainer_spec.byte_fallback = False
        del model.pieces[3:259]
    return model.SerializeToString()


def reference_token_spans(processor, text):
    encoded = processor.encode(text.encode(), out_type="proto")
    return [(piece.id, piece.begin, piece.end) for piece in encoded.pieces]


@pytest.mark.parametrize(
    "changes",
    [
        {},
        {"char_map": "nmt_nfkc", "remove_extra_whitespaces": True},
        {"char_map": "nmt_nfkc_cf", "symbol": "Ａ①"},
        {"char_map": "nfkc", "add_dummy_prefix": False, "byte_fallback": False},
        {"remove_extra_whitespaces": True},
        {"char_map": "nmt_nfkc", "treat_whitespace_as_suffix": True},
        {
            "char_map": "nfkc",
            "treat_whitespace_as_suffix": True,
            "remove_extra_whitespaces": True,
        },
    ],
)
def test_token_ids_and_spans_match_sentencepiece(model_path, changes):
    model = build_model_variant(model_path, **changes)
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 9))) for _ in range(3000)
    ]
    texts += corpora.EDGE_CASE_TEXTS[1:]
    processor = SentencePieceProcessor(model_proto=model)
    encoded = PieceModel(model).encode(pa.array(texts), add_bos=False, add_eos=False)
    for text, pieces in zip(texts, encoded.to_pylist(), strict=True):
        assert list(zip(*pieces.values())) == reference_token_spans(
            processor, text
        ), repr(text)


@pytest.mark.parametrize(
    "changes",
    [{}, {"symbol": "a▁e"}, {"byte_fallback": False}, {"model_type": "UNIGRAM"}],
)
def test_words_are_cached_only_when_encoding_is_context_independent(
    model_path, changes
):
    model = build_model_variant(model_path, **changes)
    assert encodes_words_independently(model) == (not changes)
    piece_model = PieceModel(model)
    processor = SentencePieceProcessor(model_proto=model)
    for texts in [["a e  a   e▁ ▁a", corpora.generate_text(1, 500)], [""], ["a e"]] * 2:
        encoded = piece_model.encode(pa.array(texts), add_bos=False, add_eos=False)
        assert encoded.field("ids").to_pylist() == processor.encode(texts)


def test_encodes_documents_with_offsets_and_decodes_them(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    rows = corpora.make_edge_case_documents()
    docs = corpora.with_conflicting_columns(documents(spark, rows)).withColumn(
        "ids", F.lit("old")
    )
    encoded_df = encode_pieces(docs, model_path, add_bos=True)
    decoded_col = decode_pieces(spark, F.col("ids"), model_path)
    decoded_rows = encoded_df.withColumn("decoded", decoded_col).collect()
    assert corpora.to_multiset(row[:2] for row in decoded_rows) == corpora.to_multiset(
        rows
    )
    for row in decoded_rows:
        assert row.ids == processor.encode(row.text or "", add_bos=True, add_eos=True)
        assert row.decoded == processor.decode(row.ids)
        assert [*row.starts, len((row.text or "").encode())] == [0, *row.ends]
    corpora.assert_conflicting_columns_preserved(encoded_df)


def test_round_trip_uses_single_python_worker(spark, model_path):
    processor = SentencePieceProcessor(model_file=model_path)
    docs = documents(spark, enumerate(corpora.EDGE_CASE_TEXTS))
    encoded_df = encode_pieces(docs, model_path, round_trip=True)
    assert corpora.get_physical_plan(encoded_df).count("ArrowEvalPython") == 1
    expected = [
        processor.decode(processor.encode(text or "")) or ""
        for text in corpora.EDGE_CASE_TEXTS
    ]
    assert corpora.to_multiset(
        encoded_df.select("doc_id", "decoded")
    ) == corpora.to_multiset(enumerate(expected))


def test_null_ids_decode_to_empty_string(spark, model_path):
    ids_df = create_small_table(
        spark, [(None,), ([],), ([None, 264, None],)], "ids array<int>"
    )
    decoded_df = ids_df.select(decode_pieces(spark, F.col("ids"), model_path))
    assert decoded_df.collect() == [("",), ("",), ("a",)]


def test_empty_input_returns_no_rows(spark, model_path):
    assert encode_pieces(documents(spark, []), model_path).collect() == []
