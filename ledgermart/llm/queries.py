"""Training data jobs that read the ``documents`` and ``pages`` Parquet tables from a directory.

Each job applies one operator to a full table with production settings. When an operator outputs
text or token ids, the job reports their digests so that runs can be compared.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgermart.llm.exact_dedup import mark_exact_duplicates
from ledgermart.llm.hilbert_sharding import assign_shards, write_shards
from ledgermart.llm.histogram_packing import pack_documents
from ledgermart.llm.near_dedup import mark_near_duplicates
from ledgermart.llm.quality_rules import evaluate_quality
from ledgermart.llm.sentence_pieces import encode_pieces
from ledgermart.llm.substring_dedup import remove_repeated_passages
from ledgermart.llm.token_shards import read_token_shards, write_token_shards
from ledgermart.llm.tokenization import Encoding, tokenizer_file
from ledgermart.llm.url_filter import ALLOW, BLOCK, Rule, apply_url_rules
from ledgermart.llm.warc_files import read_chunks
from ledgermart.llm.web_archive import archive_pages, list_pages
from ledgermart.sources.scratch import scratch_path

BYTE_PAIR_FILE = "byte_bpe_50k.json"
SENTENCE_PIECE_FILE = "piece_bpe_32k.model"
URL_RULES = (
    Rule(BLOCK, "net", "/"),
    Rule(ALLOW, "example.net", "/en/"),
    Rule(BLOCK, "example.com", "/de/"),
    Rule(ALLOW, "org", "/fr/"),
)


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the documents table: ``(doc_id, text, lang, source, n_chars)`` and any other columns."""
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def read_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the pages table: ``(page_id, url, html)`` and any other columns."""
    return spark.read.parquet(f"{tables_dir}/pages.parquet")


def token_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as matrices with 2,048 token ids per row, then read the rows back."""
    encoding = Encoding(tokenizer_file(BYTE_PAIR_FILE), end_id=50256, dtype="<u2")
    output_dir = scratch_path(spark, "token-shards")
    write_token_shards(
        read_documents(spark, tables_dir), output_dir, encoding, capacity=2048
    )
    return read_token_shards(spark, output_dir)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and report the removed spans and remaining text's digest."""
    deduplicated = remove_repeated_passages(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
    normalised_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"\s{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalised_text), 256).alias("kept_sha256")
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest, "removed_spans"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block each page using the longest ``URL_RULES`` match on its raw URL."""
    pages = read_pages(spark, tables_dir).select("page_id", "url")
    return apply_url_rules(pages, URL_RULES, bare_host=False).drop("url")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark exact duplicates, keeping the document with the largest id in each group."""
    return mark_exact_duplicates(read_documents(spark, tables_dir), keep_largest=True)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as WARC response and revisit records, then read them back and list them."""
    output_dir = scratch_path(spark, "archives")
    archive_pages(read_pages(spark, tables_dir), output_dir)
    return list_pages(read_chunks(spark, output_dir)).drop("url")


def sentence_piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's SentencePiece token count, id and decoded text digests, and span size."""
    docs = read_documents(spark, tables_dir).select("doc_id", "text")
    encoded = encode_pieces(docs, tokenizer_file(SENTENCE_PIECE_FILE), round_trip=True)
    return encoded.select(
        "doc_id",
        F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        _span_byte_length().alias("spanned_bytes"),
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's word counts, compression ratio and quality filter result."""
    evaluated = evaluate_quality(
        read_documents(spark, tables_dir).select("doc_id", "text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    diagnostic_columns = (
        "band_failed",
        "reason",
        "compression_ratio",
        "n_chunks",
        "n_odd_chunks",
    )
    return evaluated.select(
        "doc_id", *count_columns, "base_failed", "kept", *diagnostic_columns
    )


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document piece's position in packed sequences of at most 1,024 tokens."""
    return pack_for_training(read_documents(spark, tables_dir)).drop("ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning each piece's 32-bit ids and checksum."""
    encoding = Encoding(tokenizer_file(BYTE_PAIR_FILE), end_id=2, escape_special=False)
    pieces = pack_documents(docs, encoding, capacity=1024)
    source_columns = ("doc_id", "piece", "start", "length")
    return pieces.select(*source_columns, "ids_crc32", "sequence_id", "offset", "ids")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mark near-duplicate components using a Jaccard threshold of 0.75 on five-word shingles."""
    return mark_near_duplicates(read_documents(spark, tables_dir))


def curve_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write eight shards with equal document counts, clustered by language, source and length."""
    sharded = assign_shards(
        read_documents(spark, tables_dir), ["lang", "source", "n_chars"], 8
    )
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    return write_shards(sharded, scratch_path(spark, "shards")).select(
        "doc_id",
        (F.length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def _span_byte_length() -> Column:
    """Return the byte length from the first piece's start to the last non-EOS piece's end."""
    return F.coalesce(
        F.try_element_at("ends", F.lit(-2)) - F.get("starts", 0), F.lit(0)
    )
