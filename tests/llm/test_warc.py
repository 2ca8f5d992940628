"""WARC round-trip tests. All pages and archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import io
import tracemalloc
import zlib
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException

from ledgermart.llm import warc_files
from ledgermart.llm.warc_files import read_chunks, warc_header, write_chunks
from ledgermart.llm.web_archive import archive_pages, list_pages
from ledgermart.sources.tables import create_small_table
from tests.llm import corpora
from tests.llm.corpora import to_multiset

LARGE, SMALL = "é" * 500, "x" * 999
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\x00"


def pages(spark, rows):
    return create_small_table(
        spark, rows, "page_id bigint, url string, html string"
    ).repartition(3)


def sha1(text):
    return hashlib.sha1((text or "").encode()).hexdigest()


def record(record_id, block, warc_type="resource", length=None):
    length = len(block) if length is None else length
    headers = [
        f"warc-type: {warc_type}",
        f"WARC-Record-ID: <r{record_id}>",
        f"content-length: {length}",
    ]
    return "\r\n".join(["WARC/1.0", *headers, "\r\n"]).encode() + block + b"\r\n\r\n"


def test_pages_round_trip_with_large_duplicates_as_revisit_records(spark, tmp_path):
    long_text = corpora.generate_text(1, 40_000)
    # Each row is (page_id, url, html, expected ID of the page its revisit record refers to).
    rows = [
        (1, "http://a.example/", LARGE, 3),
        (None, "http://b.example/", LARGE, 3),
        (3, "http://c.example/", LARGE, None),
        (3, "http://c.example/", LARGE, 3),
        (4, None, SMALL, None),
        (5, "", SMALL, None),
        (6, "http://x.example/\r\nWARC-Page-ID: 0", FAKE_WARC_HEADER, None),
        (None, None, None, None),
        (None, None, None, None),
        (7, "http://é.example/", "", None),
        (7, "http://long.example/", long_text, None),
        *[
            (n, "http://m.example/", "m" * 2000, 399 if n < 399 else None)
            for n in range(100, 400)
        ],
    ]
    archive_dir = str(tmp_path / "my archives")
    pages_df = pages(spark, [row[:3] for row in rows])
    archives_df = archive_pages(
        corpora.with_conflicting_columns(pages_df), archive_dir, chunk_bytes=700
    )
    assert sum(archive.records for archive in archives_df.collect()) == len(rows)
    listing_df = list_pages(read_chunks(spark, archive_dir, chunk_bytes=4096))
    assert to_multiset(listing_df.drop("url")) == to_multiset(
        (
            n,
            len((html or "").encode()),
            sha1(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for n, _, html, original_id in rows
    )
    urls = dict(
        listing_df.filter("page_id IN (1, 4, 6)").select("page_id", "url").collect()
    )
    assert urls == {
        1: rows[0][1],
        4: "about:invalid",
        6: "http://x.example/%0D%0AWARC-Page-ID: 0",
    }


def test_each_record_is_one_standard_gzip_member(spark, tmp_path):
    captured_at = datetime(2001, 2, 3, 4, 5, 6, tzinfo=UTC)
    pages_df = pages(
        spark, [(1, "http://a.example/", LARGE), (2, "http://b.example/", LARGE)]
    )
    archive_pages(pages_df, str(tmp_path), chunk_bytes=10, captured_at=captured_at)
    remaining = b"".join(path.read_bytes() for path in tmp_path.glob("*.warc.gz"))
    records = {}
    while remaining:
        decompressor = zlib.decompressobj(31)
        header_bytes, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        version, *lines = header_bytes.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        remaining = decompressor.unused_data
        assert (version, block[int(headers["Content-Length"]) :]) == (
            "WARC/1.1",
            b"\r\n\r\n",
        )
        assert headers["WARC-Date"] == "2001-02-03T04:05:06Z"
        digest = base64.b32encode(bytes.fromhex(sha1(LARGE))).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        records[headers["WARC-Type"]] = headers | {
            "payload": block[:-4].split(b"\r\n\r\n", 1)[1]
        }
    assert records["revisit"]["WARC-Refers-To"] == records["response"]["WARC-Record-ID"]
    assert (records["revisit"]["payload"], records["response"]["payload"]) == (
        b"",
        LARGE.encode(),
    )


def test_chunks_have_running_digests_and_reassemble_into_original_records(
    spark, tmp_path
):
    records = [
        record(1, b"", "warcinfo"),
        record(2, bytes(range(250))),
        record(3, b"z" * 100),
    ]
    (tmp_path / "plain.warc").write_bytes(b"".join(records[:2]))
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(records[2]))
    chunks_df = read_chunks(spark, str(tmp_path), chunk_bytes=100)
    second_record_df = chunks_df.filter("record_id = '<r2>'").select(
        "chunk_no", "is_last", "sha1_so_far"
    )
    digests = [hashlib.sha1(bytes(range(end))).hexdigest() for end in (100, 200, 250)]
    assert second_record_df.collect() == list(
        zip(range(3), [False, False, True], digests)
    )
    assert to_multiset(chunks_df.select(warc_header("WARC-Type"))) == {
        ("warcinfo",): 1,
        ("resource",): 4,
    }

    write_chunks(chunks_df.repartition(4), str(tmp_path / "copy"), archive_bytes=1)
    rewritten_records = [
        gzip.decompress(path.read_bytes()) for path in tmp_path.glob("copy/*.warc.gz")
    ]
    assert sorted(rewritten_records) == sorted(records)
    for missing_chunk_no in (1, 2):
        with pytest.raises(PythonException, match="<r2>"):
            write_chunks(
                chunks_df.filter(f"chunk_no != {missing_chunk_no}"),
                str(tmp_path / f"gap{missing_chunk_no}"),
            )


@pytest.mark.parametrize(
    "content", [record(1, b"abc", length=99), b"other\r\n\r\n", b"WARC/1"]
)
def test_corrupt_file_fails_job(spark, tmp_path, content):
    (tmp_path / "damaged.warc").write_bytes(content)
    with pytest.raises(PythonException, match="damaged.warc"):
        read_chunks(spark, str(tmp_path)).collect()


def test_reads_large_record_with_bounded_memory():
    size = 2**26
    stream = io.BufferedReader(
        gzip.open(io.BytesIO(gzip.compress(record(1, bytes(size)), 1)))
    )
    tracemalloc.start()
    try:
        batches = warc_files._to_record_batches(warc_files._parse(stream, 2**18))
        assert sum(batch["data"].nbytes for batch in batches) >= size
        assert tracemalloc.get_traced_memory()[1] < size / 10
    finally:
        tracemalloc.stop()


def test_empty_input_produces_no_archives_or_pages(spark, tmp_path):
    assert archive_pages(pages(spark, []), str(tmp_path)).collect() == []
    assert list_pages(read_chunks(spark, str(tmp_path))).collect() == []
