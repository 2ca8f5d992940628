"""Archive web pages as WARC records, deduplicating large payloads.

Pages are classified as responses or revisits using only digests. Payloads are then shuffled once,
partitioned by page rather than by content so that duplicate payloads do not cause skew.
"""

import string
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgermart.llm.groups import salted_join, collect_salts, with_group_aggregates
from ledgermart.llm.warc_files import warc_header, write_chunks
from ledgermart.sources.scratch import materialize

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def archive_pages(
    pages: DataFrame,
    folder: str,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
    *,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = 2**20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row to archives in a new folder and return the manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the highest id becomes
    the response and the rest, including exact duplicate rows, become revisits. Null HTML is written
    as an empty payload and a null URL as ``about:invalid``; a null id omits the page id header.
    Empty input produces no archives. Records are dated ``captured_at``, which defaults to now.
    """
    payload = F.coalesce(F.col(html_column).cast("binary"), F.lit(b""))
    df = pages.select(F.col(id_column).cast("bigint"), url_column, payload)
    records = _with_originals(df.toDF("id", "url", "payload"), min_revisit_bytes)
    chunks = _chunks(
        records, (captured_at or datetime.now(UTC)).astimezone(UTC), chunk_bytes
    )
    return write_chunks(chunks, folder, in_order=True)


def list_pages(chunks: DataFrame) -> DataFrame:
    """Return one row per response or revisit in the output of ``read_chunks``, with ``page_id``,
    ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to`` and ``url``.

    Size and SHA-1 are computed from the bytes read. A revisit inherits both from the response it
    references. If that response is missing from ``chunks``, both are null, as is ``refers_to``.
    """
    last_chunks = chunks.filter("is_last").select(
        "record_id",
        warc_header(_PAGE_ID_FIELD).try_cast("bigint").alias("page_id"),
        F.struct("bytes_so_far", "sha1_so_far").alias("payload"),
        warc_header("WARC-Type").alias("record_type"),
        warc_header("WARC-Refers-To").alias("original"),
        warc_header("WARC-Target-URI").alias("url"),
    )
    records = materialize(last_chunks, "records")
    responses = records.filter("record_type = 'response'")
    revisits = records.filter("record_type = 'revisit'")
    salts_by_original = revisits.groupBy("original").agg(collect_salts("record_id"))
    response_metadata = responses.select("record_id", "page_id", "payload")
    originals = salts_by_original.join(
        response_metadata.toDF("original", "refers_to", "payload"), "original"
    )
    resolved = salted_join(
        revisits.drop("payload"), originals, "original", "record_id", "left"
    )
    return resolved.unionByName(responses, allowMissingColumns=True).select(
        "page_id",
        F.col("payload.bytes_so_far").alias("payload_bytes"),
        F.col("payload.sha1_so_far").alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )


def _with_originals(df: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add a unique ``record_id`` and, for revisits only, the response's id as ``original``."""
    df = df.withColumn("content", F.unhex(F.sha2("payload", 256)))
    page_key = F.to_json(F.struct("id", "url", "content"))
    df = df.withColumn("page", F.unhex(F.sha2(page_key, 256)))
    large_pages = df.filter(F.length("payload") >= min_revisit_bytes).select(
        "id", "page", "content"
    )
    aggregates = [
        F.max(F.struct("id", "page"))["page"].alias("holder"),
        F.count("*").alias("copies"),
    ]
    duplicates = with_group_aggregates(
        materialize(large_pages, "large"), "content", "page", aggregates, "copies > 1"
    )

    copy_no = F.row_number().over(Window.partitionBy("page").orderBy("page"))
    records = df.join(
        duplicates.select("page", "holder").distinct(), "page", "left"
    ).withColumns(
        {
            "record_id": _record_id("page", copy_no),
            "original": _record_id("holder", F.lit(1)),
        }
    )
    return records.withColumn("original", F.nullif("original", "record_id"))


def _record_id(page_hash_column: str, copy_no: Column) -> Column:
    """Build a name-based UUID, so record ids are deterministic across reruns."""
    digest = F.sha1(F.concat(page_hash_column, copy_no.cast("string").cast("binary")))
    uuid_pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _chunks(records: DataFrame, captured_at: datetime, chunk_bytes: int) -> DataFrame:
    is_revisit = F.col("original").isNotNull()
    blocks = records.withColumns(
        {
            "http_head": F.format_string(_HTTP_HEAD, F.length("payload")).cast(
                "binary"
            ),
            "body": F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")),
            "sha1": F.sha1("payload"),
        }
    )
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": F.lit(captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.coalesce(
            _escape_line_breaks(F.col("url")), F.lit("about:invalid")
        ),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _base32("sha1")),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original"),
        _PAGE_ID_FIELD: F.col("id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length("http_head").cast("bigint") + F.length("body"),
    }
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines, F.lit("\r\n"))
    with_header = blocks.withColumn("warc_head", header)
    chunk_starts = F.sequence(
        F.lit(1), F.greatest(F.length("body"), F.lit(1)), F.lit(chunk_bytes)
    )
    exploded = with_header.select(
        "*", F.posexplode(chunk_starts).alias("chunk_no", "start")
    )
    return exploded.withColumn(
        "data", F.substring("body", F.col("start"), F.lit(chunk_bytes))
    )


def _escape_line_breaks(url: Column) -> Column:
    """Percent-encode line breaks in a URL to prevent header injection."""
    return F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )


def _base32(sha1_column: str) -> Column:
    """Encode a hex digest as Base32, per WARC convention; 10 hex digits map to 8 characters."""
    groups = [
        F.lpad(F.conv(F.substring(sha1_column, pos, 10), 16, 32), 8, "0")
        for pos in range(1, 40, 10)
    ]
    conv_alphabet = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(
        F.concat(*groups), conv_alphabet, string.ascii_uppercase + "234567"
    )
