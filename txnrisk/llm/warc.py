"""Read and write WARC archives that store each record as one Zstandard frame."""

import io
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from txnrisk.cluster import run_concurrently
from txnrisk.llm import warc_format
from txnrisk.llm.arrays import batch_by_size, iter_row_slices
from txnrisk.llm.warc_format import DamagedArchiveError
from txnrisk.operators.joins import join_lookup
from txnrisk.sources.files import HadoopFileSystem

RECORD_SCHEMA = (
    "file string, offset long, length long, record_type string, record_id string, date string, "
    "url string, refers_to string, payload_type string, payload_bytes long, "
    "payload_digest string, payload binary, error string"
)

_BATCH_BYTES = 2**20
_READ_AHEAD_BYTES = 2**23

# WARC 1.1 profile URI for a revisit record with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Characters that RFC 3986 allows in a URI in addition to letters, digits and -._~
_URI_PUNCTUATION = ":/?#[]@!$&'()*+,;=%"

Batches = Iterator[pa.RecordBatch]


def read_archives(
    spark: SparkSession, path: str, *, strict: bool = True, max_whole_bytes: int = 2**27
) -> DataFrame:
    """Read the ``.warc.zst`` files at a path or glob into one ``RECORD_SCHEMA`` row per record.

    ``offset`` and ``length`` locate the record's frame. ``payload_digest`` is a hex-encoded SHA-1.
    Revisit records have a null ``payload`` but report the size and digest of the original payload.

    Checksums, header fields, lengths and digests are validated. Corrupt data fails the job with
    its file and byte offset, or produces a row with ``error`` set if ``strict`` is false.

    Files are read in parallel and decoded in small batches. Spark loads files of up to
    ``max_whole_bytes`` (must be under 2 GB) whole, from any file system. Larger files are streamed
    with no size limit and must also be accessible to PyArrow: a shared disk, HDFS, S3 or GCS.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def iter_file_records(
        file: str, content: pa.BinaryScalar
    ) -> Iterator[tuple[dict, int]]:
        with _open_archive(file, content) as archive:
            for record in warc_format.read_archive(archive):
                if strict and "error" in record:
                    location = f"{file} at byte {record['offset']}"
                    raise DamagedArchiveError(f"{location}: {record['error']}")
                yield {"file": file, **record}, record["length"] + len(
                    record.get("payload") or b""
                )

    def iter_records(batches: Batches) -> Iterator[tuple[dict, int]]:
        for batch in batches:
            for file, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                yield from iter_file_records(file, content)

    def decode(batches: Batches) -> Batches:
        for records in batch_by_size(iter_records(batches), _BATCH_BYTES):
            yield pa.RecordBatch.from_pylist(records, schema)

    files = spark.read.format("binaryFile").load(path)
    is_small = F.col("length") <= max_whole_bytes
    small_files = files.where(is_small).select("path", "content")
    archives = small_files.unionByName(
        files.where(~is_small).select("path"), allowMissingColumns=True
    )
    return archives.mapInArrow(decode, RECORD_SCHEMA)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**25,
) -> None:
    """Write each ``page_id``, ``url``, ``html`` row as a WARC record to archives in a new directory.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes
    the response record and the others become revisit records. Each archive holds about
    ``archive_bytes`` of uncompressed records. Use ``parse_page_id`` to recover a page id from its
    record id.

    Null html becomes an empty payload, a null URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Duplicate rows produce identical records. A page with a null id
    is written as a response and is never referenced by a revisit. Other columns are ignored, and
    an empty DataFrame produces an empty archive.
    """
    date = f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def iter_records(batches: Batches) -> Iterator[tuple[bytes, int]]:
        for batch in batches:
            for rows in iter_row_slices(batch["payload"]):
                for page in batch[rows].to_pylist():
                    record = _build_page_record(page, date)
                    yield record, len(record)

    def encode(batches: Batches) -> Batches:
        for records in batch_by_size(iter_records(batches), archive_bytes):
            yield pa.record_batch({"archive": [warc_format.build_archive(records)]})

    # Spark's text writer writes bytes unchanged to any file system and commits one attempt per
    # task. It requires a line separator, so use an empty skippable frame, which readers ignore.
    archives = _deduplicate_payloads(pages, min_revisit_bytes).mapInArrow(
        encode, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(
        output_dir,
        compression="none",
        lineSep=warc_format.EMPTY_SKIPPABLE_FRAME.decode(),
    )
    _rename_archives(pages.sparkSession, output_dir)


def parse_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a ``write_archives`` record id, or return null for other formats."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")


def _open_archive(file: str, content: pa.BinaryScalar) -> BinaryIO:
    """Open the content loaded by Spark, or stream from the file if the content is null."""
    if content.is_valid:
        return io.BufferedReader(pa.BufferReader(content.as_buffer()))
    fs, path = FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", file), ":/@"))
    return io.BufferedReader(fs.open_input_file(path), _READ_AHEAD_BYTES)


def _deduplicate_payloads(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Replace each duplicate payload with the page id of the response record that stores it."""
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    pages = pages.select(
        *("page_id", "url", payload.alias("payload")),
        F.length(payload).alias("size"),
        F.sha1(payload).alias("digest"),
    )
    by_payload = pages.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
    id_bounds = by_payload.agg(
        F.min("page_id").alias("first"), F.max("page_id").alias("response")
    )
    responses = id_bounds.where(F.col("first") < F.col("response")).drop("first")
    refers_to_id = F.when(F.col("page_id") < F.col("response"), F.col("response"))
    return join_lookup(pages, responses, "digest", "left").withColumns(
        {
            "response": refers_to_id,
            "payload": F.when(refers_to_id.isNull(), F.col("payload")),
        }
    )


def _build_page_record(page: dict, date: str) -> bytes:
    fields = {
        "WARC-Type": "response" if page["response"] is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{page['page_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URI_PUNCTUATION),
        "WARC-Payload-Digest": warc_format.format_digest_field(
            bytes.fromhex(page["digest"])
        ),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is None:
        fields["WARC-Record-ID"] = f"<urn:sha1:{page['digest']}>"
    if page["response"] is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{page['response']}>"
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Truncated"] = "length"
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {page['size']}\r\n\r\n"
    )
    return warc_format.build_record(
        fields, http_headers.encode() + (page["payload"] or b"")
    )


def _rename_archives(spark: SparkSession, output_dir: str) -> None:
    fs = HadoopFileSystem(spark, output_dir)

    def rename(name: str) -> None:
        fs.move(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.zst"
        )

    run_concurrently(
        spark,
        rename,
        [name for name in fs.names_in(output_dir) if name.endswith(".txt")],
    )
