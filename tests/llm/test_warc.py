"""Tests for WARC round trips and corruption detection, using synthetic pages and records."""

import hashlib
import io
import struct

import pytest
import zstandard
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from txnrisk.llm import warc
from txnrisk.llm.warc_format import build_archive, read_archive
from txnrisk.sources.small import create_small_df

PAGE_SCHEMA = "page_id long, url string, html string"

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id:\r\n <urn:x:1>\r\n"
    b"WARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"WARC-Payload-Digest: sha1:VL2MMHO4YXUKFWV63YHTWSBM3GXKSQ2N\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def compress_frame(record: bytes, dictionary=None) -> bytes:
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True).compress(
        record
    )


def read_payloads_or_errors(archive: bytes) -> list:
    return [
        record.get("payload") or record["error"]
        for record in read_archive(io.BytesIO(archive))
    ]


def test_pages_round_trip_with_revisit_records(spark, tmp_path):
    large_html, small_html = "é" * 500, "x" * 999
    embedded_header = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    rows = [
        (n, f"http://example.org/{n}", f"<p>page {n} {n**7}</p>" * 20)
        for n in range(100, 900)
    ]
    rows += [
        (-1, "a\r\nWARC-Type: x é", large_html),
        (3, None, large_html),
        (3, None, large_html),
        (2, "", large_html),
    ]
    rows += [(None, None, large_html), (4, None, small_html), (5, None, small_html)]
    rows += [(6, None, None), (7, None, "")]
    rows += [(8, None, embedded_header), (9, None, "long " * 1_000_000)]
    pages_df = create_small_df(spark, rows, PAGE_SCHEMA).withColumns(
        {"digest": F.lit(1), "response": F.lit(2)}
    )
    warc.write_archives(
        pages_df.coalesce(2), str(tmp_path / "crawl"), archive_bytes=2**18
    )

    def make_expected_row(page_id, html):
        payload = (html or "").encode()
        is_revisit = page_id in (-1, 2)
        record_fields = (
            ("revisit", 3, None) if is_revisit else ("response", None, payload)
        )
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields

    records_df = warc.read_archives(spark, str(tmp_path / "crawl/*.warc.zst"))
    actual_df = records_df.select(
        *(
            warc.parse_page_id("record_id"),
            "payload_bytes",
            "payload_digest",
            "record_type",
        ),
        *(warc.parse_page_id("refers_to"), "payload"),
    )
    expected = [make_expected_row(page_id, html) for page_id, _, html in rows]
    assert sorted(map(tuple, actual_df.collect()), key=str) == sorted(expected, key=str)
    escaped_url = records_df.filter("record_id = '<urn:page:-1>'").first().url
    assert escaped_url == "a%0D%0AWARC-Type:%20x%20%C3%A9"


def test_archive_is_dictionary_frame_followed_by_zstandard_stream():
    records = [RECORD.replace(b"x:1", b"x:%d" % i**5) for i in range(300)]
    archive = build_archive(records)
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    stream = zstandard.ZstdDecompressor(dictionary).stream_reader(
        archive, read_across_frames=True
    )
    assert magic == 0x184D2A5D and stream.readall() == b"".join(records)

    raw_dict_frame = struct.pack("<II", magic, len(dictionary)) + dictionary.as_bytes()
    assert read_payloads_or_errors(
        raw_dict_frame + compress_frame(RECORD, dictionary)
    ) == [b"hello"]
    assert "ictionary" in read_payloads_or_errors(compress_frame(RECORD, dictionary))[0]
    assert (
        "not the first"
        in read_payloads_or_errors(compress_frame(RECORD) + raw_dict_frame)[1]
    )


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (compress_frame(RECORD.replace(b"WARC/1.0", b"HTTP/1.0")), "version"),
        (compress_frame(RECORD.replace(b"WARC-Date", b"WARC-Time")), "lacks warc-date"),
        (compress_frame(RECORD.replace(b"Length: 5", b"Length: 4")), "Content-Length"),
        (
            compress_frame(RECORD.replace(b"Length: 5", b"Length: five")),
            "Content-Length",
        ),
        (compress_frame(RECORD[:-4]), "Content-Length"),
        (compress_frame(RECORD * 2), "Content-Length"),
        (compress_frame(RECORD.replace(b"hello", b"jello")), "digest"),
        (compress_frame(RECORD)[:-4] + b"\0\0\0\0", "checksum"),
    ],
    ids=range(8),
)
def test_reader_continues_after_corrupt_record(damaged, reason):
    before, error, after = read_payloads_or_errors(
        compress_frame(RECORD) + damaged + compress_frame(RECORD)
    )
    assert before == after == b"hello" and reason in error


def test_truncation_at_any_offset_is_reported():
    frame = compress_frame(RECORD)
    for size in range(1, len(frame)):
        payload, error = read_payloads_or_errors(frame + frame[:size])
        assert payload == b"hello" and isinstance(error, str)


def test_corruption_raises_in_strict_mode_and_returns_error_rows_otherwise(
    spark, tmp_path
):
    (tmp_path / "bad.warc.zst").write_bytes(compress_frame(RECORD) + b"rubbish")
    errors = [
        row.error
        for row in warc.read_archives(spark, str(tmp_path), strict=False).collect()
    ]
    assert errors == [None, "not a Zstandard frame"]
    with pytest.raises(PythonException, match="bad.warc.zst at byte"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_streaming_oversized_archive_matches_whole_file_read(
    spark, configure, tmp_path
):
    records = [RECORD.replace(b"x:1", b"x:%d" % i**5) for i in range(300)]
    (tmp_path / "large é 5%20#.warc.zst").write_bytes(
        build_archive(records) + b"rubbish"
    )
    (tmp_path / "small.warc.zst").write_bytes(compress_frame(RECORD))
    expected = warc.read_archives(spark, str(tmp_path), strict=False).collect()

    configure("spark.sql.sources.binaryFile.maxLength", 1000)
    streamed_df = warc.read_archives(
        spark, str(tmp_path), strict=False, max_whole_bytes=1000
    )
    assert len(expected) == 302 and sorted(streamed_df.collect()) == sorted(expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    warc.write_archives(
        create_small_df(spark, [], PAGE_SCHEMA), str(tmp_path / "crawl")
    )
    assert warc.read_archives(spark, str(tmp_path / "crawl")).isEmpty()
