"""Encode and parse WARC 1.1 records, framed per the IIPC's "Zstandard Compression for WARC Files"."""

import base64
import hashlib
import os
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO

import zstandard

# Magic numbers for a Zstandard frame, the sixteen skippable frame types, and the skippable frame
# that stores an archive's dictionary.
_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
# Bit in the frame header descriptor byte that indicates a trailing checksum.
_CHECKSUM_FLAG = 0b100

EMPTY_SKIPPABLE_FRAME = struct.pack("<II", _SKIPPABLE_MAGICS[0], 0)

_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_BLANK_LINE = b"\r\n\r\n"

_DICTIONARY_BYTES = 2**15
_DICTIONARY_SAMPLES, _SAMPLE_BYTES = 256, 2**14
_MAX_RECORD_BYTES = 2**31 - 1


class DamagedArchiveError(ValueError):
    """Raised when a frame or record is corrupt or malformed."""


def format_digest_field(sha1: bytes) -> str:
    """Format a SHA-1 digest as a WARC header value."""
    return f"sha1:{base64.b32encode(sha1).decode()}"


def build_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record with the given header fields and a computed Content-Length."""
    lines = [
        f"{name}: {value}"
        for name, value in {**fields, "Content-Length": len(block)}.items()
    ]
    return (
        "\r\n".join([_VERSIONS[-1], *lines]).encode()
        + _BLANK_LINE
        + block
        + _BLANK_LINE
    )


def build_archive(records: Sequence[bytes]) -> bytes:
    """Compress each record as one frame, prepending a dictionary if there are enough to train one."""
    step = -(-len(records) // _DICTIONARY_SAMPLES)
    samples = [record[:_SAMPLE_BYTES] for record in records[::step]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8, f=16
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dict_frame = (
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(archive: BinaryIO) -> Iterator[dict]:
    """Yield each record's offset and length with its fields, or with an ``error`` if it is corrupt.

    Frames are independent, so reading continues after a corrupt record. It stops early, yielding an
    error, only when the framing itself is corrupt and the next record cannot be located.
    """
    size = archive.seek(0, os.SEEK_END)
    decompressor = zstandard.ZstdDecompressor()
    offset = archive.seek(0)
    while offset < size:
        try:
            magic, frame = _read_frame(archive, size - offset)
            if magic == _DICTIONARY_MAGIC:
                if offset:
                    raise DamagedArchiveError("the dictionary is not the first frame")
                decompressor = zstandard.ZstdDecompressor(_load_dictionary(frame[8:]))
        except (DamagedArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "length": size - offset, "error": str(error)}
            return
        if magic == _FRAME_MAGIC:
            try:
                record = _parse_record(_decompress(frame, decompressor))
            except (ValueError, zstandard.ZstdError) as error:
                record = {"error": str(error)}
            yield {"offset": offset, "length": len(frame), **record}
        offset += len(frame)


def _read_frame(archive: BinaryIO, bytes_left: int) -> tuple[int, memoryview]:
    """Return the next frame's magic number and bytes.

    The end of a frame can only be found by scanning its block headers.
    """
    frame = bytearray()

    def read_exact(size: int) -> bytes:
        if len(frame) + size > bytes_left or len(data := archive.read(size)) < size:
            raise DamagedArchiveError("the archive ends within a frame")
        frame.extend(data)
        return data

    def read_uint(size: int) -> int:
        return int.from_bytes(read_exact(size), "little")

    magic = read_uint(4)
    if magic in _SKIPPABLE_MAGICS:
        read_exact(read_uint(4))
    elif magic == _FRAME_MAGIC:
        has_checksum = read_uint(1) & _CHECKSUM_FLAG
        is_last = False
        read_exact(zstandard.frame_header_size(bytes(frame)) - len(frame))
        while not is_last:
            header = read_uint(3)
            is_last = header & 1
            is_rle_block = (header >> 1) & 3 == 1
            read_exact(1 if is_rle_block else header >> 3)
        read_exact(4 if has_checksum else 0)
    else:
        raise DamagedArchiveError("not a Zstandard frame")
    return magic, memoryview(frame)


def _decompress(frame: memoryview, decompressor: zstandard.ZstdDecompressor) -> bytes:
    if not 0 <= zstandard.frame_content_size(frame) <= _MAX_RECORD_BYTES:
        raise DamagedArchiveError(
            "the frame states no content size, or one beyond 2 GB"
        )
    return decompressor.decompress(frame)


def _load_dictionary(data: memoryview) -> zstandard.ZstdCompressionDict:
    if int.from_bytes(data[:4], "little") == _FRAME_MAGIC:
        data = _decompress(data, zstandard.ZstdDecompressor())
    return zstandard.ZstdCompressionDict(bytes(data), zstandard.DICT_TYPE_FULLDICT)


def _split_headers(data: bytes) -> tuple[str, dict[str, str], bytes]:
    """Split a message into its first line, header fields keyed by lowercase name, and body."""
    header, _, body = data.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    first_line, *lines = unfolded.split("\r\n")
    pairs = (line.partition(":") for line in lines)
    return (
        first_line,
        {name.lower(): value.strip(" \t") for name, _, value in pairs},
        body,
    )


def _parse_length(value: str) -> int | None:
    return (
        int(value) if value.isascii() and value.isdigit() and len(value) < 19 else None
    )


def _parse_sha1(field: str) -> str | None:
    algorithm, _, value = field.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        bytes.fromhex(value) if len(value) == 40 else base64.b32decode(value, True)
    ).hex()


def _parse_record(data: bytes) -> dict:
    version, fields, body = _split_headers(data)
    if version not in _VERSIONS:
        raise DamagedArchiveError("the record does not begin with a WARC version")
    if missing := [name for name in _MANDATORY_FIELDS if not fields.get(name)]:
        raise DamagedArchiveError(f"the header lacks {', '.join(missing)}")
    block = body.removesuffix(_BLANK_LINE)
    if len(block) == len(body) or len(block) != _parse_length(fields["content-length"]):
        raise DamagedArchiveError("the block does not end where Content-Length says")

    http_fields, payload = {}, block
    if fields.get("content-type", "").startswith("application/http"):
        _, http_fields, payload = _split_headers(block)
    declared_digest = _parse_sha1(fields.get("warc-payload-digest", ""))
    if fields["warc-type"] == "revisit":
        payload, digest = None, declared_digest
        size = _parse_length(http_fields.get("content-length", ""))
    else:
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
        if declared_digest not in (None, digest) and "warc-truncated" not in fields:
            raise DamagedArchiveError("the payload does not have the stated digest")
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "payload_type": http_fields.get("content-type", fields.get("content-type")),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }
