"""Serialize and parse Zstandard-compressed web archives (``.warc.zst``) per the IIPC specification.

An archive may start with a skippable frame containing an optionally compressed dictionary. Each subsequent
Zstandard frame is one WARC record, which allows random access by offset. Other skippable frames are ignored.
"""

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
EMPTY_SKIPPABLE_FRAME = struct.pack("<II", SKIPPABLE_MAGICS[0], 0)
REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")

_BLANK_LINE = b"\r\n\r\n"
_FIELD = re.compile(r"([!#-'*+\-.0-9A-Z^-z|~]+):(.*)")
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_DICTIONARY_BYTES = 64 * 2**10
_RUN_LENGTH_BLOCK = 1


class Record(NamedTuple):
    """A record parsed from one archive frame. Corrupt records have only their location and an ``error``."""

    offset: int
    frame_bytes: int | None = None
    record_type: str | None = None
    record_id: str | None = None
    headers: dict[str, str] | None = None  # keyed by lowercase header name
    payload: bytes | None = (
        None  # the HTTP body, or the whole block for non-HTTP records
    )
    payload_digest: str | None = None  # base32 SHA-1 computed from the payload as read
    error: str | None = None


RECORD_TYPE = (
    "offset bigint, frame_bytes bigint, record_type string, record_id string, headers map<string, string>, "
    "payload binary, payload_digest string, error string"
)


class MalformedArchive(ValueError):
    """Raised when the input does not conform to the archive format."""


def digest(data: bytes, algorithm: str = "sha1") -> str:
    """Return the digest of ``data`` in uppercase base32."""
    return base64.b32encode(hashlib.new(algorithm, data).digest()).decode()


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, adding its content length and block digest. Headers set to ``None`` are omitted."""
    fields = {
        **headers,
        "WARC-Block-Digest": f"sha1:{digest(block)}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _BLANK_LINE + block + _BLANK_LINE


def format_archive(records: Sequence[bytes], level: int) -> bytes:
    """Compress records into an archive, using a dictionary trained on them unless there are too few."""
    samples = [record[:4096] for record in records[:: len(records) // 1000 + 1]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, level=level
        )
    except zstandard.ZstdError:
        dictionary, dictionary_frame = None, b""
    else:
        compressed_dict = zstandard.ZstdCompressor(level, write_checksum=True).compress(
            dictionary.as_bytes()
        )
        dictionary_frame = (
            struct.pack("<II", DICTIONARY_MAGIC, len(compressed_dict)) + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dictionary_frame, *map(compressor.compress, records)])


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Stream the records of an archive, holding one in memory at a time.

    A record that fails validation is yielded with an ``error`` and reading continues. Corrupt framing yields a final
    error record and stops the read, because the next record cannot be located.
    """
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic_bytes := stream.read(4):
            magic = int.from_bytes(magic_bytes, "little")
            if magic in SKIPPABLE_MAGICS:
                content = _read_exact(
                    stream,
                    int.from_bytes(_read_exact(stream, 4), "little"),
                    max_record_bytes,
                )
                if magic == DICTIONARY_MAGIC:
                    decompressor = _make_dictionary_decompressor(
                        content, max_record_bytes
                    )
                offset += 8 + len(content)
            elif magic_bytes == zstandard.FRAME_HEADER:
                frame = _read_remaining_frame(stream, magic_bytes, max_record_bytes)
                try:
                    yield Record(
                        offset,
                        len(frame),
                        *_parse_record(
                            _decompress(decompressor, frame, max_record_bytes)
                        ),
                    )
                except (MalformedArchive, zstandard.ZstdError) as exc:
                    yield Record(offset, len(frame), error=str(exc))
                offset += len(frame)
            else:
                raise MalformedArchive("not a Zstandard frame")
    except (MalformedArchive, zstandard.ZstdError) as exc:
        yield Record(offset, error=str(exc))


def _read_exact(stream: BinaryIO, size: int, limit: int = 16) -> bytes:
    if size > limit:
        raise MalformedArchive("frame exceeds the size limit")
    if len(data := stream.read(size)) < size:
        raise MalformedArchive("archive ends inside a frame")
    return data


def _read_remaining_frame(
    stream: BinaryIO, magic_bytes: bytes, limit: int
) -> bytearray:
    """Read to the end of a frame using its block headers (RFC 8878), which works even if the content is corrupt."""
    frame = bytearray(magic_bytes + _read_exact(stream, 1))
    frame += _read_exact(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum, is_last_block = frame[4] & 4, False
    while not is_last_block:
        header = _read_exact(stream, 3)
        bits = int.from_bytes(header, "little")
        is_last_block = bits & 1
        block_type = bits >> 1 & 3
        size = bits >> 3
        frame += header + _read_exact(
            stream, 1 if block_type == _RUN_LENGTH_BLOCK else size, limit - len(frame)
        )
    frame += _read_exact(stream, 4 if has_checksum else 0)
    return frame


def _make_dictionary_decompressor(
    content: bytes, limit: int
) -> zstandard.ZstdDecompressor:
    if content.startswith(zstandard.FRAME_HEADER):
        content = _decompress(zstandard.ZstdDecompressor(), content, limit)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, limit: int
) -> bytes:
    if zstandard.frame_content_size(frame) > limit:
        raise MalformedArchive("record exceeds the size limit")
    return decompressor.decompress(frame, max_output_size=limit)


def _parse_record(record: bytes) -> tuple:
    raw_headers, _, rest = record.partition(_BLANK_LINE)
    headers = _parse_headers(raw_headers)
    block = rest.removesuffix(_BLANK_LINE)
    if len(block) == len(rest):
        raise MalformedArchive("record does not end with a blank line")
    if not re.fullmatch(f"0*{len(block)}", headers["content-length"]):
        raise MalformedArchive(
            f"Content-Length is {headers['content-length']}, but the block has {len(block)} bytes"
        )
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    _check_digest(headers, "warc-block-digest", block)
    # Skip revisit, truncated and segmented records: their digest covers a payload they do not fully contain.
    if headers["warc-type"] != "revisit" and headers.keys().isdisjoint(
        {"warc-truncated", "warc-segment-number"}
    ):
        _check_digest(headers, "warc-payload-digest", payload)
    return (
        headers["warc-type"],
        headers["warc-record-id"],
        headers,
        payload,
        digest(payload),
    )


def _parse_headers(raw_headers: bytes) -> dict[str, str]:
    version, *lines = re.sub(
        r"\r\n[ \t]+", " ", raw_headers.decode(errors="replace")
    ).split("\r\n")
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise MalformedArchive("record does not start with a WARC version")
    headers = {}
    for line in lines:
        if not (field := _FIELD.fullmatch(line)):
            raise MalformedArchive(f"malformed header line {line[:80]!r}")
        name, value = field[1].lower(), field[2].strip()
        if name in headers and name in REQUIRED_FIELDS:
            raise MalformedArchive(f"repeated header {name}")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if missing := [name for name in REQUIRED_FIELDS if not headers.get(name)]:
        raise MalformedArchive(f"missing header {', '.join(missing)}")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise MalformedArchive("malformed header warc-date")
    return headers


def _check_digest(headers: dict[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        actual = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(actual).decode().lower().rstrip("="),
            actual.hex(),
        ):
            raise MalformedArchive(f"{name} does not match")
