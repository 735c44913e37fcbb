"""Serialize and parse WARC 1.1 Zstandard archives: a dictionary frame, then one frame per record."""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers defined by the Zstandard format and the WARC Zstandard specification.
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER = "<II"
_SKIPPABLE_HEADER_BYTES = 8
EMPTY_FRAME = struct.pack(_SKIPPABLE_HEADER, _SKIPPABLE_MAGICS[0], 0)

_SUPPORTED_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
BLANK_LINE = b"\r\n\r\n"
_READ_BYTES = 1 << 20
_FEED_BYTES = 4 << 10


class Frame(NamedTuple):
    """A frame's byte range in its archive, with either its decompressed content or an error code."""

    offset: int
    length: int
    content: bytes | None
    problem: str | None


class Record(NamedTuple):
    """A parsed record: headers keyed by lowercase name, payload, and first validation error, if any."""

    headers: dict[str, str]
    payload: bytes | None
    problem: str | None


def sha1_base32(data: bytes) -> str:
    """Return the Base32 SHA-1 digest used in WARC headers, without the ``sha1:`` prefix."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def build_dictionary_frame(dictionary: zstandard.ZstdCompressionDict) -> bytes:
    """Build the skippable frame that stores the compression dictionary at the start of an archive."""
    compressed = zstandard.compress(dictionary.as_bytes())
    return (
        struct.pack(_SKIPPABLE_HEADER, _DICTIONARY_MAGIC, len(compressed)) + compressed
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting headers set to None and adding the block's length and digest."""
    block_headers = {
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Length": len(block),
    }
    lines = (
        f"{name}: {value}"
        for name, value in {**headers, **block_headers}.items()
        if value is not None
    )
    header_text = "\r\n".join(
        line.replace("\r", "%0D").replace("\n", "%0A") for line in lines
    )
    return (
        f"{_SUPPORTED_VERSIONS[-1]}\r\n{header_text}".encode()
        + BLANK_LINE
        + block
        + BLANK_LINE
    )


def parse_record(content: bytes) -> Record:
    """Parse a record and validate its version, headers, length and SHA-1 digests."""
    raw_header, separator, body = content.partition(BLANK_LINE)
    unfolded = (
        raw_header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    if version not in _SUPPORTED_VERSIONS:
        return Record({}, None, "bad_version")
    fields = [line.partition(":") for line in lines]
    headers = {name.lower(): value.strip() for name, colon, value in fields if colon}
    if not separator or not all(name and colon for name, colon, _ in fields):
        return Record(headers, None, "bad_header")
    if not all(headers.get(name) for name in _REQUIRED_HEADERS):
        return Record(headers, None, "missing_header")
    block = body.removesuffix(BLANK_LINE)
    declared_length = headers["content-length"].lstrip("0") or "0"
    if len(block) == len(body) or declared_length != str(len(block)):
        return Record(headers, None, "bad_length")
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(BLANK_LINE)[2] if is_http else block
    if headers["warc-type"] == "revisit":
        payload = None
    for name, data in (("warc-block-digest", block), ("warc-payload-digest", payload)):
        if data is not None and not _digest_matches(headers.get(name, ""), data):
            return Record(headers, None, "bad_digest")
    return Record(headers, payload, None)


def _digest_matches(digest_header: str, data: bytes) -> bool:
    algorithm, _, value = digest_header.upper().partition(":")
    if algorithm != "SHA1":
        return True
    return value == sha1_base32(data) or value.lower() == hashlib.sha1(data).hexdigest()


class FrameReader:
    """Streaming iterator over an archive's frames that buffers one record at a time.

    A corrupt byte range is reported as a single frame, and reading resumes at the next frame.
    """

    def __init__(self, stream: BinaryIO, max_record_bytes: int):
        self._stream = stream
        self._max_record_bytes = max_record_bytes
        self._buffer = bytearray()
        self._offset = 0
        self._decompressor = zstandard.ZstdDecompressor()

    def __iter__(self) -> Iterator[Frame]:
        while self._has(1):
            offset = self._offset
            try:
                content = self._next_frame()
            except (zstandard.ZstdError, EOFError, OverflowError) as exc:
                self._skip_damage()
                error_codes = {
                    EOFError: "truncated_frame",
                    OverflowError: "oversized_record",
                }
                error_code = error_codes.get(type(exc), "bad_frame")
                yield Frame(offset, self._offset - offset, None, error_code)
            else:
                if content is not None:
                    yield Frame(offset, self._offset - offset, content, None)

    def _next_frame(self) -> bytes | None:
        self._require(_SKIPPABLE_HEADER_BYTES)
        magic, size = struct.unpack_from(_SKIPPABLE_HEADER, self._buffer)
        if magic not in _SKIPPABLE_MAGICS:
            return self._decode()
        if size > self._max_record_bytes:
            raise OverflowError
        end = _SKIPPABLE_HEADER_BYTES + size
        self._require(end)
        if magic == _DICTIONARY_MAGIC:
            dictionary = bytes(self._buffer[_SKIPPABLE_HEADER_BYTES:end])
            if dictionary.startswith(zstandard.FRAME_HEADER):
                dictionary = (
                    zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
                )
            self._decompressor = zstandard.ZstdDecompressor(
                zstandard.ZstdCompressionDict(dictionary)
            )
        self._advance(end)
        return None

    def _decode(self) -> bytes:
        decoder = self._decompressor.decompressobj()
        content = bytearray()
        bytes_read = 0
        while not decoder.eof:
            self._require(bytes_read + 1)
            chunk = bytes(self._buffer[bytes_read : bytes_read + _FEED_BYTES])
            content += decoder.decompress(chunk)
            bytes_read += len(chunk)
            if len(content) > self._max_record_bytes:
                raise OverflowError
        self._advance(bytes_read - len(decoder.unused_data))
        return bytes(content)

    def _skip_damage(self) -> None:
        magic = zstandard.FRAME_HEADER
        self._advance(1)
        while (frame_start := self._buffer.find(magic)) < 0:
            self._advance(max(len(self._buffer) - len(magic) + 1, 0))
            if not self._has(len(magic)):
                frame_start = len(self._buffer)
                break
        self._advance(frame_start)

    def _has(self, num_bytes: int) -> bool:
        while len(self._buffer) < num_bytes and (
            chunk := self._stream.read(_READ_BYTES)
        ):
            self._buffer += chunk
        return len(self._buffer) >= num_bytes

    def _require(self, num_bytes: int) -> None:
        if not self._has(num_bytes):
            raise EOFError

    def _advance(self, num_bytes: int) -> None:
        del self._buffer[:num_bytes]
        self._offset += num_bytes
