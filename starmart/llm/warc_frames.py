"""Frame-level encoding and decoding of Zstandard WARC files.

A file may start with a skippable frame containing an optionally compressed dictionary. Each record is then stored in
its own frame, allowing random access by offset. Other skippable frames are ignored.

There is no frame index, so a task reading part of a file must scan for a frame boundary. If a record contains a nested
archive, the scan may find a frame embedded in another. However, the outer frame inserts a block header at least
every 128 KiB, so a longer run of valid records must belong to the top-level file.
"""

import struct
from base64 import b32encode
from collections.abc import Iterator, Sequence
from contextlib import suppress
from hashlib import sha1
from io import SEEK_END
from math import inf
from typing import BinaryIO

import zstandard

_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_MAGIC_AND_SIZE, _HEADER_BYTES = "<II", 8
EMPTY_FRAME = struct.pack(_MAGIC_AND_SIZE, _SKIPPABLE_MAGICS[0], 0)

_DICTIONARY_BYTES = 1 << 16
# Spark values must be under 2 GiB. Frames that decompress to over half of that are reported instead of failing the job.
_MAX_RECORD_BYTES = 1 << 30

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")

# Fields required by the WARC standard, for all records and per record type.
_MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_MANDATORY_FIELDS_BY_TYPE = {
    "request": ("warc-target-uri",),
    "response": ("warc-target-uri",),
    "resource": ("warc-target-uri",),
    "revisit": ("warc-target-uri", "warc-profile"),
}


class _CorruptArchiveError(Exception):
    """Raised when a frame or record is malformed."""


def compress_archive(records: Sequence[bytes], level: int = 3) -> bytes:
    """Compress records into a complete archive, training a dictionary on a sample if there are enough records."""
    samples = [record[:4096] for record in records[:: len(records) // 256 + 1]]
    try:
        dictionary = zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=512, d=8, f=16, split_point=1.0
        )
    except zstandard.ZstdError:
        dictionary, dict_frame = None, b""
    else:
        compressed_dict = zstandard.compress(dictionary.as_bytes())
        dict_frame = (
            struct.pack(_MAGIC_AND_SIZE, _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    compressor = zstandard.ZstdCompressor(
        level, dict_data=dictionary, write_checksum=True
    )
    return b"".join([dict_frame, *map(compressor.compress, records)])


def read_archive(file: BinaryIO) -> Iterator[dict]:
    """Yield each parsed record in a seekable file. Corruption is reported in ``problem``, and reading continues."""
    return _read_frames(file, zstandard.ZstdDecompressor(), 0)


def read_part(file: BinaryIO, start: int, part_bytes: int) -> Iterator[dict]:
    """Yield the records of the part at ``start``, a multiple of ``part_bytes``. All parts combined equal a full read.

    A part runs from its first sync point (a verified frame boundary) to that of a later part, and is empty without one.
    """
    decompressor = _load_decompressor(file)
    size = file.seek(0, SEEK_END)
    sync_points = (
        _find_sync_point(file, decompressor, pos, pos + part_bytes)
        for pos in range(start, size, part_bytes)
    )
    if (first_offset := next(sync_points, None)) is not None:
        yield from _read_frames(
            file, decompressor, first_offset, next(filter(None, sync_points), size)
        )


def _load_decompressor(file: BinaryIO) -> zstandard.ZstdDecompressor:
    """Return a decompressor using the file's dictionary, if valid. A corrupt one is reported by the first part."""
    file.seek(0)
    magic, size = _unpack_magic_and_size(file.read(_HEADER_BYTES))
    if magic == _DICTIONARY_MAGIC and size <= _MAX_RECORD_BYTES:
        with suppress(zstandard.ZstdError):
            return _create_decompressor(file.read(size))
    return zstandard.ZstdDecompressor()


def _find_sync_point(
    file: BinaryIO, decompressor: zstandard.ZstdDecompressor, offset: int, stop: int
) -> int | None:
    """Find the first offset before ``stop`` from which valid records span more than one block or reach EOF."""
    if offset == 0:
        return 0
    while _seek_frame(file, offset, stop):
        candidate = file.tell()
        records = _read_frames(file, decompressor, candidate)
        last = next(
            (
                x
                for x in records
                if x["problem"] or x["offset"] > candidate + zstandard.BLOCKSIZE_MAX
            ),
            None,
        )
        if last is None or not last["problem"]:
            return candidate
        offset = last["offset"] + 1
    return None


def _read_frames(
    file: BinaryIO,
    decompressor: zstandard.ZstdDecompressor,
    offset: int,
    stop: float = inf,
) -> Iterator[dict]:
    file.seek(offset)
    while file.tell() < stop and (header := file.read(_HEADER_BYTES)):
        offset = file.tell() - len(header)
        magic, size = _unpack_magic_and_size(header)
        try:
            if magic not in _SKIPPABLE_MAGICS:
                file.seek(offset)
                yield {
                    "offset": offset,
                    **_parse_record(_decode_frame(file, decompressor)),
                }
            elif size > _MAX_RECORD_BYTES or len(content := file.read(size)) < size:
                raise _CorruptArchiveError("cut short")
            elif magic == _DICTIONARY_MAGIC:
                decompressor = _create_decompressor(content)
        except (_CorruptArchiveError, zstandard.ZstdError) as error:
            yield {"offset": offset, "problem": f"unreadable frame: {error}"}
            _seek_frame(file, offset + 1)


def _unpack_magic_and_size(header: bytes) -> tuple[int, int]:
    return struct.unpack(_MAGIC_AND_SIZE, header.ljust(_HEADER_BYTES, b"\xff"))


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _decode_frame(file: BinaryIO, decompressor: zstandard.ZstdDecompressor) -> bytes:
    decoder = decompressor.decompressobj()
    record = bytearray()
    while not decoder.eof:
        if not (chunk := file.read(4096)):
            raise _CorruptArchiveError("cut short")
        record += decoder.decompress(chunk)
        if len(record) > _MAX_RECORD_BYTES:
            raise _CorruptArchiveError("too large")
    file.seek(file.tell() - len(decoder.unused_data))
    return bytes(record)


def _seek_frame(file: BinaryIO, offset: int, stop: float = inf) -> bool:
    """Seek to the first frame magic number at or after ``offset``. Return whether one was found before ``stop``."""
    overlap = len(zstandard.FRAME_HEADER) - 1
    file.seek(offset)
    while offset < stop and len(chunk := file.read(1 << 16)) > overlap:
        magic_pos = chunk.find(zstandard.FRAME_HEADER)
        offset = file.seek(
            offset + (magic_pos if magic_pos >= 0 else len(chunk) - overlap)
        )
        if magic_pos >= 0:
            return offset < stop
    return False


def _parse_record(record: bytes) -> dict:
    warc_header, _, body = record.partition(_BLANK_LINE)
    version, headers = _parse_header_block(warc_header)
    payload = body.removesuffix(_BLANK_LINE)
    http_headers = None
    problem = _check_headers(version, headers) or _check_content_length(
        headers["content-length"], body
    )
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_header_block, _, payload = payload.partition(_BLANK_LINE)
        http_headers = _parse_header_block(http_header_block)[1]
    problem = problem or _check_payload_digest(headers, payload)
    return {
        "headers": headers,
        "http_headers": http_headers,
        "payload": payload,
        "problem": problem,
    }


def _parse_header_block(block: bytes) -> tuple[str, dict[str, str]]:
    """Return the start line and the fields keyed by lowercase name. Lines without a colon go under the empty key."""
    start_line, *lines = (
        block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields: dict[str, str] = {}
    for line in lines:
        name, colon, value = line.partition(":")
        name, value = (name.lower(), value.strip(" \t")) if colon else ("", line)
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return start_line, fields


def _check_headers(version: str, headers: dict[str, str]) -> str | None:
    if version not in _VERSIONS:
        return "no WARC version line"
    if "" in headers:
        return "header line without a name"
    required_fields = (
        *_MANDATORY_FIELDS,
        *_MANDATORY_FIELDS_BY_TYPE.get(headers.get("warc-type"), ()),
    )
    return next(
        (f"missing {name}" for name in required_fields if not headers.get(name)), None
    )


def _check_content_length(declared_length: str, body: bytes) -> str | None:
    if not body.endswith(_BLANK_LINE):
        return "no blank line at the end"
    length_matches = declared_length.lstrip("0") == str(
        len(body) - len(_BLANK_LINE)
    ).lstrip("0")
    return None if length_matches else "wrong content-length"


def _check_payload_digest(headers: dict[str, str], payload: bytes) -> str | None:
    algorithm, _, declared_digest = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    is_partial = (
        headers["warc-type"] == "revisit"
        or "warc-truncated" in headers
        or "warc-segment-number" in headers
    )
    if algorithm != "SHA1" or is_partial:
        return None
    digest = sha1(payload).digest()
    return (
        None
        if declared_digest in (b32encode(digest).decode(), digest.hex().upper())
        else "wrong payload digest"
    )
