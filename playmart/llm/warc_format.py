"""Parse and compress individual WARC (ISO 28500) records, stored uncompressed or as one gzip member each."""

import io
import re
import zlib
from collections.abc import Mapping
from dataclasses import dataclass
from typing import BinaryIO

GZIP_MAGIC = b"\x1f\x8b\x08"
PLAIN_MAGIC = b"WARC/1."

LINE_END = b"\r\n"
BLANK_LINE = 2 * LINE_END

_GZIP_WBITS = 31
_GZIP_LEVEL = 3
_READ_BYTES = 1 << 13
_MAX_LINE_BYTES = 1 << 26
_VERSION = re.compile(rb"WARC/1\.\d\r\n")


@dataclass(frozen=True)
class Record:
    """A WARC record: header fields keyed by lowercase name, content block, and exclusive end offset."""

    fields: Mapping[str, str]
    block: bytes | None
    successor: int

    @property
    def payload(self) -> bytes:
        """The content block with any HTTP header removed."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(BLANK_LINE)[2] if is_http else self.block


def gzip_member(record: bytes) -> bytes:
    return zlib.compress(record, _GZIP_LEVEL, _GZIP_WBITS)


def _read_plain(
    file: BinaryIO, offset: int, size: int, with_block: bool
) -> Record | None:
    file.seek(offset)
    if not _VERSION.fullmatch(file.readline(len(PLAIN_MAGIC) + 3)):
        return None
    fields, name = {}, None
    while (line := file.readline(_MAX_LINE_BYTES)) != LINE_END:
        text = line.decode(errors="replace")
        if name and text.startswith((" ", "\t")):
            fields[name] += " " + text.strip()
            continue
        name, colon, value = text.partition(":")
        if not colon:
            return None
        fields[name := name.lower()] = value.strip()
    length = fields.get("content-length", "")
    if not (length.isascii() and length.isdigit() and len(length) < 19):
        return None
    block_end = file.tell() + int(length)
    if block_end + len(BLANK_LINE) > size:
        return None
    block = file.read(int(length)) if with_block else None
    file.seek(block_end)
    return (
        Record(fields, block, block_end + len(BLANK_LINE))
        if file.read(len(BLANK_LINE)) == BLANK_LINE
        else None
    )


def _read_gzip_member(file: BinaryIO, offset: int, with_block: bool) -> Record | None:
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        chunk = file.read(_READ_BYTES)
        try:
            content += decompressor.decompress(chunk)
        except zlib.error:
            return None
        if not chunk or not PLAIN_MAGIC.startswith(content[: len(PLAIN_MAGIC)]):
            return None
    record = _read_plain(io.BytesIO(content), 0, len(content), with_block)
    if record is None or record.successor != len(content):
        return None
    return Record(
        record.fields, record.block, file.tell() - len(decompressor.unused_data)
    )


def read_record(
    file: BinaryIO, offset: int, size: int, compressed: bool, with_block: bool = True
) -> Record | None:
    """Return the record at ``offset`` in a file of ``size`` bytes, or None if no complete record starts there."""
    return (
        _read_gzip_member(file, offset, with_block)
        if compressed
        else _read_plain(file, offset, size, with_block)
    )
