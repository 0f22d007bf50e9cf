"""WARC records: writing them, and reading their headers before anything else.

A record is a header of named fields, an empty line and a block of ``Content-Length``
bytes. In compressed archives each record is its own gzip member. Members written here
carry the standard's skip lengths ("sl" in gzip's extra field), so that a reader that has
seen enough of a record goes straight to the next one."""

from __future__ import annotations

import gzip
import struct
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

#: Bytes read at a time while looking for the end of a header.
STEP = 4096
#: Kind, length and skip lengths in the extra field of a gzip header.
_EXTRA = struct.Struct("<2sHII")
_START = b"\x1f\x8b\x08\x04\0\0\0\0\0\xff" + struct.pack("<H", _EXTRA.size)
_HEAD = len(_START) + _EXTRA.size


def write_record(fields: dict[str, str | None], block: bytes, level: int = 4) -> bytes:
    """One compressed record. Fields without a value are left out, and line breaks in values become spaces."""
    lines = ["WARC/1.1", *(f"{name}: {' '.join(value.split())}" for name, value in fields.items() if value is not None)]
    record = b"".join(("\r\n".join(lines).encode(), b"\r\nContent-Length: %d\r\n\r\n" % len(block), block, b"\r\n\r\n"))
    deflate = zlib.compressobj(level, wbits=-15)
    body = deflate.compress(record) + deflate.flush()
    extra = _EXTRA.pack(b"sl", 8, _HEAD + len(body) + 8, len(record))
    return b"".join((_START, extra, body, struct.pack("<II", zlib.crc32(record), len(record) & 0xFFFFFFFF)))


def parse_fields(header: bytes) -> dict[str, str]:
    """The fields of a header, with names in lower case."""
    lines = header.decode("utf-8", "replace").split("\r\n")
    if not lines[0].startswith("WARC/"):
        raise ValueError(f"not a WARC record: {lines[0][:40]!r}")
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines[1:])}


def _member(file: BinaryIO, head: bytes, size: int, wants: Callable[[dict[str, str]], bool]) -> tuple[dict[str, str], bytes | None]:
    """The fields of the gzip member that begins with ``head``, and its block if it is wanted."""
    inflate, record, left = zlib.decompressobj(31), b"", size - len(head)
    record = inflate.decompress(head)
    while (end := record.find(b"\r\n\r\n")) < 0 and left:
        step = file.read(min(STEP, left))
        if not step:
            break
        left -= len(step)
        record += inflate.decompress(step)
    if end < 0:
        raise ValueError("a WARC record ends within its header")
    fields = parse_fields(record[:end])
    if not wants(fields):
        return fields, None
    record += inflate.decompress(file.read(left))
    start, length = end + 4, int(fields["content-length"])
    if not inflate.eof or len(record) < start + length:
        raise ValueError("a WARC record ends within its block")
    return fields, record[start : start + length]


def _plain(file: BinaryIO, wants: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The records of an uncompressed stream, whose blocks are skipped by their length."""
    while line := file.readline():
        if line in (b"\r\n", b"\n"):
            continue
        header = [line.rstrip(b"\r\n")]
        while (line := file.readline()) not in (b"\r\n", b"\n", b""):
            header.append(line.rstrip(b"\r\n"))
        fields = parse_fields(b"\r\n".join(header))
        length, block = int(fields["content-length"]), None
        if wants(fields):
            block = file.read(length)
            if len(block) < length:
                raise ValueError("a WARC record ends within its block")
        else:
            file.seek(length, 1)
        yield fields, block


def read_records(file: BinaryIO, wants: Callable[[dict[str, str]], bool]) -> Iterator[tuple[dict[str, str], bytes | None]]:
    """The fields of every record of an archive, and the blocks of those whose fields are wanted.

    Archives may be plain or compressed. Those without skip lengths are decompressed whole."""
    start = 0
    while head := file.read(_HEAD):
        kind, _, size, _ = _EXTRA.unpack(head[len(_START) :]) if len(head) == _HEAD else (b"", 0, 0, 0)
        if not head.startswith(_START) or kind != b"sl":
            file.seek(start)
            yield from _plain(gzip.GzipFile(fileobj=file) if head.startswith(b"\x1f\x8b") else file, wants)
            return
        yield _member(file, head, size, wants)
        start += size
        file.seek(start)
