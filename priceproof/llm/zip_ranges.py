"""List the members of a ZIP file and read them in place by byte range. See PKWARE's APPNOTE, section 4.3."""

import io
import re
import struct
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem

STORED, DEFLATED = 0, 8


class _RecordFormat(NamedTuple):
    """A ZIP record type: its signature and the ``struct`` format of the fields to read."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)


_END = _RecordFormat(
    b"PK\x05\x06", "<4xH4xHIIH"
)  # disk, entries, directory size and offset, comment length
_ZIP64_LOCATOR = _RecordFormat(
    b"PK\x06\x07", "<8xQ4x"
)  # offset of the ZIP64 end record
_ZIP64_END = _RecordFormat(
    b"PK\x06\x06", "<16xI12xQQQ"
)  # disk, entries, directory size and offset
_ENTRY = _RecordFormat(
    b"PK\x01\x02", "<8xHH8xIIHHH8xI"
)  # flags, method, two sizes, three lengths, header offset
_LOCAL_HEADER = _RecordFormat(
    b"PK\x03\x04", "<26xHH"
)  # lengths of name and extra field

_ZIP64_EXTRA, _SEE_ZIP64 = 0x0001, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 1 << 0, 1 << 11
_MAX_COMMENT_BYTES = 0xFFFF
_READ_BYTES = 1 << 20


class Member(NamedTuple):
    """A ZIP member and the byte range of its data."""

    name: str
    method: int
    offset: int
    size: int


def resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style URI to an Arrow file system and path."""
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield the members listed in the central directory. Raises ``ValueError`` for corrupt or unsupported ZIP files."""
    n_entries, directory_size, directory_offset = _find_central_directory(file)
    directory = open_range(file, directory_offset, directory_size)
    for _ in range(n_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _ENTRY, directory.read(_ENTRY.size)
        )
        name, extra, _ = map(directory.read, lengths)
        if flags & _ENCRYPTED_FLAG:
            raise ValueError("encrypted ZIP file")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        offset = (
            header_offset
            + _LOCAL_HEADER.size
            + sum(_read_record(file, _LOCAL_HEADER, header_offset))
        )
        if offset + size > directory_offset:
            raise ValueError("ZIP member runs into the directory")
        yield Member(
            name.decode("utf-8" if flags & _UTF8_FLAG else "cp437", "replace"),
            method,
            offset,
            size,
        )


def _unpack(record_format: _RecordFormat, data: bytes) -> tuple[int, ...]:
    if len(data) < record_format.size or not data.startswith(record_format.signature):
        raise ValueError("damaged ZIP directory")
    return struct.unpack_from(record_format.layout, data)


def _read_record(
    file: pa.NativeFile, record_format: _RecordFormat, offset: int
) -> tuple[int, ...]:
    return _unpack(
        record_format,
        file.read_at(record_format.size, offset) if offset < file.size() else b"",
    )


def _find_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the entry count, size and offset of the central directory."""
    end_size = _END.size
    locator_size = _ZIP64_LOCATOR.size
    tail_size = min(file.size(), locator_size + end_size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    pos = max(0, len(tail) - end_size + 4)
    # The signature can also occur in the archive comment. The real record's comment ends exactly at EOF.
    while (pos := tail.rfind(_END.signature, 0, pos)) >= 0:
        disk, *directory, comment_size = _unpack(_END, tail[pos : pos + end_size])
        if pos + end_size + comment_size == len(tail):
            break
    else:
        raise ValueError("no ZIP directory")
    if pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, pos - locator_size
    ):
        disk, *directory = _read_record(
            file, _ZIP64_END, *_unpack(_ZIP64_LOCATOR, tail[pos - locator_size : pos])
        )
    if disk or sum(directory[1:]) > file.size():
        raise ValueError("ZIP directory lies outside the file")
    return directory


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed 32-bit values with those from the ZIP64 extra field, which stores only those, in order."""
    n_overflowed = values.count(_SEE_ZIP64)
    while n_overflowed and len(extra) >= 4:
        tag, length = struct.unpack_from("<HH", extra)
        if tag == _ZIP64_EXTRA and min(length, len(extra) - 4) >= 8 * n_overflowed:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, 4))
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        extra = extra[4 + length :]
    return values


def open_range(
    file: pa.NativeFile, offset: int, size: int, method: int = STORED
) -> io.BufferedReader:
    """Open a buffered stream over a byte range, decompressing on the fly if it is deflated."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"unsupported ZIP compression {method}")
    return io.BufferedReader(
        _RangeReader(file, offset, offset + size, method == DEFLATED), _READ_BYTES
    )


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, start: int, end: int, is_deflated: bool):
        self._file, self._at, self._end = file, start, end
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS) if is_deflated else None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._inflated(len(buffer)) if self._inflater else self._raw(len(buffer))
        buffer[: len(data)] = data
        return len(data)

    def _raw(self, size: int) -> bytes:
        data = self._file.read_at(min(size, self._end - self._at), self._at)
        self._at += len(data)
        return data

    def _inflated(self, size: int) -> bytes:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._raw(_READ_BYTES)
            if data := self._inflater.decompress(compressed, size):
                return data
            if not compressed:
                raise EOFError("ZIP member is cut off")
        return b""
