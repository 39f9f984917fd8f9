"""Locate ZIP archive members using range reads, following PKWARE's APPNOTE specification."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa


class RecordFormat(NamedTuple):
    """The signature and `struct` layout of a ZIP record type, with unused fields skipped."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        """Size in bytes of the record's fixed-length part."""
        return struct.calcsize(self.layout)


# ZIP record formats and constants.
EOCD = RecordFormat(b"PK\x05\x06", "<4sH4xHIIH")
ZIP64_EOCD_LOCATOR = RecordFormat(b"PK\x06\x07", "<4s4xQ4x")
ZIP64_EOCD = RecordFormat(b"PK\x06\x06", "<4s12xI12xQQQ")
CENTRAL_DIRECTORY_ENTRY = RecordFormat(b"PK\x01\x02", "<4s4xHH8xIIHHH8xI")
LOCAL_HEADER = RecordFormat(b"PK\x03\x04", "<4s22xHH")
STORED, DEFLATED = 0, 8
ZIP64_EXTRA_ID = 1
ZIP64_SENTINEL = 0xFFFFFFFF
MAX_COMMENT_BYTES = 0xFFFF
ENCRYPTED, UTF8_NAME = 1, 1 << 11


class ZipMember(NamedTuple):
    """An archive member with its compression `method`, data `offset` and compressed `size`."""

    name: str
    method: int
    offset: int
    size: int


def _parse_record(record_format: RecordFormat, data: bytes, offset: int = 0) -> tuple:
    signature, layout = record_format
    if (
        not data.startswith(signature, offset)
        or len(data) < offset + record_format.size
    ):
        raise ValueError(
            f"Damaged ZIP file: no record {signature!r} where one is promised"
        )
    return struct.unpack_from(layout, data, offset)[1:]


def _read_record(
    record_format: RecordFormat, file: pa.NativeFile, offset: int
) -> tuple:
    return _parse_record(record_format, file.read_at(record_format.size, offset))


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    length = min(file.size(), ZIP64_EOCD_LOCATOR.size + EOCD.size + MAX_COMMENT_BYTES)
    tail = file.read_at(length, file.size() - length)
    # The signature can also appear in the archive comment. The real EOCD's comment ends at EOF.
    pos = tail.rfind(
        EOCD.signature, 0, max(length - EOCD.size + len(EOCD.signature), 0)
    )
    while pos >= 0 and pos + EOCD.size + _parse_record(EOCD, tail, pos)[-1] != length:
        pos = tail.rfind(EOCD.signature, 0, pos)
    if pos < 0:
        raise ValueError("Not a complete ZIP file: it has no end record")
    disk, *directory_info, _ = _parse_record(EOCD, tail, pos)
    if pos >= ZIP64_EOCD_LOCATOR.size and tail.startswith(
        ZIP64_EOCD_LOCATOR.signature, pos - ZIP64_EOCD_LOCATOR.size
    ):
        disk, *directory_info = _read_record(
            ZIP64_EOCD,
            file,
            *_parse_record(ZIP64_EOCD_LOCATOR, tail, pos - ZIP64_EOCD_LOCATOR.size),
        )
    if disk:
        raise ValueError("ZIP files that span several disks are not supported")
    return directory_info


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field."""
    while len(extra) >= 4:
        header_id, length = struct.unpack_from("<HH", extra)
        if header_id == ZIP64_EXTRA_ID:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(ZIP64_SENTINEL)}Q", extra, 4)
            )
            return [
                next(zip64_values) if value == ZIP64_SENTINEL else value
                for value in values
            ]
        extra = extra[4 + length :]
    return list(values)


def iter_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield the members listed in the central directory without reading their contents."""
    count, size, offset = _locate_central_directory(file)
    directory, pos = file.read_at(size, offset), 0
    for _ in range(count):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _parse_record(CENTRAL_DIRECTORY_ENTRY, directory, pos)
        )
        name_pos = pos + CENTRAL_DIRECTORY_ENTRY.size
        extra_pos = name_pos + lengths[0]
        pos = name_pos + sum(lengths)
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & UTF8_NAME else "cp437"
        )
        if flags & ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            (file_size, compressed_size, header_offset), extra
        )
        data_offset = (
            header_offset
            + LOCAL_HEADER.size
            + sum(_read_record(LOCAL_HEADER, file, header_offset))
        )
        yield ZipMember(name, method, data_offset, compressed_size)
