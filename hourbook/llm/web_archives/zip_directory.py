"""Locate ZIP members via the central directory, without a full scan (APPNOTE 6.3, section 4.3)."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """A ZIP record's signature and the struct format of its fixed part, skipping unused fields."""

    signature: bytes
    layout: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.layout)

    def unpack(self, data: bytes, offset: int = 0) -> tuple[int, ...]:
        if not data.startswith(self.signature, offset) or offset + self.size > len(
            data
        ):
            raise ValueError(
                f"A ZIP record with the signature {self.signature.hex()} is missing."
            )
        return struct.unpack_from(self.layout, data, offset)


_EOCD = _RecordLayout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_EOCD_LOCATOR = _RecordLayout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_EOCD = _RecordLayout(b"PK\x06\x06", "<16xI12xQQQ")
_CENTRAL_DIRECTORY_HEADER = _RecordLayout(b"PK\x01\x02", "<8xHH8xIIHHH8xI")
_LOCAL_HEADER = _RecordLayout(b"PK\x03\x04", "<26xHH")

_MAX_COMMENT_BYTES = 0xFFFF
_ZIP64_SENTINEL = 0xFFFFFFFF
_ZIP64_EXTRA_FIELD_ID = 1
_IS_ENCRYPTED, _IS_UTF8 = 1, 1 << 11


class ZipMember(NamedTuple):
    name: str
    method: int
    data_offset: int
    stored_bytes: int
    full_bytes: int


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield each member's location. Raise ValueError for a corrupt, split or encrypted archive."""
    n_entries, size, offset = _locate_central_directory(file)
    directory, pos = read_range(file, offset, size), 0
    for _ in range(n_entries):
        flags, method, compressed_size, file_size, *lengths, header_offset = (
            _CENTRAL_DIRECTORY_HEADER.unpack(directory, pos)
        )
        name_offset = pos + _CENTRAL_DIRECTORY_HEADER.size
        extra_offset = name_offset + lengths[0]
        pos = name_offset + sum(lengths)
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _IS_UTF8 else "cp437"
        )
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        extra = directory[extra_offset : extra_offset + lengths[1]]
        file_size, compressed_size, header_offset = _apply_zip64_extra(
            [file_size, compressed_size, header_offset], extra
        )
        # The local header's extra fields may differ from those in the central directory.
        local_header = read_range(file, header_offset, _LOCAL_HEADER.size)
        data_offset = (
            header_offset + len(local_header) + sum(_LOCAL_HEADER.unpack(local_header))
        )
        yield ZipMember(name, method, data_offset, compressed_size, file_size)


def read_range(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Read exactly ``length`` bytes starting at ``offset``."""
    if offset < 0 or length < 0 or offset + length > file.size():
        raise ValueError(f"The {length} bytes at {offset} lie outside the file.")
    return file.read_at(length, offset)


def _locate_central_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    length = min(
        file.size(), _ZIP64_EOCD_LOCATOR.size + _EOCD.size + _MAX_COMMENT_BYTES
    )
    tail = read_range(file, file.size() - length, length)
    eocd_offset = _find_eocd_offset(tail)
    disk_number, *directory_info, _ = _EOCD.unpack(tail, eocd_offset)
    locator_offset = eocd_offset - _ZIP64_EOCD_LOCATOR.size
    if locator_offset >= 0 and tail.startswith(
        _ZIP64_EOCD_LOCATOR.signature, locator_offset
    ):
        (offset,) = _ZIP64_EOCD_LOCATOR.unpack(tail, locator_offset)
        disk_number, *directory_info = _ZIP64_EOCD.unpack(
            read_range(file, offset, _ZIP64_EOCD.size)
        )
    if disk_number:
        raise ValueError("The ZIP file is one part of a split archive.")
    return directory_info


def _find_eocd_offset(tail: bytes) -> int:
    """Return the offset of the end of central directory (EOCD) record in ``tail``.

    The signature can also appear in a comment, so a match is valid only if its comment ends at EOF.
    """
    pos = tail.find(_EOCD.signature)
    while 0 <= pos <= len(tail) - _EOCD.size:
        if pos + _EOCD.size + _EOCD.unpack(tail, pos)[-1] == len(tail):
            return pos
        pos = tail.find(_EOCD.signature, pos + 1)
    raise ValueError("The file does not end with a ZIP directory.")


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the values from the ZIP64 extra field."""
    zip64_values, pos = [], 0
    while pos + 4 <= len(extra):
        tag, length = struct.unpack_from("<HH", extra, pos)
        field = extra[pos + 4 : pos + 4 + length]
        pos = pos + 4 + length
        if tag == _ZIP64_EXTRA_FIELD_ID:
            zip64_values = list(struct.unpack_from(f"<{len(field) // 8}Q", field))
    if values.count(_ZIP64_SENTINEL) > len(zip64_values):
        raise ValueError("A directory entry lacks its ZIP64 field.")
    return [
        zip64_values.pop(0) if value == _ZIP64_SENTINEL else value for value in values
    ]
