"""ZIP archive extraction, the only ingestion step that Spark has no built-in for.

An archive's central directory gives the byte range of each member, so members can be distributed across
tasks before decompression. Each member is then streamed into small text blocks, and its checksum is
verified in the same pass. Record splitting, column resolution and value cleaning happen downstream in Spark.
"""

import bz2
import codecs
import io
import lzma
import re
import struct
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import islice
from typing import IO

import pyarrow as pa
from pyspark import cloudpickle

from ledgerloom.sources.byte_ranges import ByteRangeReader, FileSystemCache
from ledgerloom.sources.records import UnterminatedRecordError, iter_record_blocks

cloudpickle.register_pickle_by_value(sys.modules[__name__])

UNREADABLE = "UNREADABLE"

# A part is an archive member, a text block from a member, or a ``problem`` explaining why a file or member has no text.
# ``content`` holds a member's raw bytes, unless they are read from ``file_uri`` at the version given by ``stamp``.
PART_SCHEMA = pa.schema(
    {
        "file_id": pa.int64(),
        "file_path": pa.string(),
        "member": pa.string(),
        "problem": pa.string(),
        "detail": pa.string(),
        "block": pa.int64(),
        "header": pa.string(),
        "text": pa.string(),
        "waiting": pa.bool_(),
        "wanted": pa.bool_(),
        "method": pa.int32(),
        "start": pa.int64(),
        "stored_size": pa.int64(),
        "size": pa.int64(),
        "crc": pa.int64(),
        "file_uri": pa.string(),
        "stamp": pa.string(),
        "content": pa.binary(),
    }
)
BLOCK_COLUMNS = (
    "file_id",
    "file_path",
    "member",
    "problem",
    "detail",
    "block",
    "header",
    "text",
)

_BATCH_BYTES, _BATCH_ROWS = 1 << 20, 4_096
_FETCH_BYTES = 4 << 20
_END_RECORD = b"PK\x05\x06"
_END_RECORD_REACH = 22 + 0xFFFF
_LOCAL_HEADER_SIZE = 30
_MAX_MEMBER_BYTES = 1 << 50
_CORRUPTION_ERRORS = (
    *(zipfile.BadZipFile, zlib.error, lzma.LZMAError, struct.error),
    *(EOFError, OSError, OverflowError, RuntimeError, ValueError),
)

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class FileFormat:
    """A dataset's source file format. The three public methods map Arrow batches to ``PART_SCHEMA`` batches.

    Each input file is a row with ``file_id``, ``file_path``, and either inline ``file_bytes`` or a ``file_uri``.

    Attributes:
        archive: Archive name prefix before ``_<year>.zip``, or None for a plain CSV file.
        members: Regex for the name prefix before ``_<year>.csv`` that selects the members to extract.
        small_bytes: Uncompressed size up to which an inline file is not worth distributing across tasks.
        needed: Regex for the names of selected members whose records are needed. The others yield only a header.
    """

    encoding: str
    quoted: bool
    archive: str | None = None
    members: str | None = None
    small_bytes: int = 16 << 20
    needed: str = ""

    def open_files(self, files: Batches) -> Batches:
        """Yield each small file's text blocks or error. Mark large files' members and file URIs as ``waiting``."""
        return _flat_map_batches(files, self._open)

    def list_members(self, files: Batches) -> Batches:
        """Yield each file's member metadata, reading only central directories and local headers."""
        return _flat_map_batches(files, self._members)

    def inflate(self, members: Batches) -> Batches:
        """Yield each member's blocks. Corruption is reported last, so callers must then drop the file's other rows."""
        return _flat_map_batches(members, self._blocks)

    def _open(self, file: dict, storage: FileSystemCache) -> Iterable[dict]:
        if file["file_bytes"] is None and file["file_uri"]:
            return [{"file_uri": file["file_uri"], "waiting": True}]
        members = self._members(file, storage)
        inline_members = (
            member | {"content": _slice_member_bytes(file, member)}
            for member in members
        )
        if sum(member.get("size", 0) for member in members) > self.small_bytes:
            return (member | {"waiting": True} for member in inline_members)
        blocks = [
            block
            for member in inline_members
            for block in self._blocks(member, storage)
        ]
        errors = [block for block in blocks if block.get("problem") == UNREADABLE]
        return [min(errors, key=lambda block: block["detail"])] if errors else blocks

    def _members(self, file: dict, storage: FileSystemCache) -> list[dict]:
        content = file.get("file_bytes")
        uri = file["file_uri"]
        if content is not None:
            return self._listed(
                file["file_path"], io.BytesIO(content), {"file_uri": None}
            )
        if not uri:
            return [_make_unreadable_part("the download failed")]
        with storage.unchanged(uri) as stamp, io.BufferedReader(
            ByteRangeReader(storage, uri)
        ) as source:
            return self._listed(
                file["file_path"], source, {"file_uri": uri, "stamp": stamp}
            )

    def _listed(
        self, path: str, source: IO[bytes], source_metadata: dict
    ) -> list[dict]:
        try:
            members = (
                _read_zip_directory(source)
                if self.archive
                else [_make_whole_file_member(source)]
            )
        except _CORRUPTION_ERRORS as error:
            return [_make_unreadable_part(f"not a complete ZIP archive: {error}")]
        members_with_source = [member | source_metadata for member in members]
        return (
            self._sorted_out(path, members_with_source)
            if self.archive
            else members_with_source
        )

    def _sorted_out(self, path: str, members: list[dict]) -> list[dict]:
        expected = f"{self.archive}_<year>.zip"
        match = re.fullmatch(
            rf"{self.archive}_([0-9]{{4}})\.zip", path.rpartition("/")[2]
        )
        for member in members:
            member["wanted"] = bool(
                match
                and re.fullmatch(rf"{self.members}_{match[1]}\.csv", member["member"])
            )
            if not member["wanted"] and re.search(
                rf"{self.members}_[0-9]+\.csv", member["member"], re.IGNORECASE
            ):
                member.update(
                    problem="UNEXPECTED_MEMBER",
                    detail=f"it must be named for the year of its {expected}",
                )
        name_error = {
            "member": "",
            "problem": "UNEXPECTED_ARCHIVE",
            "detail": f"its name is not {expected}",
        }
        return members if match else [*members, name_error]

    def _blocks(self, member: dict, storage: FileSystemCache) -> Iterator[dict]:
        if member.get("problem"):
            yield {name: member[name] for name in ("member", "problem", "detail")}
        if member.get("start") is None:
            return
        bom = codecs.BOM_UTF8 if self.encoding == "utf-8" else b""
        try:
            with _open_raw_member(member, storage) as stored, _open_decompressed_stream(
                member, stored
            ) as stream:
                blocks = (
                    iter_record_blocks(stream, self.quoted, bom)
                    if member["wanted"]
                    else ()
                )
                if not re.search(self.needed, member["member"]):
                    blocks = [(header, b"") for header, _ in islice(blocks, 1)]
                for block_index, raw_block in enumerate(blocks):
                    header, text = (
                        raw.decode(self.encoding, "replace") for raw in raw_block
                    )
                    yield {
                        "member": member["member"],
                        "block": block_index,
                        "header": header,
                        "text": text,
                    }
                # Read to EOF to verify the checksum, even for skipped members.
                while stream.read(_BATCH_BYTES):
                    pass
        except UnterminatedRecordError as error:
            yield _make_unreadable_part(f"{error} {member['member']}".strip())
        except _CORRUPTION_ERRORS as error:
            yield _make_unreadable_part(f"not a complete ZIP archive: {error}")


def _make_unreadable_part(detail: str) -> dict:
    return {"member": "", "problem": UNREADABLE, "detail": detail}


def _flat_map_batches(
    batches: Batches, transform: Callable[[dict, FileSystemCache], Iterable[dict]]
) -> Batches:
    """Apply ``transform`` to each row and yield the resulting parts in batches of bounded size."""
    storage = FileSystemCache()
    buffer = []
    buffer_size = 0
    for row in (
        batch.slice(i, 1).to_pylist()[0]
        for batch in batches
        for i in range(batch.num_rows)
    ):
        for part in transform(row, storage):
            buffer.append(
                {
                    "file_id": row["file_id"],
                    "file_path": row["file_path"],
                    "waiting": False,
                }
                | part
            )
            buffer_size += sum(
                len(part.get(name) or "") for name in ("header", "text", "content")
            )
            if buffer_size >= _BATCH_BYTES or len(buffer) >= _BATCH_ROWS:
                yield pa.RecordBatch.from_pylist(buffer, PART_SCHEMA)
                buffer, buffer_size = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, PART_SCHEMA)


def _make_whole_file_member(source: IO[bytes]) -> dict:
    size = source.seek(0, io.SEEK_END)
    return {
        "member": "",
        "wanted": True,
        "method": None,
        "start": 0,
        "stored_size": size,
        "size": size,
    }


def _read_zip_directory(source: IO[bytes]) -> list[dict]:
    """Return each member's byte range and decompression metadata. Raise if the central directory is corrupt."""
    members = []
    archive_size = source.seek(0, io.SEEK_END)
    with zipfile.ZipFile(source) as archive:
        # zipfile stops silently at a corrupt directory entry, so also check the entry count in the end record.
        source.seek(max(archive_size - _END_RECORD_REACH, 0))
        tail = source.read(_END_RECORD_REACH)
        if (
            len(archive.infolist())
            < struct.unpack_from("<H", tail, tail.rfind(_END_RECORD) + 10)[0]
        ):
            raise zipfile.BadZipFile("its directory is incomplete")
        for entry in archive.infolist():
            # Opening a member validates its local header against the central directory. The header ends
            # with the lengths of the file name and extra field, which must be skipped to reach the data.
            archive.open(entry).close()
            header_end = entry.header_offset + _LOCAL_HEADER_SIZE
            source.seek(header_end - 4)
            start = header_end + sum(struct.unpack("<HH", source.read(4)))
            if (
                start + entry.compress_size > archive_size
                or entry.file_size > _MAX_MEMBER_BYTES
            ):
                raise zipfile.BadZipFile(
                    f"{entry.filename} cannot be as large as announced"
                )
            sizes = {
                "start": start,
                "stored_size": entry.compress_size,
                "size": entry.file_size,
            }
            members.append(
                {
                    "member": entry.filename,
                    "method": entry.compress_type,
                    "crc": entry.CRC,
                }
                | sizes
            )
    return members


def _slice_member_bytes(file: dict, member: dict) -> bytes | None:
    return (
        file["file_bytes"][member["start"] : member["start"] + member["stored_size"]]
        if "start" in member
        else None
    )


@contextmanager
def _open_raw_member(member: dict, storage: FileSystemCache) -> Iterator[IO[bytes]]:
    if uri := member["file_uri"]:
        byte_range = member["start"], member["stored_size"]
        with storage.unchanged(uri, member["stamp"]), ByteRangeReader(
            storage, uri, *byte_range
        ) as stored:
            yield io.BufferedReader(stored, _FETCH_BYTES)
    else:
        yield io.BytesIO(member["content"])


def _open_decompressed_stream(member: dict, stored: IO[bytes]) -> IO[bytes]:
    if member["method"] is None:
        return stored
    entry = zipfile.ZipInfo(member["member"])
    entry.compress_type, entry.compress_size = member["method"], member["stored_size"]
    entry.file_size, entry.CRC = member["size"], member["crc"]
    # For BZIP2 and LZMA, zipfile does not limit how much one read decompresses, so use it only for the checksum.
    if decoder := {
        zipfile.ZIP_BZIP2: bz2.BZ2File,
        zipfile.ZIP_LZMA: _open_lzma_stream,
    }.get(member["method"]):
        stored, entry.compress_type, entry.compress_size = (
            decoder(stored),
            zipfile.ZIP_STORED,
            member["size"],
        )
    return zipfile.ZipExtFile(stored, "r", entry, close_fileobj=True)


def _open_lzma_stream(stored: IO[bytes]) -> IO[bytes]:
    """Open an LZMA member after parsing its header: version, length, packed lc/lp/pb byte and dictionary size."""
    packed, dict_size = struct.unpack("<4xBI", stored.read(9))
    properties = {
        "lc": packed % 9,
        "lp": packed // 9 % 5,
        "pb": packed // 45,
        "dict_size": dict_size,
    }
    if max(properties["lc"] + properties["lp"], properties["pb"]) > 4:
        raise zipfile.BadZipFile("a member's LZMA settings are out of range")
    return lzma.LZMAFile(
        stored, format=lzma.FORMAT_RAW, filters=[{"id": lzma.FILTER_LZMA1} | properties]
    )
