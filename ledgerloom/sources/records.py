"""Parsing for the two dialects of semicolon-delimited input: unquoted and quoted.

In unquoted text, quotes are ordinary characters and each line is a record. In quoted text, a field that starts with
a quote may contain delimiters, doubled quotes and line breaks, up to its closing quote or the end of the input.

Finding quoted record boundaries and decompressing both require a sequential read. The reader does only those
two things, and emits blocks of complete records that Spark can then parse independently.
"""

import re
import sys
from collections.abc import Iterator
from itertools import chain
from typing import IO

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads 4,096 rows at a time, so this keeps a batch of blocks at about 64 MB.
BLOCK_BYTES = 16 << 10
MAX_RECORD_BYTES = 32 << 20

# These patterns behave the same in Python and Java, and never backtrack.
_QUOTED_CONTENT_REGEX = '(?:[^"]++|"")*+'
_QUOTED_FIELD_REGEX = f'"{_QUOTED_CONTENT_REGEX}"?+'
_RECORD_REGEX = rf'(?:[^"\r\n]++|(?<![^;\r\n]){_QUOTED_FIELD_REGEX}|")++'

_FIRST_RECORD_PATTERN = re.compile(_RECORD_REGEX.encode())
_COMPLETE_RECORDS_PATTERN = re.compile(rf"(?:(?:{_RECORD_REGEX})?+[\r\n])*+".encode())


class UnterminatedRecordError(Exception):
    """Raised when a record does not end within the size limit, for example after an unclosed quote."""


def iter_record_blocks(
    stream: IO[bytes], quoted: bool, mark: bytes = b"", block_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[bytes, bytes]]:
    """Yield one or more ``(header, block)`` pairs of complete records, skipping a leading byte order ``mark``."""
    blocks = _blocks(
        stream, stream.read(len(mark)).removeprefix(mark), quoted, block_bytes
    )
    if not quoted:
        header, _, rest = next(blocks).partition(b"\n")
        header = header.removesuffix(b"\r")
    elif header_match := next(
        filter(None, map(_FIRST_RECORD_PATTERN.search, blocks)), None
    ):
        header, rest = header_match[0], header_match.string[header_match.end() :]
    else:
        header = rest = b""
    return (
        (header, block)
        for block in chain([rest], _merge_small_blocks(blocks, len(header)))
    )


def _merge_small_blocks(blocks: Iterator[bytes], header_bytes: int) -> Iterator[bytes]:
    """Merge consecutive blocks until they exceed the header size.

    The header is repeated with every block, and an unmatched quote can make it very large.
    """
    buffer = bytearray()
    for block in blocks:
        buffer += block
        if len(buffer) > header_bytes:
            yield bytes(buffer)
            buffer.clear()
    if buffer:
        yield bytes(buffer)


def _blocks(
    stream: IO[bytes], buffer: bytes, quoted: bool, block_bytes: int
) -> Iterator[bytes]:
    # Double the buffer on each read while a record is incomplete, to limit how often it is rescanned.
    while (
        len(chunk := stream.read(read_size := max(block_bytes, len(buffer))))
        == read_size
    ):
        buffer += chunk
        if end := (
            _COMPLETE_RECORDS_PATTERN.match(buffer).end()
            if quoted
            else buffer.rfind(b"\n") + 1
        ):
            yield buffer[:end]
            buffer = buffer[end:]
        elif len(buffer) > MAX_RECORD_BYTES:
            raise UnterminatedRecordError(
                f"a record goes on for more than {MAX_RECORD_BYTES >> 20} MB"
            )
    yield buffer + chunk


def split_records_expr(block: str, quoted: bool) -> str:
    """Build a SQL expression that splits a block into an array of records. Empty lines may yield empty strings."""
    if quoted:
        return f"regexp_extract_all({block}, r'{_RECORD_REGEX}', 0)"
    return rf"split(replace({block}, '\r\n', '\n'), '\n')"


def split_fields_expr(record: str, quoted: bool) -> str:
    """Build a SQL expression that splits a record into an array of values. Text after a closing quote is kept as is."""
    unquoted_split = f"split({record}, ';')"
    if not quoted:
        return unquoted_split
    fields = (
        f"regexp_extract_all(';' || {record}, r';((?:{_QUOTED_FIELD_REGEX})?+[^;]*+)')"
    )
    unescaped = (
        f"""replace(regexp_extract(field, r'^"({_QUOTED_CONTENT_REGEX})'), '""', '"')"""
    )
    values = f"transform({fields}, field -> {unescaped} || regexp_replace(field, r'^{_QUOTED_FIELD_REGEX}', ''))"
    return f"""IF(contains({record}, '"'), {values}, {unquoted_split})"""
