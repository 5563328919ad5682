"""Byte-range reads from within Spark tasks, so that files do not have to fit in a row or in memory."""

import io
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps each supported Hadoop URI scheme to its Arrow equivalent.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "viewfs": "viewfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}
_URI_PATTERN = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)", re.DOTALL
)


class StorageError(Exception):
    """Raised when a file cannot be fetched. This does not imply bad data, so the task fails and Spark retries it."""


def is_supported_uri(address: str) -> bool:
    """Return whether tasks can open a fully qualified Hadoop URI directly through Arrow."""
    match = _URI_PATTERN.fullmatch(address)
    return match is not None and match["scheme"] in _ARROW_SCHEMES


class FileSystemCache:
    """Per-task cache of file system connections."""

    def __init__(self) -> None:
        self._connect = cache(FileSystem.from_uri)

    def locate(self, address: str) -> tuple[FileSystem, str]:
        """Return the file system and path for a fully qualified URI. All path characters are treated literally."""
        if not is_supported_uri(address):
            raise StorageError(
                f"{address} does not start with one of the schemes {', '.join(_ARROW_SCHEMES)}"
            )
        scheme, authority, path = _URI_PATTERN.fullmatch(address).groups("")
        if scheme == "file":
            return LocalFileSystem(), path
        fs, root = self._connect(f"{_ARROW_SCHEMES[scheme]}://{authority}/")
        return fs, root.rstrip("/") + path

    @contextmanager
    def unchanged(self, address: str, stamp: str | None = None) -> Iterator[str]:
        """Yield the file's fingerprint (size and mtime) and raise ``StorageError`` on exit if it has changed.

        The check runs even if the block raises. Byte ranges from different file versions cannot be combined,
        so a task that depends on another task's read passes that task's fingerprint as ``stamp``.
        """
        stamp = stamp or self._stamp(address)
        try:
            yield stamp
        finally:
            if self._stamp(address) != stamp:
                raise StorageError(
                    f"{address} has changed while it was being read; run this job again"
                )

    def _stamp(self, address: str) -> str:
        try:
            fs, path = self.locate(address)
            file_info = fs.get_file_info(path)
        except (OSError, ValueError) as error:
            raise StorageError(f"cannot look up {address}: {error}") from error
        return f"{file_info.size}:{file_info.mtime_ns}"


class ByteRangeReader(io.RawIOBase):
    """File-like view of ``size`` bytes from offset ``start``, or of the rest of the file if ``size`` is omitted."""

    def __init__(
        self,
        fs_cache: FileSystemCache,
        address: str,
        start: int = 0,
        size: int | None = None,
    ) -> None:
        self._address = address
        self._start = start
        self._position = 0
        self._file = None
        try:
            fs, path = fs_cache.locate(address)
            self._file = fs.open_input_file(path)
            self._size = self._file.size() - start if size is None else size
        except (OSError, ValueError) as error:
            raise StorageError(f"cannot open {address}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = (
            offset
            + {io.SEEK_SET: 0, io.SEEK_CUR: self._position, io.SEEK_END: self._size}[
                whence
            ]
        )
        if position < 0:
            raise OSError("a position before the start of the file")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._size - self._position)
        try:
            content = (
                self._file.read_at(read_size, self._start + self._position)
                if read_size > 0
                else b""
            )
        except (OSError, ValueError) as error:
            raise StorageError(f"cannot read {self._address}: {error}") from error
        buffer[: len(content)] = content
        self._position += len(content)
        return len(content)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()
