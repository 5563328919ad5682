"""Atomic commits for directories written by Spark.

Overwriting in place deletes old files before the new ones are complete, so a failure mid-write
loses rows. Instead, every write goes to a new directory, and a numbered JSON commit file, written last,
tells readers which directories are current. If two writers conflict, the later commit fails.
"""

import json
import uuid
from collections.abc import Iterable
from typing import Any, NamedTuple

from pyspark.sql import SparkSession


class ConcurrentWriteError(OSError):
    """Raised when another writer has committed since this writer read its base version."""


class Version(NamedTuple):
    """A commit number and its record. Before the first commit, the number is 0 and the record is empty."""

    number: int
    record: dict[str, Any]


class CommitLog:
    """Commit log stored under ``root`` on any Hadoop-compatible file system.

    Args:
        created_revisions: Tracks the revision directories created by this run. Nothing outside them is ever deleted.
    """

    def __init__(
        self, spark: SparkSession, root: str, created_revisions: set[str] | None = None
    ) -> None:
        self.root = str(root).rstrip("/")
        self._made = set() if created_revisions is None else created_revisions
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def latest(self) -> Version:
        """Return the latest committed version."""
        return self.version(self._last_number())

    def version(self, number: int) -> Version:
        """Return the version with the given commit number."""
        return Version(
            number, self.read_json(_commit_file_path(number)) if number else {}
        )

    def new_revision(self, base_version: int) -> str:
        """Register and return a unique directory name for the commit that follows ``base_version``."""
        revision = f"revision={base_version + 1:08d}_{uuid.uuid4().hex[:8]}"
        self._made.add(f"{self.root}/{revision}")
        return revision

    def commit(self, record: dict[str, Any], base_version: int) -> None:
        """Commit ``record`` as ``base_version + 1`` with a single rename. Fail if that version already exists."""
        temp_path = f"_commits/draft-{uuid.uuid4().hex}"
        commit_path = _commit_file_path(base_version + 1)
        self.write_json(temp_path, record)
        # On local file systems a rename overwrites the destination, so check for an existing file first.
        if self._files.exists(self._below(commit_path)) or not self._files.rename(
            self._below(temp_path), self._below(commit_path)
        ):
            raise ConcurrentWriteError(
                f"another writer has changed {self.root} meanwhile; run this job again"
            )

    def read_json(self, relative_path: str) -> dict[str, Any]:
        """Read a small JSON file under the root."""
        stream = self._files.open(self._below(relative_path))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, relative_path: str, content: dict[str, Any]) -> None:
        """Create a small JSON file under the root."""
        stream = self._files.create(self._below(relative_path), False)
        try:
            stream.write(json.dumps(content, indent=1).encode())
        finally:
            stream.close()

    def folders(self, pattern: str) -> list[str]:
        """List the paths that match a glob pattern, relative to the root."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus(self._below(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def remove_own(
        self, unused_dirs: Iterable[str], active_dirs: Iterable[str]
    ) -> None:
        """Delete unused directories in revisions created by this run, or the whole revision if none of it is in use."""
        active_revisions = {folder.split("/")[0] for folder in active_dirs}
        for folder in unused_dirs:
            revision = folder.split("/")[0]
            if f"{self.root}/{revision}" in self._made:
                self._files.delete(
                    self._below(folder if revision in active_revisions else revision),
                    True,
                )

    def _below(self, relative_path: str) -> Any:
        return self._path(f"{self.root}/{relative_path}")

    def _last_number(self) -> int:
        # Commit numbers are contiguous, so exponential search finds the latest without listing the full history.
        number, step = 0, 1
        while step:
            if self._files.exists(self._below(_commit_file_path(number + step))):
                number, step = number + step, step * 2
            else:
                step //= 2
        return number


def parse_revision_number(folder: str) -> int:
    """Parse the commit number from the path of a revision directory or one of its subdirectories."""
    return int(folder.removeprefix("revision=").split("_")[0])


def _commit_file_path(number: int) -> str:
    return f"_commits/{number:08d}.json"
