"""Versioned tables stored as zstd Parquet and partitioned by year. Updates write only the changed rows."""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.algorithms.joins import (
    estimate_size_bytes,
    key_size_bytes,
    matching,
    possibly_matching,
    sieved,
    anti_join_stored,
)
from ledgerloom.algorithms.winners import best_per_key_clustered, best_per_key
from ledgerloom.functions.sql import (
    to_select_exprs,
    to_named_columns,
    table_fingerprint,
)
from ledgerloom.rules import require
from ledgerloom.session import materialise, empty_dataframe
from ledgerloom.sources.commits import CommitLog, Version, parse_revision_number

State = dict[str, Any]

_EMPTY_VERSION = Version(0, {})

# Up to this many stored bytes, compaction shuffles the rows to produce one file per partition.
SMALL_FOLD_BYTES = 4 << 20


class VersionedTable:
    """A merge-on-read table under ``root``, laid out as ``revision=*/year=*`` or ``revision=*/year=*/bucket=*``.

    Each partition has a base revision with all its rows, and may have delta revisions with only changed
    rows and tombstones. Reads take the latest row per key until ``compact`` merges the deltas. Files are
    immutable, so until then a DataFrame from ``read`` remains a consistent snapshot. A partition rebuilt
    with identical rows reuses its existing files, so a rerun takes no extra space.

    Args:
        owner: Column used to sort the files and to hash-bucket each year.
        buckets: Number of buckets. An existing table keeps its layout until it is fully overwritten.
        year: SQL expression for a row's year, or None if the table is not partitioned by year.
        made: See ``CommitLog``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        owner: str,
        buckets: int = 1,
        year: str | None = "year",
        made: set[str] | None = None,
    ) -> None:
        self.spark = spark
        self._commits = CommitLog(spark, root, made)
        self._owner = owner
        self._layout = {"year": year} if year else {}
        if buckets > 1 or not year:
            self._layout["bucket"] = f"pmod(xxhash64({owner}), {buckets})"

    def exists(self) -> bool:
        """Return whether any write has been committed, even an empty one."""
        return self._commits.latest().number > 0

    def notes(self) -> dict[str, str]:
        """Return the metadata that writers committed with the data."""
        return self._commits.latest().record.get("notes", {})

    def read(self, years: Iterable[int] | None = None) -> DataFrame:
        """Read the current rows, optionally limited to ``years``. Missing years yield no rows."""
        state = self._version().record
        return self._scan(
            state,
            (
                state["partitions"]
                if years is None
                else _get_partitions_for_years(state, years)
            ),
        )

    def read_matching(self, wanted: DataFrame) -> DataFrame:
        """Read the stored rows that match a row of ``wanted``, which must include the owner and year columns.

        ``wanted`` is read twice, so materialise it first.
        """
        return self._matching(self._version().record, wanted, wanted.columns)

    def written_between(
        self, old_snapshot: DataFrame, new_snapshot: DataFrame, key: Sequence[str]
    ) -> tuple[DataFrame, DataFrame]:
        """Filter two snapshots from ``read`` to the keys written between them. The first may retain a few extra keys.

        See ``upsert`` for the key requirements. Files are immutable, so only partitions with a new folder are scanned.
        """
        state = self._version().record
        old_dirs = _get_input_dirs(old_snapshot, state["layout"])
        new_dirs = _get_input_dirs(new_snapshot, state["layout"]) - old_dirs
        changed_partitions = set(map(_parse_partition, old_dirs)) & set(
            map(_parse_partition, new_dirs)
        )
        stored = self._files(
            state,
            [
                folder
                for folder in old_dirs
                if _parse_partition(folder) in changed_partitions
            ],
        )
        updates = self._files(
            state,
            [
                folder
                for folder in new_dirs
                if _parse_partition(folder) in changed_partitions
            ],
        )
        possibly_updated = sieved(stored, updates, f"xxhash64({', '.join(key)})")
        return _merge_revisions(possibly_updated, key), _merge_revisions(
            self._files(state, new_dirs), key
        )

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping[str, str] | None = None,
        unless_empty: bool = False,
    ) -> None:
        """Overwrite the table with ``rows``. With ``unless_empty``, empty input leaves an existing table unchanged."""
        self._start(self._commits.latest(), rows, notes or {}, unless_empty)

    def replace_with_best(
        self,
        candidates: DataFrame,
        key: Sequence[str],
        order: str,
        sample: DataFrame | None = None,
    ) -> None:
        """Overwrite the table with the top-ranked row per key, ranking and partitioning in a single shuffle.

        See ``upsert`` for the key requirements and ``best_per_key_clustered`` for ``sample``.
        """
        sample_with_partitions = (
            None if sample is None else _with_partition_columns(sample, self._layout)
        )
        deduplicated = best_per_key_clustered(
            _with_partition_columns(candidates, self._layout),
            key,
            order,
            list(self._layout),
            sample_with_partitions,
        )
        self._start(
            self._commits.latest(),
            deduplicated.select(*candidates.columns),
            {},
            gathered=True,
        )

    def replace_years(
        self,
        rows: DataFrame,
        years: Iterable[int],
        notes: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite only the partitions for ``years``. All ``rows`` must belong to those years."""
        if not self.exists():
            self._start(_EMPTY_VERSION, rows, notes or {})
            return
        version = self._version()
        self._swap(
            version, _get_partitions_for_years(version.record, years), rows, notes
        )

    def upsert(
        self, rows: DataFrame, key: Sequence[str], replacing: DataFrame | None = None
    ) -> None:
        """Insert or update ``rows`` by ``key``, writing only the differences, if any.

        The key must be unique and non-null, and determine a row's owner and year. With ``replacing``, all
        stored rows that ``read_matching`` finds for it are replaced or deleted, e.g. when a group becomes empty.
        ``replacing`` (or ``rows``, if it is omitted) is read repeatedly, so materialise it first.
        """
        if not self.exists():
            self._start(_EMPTY_VERSION, rows, {})
            return
        version = self._version()
        match_args = (
            (rows, key) if replacing is None else (replacing, replacing.columns)
        )
        stored = self._matching(version.record, *match_args)
        old = stored.select(*key, F.struct(*stored.columns).alias("old"))
        new = rows.select(*key, F.struct(*stored.columns).alias("new"))
        changes = old.join(new, list(key), "full").filter("NOT old <=> new")
        self._append(
            version,
            key,
            changes.selectExpr(
                "inline(array(coalesce(new, old)))", "new IS NULL AS _gone"
            ),
        )

    def keep_best(self, candidates: DataFrame, key: Sequence[str], order: str) -> None:
        """Upsert any ``candidates`` that rank first for their key, stored rows included, under an ORDER BY clause.

        See ``upsert`` for the key requirements. ``candidates`` is read repeatedly, so materialise it first.
        """
        if not self.exists():
            self._start(_EMPTY_VERSION, candidates, {})
            return
        version = self._version()
        stored = self._matching(version.record, candidates, key, possibly_matching)
        combined = stored.withColumn("_new", F.lit(False)).unionByName(
            candidates.withColumn("_new", F.lit(True))
        )
        self._append(
            version,
            key,
            best_per_key(combined, key, f"{order}, _new").filter("_new").drop("_new"),
        )

    def compact(self) -> None:
        """Run ``fold_changes``, immediately followed by ``remove_superseded``."""
        self.fold_changes()
        self.remove_superseded()

    def fold_changes(self) -> None:
        """Rewrite the partitions that have deltas. Old files are retained, so active readers are unaffected."""
        version = self._version()
        state = version.record
        if changed_partitions := state["changes"]:
            is_large = (
                estimate_size_bytes(
                    self._files(state, _get_base_dirs(state, changed_partitions))
                )
                > SMALL_FOLD_BYTES
            )
            self._swap(
                version,
                changed_partitions,
                self._scan(state, changed_partitions, gathered=is_large),
                gathered=is_large,
            )

    def remove_superseded(self) -> None:
        """Delete the ``superseded_folders`` written by this run. The rest are left to the table owner's retention job."""
        version = self._version()
        self._commits.remove_own(
            self._superseded(version), _get_active_dirs(version.record)
        )

    def held_rows(self, years: Collection[int] | None = None) -> DataFrame:
        """Read all data files, including superseded ones, optionally limited to ``years``."""
        state = self._version().record
        folders = [
            folder
            for folder in self._all_folders(state)
            if years is None or _parse_year(folder) in years
        ]
        return self._files(state, folders).drop("_gone", "revision")

    def uncompacted_years(self) -> set[int]:
        """Return the years with deltas or unused folders. Files for all other years contain only current rows."""
        state = self._version().record
        non_base_dirs = set(self._all_folders(state)) - set(
            _get_base_dirs(state, state["partitions"])
        )
        return {year for year in map(_parse_year, non_base_dirs) if year is not None}

    def superseded_folders(self) -> list[str]:
        """List data folders not used by the current version or by a write in progress."""
        return [
            f"{self._commits.root}/{folder}"
            for folder in self._superseded(self._version())
        ]

    def _version(self) -> Version:
        version_number, record = self._commits.latest()
        if not version_number:
            raise FileNotFoundError(f"nothing is stored under {self._commits.root}")
        return Version(
            version_number,
            {"owner": record["schema"]["fields"][0]["name"], "changes": {}} | record,
        )

    def _all_folders(self, state: State) -> list[str]:
        return self._commits.folders(
            _build_partition_glob("revision=*", state["layout"])
        )

    def _superseded(self, version: Version) -> list[str]:
        unused = set(self._all_folders(version.record)) - _get_active_dirs(
            version.record
        )
        return sorted(
            folder
            for folder in unused
            if parse_revision_number(folder) <= version.number
        )

    def _files(self, state: State, folders: Collection[str]) -> DataFrame:
        schema = (
            StructType.fromJson(state["schema"])
            .add("_gone", "boolean")
            .add("revision", "string")
        )
        if not folders:
            return empty_dataframe(self.spark, schema)
        reader = self.spark.read.schema(schema).option("basePath", self._commits.root)
        return reader.parquet(
            *(f"{self._commits.root}/{folder}" for folder in folders)
        ).select(*schema.names)

    def _scan(
        self, state: State, partitions: Collection[str], gathered: bool = False
    ) -> DataFrame:
        """Read the current rows by merging base and delta files.

        Base rows are already clustered by partition. With ``gathered``, delta rows are clustered too.
        """
        rows = self._files(state, _get_base_dirs(state, partitions))
        columns = rows.columns[:-2]
        if delta_dirs := _get_delta_dirs(state, partitions):
            changes = self._files(state, delta_dirs)
            key = state["key"]
            latest = best_per_key(changes, key, "revision DESC").filter(
                "_gone IS NOT TRUE"
            )
            if gathered:
                latest = (
                    _with_partition_columns(latest, state["layout"])
                    .hint("rebalance", *state["layout"])
                    .select(*rows.columns)
                )
            rows = anti_join_stored(rows, changes, key).unionByName(latest)
        return rows.select(*columns)

    def _matching(
        self,
        state: State,
        wanted: DataFrame,
        join_keys: Sequence[str],
        match: Callable[..., DataFrame] = matching,
    ) -> DataFrame:
        """Read matching rows, pruning the scan to the partitions and owner range of ``wanted``.

        The number of partitions is at most years times buckets.
        """
        owner, layout = state["owner"], state["layout"]
        stats_aggs = (
            F.min(owner).alias("low"),
            F.max(owner).alias("high"),
            key_size_bytes(join_keys).alias("size"),
        )
        partition_stats = (
            wanted.groupBy(*to_named_columns(**layout)).agg(*stats_aggs).collect()
        )
        stored = self._scan(
            state, {_format_partition_path(row, layout) for row in partition_stats}
        )
        if not partition_stats:
            return stored
        in_range = F.col(owner).between(
            min(row.low for row in partition_stats),
            max(row.high for row in partition_stats),
        )
        return match(
            stored.filter(in_range),
            wanted,
            join_keys,
            sum(row.size for row in partition_stats),
        )

    def _write(
        self, version: Version, rows: DataFrame, gathered: bool = False
    ) -> dict[str, str]:
        """Write the revision after ``version`` and return a mapping from each written partition to that revision.

        Set ``gathered`` to skip the shuffle when the rows are already clustered by partition.
        """
        layout = version.record["layout"]
        revision = self._commits.new_revision(version.number)
        # Rebalancing gives small partitions one file each and splits large ones across many tasks.
        partitioned = (
            _with_partition_columns(rows, layout)
            if gathered
            else _with_partition_columns(rows, layout).hint("rebalance", *layout)
        )
        writer = partitioned.sortWithinPartitions(
            *layout, version.record["owner"]
        ).write.partitionBy(*layout)
        writer.parquet(f"{self._commits.root}/{revision}", compression="zstd")
        written_dirs = self._commits.folders(_build_partition_glob(revision, layout))
        if not written_dirs:
            self._commits.remove_own([revision], ())
        return {
            folder.removeprefix(f"{revision}/"): revision for folder in written_dirs
        }

    def _without_repeats(self, state: State, written: dict[str, str]) -> dict[str, str]:
        """Delete newly written partitions identical to those in ``state`` and map them to their existing revisions."""
        stored = {
            name: old
            for name, old in state["partitions"].items()
            if name not in state.get("changes", {})
        }
        dir_pairs = {
            name: (f"{stored[name]}/{name}", f"{new}/{name}")
            for name, new in written.items()
            if name in stored
        }
        if not dir_pairs:
            return written
        layout = state["layout"]
        rows = self._files(
            state, [folder for pair in dir_pairs.values() for folder in pair]
        )
        # Spark's hash functions skip nulls, so also hash the row's string representation.
        row_expr = f"struct({', '.join(f'`{name}`' for name in rows.columns[:-2])})"
        fingerprint_df = rows.groupBy("revision", *to_named_columns(**layout)).agg(
            *to_named_columns(mark=table_fingerprint(row_expr, f"string({row_expr})"))
        )
        fingerprints = {
            _format_partition_path(row, ["revision", *layout]): row.mark
            for row in fingerprint_df.collect()
        }
        unchanged = {
            name: stored[name]
            for name, (old, new) in dir_pairs.items()
            if fingerprints.get(old, "") == fingerprints.get(new)
        }
        retained_dirs = {
            f"{revision}/{name}"
            for name, revision in written.items()
            if name not in unchanged
        }
        self._commits.remove_own(
            [dir_pairs[name][1] for name in unchanged], retained_dirs
        )
        return written | unchanged

    def _start(
        self,
        previous: Version,
        rows: DataFrame,
        notes: Mapping[str, str],
        unless_empty: bool = False,
        gathered: bool = False,
    ) -> None:
        state = {
            "schema": rows.schema.toNullable().jsonValue(),
            "layout": self._layout,
            "owner": self._owner,
        }
        written = self._write(Version(previous.number, state), rows, gathered)
        if all(previous.record.get(name) == value for name, value in state.items()):
            written = self._without_repeats(previous.record, written)
        state |= {"notes": dict(notes), "partitions": written, "changes": {}}
        if state != previous.record and (
            written or not (unless_empty and previous.number)
        ):
            self._commits.commit(state, previous.number)

    def _swap(
        self,
        version: Version,
        outgoing: Collection[str],
        rows: DataFrame,
        notes: Mapping[str, str] | None = None,
        gathered: bool = False,
    ) -> None:
        version_number, state = version
        partitions, changes = (
            {
                name: revisions
                for name, revisions in state[section].items()
                if name not in outgoing
            }
            for section in ("partitions", "changes")
        )
        partitions |= self._without_repeats(state, self._write(version, rows, gathered))
        new_state = state | {
            "partitions": partitions,
            "changes": changes,
            "notes": state["notes"] | dict(notes or {}),
        }
        if new_state != state:
            self._commits.commit(new_state, version_number)

    def _append(self, version: Version, key: Sequence[str], rows: DataFrame) -> None:
        version_number, state = version
        require(
            not state["changes"] or state["key"] == list(key),
            "compact a table before updating it by another key",
        )
        changes = materialise(rows)
        if changes.isEmpty():
            return
        for name, revision in self._write(version, changes).items():
            if name in state["partitions"]:
                state["changes"].setdefault(name, []).append(revision)
            else:
                state["partitions"][name] = revision
        self._commits.commit(state | {"key": list(key)}, version_number)


def _with_partition_columns(rows: DataFrame, layout: Mapping[str, str]) -> DataFrame:
    derived = {name: expr for name, expr in layout.items() if name not in rows.columns}
    return rows.selectExpr("*", *to_select_exprs(derived))


def _merge_revisions(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the latest row per key, excluding deleted keys. Assumes at most one row per key in each revision."""
    with_latest_revision = rows.selectExpr(
        "*", f"max(revision) OVER (PARTITION BY {', '.join(key)}) AS _last"
    )
    return with_latest_revision.filter("revision = _last AND _gone IS NOT TRUE").drop(
        "_gone", "revision", "_last"
    )


def _get_input_dirs(rows: DataFrame, layout: Collection[str]) -> set[str]:
    depth = len(layout) + 1
    return {"/".join(path.split("/")[-depth - 1 : -1]) for path in rows.inputFiles()}


def _parse_partition(folder: str) -> str:
    return folder.partition("/")[2]


def _format_partition_path(row: Row, partition_columns: Iterable[str]) -> str:
    return "/".join(f"{name}={row[name]}" for name in partition_columns)


def _build_partition_glob(revision: str, layout: Iterable[str]) -> str:
    return "/".join([revision, *(f"{name}=*" for name in layout)])


def _parse_year(folder: str) -> int | None:
    year_match = re.search(r"/year=(-?\d+)", folder)
    return int(year_match[1]) if year_match else None


def _get_partitions_for_years(state: State, years: Iterable[int]) -> set[str]:
    year_prefixes = {f"year={year}" for year in years}
    return {name for name in state["partitions"] if name.split("/")[0] in year_prefixes}


def _get_base_dirs(state: State, partitions: Collection[str]) -> list[str]:
    return [
        f"{revision}/{name}"
        for name, revision in state["partitions"].items()
        if name in partitions
    ]


def _get_delta_dirs(state: State, partitions: Collection[str]) -> list[str]:
    return [
        f"{revision}/{name}"
        for name in partitions
        for revision in state["changes"].get(name, [])
    ]


def _get_active_dirs(state: State) -> set[str]:
    return {
        *_get_base_dirs(state, state["partitions"]),
        *_get_delta_dirs(state, state["partitions"]),
    }
