"""Publish and read reports as sorted, spreadsheet-ready CSV."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.functions.numbers import round_half_even
from ledgerloom.functions.sql import (
    to_select_exprs,
    array_literal,
    to_named_columns,
    table_fingerprint,
)
from ledgerloom.operators.quality import SEVERITIES
from ledgerloom.rules import require
from ledgerloom.session import run_concurrently
from ledgerloom.sources.commits import CommitLog, parse_revision_number

SORT_KEYS = {
    "panel": ("category", "ticker", "year"),
    "snapshot": ("ticker",),
    "quality": (f"-array_position({array_literal(SEVERITIES)}, severity)", "ticker"),
}
YEAR_COLUMNS = {
    "panel": "year",
    "snapshot": "fiscal_year",
    "quality": "last_filing_year",
}
# The spreadsheet row limit, minus one for the header. Longer files would be truncated when opened.
MAX_SHEET_ROWS = 2**20 - 1

_SUMMARY_FILE = "summary.json"
_CSV_OPTIONS = {
    "sep": ";",
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "emptyValue": "",
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ReportFolder:
    """Versioned reports stored under ``root``.

    Each publication atomically replaces the previous one: readers never see a partially written report,
    or an old snapshot with a new panel. A report whose output is unchanged reuses its existing files.

    Args:
        made: See ``CommitLog``.
        file_rows: Maximum number of rows per new file.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        made: set[str] | None = None,
        file_rows: int = MAX_SHEET_ROWS,
    ) -> None:
        self._spark, self._file_rows = spark, file_rows
        self._commits = CommitLog(spark, root, made)

    def publish(
        self,
        reports: Mapping[str, DataFrame],
        decimals: int = 2,
        keep_others: bool = False,
        summarise: Callable[[], dict] | None = None,
    ) -> None:
        """Publish reports named as in ``SORT_KEYS``, unpublishing all others unless ``keep_others`` is set.

        A large report spans several files, whose names sort in row order. Each report is read several times,
        so materialise it first. The result of ``summarise`` is published with the reports as JSON. If nothing
        differs from the current publication, nothing is written.
        """
        version_number, current = self._commits.latest()
        revision = self._commits.new_revision(version_number)

        def write_if_changed(name: str, rows: DataFrame) -> dict:
            path = f"{self._commits.root}/{revision}/{name}"
            write = partial(
                _write_csv, rows, SORT_KEYS[name], path, decimals, self._file_rows
            )
            compute_fingerprint = partial(_compute_rounded_fingerprint, rows, decimals)
            if (previous := current.get(name)) is None:
                fingerprint, _ = run_concurrently(
                    self._spark, compute_fingerprint, write
                )
            elif (fingerprint := compute_fingerprint(), rows.columns) == (
                previous.get("fingerprint"),
                previous["columns"],
            ):
                return previous
            else:
                write()
            return {
                "revision": revision,
                "columns": rows.columns,
                "fingerprint": fingerprint,
            }

        write_jobs = [
            partial(write_if_changed, name, rows) for name, rows in reports.items()
        ]
        summary, *entries = run_concurrently(
            self._spark, summarise or dict, *write_jobs
        )
        publication = (current if keep_others else {}) | dict(zip(reports, entries))
        if summarise and _SUMMARY_FILE in current and summary == self.summary():
            publication[_SUMMARY_FILE] = current[_SUMMARY_FILE]
        elif summarise:
            self._commits.write_json(f"{revision}/{_SUMMARY_FILE}", summary)
            publication[_SUMMARY_FILE] = {"revision": revision}
        if publication != current:
            self._commits.commit(publication, version_number)

    def summary(self) -> dict:
        """Return the panel audit and row counts from the last full run."""
        current = self._commits.latest().record
        return self._commits.read_json(
            f"{(current.get(_SUMMARY_FILE) or current['panel'])['revision']}/{_SUMMARY_FILE}"
        )

    def paths(self) -> dict[str, str]:
        """Return the folder of each current report."""
        return {
            name: f"{self._commits.root}/{entry['revision']}/{name}"
            for name, entry in self._current().items()
        }

    def superseded_folders(self, num_retained: int = 1) -> list[str]:
        """List report folders not used by the last ``num_retained`` publications or by one in progress."""
        unused, _ = self._sorted_out(num_retained)
        return [
            f"{self._commits.root}/{folder}"
            for folder in unused
            if not folder.endswith(_SUMMARY_FILE)
        ]

    def retire(self, num_retained: int) -> list[str]:
        """Delete the ``superseded_folders`` written by this run and return the remaining ones."""
        self._commits.remove_own(*self._sorted_out(num_retained))
        return self.superseded_folders(num_retained)

    def current_rows(self, name: str) -> DataFrame:
        """Read the current version of a report, with all columns as strings."""
        return self._printed_rows(name, self.paths()[name])

    def held_rows(self, name: str) -> DataFrame:
        """Read all stored revisions of a currently published report, including superseded ones."""
        return self._printed_rows(name, f"{self._commits.root}/revision=*/{name}")

    def read(self, name: str) -> DataFrame:
        """Return ``current_rows`` with a 1-based ``position`` column."""
        rows = self.current_rows(name)
        # In multiLine mode one task reads each file sequentially, so the IDs follow line order.
        lines = rows.selectExpr(
            "*", "_metadata.file_name AS file", "monotonically_increasing_id() AS line"
        )
        row_counts = (
            rows.selectExpr("_metadata.file_name AS file")
            .groupBy("file")
            .agg(*to_named_columns(size="count(*)"))
        )
        # The unpartitioned window is safe: there is only one row per file.
        offsets = row_counts.selectExpr(
            "file", "sum(size) OVER (ORDER BY file) - size AS start"
        )
        numbered = lines.selectExpr(
            "*", "row_number() OVER (PARTITION BY file ORDER BY line) AS in_file"
        )
        return numbered.join(offsets, "file").selectExpr(
            "start + in_file AS position", *rows.columns
        )

    def _current(self) -> dict[str, dict]:
        return {
            name: entry
            for name, entry in self._commits.latest().record.items()
            if name in SORT_KEYS
        }

    def _printed_rows(self, name: str, path: str) -> DataFrame:
        reader = self._spark.read.schema(
            ", ".join(
                f"`{column}` string" for column in self._current()[name]["columns"]
            )
        )
        return reader.options(
            **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True
        ).csv(path)

    def _sorted_out(self, num_retained: int) -> tuple[list[str], set[str]]:
        """Return the ``(unused, in_use)`` paths with respect to the last ``num_retained`` publications."""
        require(num_retained > 0, "at least one publication must be kept")
        latest = self._commits.latest().number
        retained = (
            self._commits.version(number).record
            for number in range(max(latest - num_retained, 0) + 1, latest + 1)
        )
        in_use = {
            f"{entry['revision']}/{name}"
            for record in retained
            for name, entry in record.items()
        }
        all_paths = {
            path
            for name in (*SORT_KEYS, _SUMMARY_FILE)
            for path in self._commits.folders(f"revision=*/{name}")
        }
        return (
            sorted(
                path
                for path in all_paths - in_use
                if parse_revision_number(path) <= latest
            ),
            in_use,
        )


def _compute_rounded_fingerprint(rows: DataFrame, decimals: int) -> str:
    """Fingerprint rows at output precision, ignoring the floating-point noise in sums between runs.

    The null sentinel is 0.5, since no scaled value rounds to it.
    """
    rounded_expr = f"coalesce(IF(abs(figure) < {2**53}D, rint(figure * 1E{decimals}D), figure), 0.5D)"
    string_exprs = (
        f"coalesce(string(`{name}`), '')"
        for name, dtype in rows.dtypes
        if dtype != "double"
    )
    return rows.selectExpr(
        table_fingerprint(
            str(decimals), _transform_doubles_expr(rows, rounded_expr), *string_exprs
        )
    ).collect()[0][0]


def _write_csv(
    rows: DataFrame, order: tuple[str, ...], path: str, decimals: int, file_rows: int
) -> None:
    double_exprs = {
        name: f"_printed[{index}]"
        for index, name in enumerate(_get_double_columns(rows))
    }
    ordered = rows.orderBy(*map(F.expr, order))
    formatted = ordered.selectExpr(
        "*",
        f"{_transform_doubles_expr(rows, _fixed_point_expr('figure', decimals))} AS _printed",
    )
    columns = to_select_exprs(
        {name: double_exprs.get(name, f"`{name}`") for name in rows.columns}
    )
    formatted.selectExpr(*columns).write.options(
        **_CSV_OPTIONS, maxRecordsPerFile=file_rows
    ).csv(path)


def _get_double_columns(rows: DataFrame) -> list[str]:
    return [name for name, dtype in rows.dtypes if dtype == "double"]


def _transform_doubles_expr(rows: DataFrame, element_expr: str) -> str:
    """Build a SQL expression that applies ``element_expr`` to an array of all double columns.

    Repeating the expression for eighty columns would generate code too large to compile.
    """
    double_columns = ", ".join(f"`{name}`" for name in _get_double_columns(rows))
    return f"transform(CAST(array({double_columns}) AS ARRAY<DOUBLE>), figure -> {element_expr})"


def _fixed_point_expr(column: str, decimals: int) -> str:
    """Build a SQL expression that formats a double in fixed-point notation, rounding half to even.

    The slower ``format_string`` is used only for values too large for the integer path. Doubles of 2 ** 53
    and above have no fractional part.
    """
    scaled_expr = (
        f"CAST(try_cast(rint({column} * 1E{decimals}D) AS BIGINT) AS DECIMAL(20))"
    )
    large_value_expr = (
        f"IF(abs({column}) < {2**53}D, {round_half_even(column, decimals)}, {column})"
    )
    return f"""IF(abs({column}) >= 1E{15 - decimals}D, format_string('%.{decimals}f', {large_value_expr}),
                  string({scaled_expr} * 1E-{decimals}BD))"""
