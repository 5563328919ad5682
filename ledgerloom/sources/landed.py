"""Readers for delivered files: yearly ZIP archives of statements and share forms, registries and ticker maps."""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.sql import (
    to_select_exprs,
    array_literal,
    literal,
    to_named_columns,
    is_in,
)
from ledgerloom.functions.text import is_blank, normalise_text, strip_whitespace
from ledgerloom.session import written
from ledgerloom.sources.deliveries import select_copies, get_latest_copies
from ledgerloom.sources.records import split_fields_expr, split_records_expr
from ledgerloom.sources.unpack import BLOCK_COLUMNS, PART_SCHEMA, UNREADABLE, FileFormat

ARCHIVE_YEAR_EXPR = (
    "try_cast(regexp_extract(file_path, '_([0-9]{4})[.]zip$', 1) AS INT)"
)

_PART_SPARK_SCHEMA = from_arrow_schema(PART_SCHEMA)
_UNCOMPRESSED_BYTES_PER_TASK = 256 << 20
# An archive member counts as large if it exceeds the average task size divided by this number.
_LARGE_MEMBERS_PER_TASK = 4
# Small row groups let many tasks read, in parallel, the text that a single task decompressed.
_STAGING_WRITE_OPTIONS = {
    "parquet.block.size": 4 << 20,
    "parquet.enable.dictionary#text": False,
}
_COMPRESSION_METHODS_EXPR = "map(0, 'stored', 8, 'deflate', 12, 'bzip2', 14, 'lzma')"


@dataclass(frozen=True)
class Feed:
    """The format and schema of one type of delivered file.

    Attributes:
        columns: Mapping from header name to output column name. Unmapped columns are ignored.
        optional: Columns that may be absent. A file missing any other column is rejected.
        keys: Key columns that must be populated for a line to be usable.
        nulls: Field values to parse as null.
        flags: Extra boolean columns, each indicating whether the source file has the given optional column.
        rejects_overlong: Whether to reject lines with more fields than the header. In unquoted text, an extra
            field means the other values may have shifted.
    """

    dataset: str
    packaging: FileFormat
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()
    keys: tuple[str, ...] = ()
    nulls: tuple[str, ...] = ("",)
    flags: Mapping[str, str] = field(default_factory=dict)
    rejects_overlong: bool = False

    @property
    def missing_columns(self) -> str:
        """SQL expression for the required header names missing from a block's ``titles``."""
        required = [
            header_name
            for header_name, column in self.columns.items()
            if column not in self.optional
        ]
        return f"array_except({array_literal(required)}, titles)"


# The file names, encodings and header names of the regulator's files and of the ticker map.
STATEMENTS = Feed(
    "statements",
    FileFormat(
        "latin-1",
        quoted=False,
        archive="dfp_cia_aberta",
        members="dfp_cia_aberta_.+_(con|ind)",
    ),
    {
        "CD_CONTA": "account_code",
        "CNPJ_CIA": "company_id",
        "VL_CONTA": "amount",
        "ORDEM_EXERC": "period_order",
        "DS_CONTA": "account_desc",
        "ESCALA_MOEDA": "money_scale",
        "VERSAO": "filing_version",
    },
    optional=("filing_version",),
    keys=("company_id", "account_code"),
    nulls=("", "NA"),
    rejects_overlong=True,
)
SHARES = Feed(
    "shares",
    FileFormat(
        "latin-1",
        quoted=True,
        archive="fre_cia_aberta",
        members="fre_cia_aberta_capital_social",
    ),
    {
        "CNPJ_Companhia": "company_id",
        "Versao": "form_version",
        "Tipo_Capital": "capital_type",
        "Quantidade_Total_Acoes": "total_shares",
        "Quantidade_Acoes_Ordinarias": "common_shares",
        "Quantidade_Acoes_Preferenciais": "preferred_shares",
    },
    optional=("capital_type", "common_shares", "preferred_shares"),
    keys=("company_id",),
    flags={"has_type_column": "capital_type"},
)
REGISTRY = Feed(
    "registry",
    FileFormat("latin-1", quoted=True),
    {"CNPJ_CIA": "company_id", "SETOR_ATIV": "sector"},
)
TICKERS = Feed(
    "tickers",
    FileFormat("utf-8", quoted=True),
    {"CNPJ_CIA": "company_id", "TICKER": "ticker", "RAZAO_CVM": "company_name"},
)
FEEDS = (STATEMENTS, SHARES, REGISTRY, TICKERS)


def build_statements_feed(doc_types: Iterable[str]) -> Feed:
    """Restrict ``STATEMENTS`` to ``doc_types``. Headers and checksums of other members are still validated."""
    member_regex = f"^{STATEMENTS.packaging.archive}_({'|'.join(map(re.escape, doc_types))})_(con|ind)_[0-9]+[.]csv$"
    return replace(
        STATEMENTS, packaging=replace(STATEMENTS.packaging, needed=member_regex)
    )


def get_feed_copies(landed: DataFrame, feed: Feed) -> DataFrame:
    """Return every delivered copy of a feed's files."""
    return landed.where(f"dataset = {literal(feed.dataset)}")


def get_latest_deliveries(landed: DataFrame, feed: Feed) -> DataFrame:
    """Apply ``get_latest_copies`` to a feed's files without reading their content."""
    return get_latest_copies(get_feed_copies(landed, feed))


def get_files_to_read(
    landed: DataFrame, feed: Feed, selected_files: DataFrame | None = None
) -> DataFrame:
    """Return a feed's copies as ``FileFormat`` input, optionally filtered to ``selected_files`` by ``file_id``."""
    copies = get_feed_copies(landed, feed)
    uri_expr = (
        "file_uri" if "file_uri" in landed.columns else "string(NULL) AS file_uri"
    )
    filtered = (
        copies if selected_files is None else select_copies(copies, selected_files)
    )
    return filtered.selectExpr("file_id", "file_path", "file_bytes", uri_expr)


def read_blocks(
    landed: DataFrame, feed: Feed, selected_files: DataFrame | None = None
) -> DataFrame:
    """Decompress the files from ``get_files_to_read`` once and stage blocks of complete records in shared storage.

    Small files are decompressed in the scan task, without a shuffle. Members of large files are repartitioned
    first: as compressed bytes if the content is inline, otherwise as byte ranges that each task fetches.
    A corrupt file produces a single row.
    """
    opened = get_files_to_read(landed, feed, selected_files).mapInArrow(
        feed.packaging.open_files, _PART_SPARK_SCHEMA
    )
    parts = written(opened, feed.dataset, _STAGING_WRITE_OPTIONS)
    blocks = parts.where("NOT waiting")
    deferred = parts.where("waiting")
    if not deferred.isEmpty():
        blocks = union_by_name(blocks, _repartition_and_decompress(deferred, feed))
    return blocks.select(*BLOCK_COLUMNS)


def inventory(landed: DataFrame, feed: Feed) -> DataFrame:
    """List each copy's members with their byte range, size and checksum, or a ``problem``, without decompressing."""
    files = get_files_to_read(landed, feed)
    is_external = "file_bytes IS NULL AND file_uri IS NOT NULL"
    inline_members = files.where(f"NOT ({is_external})").mapInArrow(
        feed.packaging.list_members, _PART_SPARK_SCHEMA
    )
    return union_by_name(
        inline_members, _fetch_zip_directories(files.where(is_external), feed)
    ).selectExpr(
        *(
            "file_id",
            "file_path",
            "member",
            "wanted IS TRUE AS wanted",
            f"{_COMPRESSION_METHODS_EXPR}[method] AS method",
        ),
        *("start", "stored_size", "size", "crc", "problem"),
    )


def repartition_by_size(members: DataFrame) -> DataFrame:
    """Repartition archive members to balance uncompressed ``size`` across tasks, even when sizes are skewed.

    A compressed member is not splittable, so each large one gets its own partition, with the largest scheduled
    first. Small members and rows without a size are hash-partitioned across the remaining partitions.
    """
    member_count, total_bytes = members.selectExpr(
        "count(*)", "coalesce(sum(double(size)), 0)"
    ).first()
    num_tasks = max(
        _get_min_tasks(members), int(total_bytes / _UNCOMPRESSED_BYTES_PER_TASK)
    )
    key = ["file_id", "start", "size"]
    large = (
        members.where(
            f"size > {literal(total_bytes / num_tasks / _LARGE_MEMBERS_PER_TASK)}"
        )
        .select(*key)
        .distinct()
    )
    # The unpartitioned window is safe: there are only a few narrow rows per task.
    ranked = written(
        large.selectExpr(
            "*", "row_number() OVER (ORDER BY -size, file_id, start) - 1 AS task"
        ),
        "heavy",
    )
    num_dedicated = ranked.count()
    num_shared = max(min(member_count - num_dedicated, num_tasks), 1)
    partition_id = F.expr(
        f"coalesce(task, {num_dedicated} + int(pmod(xxhash64(file_id, start), {num_shared})))"
    )
    return (
        members.join(ranked, key, "left")
        .repartitionById(num_dedicated + num_shared, partition_id)
        .select(*members.columns)
    )


def _fetch_zip_directories(files: DataFrame, feed: Feed) -> DataFrame:
    """List archive members by URI. Repartition explicitly, as each row is tiny but triggers several requests."""
    uris = files.select("file_id", "file_path", "file_uri").repartition(
        _get_min_tasks(files), "file_id"
    )
    return uris.mapInArrow(feed.packaging.list_members, _PART_SPARK_SCHEMA)


def _repartition_and_decompress(deferred: DataFrame, feed: Feed) -> DataFrame:
    zip_entries = written(
        _fetch_zip_directories(deferred.where("member IS NULL"), feed), "directories"
    )
    members = repartition_by_size(
        union_by_name(deferred.where("member IS NOT NULL"), zip_entries)
    )
    blocks = written(
        members.mapInArrow(feed.packaging.inflate, _PART_SPARK_SCHEMA),
        feed.dataset,
        _STAGING_WRITE_OPTIONS,
    )
    # Staging the list of corrupt files gives Spark its size, so it is broadcast when small.
    corrupt_files = written(
        best_per_key(blocks.where(f"problem = '{UNREADABLE}'"), ["file_id"], "detail"),
        "damaged",
    )
    return union_by_name(
        skew_join(blocks, corrupt_files.select("file_id"), ["file_id"], "anti"),
        corrupt_files,
    )


def _get_min_tasks(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


class Unpacked:
    """Decompressed file contents in shared storage, used for both parsed lines and validation findings."""

    def __init__(
        self, files: DataFrame, feed: Feed, selected_files: DataFrame | None = None
    ) -> None:
        self.feed = feed
        self._blocks = _with_header_names(
            read_blocks(files, feed, selected_files), feed
        )
        self._readable = self._blocks.where("problem IS NULL AND size(missing) = 0")
        self._overlong = "size(fields) > width" if feed.rejects_overlong else "false"

    def lines(self) -> DataFrame:
        """Return the raw lines with the feed's columns, ``file_id`` and the member name as ``source_file``."""
        return self._records.where(f"NOT {self._overlong}").selectExpr(
            "file_id",
            "member AS source_file",
            *to_select_exprs(
                {
                    column: _column_value_expr(self.feed, column)
                    for column in self.feed.columns.values()
                }
            ),
            *to_select_exprs(
                {flag: f"at_{column} >= 0" for flag, column in self.feed.flags.items()}
            ),
        )

    def findings(self) -> DataFrame:
        """Return one row per skipped or invalid file, member or line, with the reason."""
        source_columns = "file_id", "file_path", "member"
        file_findings = self._blocks.where(
            "problem IS NOT NULL OR block = 0 AND size(missing) > 0"
        ).selectExpr(
            *source_columns,
            "coalesce(problem, 'MISSING_COLUMNS') AS reason",
            "coalesce(detail, array_join(missing, ', ')) AS detail",
        )
        is_invalid = " OR ".join(
            [
                self._overlong,
                *(
                    is_blank(_column_value_expr(self.feed, key))
                    for key in self.feed.keys
                ),
            ]
        )
        reason = f"IF({self._overlong}, 'OVERLONG_LINE', 'LINE_WITHOUT_KEY') AS reason"
        return file_findings.union(
            self._records.where(is_invalid).selectExpr(
                *source_columns, reason, "array_join(fields, ';') AS detail"
            )
        )

    def any_readable(self) -> bool:
        """Return whether any file or member is readable and has the required columns, even if it has no data lines."""
        return not self._readable.isEmpty()

    @cached_property
    def _records(self) -> DataFrame:
        index_exprs = {
            f"at_{column}": f"int(array_position(titles, '{header_name}')) - 1"
            for header_name, column in self.feed.columns.items()
        }
        indexed = self._readable.selectExpr(
            *BLOCK_COLUMNS, "size(titles) AS width", *to_select_exprs(index_exprs)
        )
        return _parse_records(indexed, self.feed)


def read_latest(landed: DataFrame, feed: Feed) -> Unpacked:
    """Unpack the latest copy of each path, with no fallback to an earlier copy if it is invalid."""
    return Unpacked(landed, feed, get_latest_deliveries(landed, feed))


def _with_header_names(blocks: DataFrame, feed: Feed) -> DataFrame:
    with_headers = blocks.selectExpr(
        "*", f"{split_fields_expr('header', feed.packaging.quoted)} AS titles"
    )
    return with_headers.selectExpr("*", f"{feed.missing_columns} AS missing")


def _parse_records(blocks: DataFrame, feed: Feed) -> DataFrame:
    """Explode blocks into one row per record, with its values in ``fields``."""
    quoted = feed.packaging.quoted
    records = blocks.selectExpr(
        "* EXCEPT (text)", f"explode({split_records_expr('text', quoted)}) AS record"
    )
    # explode(array(...)) evaluates the split once. A plain column would be re-evaluated by every filter that uses it.
    return records.where("record != ''").selectExpr(
        "*", f"explode(array({split_fields_expr('record', quoted)})) AS fields"
    )


def _column_value_expr(feed: Feed, column: str) -> str:
    value_expr = f"get(fields, at_{column})"
    return f"CASE WHEN NOT {is_in(value_expr, feed.nulls)} THEN {value_expr} END"


def trim_key_columns(lines: DataFrame) -> DataFrame:
    """Trim whitespace from the key columns of statement lines, for callers that skip the cleaning step."""
    return lines.selectExpr(
        "file_id",
        "source_file",
        f"{strip_whitespace('company_id')} AS company_id",
        "filing_version",
        "period_order",
        f"{strip_whitespace('account_code')} AS account_code",
        "account_desc",
        "amount",
        "money_scale",
    )


def get_company_sector_pairs(lines: DataFrame) -> DataFrame:
    """Return the distinct (company, sector) pairs in registry lines, without normalising them."""
    return lines.select("company_id", "sector").distinct()


def ticker_map_to_listings(lines: DataFrame) -> DataFrame:
    """Convert ticker map lines to the ``listings`` schema, normalising the company name."""
    return lines.selectExpr(
        "company_id", "ticker", f"{normalise_text('company_name')} AS company_name"
    )


def validate_members(blocks: DataFrame, feed: Feed) -> DataFrame:
    """Return the status, missing columns, line count and ragged line count per file and selected member.

    An unreadable file produces a single row.
    """
    with_headers = _with_header_names(
        blocks.where(f"problem IS NULL OR problem = '{UNREADABLE}'"), feed
    )
    headers = with_headers.where("problem IS NOT NULL OR block = 0").selectExpr(
        "file_id",
        "member",
        "coalesce(problem, IF(size(missing) > 0, 'MISSING_COLUMNS', 'OK')) AS status",
        "missing",
    )
    count_aggs = to_named_columns(
        data_lines="count(*)", ragged_lines="count_if(size(fields) != size(titles))"
    )
    counts = (
        _parse_records(with_headers, feed).groupBy("file_id", "member").agg(*count_aggs)
    )
    status_aggs = to_named_columns(
        status="min(status)", missing_columns="coalesce(max(missing), array())"
    )
    return (
        headers.groupBy("file_id", "member")
        .agg(*status_aggs)
        .join(counts, ["file_id", "member"], "left")
        .fillna(0)
    )
