"""Ingestion queries. Any output is written to ``output_dir``, which defaults to a new work directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.algorithms.joins import union_by_name
from ledgerloom.analysis.republications import diff_archive_members
from ledgerloom.jobs import ingest, refresh
from ledgerloom.operators.filings import FILING_COLUMNS
from ledgerloom.operators.quotes import QUOTE_COLUMNS
from ledgerloom.plans.dataset import Dataset
from ledgerloom.session import run_concurrently, written
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.sources import deliveries, landed
from ledgerloom.sources.landed import SHARES, STATEMENTS


def scan_statement_archives(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Read the raw lines from the latest copy of each statement archive, quarantining unreadable input."""
    data = Dataset(spark, data_dir, settings)
    unpacked = landed.read_latest(data.table("landed_files"), STATEMENTS)
    ingest.quarantine_feed_errors(unpacked, data.warehouse(output_dir))
    return landed.trim_key_columns(unpacked.lines())


def scan_share_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw forms from the latest copy of each share-form archive, to trace share counts to their source."""
    files = Dataset(spark, data_dir).table("landed_files")
    return landed.read_latest(files, SHARES).lines()


def delivery_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run ingestion of the latest copies and report each file, member and line that would be rejected, and why."""
    files = Dataset(spark, data_dir).table("landed_files")
    feeds = run_concurrently(
        spark, *(partial(landed.read_latest, files, feed) for feed in landed.FEEDS)
    )
    return union_by_name(*(unpacked.findings() for unpacked in feeds))


def check_filing_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that every copy of each statement archive opens, and report missing columns and bad lines per member."""
    files = Dataset(spark, data_dir).table("landed_files")
    return landed.validate_members(landed.read_blocks(files, STATEMENTS), STATEMENTS)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the members of every archive copy with byte ranges, sizes and checksums, reading only its directory."""
    files = Dataset(spark, data_dir).table("landed_files")
    return union_by_name(
        *(landed.inventory(files, feed) for feed in (STATEMENTS, SHARES))
    )


def republished_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the added, removed, changed and unchanged members of each new archive copy, without decompressing them."""
    files = Dataset(spark, data_dir).table("landed_files")
    return diff_archive_members(
        files, written(archive_inventory(spark, data_dir), "inventory")
    )


def superseded_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landed copies that ingestion skips because a newer copy exists, with their sizes in bytes."""
    return deliveries.get_superseded_copies(
        Dataset(spark, data_dir).table("landed_files")
    )


def ingest_statement_archives(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write cleaned filings from the statement archives, partitioned by year, and read them back."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    ingest.ingest_statements(data.table("landed_files"), warehouse, settings)
    return warehouse.filings.read(settings.years).select(*FILING_COLUMNS)


def ingest_share_archives(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write share counts from the share-form archives, partitioned by year, and read them back."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    ingest.ingest_shares(data.table("landed_files"), warehouse, settings)
    return warehouse.shares.read(settings.years)


def ingest_sector_registry(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the distinct (company, sector) pairs from the registry files and read them back."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    ingest.ingest_registry(data.table("landed_files"), warehouse)
    return warehouse.registry.read()


def ingest_ticker_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained ticker maps, tolerating encoding errors and normalising names."""
    return landed.ticker_map_to_listings(
        ingest.open_ticker_maps(Dataset(spark, data_dir).table("landed_files")).lines()
    )


def ingest_quote_responses(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one cleaned quote per ticker and day from the wide-format responses and read them back."""
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    ingest.ingest_quotes(data.table("quote_responses"), warehouse)
    return warehouse.quotes.read().select(*QUOTE_COLUMNS)


def write_year_partitions(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write cleaned filings, share counts and quotes partitioned by year, and return row counts per table and year.

    Point the ``cleaned_dir`` setting at the output directory to skip cleaning in later queries.
    """
    data = Dataset(spark, data_dir, settings)
    warehouse = data.warehouse(output_dir)
    ingest.ingest_tables(
        *map(data.table, ("filing_lines", "share_forms", "daily_quotes")),
        warehouse,
        settings
    )
    stored_rows = union_by_name(
        warehouse.filings.read().selectExpr("'filings' AS stored_table", "year"),
        warehouse.shares.read().selectExpr("'shares' AS stored_table", "year"),
        warehouse.quotes.read().selectExpr(
            "'quotes' AS stored_table", "year(trade_date) AS year"
        ),
    )
    return (
        stored_rows.groupBy("stored_table", "year")
        .count()
        .withColumnRenamed("count", "stored_rows")
    )


def refresh_stale_years(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    force: bool = False,
) -> DataFrame:
    """Load new and republished archives, and report which copy is stored for each path."""
    data = Dataset(spark, data_dir, settings)
    return refresh.refresh_archives(
        data.table("landed_files"), data.warehouse(output_dir), settings, force
    )
