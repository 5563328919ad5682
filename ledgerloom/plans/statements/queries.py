"""Queries that transform raw statement lines, share forms, the registry and the ticker map into wide accounts."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs.ingest import quarantine_rejected_forms
from ledgerloom.operators.filings import (
    FILING_COLUMNS,
    filter_by_companies,
    winning_lines,
)
from ledgerloom.plans.dataset import Dataset
from ledgerloom.settings import DEFAULTS, Settings


def clean_filings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """One scaled amount per company, year and account code, out of overlapping and refiled statements."""
    return Dataset(spark, data_dir, settings).filings


def share_counts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Return authoritative share counts per company and year, quarantining forms with an invalid version or total."""
    data = Dataset(spark, data_dir, settings)
    quarantine_rejected_forms(
        data.table("share_forms"), data.warehouse(output_dir), settings
    )
    return data.shares


def company_sectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one normalised sector per registered company, with its category (bank, insurer or industrial)."""
    return Dataset(spark, data_dir, settings).sectors


def listed_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per ticker in the ticker map, with its company and share class."""
    return Dataset(spark, data_dir).tickers


def listed_filing_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    companies: DataFrame | None = None,
) -> DataFrame:
    """Write cleaned filings partitioned by year and return those for ``companies`` (default: all in the ticker map)."""
    data = Dataset(spark, data_dir, settings)
    store = data.warehouse(output_dir).filings
    store.replace(winning_lines(data.candidates, source=data.table("filing_lines")))
    selected_companies = data.table("listings") if companies is None else companies
    return filter_by_companies(store.read(settings.years), selected_companies).select(
        *FILING_COLUMNS
    )


def labelled_filings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each cleaned line with an account based on its description or its category's chart of accounts."""
    return Dataset(spark, data_dir, settings).labelled


def company_accounts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one wide row of accounts, net income and share counts per company and year."""
    return Dataset(spark, data_dir, settings).accounts_with_shares
