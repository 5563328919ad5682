"""Discover the built-in queries by name and look up the inputs that each one depends on."""

import pkgutil
from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame

from ledgerloom import plans

# In order: queries that support file retention, can run without quotes, and depend on the as-of date.
_FILE_PIPELINE_QUERIES = {
    "full_run_from_files",
    "scheduled_run",
    "refresh_and_publish",
    "rerun_with_retention",
}
_FULL_PIPELINE_QUERIES = _FILE_PIPELINE_QUERIES | {
    "full_run_from_tables",
    "export_csv_reports",
}
_DATE_DEPENDENT_QUERIES = _FULL_PIPELINE_QUERIES | set(
    """current_snapshot quality_report quality_summary value_quality_screen quote_fetch_plan
    split_adjusted_history""".split()
)

# Queries that accept settings but require raw data, so they cannot use stored cleaned tables.
_RAW_DATA_QUERIES = set("""
    scan_statement_archives ingest_statement_archives ingest_share_archives ingest_sector_registry
    ingest_quote_responses write_year_partitions refresh_stale_years full_run_from_files scheduled_run
    refresh_and_publish backfill_dated_runs company_sectors listed_filing_history restatement_history
    comparative_mismatches merge_restated_filings merge_daily_quotes compact_stores stream_company_accounts
    stream_filing_arrivals stream_company_year_readiness stream_yearly_prices stream_trading_spells
    rerun_with_retention
    """.split())


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each subpackage's ``queries`` module, keyed by name."""
    subpackages = [
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    ]
    modules = [
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_query_inputs(name: str) -> set[str]:
    """Return the names of a query's parameters and of the query-specific settings it uses."""
    parameters = set(signature(discover_queries()[name]).parameters)
    setting_usage = {
        "as_of": name in _DATE_DEPENDENT_QUERIES,
        "market": name in _FULL_PIPELINE_QUERIES,
        "keep_publications": name in _FILE_PIPELINE_QUERIES,
        "cleaned_dir": "settings" in parameters and name not in _RAW_DATA_QUERIES,
        "quote_max_age_days": name == "quote_fetch_plan",
        "quote_batch_size": name == "quote_fetch_plan",
    }
    return parameters | {
        setting for setting, is_used in setting_usage.items() if is_used
    }
