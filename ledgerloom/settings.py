"""Validated run settings. Jobs never read the system clock or environment variables."""

import re
import tomllib
from dataclasses import dataclass, field, fields
from datetime import date
from typing import Any

from ledgerloom.rules import (
    ACCOUNTS,
    CATEGORIES,
    Rules,
    SettingsError,
    TextRule,
    require,
)

# Supported range of fiscal years. This also bounds every per-company window.
EARLIEST_YEAR = 2000
LATEST_YEAR = 2099


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for the data quality report and the panel audit."""

    max_price_lag_years: int = 1
    delisted_after_years: int = 2
    min_filing_years: int = 3
    max_abs_roe: float = 5.0

    def __post_init__(self) -> None:
        for name, limit in vars(self).items():
            require(limit >= 0, f"{name} must not be negative")


@dataclass(frozen=True)
class Settings:
    """Scope, storage and output settings for a run.

    Attributes:
        start_year: Start of the fiscal year range (inclusive).
        end_year: End of the fiscal year range (exclusive).
        as_of: Reference date for the snapshot and the quality report.
        doc_types: Statement types to read.
        market: Whether to use quotes. If false, the run publishes only the fundamentals panel.
        cleaned_dir: Output directory of an earlier job. Its filings, share counts and quotes
            are reused instead of cleaning the raw tables again.
        store_buckets: Number of hash buckets per stored year. Merges read, and compactions rewrite,
            only the affected buckets, so increase this until each bucket holds a few gigabytes.
        keep_publications: Number of publications to retain. If set, a run from files ends by removing
            superseded rows and older publications. If unset, everything is retained.
        csv_decimals: Decimal places for doubles in the CSV reports.
        quote_max_age_days: Maximum days without a new quote before a ticker's quotes are considered stale.
        quote_batch_size: Number of tickers per request in a fetch plan.
    """

    start_year: int = 2010
    end_year: int = 2026
    as_of: date = date(2026, 6, 30)
    doc_types: tuple[str, ...] = ("DRE", "BPA", "BPP", "DFC_MI", "DFC_MD")
    market: bool = True
    rules: Rules = field(default_factory=Rules)
    quality: QualityLimits = field(default_factory=QualityLimits)
    cleaned_dir: str | None = None
    store_buckets: int = 1
    keep_publications: int | None = None
    csv_decimals: int = 2
    quote_max_age_days: int = 7
    quote_batch_size: int = 100

    def __post_init__(self) -> None:
        for name in (setting.name for setting in fields(self) if setting.type is int):
            require(
                isinstance(getattr(self, name), int), f"{name} must be a whole number"
            )
        require(
            EARLIEST_YEAR <= self.start_year < self.end_year <= LATEST_YEAR,
            f"start_year must come before end_year, both from {EARLIEST_YEAR} to {LATEST_YEAR}",
        )
        require(type(self.as_of) is date, "as_of must be a date")
        require(isinstance(self.market, bool), "market must be true or false")
        require(
            self.doc_types and isinstance(self.doc_types, tuple),
            "doc_types must list a statement type",
        )
        for doc_type in self.doc_types:
            require(
                re.fullmatch("[A-Z][A-Z_]*", doc_type),
                f"{doc_type!r} is not a statement type",
            )
        require(1 <= self.store_buckets <= 4096, "store_buckets must be from 1 to 4096")
        retention = self.keep_publications
        require(
            retention is None or type(retention) is int and retention > 0,
            "keep_publications must be a positive whole number",
        )
        require(0 <= self.csv_decimals <= 6, "csv_decimals must be from 0 to 6")
        require(self.quote_max_age_days >= 0, "quote_max_age_days must not be negative")
        require(self.quote_batch_size > 0, "quote_batch_size must be positive")

    @property
    def years(self) -> range:
        """The fiscal years covered by the run."""
        return range(self.start_year, self.end_year)


DEFAULTS = Settings()


def parse_settings(toml: str) -> Settings:
    """Parse settings from TOML text whose keys are the field names. Missing keys use their defaults."""
    try:
        config = _lists_to_tuples(tomllib.loads(toml))
        rules = config.pop("rules", {})
        if "text_rules" in rules:
            rules["text_rules"] = tuple(
                TextRule(**rule) for rule in rules["text_rules"]
            )
        for category, entries in rules.get("chart", {}).items():
            require(
                category in CATEGORIES,
                f"the chart names an unknown category, {category}",
            )
            for code, account in entries.items():
                require(
                    account in ACCOUNTS,
                    f"code {code} of {category} needs quotes and a known account",
                )
        return Settings(
            rules=Rules(**rules),
            quality=QualityLimits(**config.pop("quality", {})),
            **config,
        )
    except (tomllib.TOMLDecodeError, TypeError, AttributeError) as error:
        raise SettingsError(f"invalid settings: {error}") from error


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, list):
        return tuple(map(_lists_to_tuples, value))
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return value
