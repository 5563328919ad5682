"""Data quality checks for the published data: per-ticker report, summary and panel audit."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import percentage
from ledgerloom.functions.sql import array_literal, literal, to_named_columns
from ledgerloom.settings import DEFAULTS, QualityLimits, Settings

SEVERITIES = ("OK", "LOW", "MEDIUM", "HIGH")

# Ticker suffixes of preferred shares and units, which issuers often register but never list.
SECONDARY_ENDINGS = ("4", "5", "6", "7", "8", "11")


class Check(NamedTuple):
    """A data quality check. ``applies`` and ``detail`` are SQL expressions over a ticker's history stats."""

    flag: str
    severity: str
    applies: str
    detail: str


def build_checks(
    settings: Settings = DEFAULTS, as_of_column: str | None = None
) -> tuple[Check, ...]:
    """Build the checks in report order, taking the as-of date from ``as_of_column`` if given, else the settings."""
    limits = settings.quality
    years_since_filing = (
        f"year({as_of_column or literal(settings.as_of)}) - last_filing_year"
    )
    is_secondary_class = " OR ".join(
        f"endswith(ticker, '{suffix}')" for suffix in SECONDARY_ENDINGS
    )
    return (
        Check(
            "NO_YAHOO_HISTORY",
            "HIGH",
            "priced_years = 0",
            "'No filed year has a quote'",
        ),
        Check(
            "YAHOO_STALE",
            "MEDIUM",
            f"price_lag_years > {limits.max_price_lag_years}",
            "format_string('Quotes end in %d but filings go on to %d', last_price_year, last_filing_year)",
        ),
        Check(
            "LIKELY_DELISTED",
            "HIGH",
            f"{years_since_filing} >= {limits.delisted_after_years}",
            f"format_string('The last filing is for %d, %d years ago', last_filing_year, {years_since_filing})",
        ),
        Check(
            "TICKER_MAY_BE_WRONG",
            "MEDIUM",
            f"priced_years = 0 AND ({is_secondary_class})",
            "'The issuer may trade under another share class'",
        ),
        Check(
            "TEMPORAL_GAP",
            "LOW",
            "size(gap_years) > 0",
            "'Nothing was filed for ' || string(gap_years)",
        ),
        Check(
            "RECENT_LISTING",
            "LOW",
            f"filing_years < {limits.min_filing_years}",
            "format_string('Too few filed years for trends: %d', filing_years)",
        ),
    )


def history_stats(
    panel: DataFrame, quoted_years: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute the filing year range, priced years and gap years per panel ticker and ``group_columns``.

    ``quoted_years`` contains the ``ticker`` and ``year`` pairs that have a quote. Both collected sets
    stay small because they hold at most one entry per calendar year.
    """
    keys = [*group_columns, "ticker"]
    filing_years = panel.selectExpr(*keys, "category", "company_name", "year AS filed")
    all_years = filing_years.unionByName(
        quoted_years.selectExpr(*keys, "year AS quoted"), allowMissingColumns=True
    )
    histories = all_years.groupBy(*keys).agg(
        *to_named_columns(
            category="max(category)",
            company_name="max(company_name)",
            filed="collect_set(filed)",
            quoted="collect_set(quoted)",
        )
    )
    return histories.filter("size(filed) > 0").selectExpr(
        *keys,
        "category",
        "company_name",
        "size(quoted) > 0 AS has_current_price",
        "array_min(filed) AS first_filing_year",
        "array_max(filed) AS last_filing_year",
        "size(filed) AS filing_years",
        "size(array_intersect(filed, quoted)) AS priced_years",
        "array_max(array_intersect(filed, quoted)) AS last_price_year",
        "array_except(sequence(array_min(filed), array_max(filed)), filed) AS gap_years",
    )


def quality_report(
    stats: DataFrame, settings: Settings = DEFAULTS, as_of_column: str | None = None
) -> DataFrame:
    """Assign flags and a severity to each ticker in ``history_stats``. Flagged tickers remain in the other reports.

    ``as_of_column`` optionally names a per-row as-of date column, which is included in the output.
    """
    checks = build_checks(settings, as_of_column)
    severity_levels = ", ".join(
        f"IF({check.applies}, {SEVERITIES.index(check.severity)}, 0)"
        for check in checks
    )
    flags = ", ".join(f"IF({check.applies}, '{check.flag}', NULL)" for check in checks)
    details = ", ".join(
        f"IF({check.applies}, {check.detail}, NULL)" for check in checks
    )
    return stats.selectExpr(
        "*", "last_filing_year - last_price_year AS price_lag_years"
    ).selectExpr(
        *([as_of_column] if as_of_column else []),
        "ticker",
        "category",
        "company_name",
        f"{array_literal(SEVERITIES)}[greatest({severity_levels})] AS severity",
        f"concat_ws(',', {flags}) AS flags",
        "has_current_price",
        "last_filing_year",
        "last_price_year",
        "price_lag_years",
        "filing_years",
        "priced_years",
        f"concat_ws(' | ', {details}) AS details",
    )


def quality_summary(report: DataFrame, max_tickers: int = 10) -> DataFrame:
    """Count tickers per severity and per raised flag, and list the first ``max_tickers`` HIGH-severity tickers.

    The report is read twice, so pass a materialised DataFrame.
    """
    conditions = {("severity", level): f"severity = '{level}'" for level in SEVERITIES}
    conditions |= {
        ("flag", check.flag): f"find_in_set('{check.flag}', flags) > 0"
        for check in build_checks()
    }
    count_structs = ", ".join(
        f"struct('{kind}' AS kind, '{label}' AS label, count_if({condition}) AS tickers)"
        for (kind, label), condition in conditions.items()
    )
    counts = report.agg(
        *to_named_columns(total="count(*)", tallies=f"array({count_structs})")
    ).selectExpr("total", "inline(tallies)")
    high_severity = (
        report.filter("severity = 'HIGH'")
        .selectExpr("severity AS label", "ticker")
        .orderBy("ticker")
        .limit(max_tickers)
    )
    first_tickers = high_severity.groupBy("label").agg(
        *to_named_columns(first_tickers="sort_array(collect_list(ticker))")
    )
    return (
        counts.filter("kind = 'severity' OR tickers > 0")
        .join(first_tickers, "label", "left")
        .selectExpr(
            "kind",
            "label",
            "tickers",
            f"{percentage('tickers', 'total')} AS pct",
            "coalesce(first_tickers, array()) AS first_tickers",
        )
    )


def panel_audit(
    panel: DataFrame, limits: QualityLimits = DEFAULTS.quality
) -> DataFrame:
    """Return a single-row summary of year gaps, ROE outliers and zero or missing revenue."""
    with_gap_flag = panel.selectExpr(
        "*", "year - lag(year) OVER (PARTITION BY ticker ORDER BY year) > 1 AS jump"
    )
    per_ticker = with_gap_flag.groupBy("ticker").agg(
        *to_named_columns(
            years="count(*)",
            jumps="count_if(jump)",
            outliers=f"count_if(abs(roe) > {literal(limits.max_abs_roe)})",
            idle="count_if(coalesce(revenue, 0D) = 0)",
        )
    )
    return per_ticker.agg(
        *to_named_columns(
            gaps_count="coalesce(sum(jumps), 0)",
            tickers_with_gaps="count_if(jumps > 0)",
            roe_outliers="coalesce(sum(outliers), 0)",
            zero_revenue_pct=percentage("sum(idle)", "sum(years)"),
        )
    )
