"""Research queries built on the indicators: stock screens, peer comparisons and backtests."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analysis import (
    backtests,
    outliers,
    peers,
    point_in_time,
    profiles,
    restated_shares,
    screens,
    splits,
    track_records,
)
from ledgerloom.operators.readings import ALTMAN_ZONE
from ledgerloom.operators.shares import SHARE_COUNTS
from ledgerloom.operators.valuation import with_year_end_market_cap
from ledgerloom.plans.dataset import Dataset
from ledgerloom.settings import DEFAULTS, Settings

PEER_METRICS = ("roe", "net_margin", "revenue_yoy", "debt_to_equity")
FACTORS = (
    "gross_profitability",
    "accrual_ratio",
    "cash_conversion",
    "earnings_stability",
    "delta_roe",
)


def value_quality_screen(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top 100 industrial tickers, ranked by financial strength and then by lowest valuation."""
    data = Dataset(spark, data_dir, settings)
    data.reduce_once()
    scores = data.indicators("f_score", "altman_z", "beneish_m")
    return screens.value_quality_screen(data.snapshot(), data.quality_report(), scores)


def sector_peer_ranks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank each company within its sector and year on four key ratios."""
    return peers.sector_peer_ranks(
        Dataset(spark, data_dir, settings).indicators("sector", *PEER_METRICS),
        PEER_METRICS,
    )


def sector_benchmarks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute yearly totals and typical returns for listed companies by sector, by category and overall."""
    data = Dataset(spark, data_dir, settings)
    data.reduce_once()
    market_caps = with_year_end_market_cap(
        data.panel(SHARE_COUNTS), data.tickers, data.quote_years
    )
    return peers.sector_benchmarks(data.accounts, market_caps)


def growth_diagnosis(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Classify growth as steady, turnaround, slowdown or stagnation by comparing three- and five-year revenue CAGR."""
    return peers.growth_diagnosis(
        Dataset(spark, data_dir, settings).indicators(
            "revenue_cagr_3y", "revenue_cagr_5y"
        )
    )


def nearest_peers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each company's five nearest peers in the same year and category."""
    return peers.find_nearest_peers(
        peers.style_profiles(Dataset(spark, data_dir, settings).accounts)
    )


def clipped_roe_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ROE outliers within each category and year that a fixed threshold would miss."""
    return outliers.clipped_roe_outliers(
        Dataset(spark, data_dir, settings).indicators("roe")
    )


def approx_ratio_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate quantiles of five key ratios per category and year, for setting screening thresholds."""
    valued_panel = Dataset(spark, data_dir, settings).valued_panel(
        ["roe", "net_margin"]
    )
    return profiles.ratio_quantiles(
        valued_panel, ["roe", "net_margin", "pe", "pb", "ev_to_ebitda"]
    )


def altman_zone_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count year-over-year transitions between Altman Z-score zones."""
    zones = (
        Dataset(spark, data_dir, settings)
        .indicators("altman_z")
        .selectExpr("*", f"{ALTMAN_ZONE} AS zone")
    )
    return track_records.count_zone_transitions(zones, settings.years[-1])


def dividend_record(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarise each company's dividend-paying years, payment streaks and lifetime payout."""
    return track_records.dividend_record(
        Dataset(spark, data_dir, settings).indicators("dividends", "net_income")
    )


def f_score_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the forward returns of tickers with high and low F-scores."""
    data = Dataset(spark, data_dir, settings)
    return backtests.f_score_backtest(
        data.panel(["f_score"]), backtests.compute_forward_returns(data.quotes)
    )


def factor_rank_correlation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the yearly rank correlation of each quality, risk and momentum factor with forward returns."""
    data = Dataset(spark, data_dir, settings)
    returns = backtests.compute_forward_returns(data.quotes)
    return backtests.factor_rank_correlation(
        data.indicators(*FACTORS), data.tickers, returns, FACTORS
    )


def implied_discount_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the annual discount rate implied by each market cap, given free cash flow and sustainable growth."""
    data = Dataset(spark, data_dir, settings)
    return screens.implied_discount_rate(
        data.valued_panel(["free_cash_flow", "sustainable_growth"])
    )


def point_in_time_multiples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute daily P/E and P/B using only the filings available on each day, to avoid look-ahead bias in backtests."""
    data = Dataset(spark, data_dir, settings)
    raw = data.table("filing_lines"), data.table("share_forms")
    return point_in_time.point_in_time_multiples(
        *raw, data.sectors, data.tickers, data.quotes, data.charted_settings
    )


def split_adjusted_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return split-adjusted share counts and per-share values, so splits are not mistaken for decline or dilution."""
    data = Dataset(spark, data_dir, settings)
    announced_ratios = restated_shares.compute_announced_split_ratios(
        data.table("split_notices"), settings.as_of
    )
    tables = data.accounts_with_shares, data.tickers, data.quote_years
    return restated_shares.split_adjusted_history(*tables, data.rules, announced_ratios)


def evidenced_split_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return split-adjusted history, using book and market value to distinguish splits from paid share issues.

    The result includes the evidence for each classification. The ``split_notices`` table is used if present.
    """
    data = Dataset(spark, data_dir, settings)
    notices = data.optional_table("split_notices")
    tables = data.accounts_with_shares, data.tickers, data.quote_years
    return splits.evidenced_split_history(*tables, data.rules, notices)
