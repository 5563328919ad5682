"""Backtests of how well scores and factors predict forward returns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.ranking import compute_medians, with_ranks
from ledgerloom.functions.numbers import clamp, ratio
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.operators.readings import F_SCORE_BAND
from ledgerloom.session import materialise


def compute_forward_returns(quotes: DataFrame) -> DataFrame:
    """Compute the 12-month forward return per ticker and fiscal year, starting in the middle of the following year.

    Statements are published in the months after year end, so an earlier start would introduce
    look-ahead bias.
    """
    q2_quotes = quotes.filter("quarter(trade_date) = 2 AND adj_close > 0").selectExpr(
        "*", "year(trade_date) - 1 AS year"
    )
    prices = q2_quotes.groupBy("ticker", "year").agg(
        *to_named_columns(price="max_by(adj_close, trade_date)")
    )
    next_price = "max(price) OVER (PARTITION BY ticker ORDER BY year RANGE BETWEEN 1 FOLLOWING AND 1 FOLLOWING)"
    return prices.selectExpr(
        "ticker", "year", f"{next_price} / price - 1 AS forward_return"
    ).dropna()


def f_score_backtest(panel: DataFrame, returns: DataFrame) -> DataFrame:
    """Compute the mean and median forward return per year and F-score band, and the high-minus-low spread."""
    group_cols = ["year", "band"]
    scored = panel.filter("f_score IS NOT NULL").join(returns, ["ticker", "year"])
    holdings = materialise(
        scored.selectExpr("year", f"{F_SCORE_BAND} AS band", "forward_return")
    )
    band_stats = holdings.groupBy(*group_cols).agg(
        *to_named_columns(tickers="count(*)", mean_return="avg(forward_return)")
    )
    high_return, low_return = (
        f"max(IF(band = '{band}', mean_return, NULL)) OVER (PARTITION BY year)"
        for band in ("HIGH", "LOW")
    )
    return band_stats.join(
        compute_medians(holdings, group_cols, "forward_return"), group_cols
    ).selectExpr(
        *band_stats.columns,
        "median AS median_return",
        f"{high_return} - {low_return} AS long_short",
    )


def factor_rank_correlation(
    indicators: DataFrame,
    tickers: DataFrame,
    returns: DataFrame,
    factors: Sequence[str],
) -> DataFrame:
    """Compute the cross-sectional Spearman correlation between each factor and the forward return, per year."""
    holdings = skew_join(tickers, indicators, ["company_id"]).join(
        returns, ["ticker", "year"]
    )
    observations = materialise(
        holdings.unpivot(
            ["ticker", "year", "forward_return"], list(factors), "factor", "exposure"
        )
    )
    stacked = observations.dropna().selectExpr(
        "year",
        "factor",
        "ticker",
        "stack(2, 'x', exposure, 'y', forward_return) AS (side, value)",
    )
    mean_ranks = {
        side: f"max(IF(side = '{side}', below + (ties + 1) / 2, NULL))" for side in "xy"
    }
    ranked = with_ranks(stacked, ["year", "factor", "side"], "value")
    rank_pairs = ranked.groupBy("year", "factor", "ticker").agg(
        *to_named_columns(**mean_ranks)
    )
    pearson = clamp(
        ratio("covar_pop(x, y)", "stddev_pop(x) * stddev_pop(y)"), -1.0, 1.0
    )
    correlation = (
        f"IF(count(*) >= 3 AND min(x) < max(x) AND min(y) < max(y), {pearson}, NULL)"
    )
    return rank_pairs.groupBy("year", "factor").agg(
        *to_named_columns(tickers="count(*)", correlation=correlation)
    )
