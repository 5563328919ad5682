"""Peer comparisons. A year or sector can be very large, so no group is ranked in a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.neighbours import CELL_SIZE, find_nearest_neighbours
from ledgerloom.algorithms.ranking import (
    compute_medians,
    compute_medians_from_ranks,
    compute_value_ranks,
    with_ranks,
)
from ledgerloom.functions.numbers import ratio
from ledgerloom.functions.sql import to_select_exprs, to_named_columns
from ledgerloom.operators import trends
from ledgerloom.operators.accounts import COMPANY_YEAR
from ledgerloom.session import materialise

# The four features that describe a company's financial profile.
PEER_FEATURES = {
    "size": "total_assets",
    "profitability": trends.ROA,
    "turnover": trends.ASSET_TURNOVER,
    "strength": ratio("equity", "total_assets"),
}


def sector_peer_ranks(indicators: DataFrame, metrics: Sequence[str]) -> DataFrame:
    """Return each non-null metric's percentile rank and peer median within its sector and year."""
    group_key = ["sector", "year", "metric"]
    values = materialise(
        indicators.unpivot(
            [*COMPANY_YEAR, "sector"], list(metrics), "metric", "metric_value"
        )
    )
    ranks = compute_value_ranks(values, group_key, "metric_value")
    ranked = skew_join(values, ranks, [*group_key, "metric_value"])
    return skew_join(
        ranked, compute_medians_from_ranks(ranks, group_key, "metric_value"), group_key
    ).selectExpr(
        *COMPANY_YEAR,
        "metric",
        "sector",
        "metric_value",
        "peers",
        f"{ratio('below', 'peers - 1')} AS percentile",
        "median AS peer_median",
    )


def sector_benchmarks(accounts: DataFrame, market_caps: DataFrame) -> DataFrame:
    """Compute yearly totals and pooled and median ROE at sector, category and market level.

    ``market_caps`` has one row per listed ticker and year, with a nullable ``market_cap``. Companies
    without a row are excluded, and the rest are counted once regardless of their number of tickers.
    """
    group_key = ["level", "year", "category", "sector"]
    listed = accounts.join(
        market_caps.groupBy(*COMPANY_YEAR).agg(
            *to_named_columns(market_cap="max(market_cap)")
        ),
        list(COMPANY_YEAR),
    )
    measures = ("revenue", "net_income", "equity", "market_cap")
    companies = materialise(
        listed.selectExpr(
            "year", "category", "sector", *measures, f"{trends.ROE} AS roe"
        )
    )
    by_level = companies.selectExpr(
        "year",
        *measures,
        "roe",
        """stack(3, 'SECTOR', category, sector, 'CATEGORY', category, '*', 'MARKET', '*', '*')
           AS (level, category, sector)""",
    )
    totals = by_level.groupBy(*group_key).agg(
        *to_named_columns(
            companies="count(*)",
            **{measure: f"sum({measure})" for measure in measures},
            pooled_roe=ratio("sum(net_income)", "sum(equity)"),
        )
    )
    return totals.join(
        compute_medians(by_level, group_key, "roe").withColumnRenamed(
            "median", "median_roe"
        ),
        group_key,
        "left",
    )


def growth_diagnosis(growth: DataFrame) -> DataFrame:
    """Classify each company by comparing its three- and five-year revenue CAGR with that year's medians."""
    cagr_3y = "revenue_cagr_3y"
    cagr_5y = "revenue_cagr_5y"
    rates = materialise(growth.select(*COMPANY_YEAR, cagr_3y, cagr_5y).dropna())
    medians = compute_medians(
        rates.unpivot("year", [cagr_3y, cagr_5y], "span", "rate"),
        ["year", "span"],
        "rate",
    )
    thresholds = medians.groupBy("year").agg(
        *to_named_columns(
            recent_bar=f"max(IF(span = '{cagr_3y}', median, NULL))",
            lasting_bar=f"max(IF(span = '{cagr_5y}', median, NULL))",
        )
    )
    return skew_join(rates, thresholds, ["year"]).selectExpr(
        *rates.columns,
        f"""CASE WHEN {cagr_3y} > recent_bar THEN IF({cagr_5y} > lasting_bar, 'CONSISTENT', 'TURNAROUND')
                 ELSE IF({cagr_5y} > lasting_bar, 'DECELERATION', 'STAGNATION') END AS diagnosis""",
    )


def style_profiles(accounts: DataFrame) -> DataFrame:
    """Compute and materialise ``PEER_FEATURES`` for each company-year with positive assets and revenue.

    Each feature is rank-normalised to the share of that year's companies with a lower value, which
    puts all four on the same scale and limits the influence of outliers.
    """
    id_cols = [*COMPANY_YEAR, "category"]
    features = accounts.filter("total_assets > 0 AND revenue > 0").selectExpr(
        *id_cols, *to_select_exprs(PEER_FEATURES)
    )
    values = materialise(features).unpivot(
        id_cols, list(PEER_FEATURES), "trait", "value"
    )
    percentile_exprs = {
        feature: f"max(IF(trait = '{feature}', below / peers, NULL))"
        for feature in PEER_FEATURES
    }
    return materialise(
        with_ranks(values, ["year", "trait"], "value")
        .groupBy(*id_cols)
        .agg(*to_named_columns(**percentile_exprs))
    )


def find_nearest_peers(
    profiles: DataFrame, k: int = 5, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return each company's exact ``k`` nearest neighbours within the same year and category."""
    points = profiles.withColumnRenamed("company_id", "id")
    neighbours = find_nearest_neighbours(
        points, ["year", "category"], list(PEER_FEATURES), k, cell_size
    )
    return neighbours.selectExpr(
        "id AS company_id", "year", "neighbour_id AS peer_id", "position", "distance"
    )
