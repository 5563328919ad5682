"""Cross-source audits: company coverage, issuer entity resolution and incorrect tickers."""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.components import find_component_roots
from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.functions.text import normalise_text
from ledgerloom.session import materialise


def reconcile_sources(
    filings: DataFrame,
    shares: DataFrame,
    sectors: DataFrame,
    tickers: DataFrame,
    quotes: DataFrame,
) -> DataFrame:
    """Summarise each source's coverage per company. ``filings`` and ``quotes`` may contain duplicate keys."""
    presence_flags = union_by_name(
        filings.selectExpr("company_id", "year", "true AS filed"),
        shares.selectExpr("company_id", "year", "shares IS NOT NULL AS counted"),
    )
    yearly_coverage = presence_flags.groupBy("company_id", "year").agg(
        *to_named_columns(filed="max(filed)", counted="max(counted)")
    )
    quoted_tickers = (
        quotes.select("ticker").distinct().selectExpr("ticker", "true AS quoted")
    )
    coverage = union_by_name(
        yearly_coverage,
        sectors.select("company_id", "sector"),
        tickers.join(quoted_tickers, "ticker", "left"),
    )
    return coverage.groupBy("company_id").agg(
        *to_named_columns(
            filing_years="count_if(filed)",
            share_years="count_if(counted)",
            years_without_shares="count_if(filed AND counted IS NOT TRUE)",
            in_registry="count(sector) > 0",
            tickers="count(ticker)",
            quoted_tickers="count_if(quoted)",
        )
    )


def suggest_ticker_fixes(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """For each listed ticker without quotes, suggest the ticker with the same letter prefix and the most trading days."""
    session_counts = quotes.groupBy("ticker").agg(
        *to_named_columns(sessions="count(DISTINCT trade_date)")
    )
    all_tickers = materialise(
        session_counts.join(tickers, "ticker", "full").selectExpr(
            "ticker",
            "company_id",
            "sessions",
            "regexp_extract(ticker, '^[^0-9]*', 0) AS root",
        )
    )
    most_traded = best_per_key(
        all_tickers.filter("sessions > 0 AND root != ''"),
        ["root"],
        "sessions DESC, ticker",
    ).selectExpr(
        "root",
        "ticker AS suggestion",
        "sessions",
        "company_id IS NOT NULL AS already_listed",
    )
    unquoted = all_tickers.filter("sessions IS NULL").drop("sessions")
    return (
        skew_join(unquoted, most_traded, ["root"], "left")
        .drop("root")
        .fillna({"sessions": 0, "already_listed": False})
    )


def group_issuers(registry: DataFrame, listings: DataFrame) -> DataFrame:
    """Group company ids into connected components by shared ticker or name, using the smallest id as ``group_id``."""
    match_keys = union_by_name(
        registry.selectExpr(
            "company_id", "'name' AS kind", f"{normalise_text('legal_name')} AS trait"
        ),
        listings.selectExpr(
            "company_id",
            f"stack(2, 'name', {normalise_text('company_name')}, 'ticker', ticker) AS (kind, trait)",
        ),
    )
    match_keys = materialise(match_keys.filter("company_id != ''").distinct())
    # Link each company to the smallest id sharing its match key, which connects them without generating all pairs.
    min_ids = (
        match_keys.filter("trait != ''")
        .groupBy("kind", "trait")
        .agg(*to_named_columns(b="min(company_id)"))
    )
    roots = find_component_roots(
        skew_join(
            match_keys.withColumnRenamed("company_id", "a"), min_ids, ["kind", "trait"]
        )
    )
    company_ids = match_keys.select("company_id").distinct()
    grouped = company_ids.join(
        roots.withColumnRenamed("node", "company_id"), "company_id", "left"
    ).selectExpr("company_id", "coalesce(root, company_id) AS group_id")
    group_sizes = (
        roots.selectExpr("root AS group_id")
        .groupBy("group_id")
        .agg(*to_named_columns(others="count(*)"))
    )
    return skew_join(grouped, group_sizes, ["group_id"], "left").selectExpr(
        "company_id", "group_id", "coalesce(others, 0) + 1 AS group_size"
    )
