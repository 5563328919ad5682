"""Live views of the quote feed."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import matching
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators import quotes
from ledgerloom.operators.valuation import (
    get_latest_fiscal_years,
    value_at_latest_close,
)
from ledgerloom.session import materialise
from ledgerloom.streaming.live_table import LiveTable, make_recompute_handler


def live_yearly_prices(bars: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain the year-end price, averages and session count per ticker and year, deduplicating corrected days."""
    group = ("ticker", "year")
    winners = warehouse.table("live/quotes", "ticker")
    result = warehouse.table("live/yearly_prices", "ticker")
    process_batch = make_recompute_handler(
        winners=winners,
        key=quotes.QUOTE_KEY,
        precedence=quotes.BAR_PRECEDENCE,
        result=result,
        group=group,
        summarise=lambda daily_bars: quotes.quote_years(daily_bars).select(
            *group, *quotes.YEARLY_PRICES, "sessions"
        ),
    )
    bars_with_year = quotes.clean_bars(bars).selectExpr("*", "year(trade_date) AS year")
    return LiveTable(
        warehouse, "yearly_prices", bars_with_year, process_batch, result, [winners]
    )


def live_snapshot(
    bars: DataFrame,
    panel: DataFrame,
    tickers: DataFrame,
    warehouse: Warehouse,
    as_of: date,
) -> LiveTable:
    """Maintain the valuation snapshot of all priced tickers, using static fundamentals.

    The state is each ticker's latest bar. A price change also affects the market cap of the company's
    other tickers, so each batch revalues all tickers of the affected companies, and no others.
    """
    fundamentals = materialise(
        get_latest_fiscal_years(panel).join(
            tickers.select("ticker", "share_class"), "ticker"
        )
    )
    closes = warehouse.table("live/closes", "ticker", year=None)
    result = warehouse.table("live/snapshot", "company_id", year=None)

    def process_batch(batch_df: DataFrame) -> None:
        updated_closes = materialise(batch_df)
        closes.upsert(updated_closes, ["ticker"])
        companies = matching(fundamentals, updated_closes, ["ticker"]).select(
            "company_id"
        )
        affected = materialise(matching(fundamentals, companies, ["company_id"]))
        key = ["company_id", "ticker"]
        prices = closes.read_matching(affected.select("ticker"))
        revalued = value_at_latest_close(
            affected, affected.select(*key, "share_class"), prices, literal(as_of)
        )
        result.upsert(
            revalued.filter("price IS NOT NULL"), key, replacing=affected.select(*key)
        )

    updates = quotes.get_latest_closes_from_bars(quotes.clean_bars(bars))
    return LiveTable(warehouse, "snapshot", updates, process_batch, result, [closes])


def live_trading_periods(
    bars: DataFrame, warehouse: Warehouse, max_gap_days: int = 30
) -> LiveTable:
    """Maintain each ticker's trading periods: runs of trade dates at most ``max_gap_days`` apart.

    Dates are grouped into buckets too short to contain a longer gap. The state is one bitmask of
    trade dates per ticker and bucket, which deduplicates refetched days. A late-arriving day may merge
    two periods, so all periods of an affected ticker are recomputed from its buckets.
    """
    bucket_days = min(max_gap_days + 1, 63)
    buckets = warehouse.table("live/quoted_stretches", "ticker", year=None)
    result = warehouse.table("live/trading_spells", "ticker", year=None)
    window = "OVER (PARTITION BY ticker ORDER BY stretch)"

    def process_batch(batch_df: DataFrame) -> None:
        updated_buckets = materialise(batch_df)
        buckets.upsert(updated_buckets, ["ticker", "stretch"])
        affected_tickers = updated_buckets.select("ticker").distinct()
        ticker_buckets = buckets.read_matching(affected_tickers)
        gaps = ticker_buckets.selectExpr(
            "*", f"datediff(first_date, lag(last_date) {window}) AS gap"
        )
        by_period = gaps.selectExpr(
            "*", f"count_if(gap > {max_gap_days}) {window} AS spell"
        ).groupBy("ticker", "spell")
        periods = by_period.agg(
            *to_named_columns(
                first_date="min(first_date)",
                last_date="max(last_date)",
                sessions="sum(sessions)",
            )
        )
        result.upsert(
            periods.drop("spell"), ["ticker", "first_date"], replacing=affected_tickers
        )

    bars_with_offset = quotes.clean_bars(bars).selectExpr(
        "*", f"pmod(unix_date(trade_date), {bucket_days}) AS place"
    )
    updates = bars_with_offset.groupBy(
        "ticker", *to_named_columns(stretch="date_sub(trade_date, place)")
    ).agg(
        *to_named_columns(
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            sessions="bit_count(bit_or(shiftleft(1L, place)))",
        )
    )
    return LiveTable(
        warehouse, "trading_spells", updates, process_batch, result, [buckets]
    )
