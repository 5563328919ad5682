"""Plan incremental requests to the quote provider. A separate downloader executes them."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.algorithms.ranking import with_ranks
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.operators.quotes import SYMBOL_SUFFIX
from ledgerloom.session import materialise
from ledgerloom.settings import Settings


def build_fetch_plan(
    tickers: DataFrame, valid_quotes: DataFrame, settings: Settings
) -> DataFrame:
    """Build the requests needed to update quotes for all listed tickers through the as-of date.

    A MISSING ticker is backfilled from the first fiscal year. A STALE ticker, whose last valid bar
    was fetched more than ``quote_max_age_days`` ago, is refetched from its last trade date, since that bar may
    have been corrected. Tickers with similar start dates share a ``batch``, numbered from 1.
    """
    watermarks = valid_quotes.groupBy("ticker").agg(
        *to_named_columns(
            last_date="max(trade_date)", fetched_on="date(max(fetched_at))"
        )
    )
    is_fresh = f"datediff({literal(settings.as_of)}, fetched_on) <= {settings.quote_max_age_days}"
    tickers_to_fetch = tickers.join(watermarks, "ticker", "left").filter(
        f"({is_fresh}) IS NOT TRUE"
    )
    start_date_expr = f"coalesce(last_date, {literal(date(settings.start_year, 1, 1))})"
    fetch_queue = tickers_to_fetch.selectExpr(
        "fetched_on",
        "0 AS queue",
        f"struct({start_date_expr} AS start_date, ticker) AS turn",
    )
    return with_ranks(materialise(fetch_queue), ["queue"], "turn").selectExpr(
        "turn.ticker",
        f"turn.ticker || '{SYMBOL_SUFFIX}' AS symbol",
        "IF(fetched_on IS NULL, 'MISSING', 'STALE') AS reason",
        "fetched_on",
        "turn.start_date",
        f"below DIV {settings.quote_batch_size} + 1 AS batch",
    )
