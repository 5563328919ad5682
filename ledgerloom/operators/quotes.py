"""Transform raw daily bars into clean quotes, yearly prices and latest closes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.numbers import finite_or_null, round_half_even
from ledgerloom.functions.sql import to_named_columns

# Suffix that the quote provider appends to tickers on the Sao Paulo exchange (B3).
SYMBOL_SUFFIX = ".SA"

QUOTE_KEY = ("ticker", "trade_date")
QUOTE_NUMERIC_COLUMNS = (
    "open_price",
    "high_price",
    "low_price",
    "close_price",
    "adj_close",
    "volume",
)
QUOTE_COLUMNS = (*QUOTE_KEY, *QUOTE_NUMERIC_COLUMNS)
YEARLY_PRICES = ("year_end_price", "avg_price", "avg_volume")

# Deduplication keeps each day's highest-ranked bar by these columns, so a refetch supersedes the earlier bar.
BAR_RANK_COLUMNS = (
    "fetched_at",
    "quote_time",
    "close_price",
    "adj_close",
    "volume",
    "open_price",
    "high_price",
    "low_price",
)
BAR_PRECEDENCE = ", ".join(f"{column} DESC NULLS LAST" for column in BAR_RANK_COLUMNS)
# Aggregate expression that selects the highest-ranked close on the latest trade date.
LATEST_BAR = "max(struct(trade_date, fetched_at, quote_time, close_price))"


def unpivot_responses(responses: DataFrame) -> DataFrame:
    """Unpivot wide responses (many symbols per day) into rows matching the ``daily_quotes`` schema."""
    return responses.selectExpr("quote_time", "fetched_at", "inline(bars)")


def clean_bars(bars: DataFrame) -> DataFrame:
    """Keep bars with an exchange symbol and a finite close, and fill missing values. Does not deduplicate."""
    is_exchange_symbol = (
        f"endswith(symbol, '{SYMBOL_SUFFIX}') AND symbol != '{SYMBOL_SUFFIX}'"
    )
    return bars.filter(
        f"{is_exchange_symbol} AND {finite_or_null('close_price')} IS NOT NULL"
    ).selectExpr(
        f"left(symbol, length(symbol) - {len(SYMBOL_SUFFIX)}) AS ticker",
        "date(quote_time) AS trade_date",
        *(
            f"{finite_or_null(column)} AS {column}"
            for column in ("open_price", "high_price", "low_price")
        ),
        "close_price",
        f"coalesce({finite_or_null('adj_close')}, close_price) AS adj_close",
        f"coalesce({finite_or_null('volume')}, 0D) AS volume",
        "fetched_at",
        "quote_time",
    )


def deduplicate_bars(valid_bars: DataFrame) -> DataFrame:
    """Keep one valid bar per ticker and trade date, which bounds the row count per ticker downstream."""
    return best_per_key(valid_bars, QUOTE_KEY, BAR_PRECEDENCE)


def clean_quotes(bars: DataFrame) -> DataFrame:
    """Return one quote per ticker and trade date. An empty refetch never overwrites a valid quote."""
    return deduplicate_bars(clean_bars(bars)).select(*QUOTE_COLUMNS)


def quote_years(quotes: DataFrame) -> DataFrame:
    """Aggregate by ticker and calendar year into ``YEARLY_PRICES``, ``sessions`` and the unrounded last quote.

    Prices are unadjusted closes because they are combined with share counts from the same period.
    """
    by_year = quotes.groupBy("ticker", *to_named_columns(year="year(trade_date)"))
    return by_year.agg(
        *to_named_columns(
            year_end_price=round_half_even("max_by(close_price, trade_date)", 2),
            avg_price=round_half_even("avg(close_price)", 2),
            avg_volume=round_half_even("avg(volume)", 0),
            sessions="count(*)",
            trade_date="max(trade_date)",
            close_price="max_by(close_price, trade_date)",
        )
    )


def get_latest_closes(quotes: DataFrame) -> DataFrame:
    """Return each ticker's latest ``quote_date`` and unrounded ``price``, from clean quotes or ``quote_years``."""
    return quotes.groupBy("ticker").agg(
        *to_named_columns(
            quote_date="max(trade_date)", price="max_by(close_price, trade_date)"
        )
    )


def get_latest_closes_from_bars(
    valid_bars: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute ``get_latest_closes`` directly from valid bars (batch or streaming) without deduplicating first."""
    latest_bars = valid_bars.groupBy("ticker", *group_columns).agg(
        *to_named_columns(bar=LATEST_BAR)
    )
    return latest_bars.selectExpr(
        "ticker",
        *group_columns,
        "bar.trade_date AS quote_date",
        "bar.close_price AS price",
    )


def compute_quote_coverage(tickers: DataFrame, quotes: DataFrame) -> DataFrame:
    """Report whether each ticker is listed, quoted or both, with its quote date range and last close."""
    quote_stats = quotes.groupBy("ticker").agg(
        *to_named_columns(
            sessions="count(*)",
            first_date="min(trade_date)",
            last_date="max(trade_date)",
            last_close="max_by(close_price, trade_date)",
        )
    )
    return quote_stats.join(tickers, "ticker", "full").selectExpr(
        "ticker",
        """CASE WHEN sessions IS NULL THEN 'MISSING' WHEN company_id IS NULL THEN 'UNREQUESTED'
                ELSE 'COVERED' END AS status""",
        "coalesce(sessions, 0) AS sessions",
        "first_date",
        "last_date",
        "last_close",
    )
