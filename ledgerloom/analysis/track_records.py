"""Multi-year company statistics: dividend history and distress zone transitions."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import positive_ratio
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.operators.trends import HISTORY_WINDOW


def dividend_record(indicators: DataFrame) -> DataFrame:
    """Compute each company's years paid, dividend streaks and lifetime payout from ``dividends`` and ``net_income``."""
    # Gaps and islands: the year minus the running count of paid years is constant within a streak.
    streaks_df = indicators.selectExpr(
        "*", f"year - count_if(dividends > 0) OVER ({HISTORY_WINDOW}) AS streak"
    )
    streak_lengths_df = streaks_df.selectExpr(
        "*",
        "IF(dividends > 0, count_if(dividends > 0) OVER (PARTITION BY company_id, streak), 0) AS length",
    )
    return streak_lengths_df.groupBy("company_id").agg(
        *to_named_columns(
            filing_years="int(count(*))",
            paid_years="int(count_if(dividends > 0))",
            longest_streak="int(max(length))",
            current_streak="int(max_by(length, year))",
            total_dividends="sum(dividends)",
            lifetime_payout=positive_ratio("sum(dividends)", "sum(net_income)"),
        )
    )


def count_zone_transitions(zones: DataFrame, last_year: int) -> DataFrame:
    """Count the companies in each year-over-year ``zone`` transition, for the years before ``last_year``."""
    transitions = zones.selectExpr(
        "year",
        "zone AS from_zone",
        f"""IF(lead(year) OVER ({HISTORY_WINDOW}) = year + 1, coalesce(lead(zone) OVER ({HISTORY_WINDOW}), 'UNSCORED'), 'ABSENT')
            AS to_zone""",
    )
    scored_transitions = transitions.filter(
        f"from_zone IS NOT NULL AND year < {last_year}"
    )
    counts = scored_transitions.groupBy("year", "from_zone", "to_zone").agg(
        *to_named_columns(companies="count(*)")
    )
    return counts.selectExpr(
        "*", "companies / sum(companies) OVER (PARTITION BY year, from_zone) AS share"
    )
