"""Split-adjust share counts and per-share figures with a fixed rule based only on split notices and share counts.

A step is the interval between consecutive years with a positive share count. Notices within a step are applied
as published. Many splits have no notice, so a step without one is inferred to be a split if the share count
changed by a common split ratio.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.functions.numbers import nullify_non_finite, ratio
from ledgerloom.functions.sql import to_select_exprs, literal, to_named_columns
from ledgerloom.operators.indicators import select_indicators
from ledgerloom.operators.trends import HISTORY_WINDOW, earlier
from ledgerloom.rules import Rules

# Common bonus issue ratios. Paid issues are often close to these, so a match only tolerates share rounding.
_SMALL_RATIOS = (1.05, 1.1, 1.2, 1.25, 1.5)
_ROUNDING_TOLERANCE = 0.0001
# An integer split or reverse split may coincide with a small issue or buyback.
_INTEGER_RATIO_TOLERANCE = 0.025

_PRIOR_YEARS_WINDOW = (
    f"OVER ({HISTORY_WINDOW} RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
)


def split_adjusted_history(
    accounts: DataFrame,
    tickers: DataFrame,
    yearly_prices: DataFrame,
    rules: Rules,
    announced_ratios: DataFrame,
) -> DataFrame:
    """Return figures per ticker and filed year, split-adjusted to the current share basis.

    ``announced_ratios`` is the output of ``compute_announced_split_ratios``. On the later row of a step,
    ``split_ratio`` is the number of new shares per old share, and ``dilution`` is the share count growth not
    explained by the split. ``factor`` is the product of the ratios of all later years, including notices after
    the last filing. ``adj_f_score`` applies the F-score's share issuance test to the adjusted count.
    """
    reported = select_indicators(accounts, ["shares", "eps", "bvps", "f_score"], rules)
    adjusted = _with_adjustment_factors(
        union_by_name(reported, announced_ratios)
    ).selectExpr("*", "shares * factor AS adj_shares")
    no_issuance_reported = f"shares <= {earlier('shares')}"
    no_issuance_adjusted = (
        f"adj_shares <= {earlier('adj_shares')} * {literal(1 + _ROUNDING_TOLERANCE)}"
    )
    scored = adjusted.selectExpr(
        "*",
        f"f_score - IF({no_issuance_reported}, 1, 0) + IF({no_issuance_adjusted}, 1, 0) AS adj_f_score",
    )
    prices = yearly_prices.selectExpr("ticker", "year", "year_end_price AS price")
    history = skew_join(tickers, scored, ["company_id"]).join(
        prices, ["ticker", "year"], "left"
    )
    per_share_exprs = to_select_exprs(
        {f"adj_{name}": ratio(name, "factor") for name in ("eps", "bvps", "price")}
    )
    share_cols = "shares", "split_ratio", "dilution", "factor", "adj_shares"
    return nullify_non_finite(
        history.selectExpr(
            "ticker", "year", "company_id", *share_cols, *per_share_exprs, "adj_f_score"
        )
    )


def compute_announced_split_ratios(notices: DataFrame, as_of: date) -> DataFrame:
    """Return the product of the deduplicated split ratios effective by ``as_of``, per company and year."""
    valid_notices = notices.filter(
        f"effective_on <= {literal(as_of)} AND new_shares > 0 AND old_shares > 0"
    )
    splits = valid_notices.selectExpr(
        "company_id", "effective_on", "new_shares / old_shares AS ratio"
    ).distinct()
    return splits.groupBy(
        "company_id", *to_named_columns(year="year(effective_on)")
    ).agg(F.product("ratio").alias("noticed"))


def _with_adjustment_factors(timeline: DataFrame) -> DataFrame:
    """Return the filing rows of ``timeline`` with split ratio, dilution and adjustment factor columns.

    ``timeline`` is a union of filing rows and notice rows, with at most one of each per company and year.
    """
    with_steps = timeline.selectExpr(
        "*",
        f"count_if(shares > 0) {_PRIOR_YEARS_WINDOW} AS step",
        f"IF(shares > 0, shares / last(IF(shares > 0, shares, NULL), true) {_PRIOR_YEARS_WINDOW}, NULL) AS growth",
    )
    company_window = Window.partitionBy("company_id")
    with_announced = with_steps.withColumn(
        "announced",
        F.product("noticed").over(company_window.orderBy("step").rangeBetween(0, 0)),
    )
    with_inferred = with_announced.selectExpr(
        "*", f"IF(announced IS NULL, {_inferred_ratio_expr()}, NULL) AS inferred"
    )
    later_years_window = company_window.orderBy("year").rangeBetween(
        1, Window.unboundedFollowing
    )
    factor = F.coalesce(
        F.product(F.coalesce("noticed", "inferred")).over(later_years_window),
        F.lit(1.0),
    )
    filing_rows = with_inferred.withColumn("factor", factor).filter("noticed IS NULL")
    with_split_ratio = filing_rows.selectExpr(
        "*", "IF(growth IS NULL, NULL, coalesce(announced, inferred)) AS split_ratio"
    )
    return with_split_ratio.selectExpr(
        "*", f"{ratio('growth', 'split_ratio')} AS dilution"
    )


def _inferred_ratio_expr() -> str:
    integer_ratio = "IF(growth >= 1, round(growth), 1 / round(try_divide(1, growth)))"
    tolerances = dict.fromkeys(map(literal, _SMALL_RATIOS), _ROUNDING_TOLERANCE) | {
        integer_ratio: _INTEGER_RATIO_TOLERANCE
    }
    cases = (
        f"WHEN abs({ratio('growth', candidate)} - 1) <= {tolerance}D THEN {candidate}"
        for candidate, tolerance in tolerances.items()
    )
    return f"CASE {' '.join(cases)} WHEN growth IS NOT NULL THEN 1D END"
