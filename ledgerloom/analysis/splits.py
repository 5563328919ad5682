"""Stock split detection and split adjustment of historical figures.

Published notices are treated as authoritative, but many splits have none and must be inferred. A
split multiplies the share count by a round ratio and leaves book equity and market value
unchanged, whereas a share issuance increases both along with the count.
"""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.functions.numbers import ratio
from ledgerloom.functions.sql import to_select_exprs, array_literal, to_named_columns
from ledgerloom.operators.accounts import COMPANY_YEAR
from ledgerloom.operators.indicators import get_formulas
from ledgerloom.operators.trends import HISTORY_WINDOW, earlier
from ledgerloom.rules import Rules

# Relative tolerance for matching a share count change to a round ratio (3:2, 5:2 or an integer).
_ROUND_RATIO_TOLERANCE = 0.002
# At or above this ratio, a non-round change may be a split combined with a small issuance or buyback.
_LARGE_CHANGE_RATIO = 1.9
# Common small split ratios. Paid issuances often fall near one, so a match only allows for fractional share rounding.
_SMALL_RATIOS = (
    1.05,
    1.1,
    9 / 8,
    1.15,
    7 / 6,
    6 / 5,
    5 / 4,
    1.3,
    4 / 3,
    7 / 5,
    8 / 5,
    5 / 3,
    7 / 4,
    9 / 5,
)
_FRACTIONAL_SHARE_TOLERANCE = (
    f"least(2E-5D + try_divide(1D, shares), {_ROUND_RATIO_TOLERANCE}D)"
)


def evidenced_split_history(
    accounts: DataFrame,
    tickers: DataFrame,
    yearly_prices: DataFrame,
    rules: Rules,
    notices: DataFrame | None = None,
) -> DataFrame:
    """Return reported and split-adjusted figures for each ticker and filing year.

    ``split_ratio`` is the number of new shares per old share in the year of a split (below 1 for a
    reverse split), and ``split_evidence`` records how it was detected. ``adjustment`` is the product of
    all later ratios. ``dilution`` is the growth in the adjusted share count since the last known count,
    and ``adjusted_f_score`` is the F-score with its share issuance test applied to the adjusted count.
    ``notices`` is a ``split_notices`` table. A notice in a year without a filing applies to the next filing year.
    """
    prices = yearly_prices.select("ticker", "year", "year_end_price")
    # Exclude units: each bundles several shares, so its price is on a different scale.
    non_unit_prices = prices.join(tickers.filter("share_class != 'UNIT'"), "ticker")
    avg_log_prices = non_unit_prices.groupBy(*COMPANY_YEAR).agg(
        *to_named_columns(log_price="avg(ln(year_end_price))")
    )
    accounts_with_prices = accounts.join(avg_log_prices, list(COMPANY_YEAR), "left")
    adjusted_df = _restate_for_splits(
        _with_inferred_splits(_with_announced_splits(accounts_with_prices, notices)),
        rules,
    )
    return (
        skew_join(tickers, adjusted_df, ["company_id"])
        .join(prices, ["ticker", "year"], "left")
        .selectExpr(
            "ticker",
            *adjusted_df.columns,
            "year_end_price",
            "year_end_price / adjustment AS adjusted_price",
        )
    )


def _previous_value_expr(value: str) -> str:
    """Build an expression for ``value`` in the company's most recent prior year that has a share count."""
    preceding_window = (
        f"OVER ({HISTORY_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return f"(last(IF(shares > 0, struct({value} AS value), NULL), true) {preceding_window}).value"


def _with_announced_splits(accounts: DataFrame, notices: DataFrame | None) -> DataFrame:
    """Add ``announced``, the log of the cumulative product of announced split ratios as of year end.

    Repeated notices of the same split are deduplicated, and notices with a missing or invalid field are ignored.
    """
    if notices is None:
        return accounts.selectExpr("*", "0D AS announced")
    valid_notices = notices.filter(
        "company_id IS NOT NULL AND effective_on IS NOT NULL AND new_shares > 0 AND old_shares > 0"
    )
    splits = valid_notices.selectExpr(
        "company_id", "effective_on", "ln(new_shares / old_shares) AS move"
    ).distinct()
    yearly_splits = splits.groupBy(
        "company_id", *to_named_columns(year="year(effective_on)")
    ).agg(*to_named_columns(move="sum(move)"))
    timeline = union_by_name(accounts, yearly_splits).selectExpr(
        "*", f"coalesce(sum(move) OVER ({HISTORY_WINDOW}), 0D) AS announced"
    )
    return timeline.filter("move IS NULL").drop("move")


def _with_inferred_splits(accounts: DataFrame) -> DataFrame:
    """Infer splits from the part of each share count change that is not explained by a notice."""
    log_exprs = {
        "count_move": "ln(shares) - announced",
        "book_move": "ln(equity)",
        "market_move": "ln(shares) + log_price",
    }
    changes_df = accounts.selectExpr(
        "*",
        *to_select_exprs(
            {
                name: f"{expr} - {_previous_value_expr(expr)}"
                for name, expr in log_exprs.items()
            }
        ),
        f"nullif(round(exp(announced - {earlier('announced')}), 12), 1D) AS noticed",
    )
    relative_changes = [
        ratio(column, "count_move") for column in ("book_move", "market_move")
    ]
    size_expr = "exp(abs(count_move))"
    signals_df = changes_df.selectExpr(
        "*",
        f"{size_expr} AS size",
        f"IF({size_expr} < 3, rint({size_expr} * 2) / 2, rint({size_expr})) AS round_size",
        f"get(filter({array_literal(_SMALL_RATIOS)}, small -> abs({size_expr} / small - 1) <= {_FRACTIONAL_SHARE_TOLERANCE}), 0) AS small_size",
        f"array_compact(array({', '.join(f'{change} BETWEEN 0.75 AND 2' for change in relative_changes)})) AS paid_for",
        f"{' AND '.join(f'abs({change}) < 0.5' for change in relative_changes)} AS stayed_put",
    )
    classified_df = signals_df.selectExpr(
        "*",
        f"""CASE WHEN small_size IS NOT NULL AND stayed_put THEN 'SMALL_RATIO'
                 WHEN round_size > 1 AND abs(size / round_size - 1) <= {_ROUND_RATIO_TOLERANCE}
                      AND array_min(paid_for) IS NOT TRUE THEN 'ROUND_RATIO'
                 WHEN size >= {_LARGE_CHANGE_RATIO} AND NOT array_max(paid_for) THEN 'VALUE_UNCHANGED'
            END AS inference""",
    )
    nominal_ratio = """CASE inference WHEN 'SMALL_RATIO' THEN small_size WHEN 'ROUND_RATIO' THEN round_size
                                WHEN 'VALUE_UNCHANGED' THEN floor(size + 0.1) END"""
    return classified_df.selectExpr(
        "*", f"pow({nominal_ratio}, sign(count_move)) AS inferred"
    ).selectExpr(
        *accounts.columns,
        "nullif(concat_ws(',', IF(noticed IS NULL, NULL, 'NOTICE'), inference), '') AS split_evidence",
        "coalesce(noticed * inferred, noticed, inferred) AS split_ratio",
        # A small deviation from the split ratio comes from fractional share rounding, not an issuance.
        f"""IF(inference IN ('SMALL_RATIO', 'ROUND_RATIO') OR noticed IS NOT NULL AND size - 1 <= {_FRACTIONAL_SHARE_TOLERANCE}, 0D,
               round(exp(count_move) / coalesce(inferred, 1D) - 1, 12)) AS dilution""",
    )


def _restate_for_splits(accounts: DataFrame, rules: Rules) -> DataFrame:
    later_ratios = f"collect_list(split_ratio) OVER ({HISTORY_WINDOW} ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)"
    reported_df = accounts.selectExpr(
        "*",
        *to_select_exprs(get_formulas(["eps", "bvps", "f_score"], rules)),
        f"{ratio('abs(dividends_raw)', 'shares')} AS dps",
        f"aggregate({later_ratios}, 1D, (product, factor) -> product * factor) AS adjustment",
        f"shares <= {earlier('shares')} AS passed_as_reported",
    )
    f_score_correction = (
        "IF(split_ratio IS NULL, NULL, int(dilution <= 0) - int(passed_as_reported))"
    )
    return reported_df.selectExpr(
        "year",
        "company_id",
        "split_ratio",
        "split_evidence",
        "adjustment",
        "shares",
        "shares * adjustment AS adjusted_shares",
        "dilution",
        *(
            expr
            for name in ("eps", "bvps", "dps")
            for expr in (name, f"{name} / adjustment AS adjusted_{name}")
        ),
        "f_score",
        f"f_score + coalesce({f_score_correction}, 0) AS adjusted_f_score",
    )
