"""Stock screens and valuation measures based on current and historical prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.functions.numbers import clamp
from ledgerloom.operators.readings import ALTMAN_ZONE, BENEISH_SUSPECT, F_SCORE_BAND
from ledgerloom.rules import INDUSTRIAL

_MAX_GROWTH = 0.2
_GROWTH_YEARS = 5
_NEWTON_STEPS = 8


def value_quality_screen(
    snapshot: DataFrame, quality: DataFrame, scores: DataFrame, top: int = 100
) -> DataFrame:
    """Return the ``top`` profitable industrial tickers, ranked by financial strength tests passed and then by P/E.

    Tickers with high-severity data quality issues are excluded.
    ``scores`` has the unrounded ``f_score``, ``altman_z`` and ``beneish_m`` per company and year.
    """
    profitable = snapshot.filter(f"category = '{INDUSTRIAL}' AND pe IS NOT NULL")
    eligible = profitable.join(quality.filter("severity != 'HIGH'"), "ticker", "semi")
    scores_with_zone = scores.selectExpr(
        "company_id",
        "year AS fiscal_year",
        "f_score",
        f"{ALTMAN_ZONE} AS zone",
        "beneish_m",
    )
    conditions = (f"{F_SCORE_BAND} = 'HIGH'", "zone = 'SAFE'", f"NOT {BENEISH_SUSPECT}")
    candidates = skew_join(
        eligible, scores_with_zone, ["company_id", "fiscal_year"]
    ).selectExpr(
        "ticker",
        "fiscal_year",
        f"{' + '.join(f'IF({condition}, 1, 0)' for condition in conditions)} AS tests_passed",
        "f_score",
        "zone",
        "beneish_m",
        "pe",
    )
    # orderBy + limit takes the top N per partition first, so the unpartitioned window only sees ``top`` rows.
    top_candidates = candidates.orderBy(F.desc("tests_passed"), "pe", "ticker").limit(
        top
    )
    position_expr = "row_number() OVER (ORDER BY tests_passed DESC, pe, ticker)"
    return top_candidates.selectExpr(
        "ticker", f"{position_expr} AS position", "* EXCEPT (ticker)"
    )


def implied_discount_rate(valuations: DataFrame) -> DataFrame:
    """Solve for the discount rate at which the present value of free cash flow equals the market cap.

    Free cash flow grows for five years and stays constant in perpetuity thereafter.
    With cash yield y, growth g and q = (1 + g) / (1 + r), the rate solves
    r = y * (1 + g + g * (q + q^2 + q^3 + q^4)). The residual is increasing and concave in r,
    so Newton's method converges monotonically from y * (1 + g) without overshooting.
    """
    dcf_inputs = valuations.filter("market_cap > 0 AND free_cash_flow > 0").selectExpr(
        "ticker",
        "year",
        f"coalesce({clamp('sustainable_growth', 0.0, _MAX_GROWTH)}, 0D) AS growth",
        "free_cash_flow / market_cap AS cash_yield",
    )
    powers = {t: f"pow((1 + growth) / (1 + r), {t})" for t in range(1, _GROWTH_YEARS)}
    residual = (
        f"r - cash_yield * (1 + growth + growth * ({' + '.join(powers.values())}))"
    )
    derivative = f"1 + cash_yield * growth * ({' + '.join(f'{t} * {power}' for t, power in powers.items())}) / (1 + r)"
    newton_step = f"(r, n) -> r - ({residual}) / ({derivative})"
    root = f"aggregate(sequence(1, {_NEWTON_STEPS}), cash_yield * (1 + growth), {newton_step})"
    return dcf_inputs.selectExpr("ticker", "year", "growth", f"{root} AS implied_rate")
