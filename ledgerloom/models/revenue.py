"""Forecast next year's revenue with an 80% prediction interval."""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import clamp
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.models import LAST_TRAINING_YEAR
from ledgerloom.models.features import next_year, trailing_mean, with_features
from ledgerloom.operators.trends import ASSET_TURNOVER, HISTORY_WINDOW, earlier
from ledgerloom.session import materialise

# Larger yearly changes in log revenue indicate mergers or errors, and are clipped so they do not distort the fit.
_MAX_ABS_CHANGE = 0.5
# Ridge penalties: one per example, and one for the whole fit that prevents overfitting on small training sets.
_PENALTY, _PRIOR_PENALTY = 0.01, 1.0
# Fallback interval around a no-change forecast, used when there are no training examples.
_DEFAULT_ERROR_QUANTILES = (-0.2, 0.0, 0.2)


def _clip_change(change: str) -> str:
    return clamp(change, -_MAX_ABS_CHANGE, _MAX_ABS_CHANGE)


def _build_examples(accounts: DataFrame) -> DataFrame:
    """Return company-years with positive revenue, their features and ``level``, the baseline log revenue.

    Revenue that differs from the median of the last five years by a factor of about 1,000 is
    assumed to be filed in the wrong unit, and its level is rescaled.
    """
    history = accounts.filter("revenue > 0").selectExpr(
        "company_id",
        "year",
        "revenue",
        f"{next_year('revenue')} AS actual",
        f"sort_array(collect_list(ln(revenue)) OVER ({HISTORY_WINDOW} ROWS 4 PRECEDING)) AS levels",
        f"(ln(revenue) - {earlier('ln(revenue)')}) / (year - {earlier('year')}) AS growth",
        f"ln({ASSET_TURNOVER}) AS turnover",
    )
    scale_exponent = "IF(size(levels) < 3, 0D, rint((ln(revenue) - levels[int(size(levels) / 2)]) / ln(1000)))"
    features = (
        _clip_change("growth"),
        trailing_mean(_clip_change("growth"), 8),
        _clip_change(f"turnover - {trailing_mean('turnover', 8)}"),
    )
    return with_features(history, features).selectExpr(
        "company_id",
        "year",
        "revenue",
        "actual",
        "features",
        f"ln(revenue) - {scale_exponent} * ln(1000) AS level",
    )


def forecast_revenue(
    accounts: DataFrame, last_training_year: int = LAST_TRAINING_YEAR
) -> DataFrame:
    """Return ``forecast``, ``low``, ``high`` and ``actual`` (if known) for each company-year after the training period.

    A ridge regression predicts log growth. The median training residual centres the forecast, and
    the 10th and 90th percentiles give the interval. If all training examples have the same growth,
    the regression is skipped and that growth is used as the forecast.
    """
    examples = materialise(_build_examples(accounts))
    is_training = f"year <= {last_training_year} AND actual IS NOT NULL"
    train_df = examples.filter(is_training).selectExpr(
        "features", f"{_clip_change('ln(actual) - level')} AS label"
    )
    train_count, has_variance = train_df.selectExpr(
        "count(*)", "max(label) - min(label) > 1E-9"
    ).first()
    if has_variance:
        ridge = LinearRegression(
            regParam=_PENALTY + _PRIOR_PENALTY / train_count, solver="normal"
        )
        scored = ridge.fit(train_df).transform(examples)
    else:
        scored = examples.selectExpr("*", "0D AS prediction")
    error_quantiles = _DEFAULT_ERROR_QUANTILES
    if train_count:
        quantiles_expr = (
            "percentile_approx(ln(actual) - level - prediction, array(0.1, 0.5, 0.9))"
        )
        error_quantiles = (
            scored.filter(is_training).selectExpr(quantiles_expr).first()[0]
        )
    low, forecast, high = (
        f"exp(level + prediction + {literal(error)})" for error in error_quantiles
    )
    return scored.filter(f"year > {last_training_year}").selectExpr(
        "company_id",
        "year",
        "revenue",
        "actual",
        f"{forecast} AS forecast",
        f"{low} AS low",
        f"{high} AS high",
    )


def evaluate_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return one row with interval coverage and the median absolute log errors of the forecast and a no-change baseline."""
    return forecasts.filter("actual IS NOT NULL").agg(
        *to_named_columns(
            outcomes="count(*)",
            coverage="avg(double(actual BETWEEN low AND high))",
            median_error="percentile_approx(abs(ln(forecast / actual)), 0.5)",
            no_change_error="percentile_approx(abs(ln(revenue / actual)), 0.5)",
        )
    )
