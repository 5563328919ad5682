"""Model training and inference queries.

Evaluation metrics are written under ``scores`` in ``output_dir``, which defaults to a new work directory.
"""

import logging

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analysis.peers import style_profiles
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.models import (
    LAST_TRAINING_YEAR,
    categories,
    fair_value,
    labels,
    losses,
    revenue,
    styles,
)
from ledgerloom.plans.dataset import Dataset
from ledgerloom.session import materialise
from ledgerloom.settings import DEFAULTS, Settings

log = logging.getLogger(__name__)


def next_year_loss_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict the probability of a loss in the following year for each company-year after the training period."""
    data = Dataset(spark, data_dir, settings)
    predictions = losses.predict_loss_probabilities(data.accounts, last_training_year)
    _save_and_log_metrics(
        data.warehouse(output_dir),
        "losses",
        losses.evaluate_loss_predictions(predictions),
    )
    return predictions


def revenue_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Forecast next year's revenue with an 80% prediction interval for each company-year after the training period."""
    data = Dataset(spark, data_dir, settings)
    forecasts = revenue.forecast_revenue(data.accounts, last_training_year)
    _save_and_log_metrics(
        data.warehouse(output_dir), "revenue", revenue.evaluate_forecasts(forecasts)
    )
    return forecasts


def account_label_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    last_training_year: int = LAST_TRAINING_YEAR,
) -> DataFrame:
    """Predict an account label for each cash flow description after the training period.

    A prediction that differs from the rule-based label may indicate a gap in the rules.
    """
    data = Dataset(spark, data_dir, settings)
    predictions = materialise(labels.predict_labels(data.labelled, last_training_year))
    _save_and_log_metrics(
        data.warehouse(output_dir),
        "labels",
        labels.compute_label_agreement(predictions),
    )
    return predictions


def category_imputation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Classify each company as a bank, insurer or industrial from its filings, even if it has no registry category."""
    data = Dataset(spark, data_dir, settings)
    predictions = materialise(categories.impute_categories(data.filings, data.sectors))
    _save_and_log_metrics(
        data.warehouse(output_dir),
        "categories",
        categories.compute_category_accuracy(predictions),
    )
    return predictions


def fair_price_to_book(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each ticker's price-to-book ratio with an estimate based on profitability, size and category."""
    return fair_value.estimate_fair_price_to_book(
        Dataset(spark, data_dir, settings).valued_panel(["roe", "total_assets"])
    )


def company_style_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Assign each company-year to one of six financial style clusters."""
    data = Dataset(spark, data_dir, settings)
    clustered = styles.cluster_styles(style_profiles(data.accounts))
    _save_and_log_metrics(
        data.warehouse(output_dir), "styles", styles.describe_styles(clustered)
    )
    return clustered.select("company_id", "year", "cluster", "distance")


def _save_and_log_metrics(
    warehouse: Warehouse, model_name: str, metrics: DataFrame
) -> None:
    """Save and log a model's metrics, given as a single row or one row per label, category or cluster."""
    store = warehouse.scores(model_name)
    store.replace(metrics.selectExpr(f"'{model_name}' AS model", "*"))
    for row in store.read().collect():
        log.info("model scores: %s", row.asDict())
