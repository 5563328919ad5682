"""Unrounded indicators per company and year, for listed and unlisted companies.

Indicators that do not apply to a company's category are null.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.sql import to_select_exprs
from ledgerloom.operators.indicators import get_formulas_by_family
from ledgerloom.operators.readings import (
    ALTMAN_ZONE,
    BENEISH_SUSPECT,
    CLASSIFICATION_INPUTS,
    CLASSIFICATIONS,
)
from ledgerloom.plans.dataset import Dataset
from ledgerloom.settings import DEFAULTS, Settings


def profitability_ratios(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute return ratios, margins, asset turnover and per-share values."""
    return Dataset(spark, data_dir, settings).family("profitability")


def cash_flow_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute EBITDA, free cash flow, payout, accruals and cash conversion."""
    return Dataset(spark, data_dir, settings).family("cash_flow")


def debt_and_liquidity(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute debt, leverage, current ratio and return on invested capital for industrial companies."""
    return Dataset(spark, data_dir, settings).family("debt")


def altman_z_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Altman Z-score and its zone for industrial companies."""
    return (
        Dataset(spark, data_dir, settings)
        .family("altman")
        .selectExpr("*", f"{ALTMAN_ZONE} AS zone")
    )


def piotroski_f_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Piotroski F-score and the results of its nine tests for industrial companies."""
    return (
        Dataset(spark, data_dir, settings)
        .family("piotroski")
        .withColumnRenamed("f_score_tests", "tests")
    )


def beneish_m_score(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the Beneish M-score and its eight components, and flag suspected earnings manipulation."""
    scores = Dataset(spark, data_dir, settings).family("beneish")
    return scores.selectExpr("*", f"{BENEISH_SUSPECT} AS suspect")


def growth_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute revenue and net income growth over one, three and five filed years."""
    return Dataset(spark, data_dir, settings).family("growth")


def earnings_factors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute earnings stability over five filed years and the one-year changes in return and margin."""
    return Dataset(spark, data_dir, settings).family("earnings")


def operating_efficiency(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute ten cash generation, working capital and reinvestment metrics."""
    return Dataset(spark, data_dir, settings).family("efficiency")


def all_indicators(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the research table of all indicator families in a single pass, including unlisted companies."""
    names = [
        name
        for family in get_formulas_by_family(settings.rules).values()
        for name in family
    ]
    return Dataset(spark, data_dir, settings).indicators(*names)


def indicator_readings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Map the three scores and four efficiency metrics to text labels using conventional thresholds."""
    indicators = Dataset(spark, data_dir, settings).indicators(*CLASSIFICATION_INPUTS)
    return indicators.selectExpr(
        "company_id", "year", "category", *to_select_exprs(CLASSIFICATIONS)
    )
