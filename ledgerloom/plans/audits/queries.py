"""Audit queries that find errors, gaps and inconsistencies in the filings, labelling rules and data sources."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.analysis import (
    layouts,
    profiles,
    rule_audits,
    source_audits,
    statement_audits,
)
from ledgerloom.plans.dataset import Dataset
from ledgerloom.rules import INSURER, Rules
from ledgerloom.settings import DEFAULTS, Settings


def restatement_history(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the figures that companies changed when they refiled a statement."""
    return statement_audits.restatement_history(
        Dataset(spark, data_dir, settings).candidates
    )


def comparative_mismatches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find figures that differ from the prior-year comparatives in the following year's filing."""
    return statement_audits.comparative_mismatches(
        Dataset(spark, data_dir).table("filing_lines"), settings
    )


def balance_sheet_check(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether each reconciled balance sheet balances and whether it mixes consolidated and parent figures."""
    return statement_audits.balance_sheet_check(
        Dataset(spark, data_dir, settings).filings
    )


def account_tree_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each reported subtotal with the sum of its leaf accounts."""
    return statement_audits.account_tree_rollup(
        Dataset(spark, data_dir, settings).filings
    )


def scale_error_suspects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find company-years where a jump in total assets suggests they were filed in the wrong monetary scale."""
    return statement_audits.find_suspected_scale_errors(
        Dataset(spark, data_dir, settings).accounts
    )


def double_counted_lines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find lines that are double-counted because an ancestor line maps to the same account."""
    return rule_audits.find_double_counted_lines(
        Dataset(spark, data_dir, settings).labelled
    )


def unmapped_descriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the 50 most widely used descriptions that match no rule, per cash-flow section."""
    return rule_audits.find_unmapped_descriptions(
        Dataset(spark, data_dir, settings).labelled
    )


def misspelt_descriptions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find unmapped cash-flow descriptions within one or two edits of a mapped description."""
    return rule_audits.find_misspelt_descriptions(
        Dataset(spark, data_dir, settings).labelled
    )


def rule_change_impact(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    new_rules: Rules | None = None,
    metrics: Sequence[str] = ("revenue", "net_margin", "dividends", "payout"),
) -> DataFrame:
    """List the figures that would change if ``new_rules`` replaced the configured rules.

    By default, evaluate two open proposals: map two more spellings of interest on equity to
    dividends, and stop adding insurers' premiums to the revenue line that already includes them.
    """
    dataset = Dataset(spark, data_dir, settings)
    if new_rules is None:
        extended_rules = dataset.rules.accepting(
            "dividends_raw", "JUROS S/ CAPITAL", "JUROS SOBRE O CAPITAL"
        )
        new_rules = extended_rules.without_code(INSURER, "3.01.01")
    registry = dataset.table("company_registry")
    return rule_audits.rule_change_impact(
        dataset.filings, registry, dataset.rules, dataset.charted(new_rules), metrics
    )


def chart_layout_alignment(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Propose chart entries to add, change or drop where a company's statement layout differs from its category's."""
    dataset = Dataset(spark, data_dir, settings)
    return layouts.propose_chart_changes(dataset.labelled, dataset.rules)


def source_reconciliation(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each company's coverage in every source, to explain rows and values missing from the panel."""
    dataset = Dataset(spark, data_dir, settings)
    return source_audits.reconcile_sources(
        dataset.candidates,
        dataset.shares,
        dataset.sectors,
        dataset.tickers,
        dataset.bars,
    )


def ticker_fix_suggestions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest a traded share class of the same issuer for each listed ticker that has no quotes."""
    dataset = Dataset(spark, data_dir, settings)
    return source_audits.suggest_ticker_fixes(dataset.tickers, dataset.bars)


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group company IDs that share a ticker or name into one issuer, so that their histories can be joined."""
    dataset = Dataset(spark, data_dir)
    return source_audits.group_issuers(
        dataset.table("company_registry"), dataset.table("listings")
    )


def approx_filing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct companies, codes and descriptions per source file, to detect unusually small or large files."""
    return profiles.filing_profile(Dataset(spark, data_dir).table("filing_lines"))


def frequent_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions that appear on at least 0.5% of the raw lines."""
    return profiles.frequent_descriptions(
        Dataset(spark, data_dir).table("filing_lines")
    )
