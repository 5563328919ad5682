"""Audits of the labelling rules: double counting, unmapped descriptions and the impact of rule changes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.near_matches import find_fuzzy_matches
from ledgerloom.algorithms.winners import best_per_key, top_n_per_key
from ledgerloom.analysis.statement_audits import CODE_DEPTH
from ledgerloom.functions.sql import to_named_columns, is_in
from ledgerloom.operators.accounts import (
    CASH_FLOW_TEXT_ACCOUNTS,
    COMPANY_YEAR,
    select_cash_flow_details,
    preaggregate_lines,
    pivot_accounts,
)
from ledgerloom.operators.companies import company_sectors
from ledgerloom.operators.filings import LINE_KEY
from ledgerloom.operators.indicators import select_indicators
from ledgerloom.rules import Rules
from ledgerloom.session import materialise


def find_double_counted_lines(labelled_lines: DataFrame) -> DataFrame:
    """Return lines mapped to the same account as one of their ancestors, along with the nearest such ancestor."""
    lines = materialise(
        labelled_lines.select(*LINE_KEY, "account", "amount").filter(
            "account IS NOT NULL"
        )
    )
    ancestors = lines.withColumnsRenamed(
        {"account_code": "ancestor_code", "amount": "ancestor_amount"}
    )
    with_levels = lines.filter("contains(account_code, '.')").selectExpr(
        "*", f"explode(sequence(1, {CODE_DEPTH})) AS level"
    )
    with_ancestor_codes = with_levels.selectExpr(
        "*", "substring_index(account_code, '.', level) AS ancestor_code"
    )
    matches = skew_join(
        with_ancestor_codes, ancestors, [*COMPANY_YEAR, "account", "ancestor_code"]
    )
    return best_per_key(matches, LINE_KEY, "level DESC").select(
        *lines.columns, "ancestor_code", "ancestor_amount"
    )


def find_unmapped_descriptions(
    labelled_lines: DataFrame, per_section: int = 50
) -> DataFrame:
    """Return the top ``per_section`` unmapped cash-flow descriptions in each section, ranked by company count."""
    by_description = (
        select_cash_flow_details(labelled_lines)
        .filter("account IS NULL")
        .groupBy("section", "description")
    )
    usage = by_description.agg(
        *to_named_columns(
            companies="count(DISTINCT company_id)",
            line_count="count(*)",
            total_size="coalesce(sum(abs(amount)), 0D)",
        )
    )
    return top_n_per_key(
        usage, ["section"], "companies DESC, line_count DESC, description", per_section
    )


def find_misspelt_descriptions(labelled_lines: DataFrame) -> DataFrame:
    """Return unmapped cash-flow descriptions at edit distance 1 or 2 from a mapped description in the same section."""
    lines = select_cash_flow_details(labelled_lines)
    descriptions = materialise(
        lines.selectExpr("section", "description AS text", "account").distinct()
    )
    mapped = descriptions.filter(is_in("account", CASH_FLOW_TEXT_ACCOUNTS))
    matches = find_fuzzy_matches(
        descriptions.filter("account IS NULL"), mapped, "section"
    )
    return skew_join(
        matches,
        mapped.withColumnRenamed("text", "right_text"),
        ["section", "right_text"],
    ).selectExpr(
        "section",
        "left_text AS description",
        "right_text AS known_description",
        "account",
        "distance",
    )


def rule_change_impact(
    filings: DataFrame,
    registry: DataFrame,
    old_rules: Rules,
    new_rules: Rules,
    metrics: Sequence[str],
) -> DataFrame:
    """Return ``metrics`` that differ between two rule sets beyond a relative tolerance of 1e-6, or are null under only one.

    The filings are read and pre-aggregated once for both rule sets.
    """
    preaggregated = materialise(preaggregate_lines(filings, old_rules, new_rules))

    def compute_metrics(rules: Rules, is_new: bool) -> DataFrame:
        accounts = pivot_accounts(
            preaggregated, company_sectors(registry, rules), rules
        )
        return select_indicators(accounts, metrics, rules).selectExpr(
            "*", f"{is_new} AS is_new"
        )

    combined = compute_metrics(old_rules, False).unionByName(
        compute_metrics(new_rules, True)
    )
    comparison_structs = ", ".join(
        f"""struct('{metric}' AS metric, double(max(IF(is_new, NULL, {metric}))) AS old_value,
                   double(max(IF(is_new, {metric}, NULL))) AS new_value)"""
        for metric in metrics
    )
    compared = combined.groupBy(*COMPANY_YEAR).agg(
        *to_named_columns(sides=f"array({comparison_structs})")
    )
    return compared.selectExpr(*COMPANY_YEAR, "inline(sides)").filter(
        """isnull(old_value) != isnull(new_value)
           OR abs(new_value - old_value) > 1E-6D * greatest(abs(old_value), abs(new_value))"""
    )
