"""Propose chart-of-accounts mappings for companies that do not use their category's standard layout.

The chart maps lines by account code, so these companies end up with incorrect or empty accounts.
Their line descriptions still identify each line, and other companies' filings provide the usual
account and typical magnitude for each description.
"""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join, union_by_name
from ledgerloom.functions.categories import by_category
from ledgerloom.functions.numbers import ratio
from ledgerloom.functions.sql import to_named_columns, is_in
from ledgerloom.operators.accounts import COMPANY_YEAR
from ledgerloom.rules import CATEGORIES, Rules
from ledgerloom.session import materialise

_FILING_KEY = [*COMPANY_YEAR, "category"]
_DESCRIPTION_KEY = ["statement", "description"]
_IS_MISMAPPED = "NOT account <=> meaning AND agreement > 0.5"

# Use a category-specific mapping for a description if at least this share of the category's company-years use it.
_MIN_USAGE_SHARE = 0.25
# Magnitudes are compared on a log scale. This floor on the standard deviation covers near-constant values.
_MIN_SPREAD = 0.5


def propose_chart_changes(
    labelled_lines: DataFrame, rules: Rules, min_confidence: float = 0.3
) -> DataFrame:
    """Return the ``proposed_account`` and action (ADD, REMAP or DROP) per company and account code.

    A line is proposed for the account its description usually maps to, in years where no correctly
    mapped line populates that account. Mismapped lines that currently populate it are proposed for
    removal. ``confidence`` is the product of ``wording_agreement``, the share of lines with the same
    description that map to that account, and ``amount_fit``, which decays from 1 as the line's
    magnitude deviates from that of those lines.
    """
    lines = materialise(_select_described_lines(labelled_lines))
    # Scale by the year's largest amount, which is normally total assets and does not depend on the chart.
    scales = materialise(
        lines.groupBy(*_FILING_KEY).agg(*to_named_columns(scale="max(size)"))
    )
    inferred_lines = skew_join(
        lines,
        _infer_description_accounts(_with_log_size(lines, scales), scales),
        ["category", *_DESCRIPTION_KEY],
    )
    inferred_lines = materialise(
        inferred_lines.filter("account IS NOT NULL OR meaning IS NOT NULL")
    )
    candidates = materialise(_find_remap_candidates(inferred_lines, scales, rules))
    accepted = candidates.filter(f"agreement * coalesce(fit, 1) >= {min_confidence}")
    return _collapse_yearly_changes(
        union_by_name(candidates, _find_displaced_lines(inferred_lines, accepted))
    ).filter(f"confidence >= {min_confidence}")


def _find_remap_candidates(
    inferred_lines: DataFrame, scales: DataFrame, rules: Rules
) -> DataFrame:
    """Return mismapped lines, with their ``fit``, whose inferred account is in the chart but has no correctly mapped line."""
    populated_accounts = (
        inferred_lines.filter("account = meaning")
        .select(*_FILING_KEY, "meaning")
        .distinct()
    )
    is_in_chart = by_category(
        {
            name: is_in("meaning", sorted(set(rules.chart_of(name).values())))
            for name in CATEGORIES
        }
    )
    candidates = skew_join(
        inferred_lines.filter(f"{_IS_MISMAPPED} AND {is_in_chart}"),
        populated_accounts,
        [*_FILING_KEY, "meaning"],
        "anti",
    )
    z_score = f"(log_size - usual_size) / greatest(spread, {_MIN_SPREAD}D)"
    return _with_log_size(candidates, scales).selectExpr(
        "*", f"exp(-pow({z_score} / 3, 2)) AS fit"
    )


def _find_displaced_lines(
    inferred_lines: DataFrame, candidates: DataFrame
) -> DataFrame:
    """Return mismapped lines that populate a candidate's target account and are not candidates themselves."""
    target_accounts = candidates.selectExpr(
        *_FILING_KEY, "meaning AS account"
    ).distinct()
    conflicting_lines = skew_join(
        inferred_lines.filter(_IS_MISMAPPED), target_accounts, [*_FILING_KEY, "account"]
    )
    return conflicting_lines.join(
        candidates, [*_FILING_KEY, "account_code"], "anti"
    ).drop("meaning")


def _collapse_yearly_changes(changes: DataFrame) -> DataFrame:
    """Aggregate all years in which an account code needs the same change into one row."""
    action = "CASE WHEN current_account IS NULL THEN 'ADD' WHEN meaning IS NULL THEN 'DROP' ELSE 'REMAP' END"
    proposals = changes.selectExpr(
        "*", f"{action} AS action", "meaning AS proposed_account"
    )
    group_key = (
        "company_id",
        "category",
        "account_code",
        "action",
        "current_account",
        "proposed_account",
    )
    return proposals.groupBy(*group_key).agg(
        *to_named_columns(
            description="max_by(description, year)",
            first_year="min(year)",
            last_year="max(year)",
            years="int(count(*))",
            wording_agreement="avg(agreement)",
            amount_fit="avg(fit)",
            confidence="avg(agreement) * coalesce(avg(fit), 1)",
        )
    )


def _select_described_lines(labelled_lines: DataFrame) -> DataFrame:
    """Select lines with a description.

    Fallback income accounts feed the same figure as their primary accounts, so ``account`` merges them.
    """
    return labelled_lines.filter("description != ''").selectExpr(
        *_FILING_KEY,
        "account_code",
        "substring_index(account_code, '.', 1) AS statement",
        "description",
        "abs(amount) AS size",
        "account AS current_account",
        "replace(account, '_alt') AS account",
    )


def _with_log_size(lines: DataFrame, scales: DataFrame) -> DataFrame:
    return skew_join(lines, scales, _FILING_KEY).selectExpr(
        "*", f"ln({ratio('size', 'scale')}) AS log_size"
    )


def _infer_description_accounts(lines: DataFrame, filings: DataFrame) -> DataFrame:
    """Return the most frequent account per category and description.

    Uses the category's own counts if the description is common there, and counts across all categories otherwise.
    """
    usage = lines.groupBy("category", *_DESCRIPTION_KEY, "account").agg(
        *to_named_columns(
            uses="count(*)", usual_size="avg(log_size)", spread="stddev_pop(log_size)"
        )
    )
    filing_counts = filings.groupBy("category").agg(
        *to_named_columns(filers="count(*)")
    )
    # A description has at most one usage row per category and account, so these window partitions are small.
    overall_window = "PARTITION BY statement, description"
    category_window = "PARTITION BY statement, description, category"
    usage_shares = skew_join(usage, filing_counts, ["category"]).selectExpr(
        "*",
        f"sum(uses) OVER ({category_window}) >= {_MIN_USAGE_SHARE} * filers AS customary",
        f"uses / sum(uses) OVER ({category_window}) AS home_share",
        f"sum(uses) OVER ({overall_window}, account) / sum(uses) OVER ({overall_window}) AS overall_share",
    )

    def top_account_expr(share_col: str, window: str) -> str:
        return f"max(struct({share_col} AS agreement, uses, account AS meaning, usual_size, spread)) OVER ({window})"

    mapping_expr = f"IF(customary, {top_account_expr('home_share', category_window)}, {top_account_expr('overall_share', overall_window)})"
    mappings = usage_shares.selectExpr(
        "category", *_DESCRIPTION_KEY, f"{mapping_expr} AS reading"
    ).distinct()
    return mappings.select("category", *_DESCRIPTION_KEY, "reading.*")
