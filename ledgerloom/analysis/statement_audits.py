"""Data quality checks on filed figures: restatements, comparatives, balance, subtotals and scale."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import HALF_CENT_LITERAL
from ledgerloom.functions.sql import literal, to_named_columns
from ledgerloom.operators.accounts import COMPANY_YEAR
from ledgerloom.operators.filings import (
    COMPARATIVE_PERIOD,
    CURRENT_PERIOD,
    LINE_KEY,
    select_candidate_lines,
    winning_lines,
)
from ledgerloom.operators.trends import earlier
from ledgerloom.settings import DEFAULTS, Settings

CODE_DEPTH = "octet_length(account_code) - octet_length(replace(account_code, '.'))"


def restatement_history(candidates: DataFrame) -> DataFrame:
    """Return figures whose amount differs between the first and last filed versions of a statement and scope."""
    figure_key = (*COMPANY_YEAR, "doc_type", "scope", "account_code")
    amounts_by_version = candidates.groupBy(*figure_key, "version").agg(
        *to_named_columns(amount="max(amount)")
    )
    grouped_by_figure = amounts_by_version.dropna(subset=["version", "amount"]).groupBy(
        *figure_key
    )
    return grouped_by_figure.agg(
        *to_named_columns(
            versions="int(count(*))",
            first_version="min(version)",
            last_version="max(version)",
            first_amount="min_by(amount, version)",
            last_amount="max_by(amount, version)",
        )
    ).filter(f"abs(last_amount - first_amount) > {HALF_CENT_LITERAL}")


def comparative_mismatches(
    lines: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return figures that differ from their comparative in the next year's filing, scanning the raw lines once."""
    candidates = select_candidate_lines(
        lines, settings, (CURRENT_PERIOD, COMPARATIVE_PERIOD), keep=["period_order"]
    )
    # The description only breaks ties between lines with equal scope and amount, so null it out before the shuffle.
    pruned_df = candidates.selectExpr(
        "* EXCEPT (account_desc)",
        "string(NULL) AS account_desc",
        f"period_order = '{CURRENT_PERIOD}' AS is_current",
    )
    figures = winning_lines(pruned_df, within=["is_current"], source=lines).selectExpr(
        "company_id",
        "IF(is_current, year, year - 1) AS year",
        "account_code",
        "scope",
        "IF(is_current, amount, NULL) AS reported",
        "IF(is_current, NULL, amount) AS repeated",
    )
    amount_pairs = figures.groupBy(*LINE_KEY, "scope").agg(
        *to_named_columns(
            reported_amount="max(reported)", comparative_amount="max(repeated)"
        )
    )
    return amount_pairs.filter(
        f"abs(reported_amount - comparative_amount) > {HALF_CENT_LITERAL}"
    )


def balance_sheet_check(filings: DataFrame) -> DataFrame:
    """Check whether each company-year's assets equal its liabilities plus equity, and flag mixed scopes."""
    balance_sheets = filings.groupBy(*COMPANY_YEAR).agg(
        *to_named_columns(
            assets="max(IF(account_code = '1', amount, NULL))",
            funding="max(IF(account_code = '2', amount, NULL))",
            con_lines="count_if(scope = 'con')",
            ind_lines="count_if(scope = 'ind')",
        )
    )
    return balance_sheets.selectExpr(
        *COMPANY_YEAR,
        "assets",
        "funding",
        f"""CASE WHEN assets IS NULL OR funding IS NULL THEN 'MISSING'
                 WHEN abs(assets - funding) > {HALF_CENT_LITERAL} THEN 'BROKEN' ELSE 'OK' END AS status""",
        "con_lines",
        "ind_lines",
        "con_lines > 0 AND ind_lines > 0 AS mixed_scope",
    )


def _explode_ancestors(lines: DataFrame, levels: str) -> DataFrame:
    """Explode each line into a row for its own account code (``steps`` 0) and one for each of ``levels`` ancestors."""
    exploded_df = lines.selectExpr("*", f"explode(sequence(0, {levels})) AS steps")
    return exploded_df.selectExpr(
        "* EXCEPT (account_code)",
        f"substring_index(account_code, '.', {CODE_DEPTH} + 1 - steps) AS account_code",
    )


def account_tree_rollup(filings: DataFrame) -> DataFrame:
    """Reconcile each parent line against the sum of its leaf descendants.

    An account code encodes its full ancestor path, so two aggregations handle trees of any depth
    without a join: the first identifies the leaves, and the second rolls them up to their ancestors.
    """
    grouped_by_node = _explode_ancestors(
        filings.select(*LINE_KEY, "amount"), CODE_DEPTH
    ).groupBy(*LINE_KEY)
    nodes = grouped_by_node.agg(
        *to_named_columns(
            amount="max(IF(steps = 0, amount, NULL))",
            nearest="min(steps)",
            height="max(steps)",
        )
    )
    contributions = _explode_ancestors(
        nodes.filter("nearest = 0"), f"IF(height = 0, {CODE_DEPTH}, 0)"
    )
    grouped_by_parent = contributions.filter("steps > 0 OR height > 0").groupBy(
        *LINE_KEY
    )
    rollup_df = grouped_by_parent.agg(
        *to_named_columns(
            amount="max(IF(steps = 0, amount, NULL))",
            leaf_sum="coalesce(sum(IF(steps > 0, amount, NULL)), 0D)",
            leaves="count_if(steps > 0)",
            levels_below="max(height)",
        )
    )
    return rollup_df.filter("levels_below > 0").selectExpr(
        "*", f"abs(amount - leaf_sum) <= {HALF_CENT_LITERAL} AS balanced"
    )


def find_suspected_scale_errors(
    accounts: DataFrame, max_factor: float = 100.0
) -> DataFrame:
    """Return company-years whose total assets rose or fell by more than ``max_factor`` times since the last positive value."""
    with_prior_df = accounts.filter("total_assets > 0").selectExpr(
        *COMPANY_YEAR,
        f"{earlier('year')} AS prior_year",
        "total_assets",
        f"{earlier('total_assets')} AS prior_assets",
    )
    factors_df = with_prior_df.selectExpr("*", "total_assets / prior_assets AS factor")
    outliers_df = factors_df.filter(
        f"factor > {literal(max_factor)} OR factor < {literal(1 / max_factor)}"
    )
    return outliers_df.selectExpr("*", "IF(factor > 1, 'UP', 'DOWN') AS direction")
