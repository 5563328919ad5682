"""Map statement lines to accounts and pivot them into one wide row per company and year."""

import hashlib
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.algorithms.joins import sieved, skew_join, prefilter_by_keys_unless
from ledgerloom.functions.categories import by_category
from ledgerloom.functions.sql import (
    to_select_exprs,
    array_literal,
    literal,
    to_named_columns,
    is_in,
)
from ledgerloom.functions.text import contains_any_phrase, normalise_text
from ledgerloom.operators.companies import with_sector
from ledgerloom.operators.shares import SHARE_COUNTS
from ledgerloom.rules import ACCOUNTS, CATEGORIES, INDUSTRIAL, INSURER, Rules, TextRule

COMPANY_YEAR = ("company_id", "year")

# The operating, investing and financing sections of the cash-flow statement.
CASH_FLOW_SECTIONS = ("6.01", "6.02", "6.03")
CASH_FLOW_TEXT_ACCOUNTS = ("dep_amort", "capex_raw", "dividends_raw")

# Income attributable to the parent's shareholders takes precedence. Filers report 0 for unused lines.
INCOME_ACCOUNTS = (
    "parent_income",
    "parent_income_alt",
    "group_income",
    "group_income_alt",
)
NET_INCOME = f"coalesce({', '.join(f'nullif({account}, 0D)' for account in INCOME_ACCOUNTS)}, 0D)"

_CHART_SCHEMA = pa.schema(
    dict.fromkeys(("category", "account_code", "charted"), pa.string())
)
_MAX_BROADCAST_CHART_BYTES = 8 << 20
_COMPANY_FILTER_WORDS = 1 << 15


def _text_rule_condition(rule: TextRule) -> str:
    """Build the SQL predicate that matches a line's code and description against a rule, ignoring category."""
    conditions = [f"startswith(account_code, {literal(rule.code_prefix)})"]
    conditions += [
        contains_any_phrase("description", phrases) for phrases in rule.needs
    ]
    return f"({' AND '.join(conditions)} AND NOT {contains_any_phrase('description', rule.unless)})"


def _match_column_name(rule: TextRule) -> str:
    """Return the name of a rule's match flag in pre-aggregated lines. Identical rules share it across rule sets."""
    return (
        f"matches_{rule.account}_{hashlib.sha256(repr(rule).encode()).hexdigest()[:8]}"
    )


def _with_account(
    lines: DataFrame,
    rules: Rules,
    match_condition: Callable[[TextRule], str] = _text_rule_condition,
) -> DataFrame:
    """Add ``account`` to categorised lines from the first matching text rule, falling back to the chart of accounts."""
    entries = [
        (category, *entry)
        for category in CATEGORIES
        for entry in rules.chart_of(category).items()
    ]
    chart_table = pa.Table.from_pylist(
        [dict(zip(_CHART_SCHEMA.names, entry)) for entry in entries], _CHART_SCHEMA
    )
    chart_df = lines.sparkSession.createDataFrame(chart_table)
    join_keys = ["category", "account_code"]
    if chart_table.nbytes <= _MAX_BROADCAST_CHART_BYTES:
        joined = lines.join(F.broadcast(chart_df), join_keys, "left")
    else:
        joined = skew_join(lines, chart_df, join_keys, "left")
    text_rule_exprs = [
        f"IF({is_in('category', rule.categories)} AND {match_condition(rule)}, {literal(rule.account)}, NULL)"
        for rule in rules.text_rules
    ]
    return joined.selectExpr(
        "* EXCEPT (charted)",
        f"coalesce({', '.join([*text_rule_exprs, 'charted'])}) AS account",
    )


def label_lines(filings: DataFrame, sectors: DataFrame, rules: Rules) -> DataFrame:
    """Return every cleaned line with its normalised description, sector, category and ``account`` (null if unmapped)."""
    normalised = filings.selectExpr(
        "*", f"{normalise_text('account_desc')} AS description"
    )
    labelled = _with_account(with_sector(normalised, sectors), rules)
    output_columns = (
        "account_code",
        "description",
        "amount",
        "scope",
        "sector",
        "category",
        "account",
    )
    return labelled.select(*COMPANY_YEAR, *output_columns)


def select_cash_flow_details(labelled_lines: DataFrame) -> DataFrame:
    """Return the detail lines of the three cash-flow sections that have a description, adding ``section``."""
    is_detail_line = " OR ".join(
        f"startswith(account_code, '{section}.')" for section in CASH_FLOW_SECTIONS
    )
    return labelled_lines.filter(
        f"({is_detail_line}) AND description != ''"
    ).selectExpr("*", "left(account_code, 4) AS section")


def filter_mappable_lines(
    lines: DataFrame, sectors: DataFrame, rules: Rules
) -> DataFrame:
    """Prefilter lines that cannot map to an account under any description, provided no shuffle is needed.

    The filter uses only company and code, so it treats duplicates alike and can run before deduplication.
    """
    # Rules for industrial companies also apply to companies missing from the registry.
    prefixes = {
        rule.code_prefix for rule in rules.text_rules if INDUSTRIAL in rule.categories
    }
    exempt_categories = {
        category
        for rule in rules.text_rules
        if INDUSTRIAL not in rule.categories
        for category in rule.categories
    }
    conditions = [is_in("account_code", sorted(rules.codes()))]
    conditions += [
        f"startswith(account_code, {literal(prefix)})" for prefix in sorted(prefixes)
    ]
    exempt_companies = sectors.filter(
        is_in("category", sorted(exempt_categories))
    ).select("company_id")
    return prefilter_by_keys_unless(lines, exempt_companies, " OR ".join(conditions))


def prune_lines_for_rules(
    lines: DataFrame, sectors: DataFrame, rules: Rules
) -> DataFrame:
    """Prune lines that no text rule reads: keep only those in the chart of accounts and null their descriptions.

    This can run before deduplication: duplicates are treated alike, and descriptions only break ties on amount.
    Companies with category-specific rules are identified by a small Bloom filter, regardless of registry size.
    """
    general_rules = [rule for rule in rules.text_rules if INDUSTRIAL in rule.categories]
    exempt_categories = {
        category
        for rule in rules.text_rules
        if rule not in general_rules
        for category in rule.categories
    }
    exempt_companies = sectors.filter(is_in("category", sorted(exempt_categories)))
    flagged = sieved(
        lines, exempt_companies, "xxhash64(company_id)", _COMPANY_FILTER_WORDS, "left"
    )
    prefix_conditions = [
        f"startswith(account_code, {literal(rule.code_prefix)})"
        for rule in general_rules
    ]
    needs_description = " OR ".join(["_word IS NOT NULL", *prefix_conditions])
    filtered = flagged.filter(
        f"{needs_description} OR {is_in('account_code', sorted(rules.codes()))}"
    )
    return filtered.withColumn(
        "account_desc", F.expr(f"IF({needs_description}, account_desc, NULL)")
    ).select(*lines.columns)


def preaggregate_lines(
    filings: DataFrame, *rule_sets: Rules, within: Sequence[str] = ()
) -> DataFrame:
    """Sum the lines of each company-year that share a chart code and match the same text rules.

    No category is needed, so this runs before any join on the company. The number of output rows
    per company-year is bounded by the size of the rules, however large the account hierarchy is.
    Columns in ``within`` are additional grouping keys.
    """
    is_in_chart = is_in(
        "account_code", sorted(set().union(*(rules.codes() for rules in rule_sets)))
    )
    match_exprs = {
        _match_column_name(rule): _text_rule_condition(rule)
        for rules in rule_sets
        for rule in rules.text_rules
    }
    flagged = filings.selectExpr("*", "upper(account_desc) AS description").selectExpr(
        *COMPANY_YEAR,
        *within,
        f"IF({is_in_chart}, account_code, NULL) AS chart_code",
        *to_select_exprs(match_exprs),
        "amount",
    )
    grouped = flagged.groupBy(*COMPANY_YEAR, *within, "chart_code", *match_exprs)
    return grouped.agg(
        *to_named_columns(amount="sum(amount)", lines="count(*)")
    ).withColumnRenamed("chart_code", "account_code")


def filter_mappable_aggregates(aggregated_lines: DataFrame, rules: Rules) -> DataFrame:
    """Filter lines pre-aggregated for ``rules`` to those that have a chart code or match a text rule."""
    return aggregated_lines.filter(
        " OR ".join(
            ["account_code IS NOT NULL", *map(_match_column_name, rules.text_rules)]
        )
    )


def label_aggregated_lines(
    aggregated_lines: DataFrame, sectors: DataFrame, rules: Rules
) -> DataFrame:
    """Add sector, category and ``account`` to lines pre-aggregated for ``rules``.

    These narrow rows are shuffled by company once. The sector join, the downstream pivot and the
    per-company windows all reuse that partitioning.
    """
    lines = with_sector(
        aggregated_lines.repartition("company_id"), sectors, few_per_company=True
    )
    return _with_account(lines, rules, _match_column_name)


def pivot_accounts(
    aggregated_lines: DataFrame,
    sectors: DataFrame,
    rules: Rules,
    shares: DataFrame | None = None,
    within: Sequence[str] = (),
    replicate_rows: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Pivot lines pre-aggregated for ``rules`` into one column per account, with 0 where nothing was filed.

    Each year's share counts are unioned with the lines as an extra row to avoid a join. A missing
    count stays null and is never filled from another year. Columns in ``within`` are additional
    grouping keys. If a row belongs to several ``within`` groups, ``replicate_rows`` copies it into
    each one after the shuffle.
    """
    if shares is None:
        with_shares = aggregated_lines.selectExpr(
            "*", *(f"double(NULL) AS {column}" for column in SHARE_COUNTS)
        )
    else:
        with_shares = aggregated_lines.unionByName(shares, allowMissingColumns=True)
    group_keys = (*COMPANY_YEAR, *within, "category", "sector")
    indexed = replicate_rows(
        label_aggregated_lines(with_shares, sectors, rules)
    ).selectExpr(
        *group_keys,
        f"array_position({array_literal(ACCOUNTS)}, account) AS slot",
        "amount",
        *SHARE_COUNTS,
    )
    account_aggs = {
        account: f"coalesce(sum(amount) FILTER (WHERE slot = {slot}), 0D)"
        for slot, account in enumerate(ACCOUNTS, 1)
    }
    share_aggs = {column: f"max({column})" for column in SHARE_COUNTS}
    pivoted = (
        indexed.groupBy(*group_keys)
        .agg(*to_named_columns(**account_aggs, **share_aggs, named_lines="count(slot)"))
        .filter("named_lines > 0")
    )
    # An insurer's investments back its policies and are treated as cash equivalents.
    cash_expr = by_category({INSURER: "cash + st_investments + lt_investments"}, "cash")
    output_exprs = {account: account for account in ACCOUNTS} | {
        "cash": cash_expr,
        "net_income": NET_INCOME,
    }
    return pivoted.selectExpr(
        *group_keys, *to_select_exprs(output_exprs), *SHARE_COUNTS
    )


def company_accounts(
    filings: DataFrame,
    sectors: DataFrame,
    rules: Rules,
    shares: DataFrame | None = None,
) -> DataFrame:
    """Return one row of accounts, net income and share counts per company-year with at least one mapped line."""
    return pivot_accounts(preaggregate_lines(filings, rules), sectors, rules, shares)
