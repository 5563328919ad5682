"""Accounting rules that classify sectors and map account codes and descriptions to named accounts."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Self

INDUSTRIAL = "INDUSTRIAL"
BANK = "BANK"
INSURER = "INSURER"
CATEGORIES = (INDUSTRIAL, BANK, INSURER)

# Default sector for companies missing from the registry.
UNKNOWN_SECTOR = "NAO INFORMADO"

# Account names, in column order.
ACCOUNTS = tuple("""
    total_assets current_assets cash st_investments lt_investments receivables noncurrent_assets ppe
    current_liabilities st_debt lt_debt equity revenue gross_profit opex ebit
    parent_income parent_income_alt group_income group_income_alt cfo cfi cff dep_amort capex_raw dividends_raw
    """.split())

# Phrases in text and sector rules match literally unless this prefix marks them as regular expressions.
REGEX_PREFIX = "re:"

Chart = Mapping[str, Mapping[str, str]]

# The regulator's standard chart of accounts: category -> account code -> account.
STANDARD_CHART: Chart = {
    INDUSTRIAL: {
        "1": "total_assets",
        "1.01": "current_assets",
        "1.01.01": "cash",
        "1.01.02": "cash",
        "1.01.03": "receivables",
        "1.02": "noncurrent_assets",
        "1.02.03": "ppe",
        "2.01": "current_liabilities",
        "2.01.04": "st_debt",
        "2.02.01": "lt_debt",
        "2.03": "equity",
        "3.01": "revenue",
        "3.03": "gross_profit",
        "3.04": "opex",
        "3.05": "ebit",
        "3.09": "group_income_alt",
        "3.09.01": "parent_income_alt",
        "3.11": "group_income",
        "3.11.01": "parent_income",
        "6.01": "cfo",
        "6.02": "cfi",
        "6.03": "cff",
    },
    BANK: {
        "1": "total_assets",
        "1.01.01": "cash",
        "1.01.08": "receivables",
        "1.06": "ppe",
        "2.01": "current_liabilities",
        "2.07": "equity",
        "2.08": "equity",
        "3.01": "revenue",
        "3.03": "gross_profit",
        "3.04": "opex",
        "3.05": "ebit",
        "3.09": "group_income",
        "3.09.01": "parent_income",
        "3.11": "group_income_alt",
        "3.11.01": "parent_income_alt",
        "6.01": "cfo",
        "6.02": "cfi",
        "6.03": "cff",
    },
    INSURER: {
        "1": "total_assets",
        "1.01": "current_assets",
        "1.01.01": "cash",
        "1.01.02": "st_investments",
        "1.01.03": "receivables",
        "1.02": "noncurrent_assets",
        "1.02.01.01": "lt_investments",
        "1.02.03": "ppe",
        "2.01": "current_liabilities",
        "2.03": "equity",
        "3.01": "revenue",
        "3.01.01": "revenue",
        "3.03": "gross_profit",
        "3.04": "opex",
        "3.09": "group_income_alt",
        "3.09.01": "parent_income_alt",
        "3.11": "group_income",
        "3.11.01": "parent_income",
        "6.01": "cfo",
        "6.02": "cfi",
        "6.03": "cff",
    },
}


class SettingsError(ValueError):
    """Raised when settings or rules are invalid."""


def require(condition: object, message: str) -> None:
    """Raise ``SettingsError`` unless the condition holds."""
    if not condition:
        raise SettingsError(message)


def _are_phrases(values: object) -> bool:
    return isinstance(values, tuple) and all(map(_is_phrase, values))


def _is_phrase(value: object) -> bool:
    """Return whether the value is a non-blank string. Raise ``SettingsError`` for an invalid regular expression."""
    if not isinstance(value, str) or not value.strip():
        return False
    if value.startswith(REGEX_PREFIX):
        try:
            # Spark supports Unicode classes such as \p{L} but Python's re does not, so replace them first.
            return bool(
                re.compile(
                    re.sub(r"\\[pP]\{\w+\}", "x", value.removeprefix(REGEX_PREFIX))
                ).pattern
            )
        except re.error as error:
            raise SettingsError(
                f"{value!r} is not a regular expression: {error}"
            ) from error
    return True


@dataclass(frozen=True)
class TextRule:
    """Maps a line item to an account by its description, for accounts that have no fixed code.

    The description must contain a phrase from every group in ``needs`` and none from ``unless``.
    A phrase that starts with ``re:`` is a regular expression. Case and accents are ignored.
    """

    account: str
    needs: tuple[tuple[str, ...], ...]
    unless: tuple[str, ...] = ()
    code_prefix: str = ""
    categories: tuple[str, ...] = CATEGORIES

    def __post_init__(self) -> None:
        rule_label = f"the text rule for {self.account!r}"
        require(self.account in ACCOUNTS, f"{rule_label} names an unknown account")
        require(
            self.needs and all(group and _are_phrases(group) for group in self.needs),
            f"{rule_label} lacks phrases",
        )
        require(_are_phrases(self.unless), f"{rule_label} has a blank exception")
        require(
            set(self.categories) <= set(CATEGORIES),
            f"{rule_label} names an unknown category",
        )


# Phrases that filers use for the free-text accounts. The first matching rule takes precedence.
STANDARD_TEXT_RULES = (
    TextRule(
        "dep_amort",
        code_prefix="6.01",
        needs=(("DEPRECIA", "AMORTIZA"),),
        unless=("AJUSTE", "JUROS"),
    ),
    TextRule(
        "capex_raw",
        code_prefix="6.02",
        needs=(("AQUISIC", "ADIC", "COMPRA"), ("IMOBILIZADO", "INTANGIVEL")),
    ),
    TextRule(
        "dividends_raw",
        code_prefix="6.03",
        needs=(
            (
                "DIVIDENDO",
                "JURO SOBRE CAPITAL",
                "JUROS SOBRE CAPITAL",
                "JURO S CAPITAL",
                "JUROS S CAPITAL",
                "JCP",
            ),
        ),
    ),
    TextRule(
        "ebit",
        categories=(INSURER,),
        needs=(
            ("RESULTADO ANTES DO RESULTADO FINANCEIRO", "RESULTADO ANTES DAS RECEITAS"),
        ),
    ),
)

# Registry sector keywords that classify a company as a bank or an insurer.
BANK_KEYWORDS = ("BANCO", "ARRENDAMENTO", "FACTORING", "CREDITO", "SECURITIZACAO")
INSURER_KEYWORDS = ("SEGURO", "SEGURADORA", "PREVIDENCIA", "CAPITALIZACAO")

# Brazil's combined corporate income tax rate.
TAX_RATE = 0.34


@dataclass(frozen=True)
class Rules:
    """A complete set of accounting rules.

    If ``chart`` is unset, jobs that read a data directory use its ``account_chart`` table, and
    everything else uses ``STANDARD_CHART``. Keywords use the same syntax as ``TextRule`` phrases.
    """

    chart: Chart | None = None
    text_rules: tuple[TextRule, ...] = STANDARD_TEXT_RULES
    bank_keywords: tuple[str, ...] = BANK_KEYWORDS
    insurer_keywords: tuple[str, ...] = INSURER_KEYWORDS
    tax_rate: float = TAX_RATE

    def __post_init__(self) -> None:
        require(
            self.bank_keywords and _are_phrases(self.bank_keywords),
            "bank_keywords must list words",
        )
        require(
            self.insurer_keywords and _are_phrases(self.insurer_keywords),
            "insurer_keywords must list words",
        )
        require(
            0 <= self.tax_rate < 1,
            f"tax_rate {self.tax_rate} is not a fraction below 1",
        )

    def chart_of(self, category: str) -> Mapping[str, str]:
        """Return the code-to-account mapping for a category."""
        return (STANDARD_CHART if self.chart is None else self.chart).get(category, {})

    def codes(self, accounts: tuple[str, ...] | None = None) -> set[str]:
        """Return the mapped codes across all categories, optionally filtered to ``accounts``."""
        return {
            code
            for category in CATEGORIES
            for code, account in self.chart_of(category).items()
            if accounts is None or account in accounts
        }

    def require_complete_chart(self) -> None:
        """Raise ``SettingsError`` if any category has no chart entries."""
        missing_categories = [
            category for category in CATEGORIES if not self.chart_of(category)
        ]
        require(
            not missing_categories,
            f"the chart has no entries for {', '.join(missing_categories)}",
        )

    def accepting(self, account: str, *phrases: str) -> Self:
        """Return a copy with ``phrases`` added to the first group of each text rule for ``account``."""
        updated_rules = tuple(
            (
                replace(rule, needs=(rule.needs[0] + phrases, *rule.needs[1:]))
                if rule.account == account
                else rule
            )
            for rule in self.text_rules
        )
        return replace(self, text_rules=updated_rules)

    def without_code(self, category: str, code: str) -> Self:
        """Return a copy with ``code`` removed from the chart for ``category``."""
        chart = {name: dict(self.chart_of(name)) for name in CATEGORIES}
        chart[category].pop(code, None)
        return replace(self, chart=chart)
