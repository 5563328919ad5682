from datetime import date

import pytest

from ledgerloom import Rules, Settings, SettingsError, TextRule
from ledgerloom.rules import STANDARD_CHART
from ledgerloom.settings import parse_settings
from ledgerloom.sources.tables import load_chart
from tests.builders import CHART_ROWS, read_sample_rows, table


def test_settings_are_parsed_from_toml():
    settings = parse_settings("""
        start_year = 2015
        as_of = 2025-01-31
        doc_types = ["DRE"]
        quality.min_filing_years = 5
        [rules]
        tax_rate = 0.25
        chart.BANK = {"1" = "total_assets"}
        text_rules = [{account = "ebit", needs = [["LAJIR"]], code_prefix = "3"}]
        """)
    assert (settings.years, settings.as_of, settings.doc_types) == (
        range(2015, 2026),
        date(2025, 1, 31),
        ("DRE",),
    )
    assert settings.quality.min_filing_years == 5
    assert settings.rules.text_rules == (
        TextRule("ebit", (("LAJIR",),), code_prefix="3"),
    )
    assert parse_settings("") == Settings()


@pytest.mark.parametrize(
    "toml",
    [
        "start_year = 2026",
        "end_year = 2100",
        "start_year = '2010'",
        "doc_types = []",
        "doc_types = 'DRE'",
        "doc_types = ['../DRE']",
        "as_of = '2026-01-01'",
        "market = 'no'",
        "store_buckets = 0",
        "quote_batch_size = 0",
        "quote_max_age_days = 1.5",
        "rules.bank_keywords = ['re:BANCO(']",
        "no_such_key = 1",
        "not toml",
        "quality.min_filing_years = -1",
        "rules.tax_rate = 34",
        "rules.chart = 1",
        "rules.chart.SHOP = {'1' = 'cash'}",
        "rules.chart.BANK = {'1' = 'csah'}",
        "rules.chart.BANK = {1.01 = 'cash'}",
        "rules.bank_keywords = []",
        "rules.insurer_keywords = ['']",
        "rules.text_rules = [{account = 'luck', needs = [['X']]}]",
        "rules.text_rules = [{account = 'ebit', needs = ['X']}]",
    ],
)
def test_invalid_settings_are_rejected(toml):
    with pytest.raises(SettingsError):
        parse_settings(toml)


def test_rule_edits_do_not_mutate_original():
    rules = Rules()
    edited = rules.accepting("dividends_raw", "LUCROS").without_code(
        "INSURER", "3.01.01"
    )
    assert "LUCROS" in edited.text_rules[2].needs[0] and "3.01.01" not in edited.codes()
    assert "LUCROS" not in rules.text_rules[2].needs[0] and "3.01.01" in rules.codes()


def test_sample_chart_matches_standard_chart(spark):
    assert (
        load_chart(table(spark, "account_chart", read_sample_rows("account_chart") * 2))
        == STANDARD_CHART
    )


def test_ambiguous_chart_is_rejected(spark):
    with pytest.raises(SettingsError, match="two names"):
        load_chart(
            table(
                spark,
                "account_chart",
                [*CHART_ROWS, CHART_ROWS[0] | {"account_name": "cash"}],
            )
        )
