"""Hand-computed test cases for line and share form deduplication, account mapping and aggregation."""

import pytest

from ledgerloom import Rules, Settings, TextRule
from ledgerloom.operators.accounts import company_accounts, label_lines
from ledgerloom.operators.companies import company_sectors, listed_tickers
from ledgerloom.operators.filings import clean_filings, filter_by_companies
from ledgerloom.operators.shares import select_rejected_forms, share_counts
from ledgerloom.plans.statements import queries
from tests.builders import CHART_ROWS, create_data_folder, form, line, listing, table
from tests.helpers import collect_by_key

REGISTRY = [
    {"company_id": "BANK", "sector": "Crédito"},
    {"company_id": "INSURER", "sector": "previdência"},
]


def make_statement_inputs(spark, lines, rules):
    sectors_df = company_sectors(table(spark, "company_registry", REGISTRY), rules)
    return clean_filings(table(spark, "filing_lines", lines)), sectors_df, rules


def test_deduplication_applies_each_precedence_rule(spark):
    cases = {
        "scope over version": (
            line(amount=1),
            line(amount=2, scope="ind", filing_version="5"),
        ),
        "method over version": (
            line(amount=1, doc="DFC_MI"),
            line(amount=2, doc="DFC_MD", filing_version="5"),
        ),
        "version as a number": (
            line(amount=1, filing_version="10"),
            line(amount=2, filing_version="9"),
        ),
        "any version over junk": (
            line(amount=1, filing_version="0"),
            line(amount=2, filing_version="v2"),
        ),
        "scaled amount": (line(amount=0.001, money_scale="Milhar"), line(amount=0.5)),
        "any amount over junk": (line(amount=1), line(amount="n/d")),
    }
    rows = [
        row | {"company_id": name}
        for name, candidates in cases.items()
        for row in reversed(candidates)
    ]
    deduped_df = clean_filings(table(spark, "filing_lines", rows * 2))
    assert collect_by_key(deduped_df, "company_id", "amount") == dict.fromkeys(
        cases, 1.0
    )


def test_settings_filter_years_and_statement_types(spark):
    rows = [
        line(year=year, doc=doc, code=doc)
        for year in (2004, 2005, 2006)
        for doc in ("BPA", "DVA")
    ]
    filtered_df = clean_filings(
        table(spark, "filing_lines", rows), Settings(2005, 2006, doc_types=("DVA",))
    )
    assert collect_by_key(filtered_df, "year", "statement") == {2005: "DVA"}


def test_company_filter_is_optional_and_does_not_duplicate_rows(spark):
    filings_df = clean_filings(
        table(spark, "filing_lines", [line(company="A"), line(company="B")])
    )
    listings_df = table(
        spark, "listings", [listing("X3"), listing(None), listing(company=None)]
    )
    assert [
        row.company_id for row in filter_by_companies(filings_df, listings_df).collect()
    ] == ["A"]
    assert filter_by_companies(filings_df, None).count() == 2


def test_share_forms_are_deduplicated_and_invalid_forms_are_rejected(spark):
    rows = [
        form(500, "newer"),
        form(400, "newer", form_version="10", capital_type="Capital Emitido"),
        form(900, "paid in", capital_type="Capital Emitido"),
        form(800, "paid in"),
        form(1, "authorised", capital_type="Capital Autorizado"),
        form(1, "untyped", capital_type=None),
        form(7, "no type column", capital_type=None, has_type_column=False),
        form("many", "junk total"),
        form(1, "junk version", form_version="x"),
    ]
    forms_df = table(spark, "share_forms", rows)
    assert collect_by_key(share_counts(forms_df), "company_id", "shares") == {
        "newer": 400,
        "paid in": 800,
        "no type column": 7,
    }
    reasons = collect_by_key(select_rejected_forms(forms_df), "company_id", "reason")
    assert reasons == {"junk total": "INVALID_TOTAL", "junk version": "INVALID_VERSION"}


def test_company_has_one_sector_and_bank_takes_precedence_over_insurer(spark):
    pairs = [
        ("A", "Seguros"),
        ("A", " metais"),
        ("A", ""),
        ("B", None),
        ("C", "Seguros de agrobancos"),
    ]
    registry_df = table(
        spark,
        "company_registry",
        [{"company_id": company, "sector": sector} for company, sector in pairs],
    )
    assert collect_by_key(
        company_sectors(registry_df, Rules()), "company_id", "sector", "category"
    ) == {
        "A": ("METAIS", "INDUSTRIAL"),
        "B": ("", "INDUSTRIAL"),
        "C": ("SEGUROS DE AGROBANCOS", "BANK"),
    }


def test_share_classes(spark):
    expected = {"X3": "ON", "X5": "PN", "X11": "UNIT", "X3B": "PN"}
    assert (
        collect_by_key(
            listed_tickers(table(spark, "listings", map(listing, expected))),
            "ticker",
            "share_class",
        )
        == expected
    )


def test_text_rules_take_precedence_over_chart(spark):
    cases = {
        ("A", "6.01.01", "Depreciação"): "dep_amort",
        ("A", "6.01.02", "Amortização de juros"): None,
        ("A", "6.01", "Caixa após depreciação"): "dep_amort",
        ("A", "6.02.01", "Adições ao intangível"): "capex_raw",
        ("A", "6.02.02", "Compra de ações"): None,
        ("A", "6.02.03", "Dividendos recebidos"): None,
        ("A", "6.03.01", "jcp pago"): "dividends_raw",
        ("A", "3.07", "Resultado antes das receitas"): None,
        ("INSURER", "3.01", "Resultado antes das receitas"): "ebit",
        (
            "INSURER",
            "3.07",
            "Resultado antes do resultado \N{LATIN SMALL LIGATURE FI}nanceiro",
        ): "ebit",
        ("A", "2.08", "Capital"): None,
        ("BANK", "2.08", None): "equity",
    }
    rows = [
        line(code, company=company, account_desc=description)
        for company, code, description in cases
    ]
    labelled = label_lines(*make_statement_inputs(spark, rows, Rules())).collect()
    expected = {case[:2]: account for case, account in cases.items()}
    assert {
        (row.company_id, row.account_code): row.account for row in labelled
    } == expected


def test_accounts_resolve_income_and_cash(spark):
    cash = {"1.01.01": 1, "1.01.02": 10, "1.02.01.01": 100}
    amounts_by_company = {
        "parent loss": cash | {"3.11": 9, "3.11.01": -5},
        "zero parent": {"3.11": 15, "3.11.01": 0},
        "BANK": cash | {"3.09": 42, "3.09.01": 41},
        "INSURER": cash | {"3.09": 3},
        "only junk": {"1": "n/d"},
        "nothing named": {"9": 1},
    }
    rows = [
        line(code, amount, company)
        for company, amounts in amounts_by_company.items()
        for code, amount in amounts.items()
    ]
    accounts_df = company_accounts(*make_statement_inputs(spark, rows, Rules()))
    assert collect_by_key(
        accounts_df, "company_id", "net_income", "cash", "shares"
    ) == {
        "parent loss": (-5, 11, None),
        "zero parent": (15, 0, None),
        "BANK": (41, 1, None),
        "INSURER": (3, 111, None),
        "only junk": (0, 0, None),
    }


def test_account_mapping_uses_only_top_ranked_line(spark):
    def make_candidates(company, code, *descriptions_and_amounts):
        return [
            line(code, amount, company, account_desc=description)
            for description, amount in descriptions_and_amounts
        ]

    rows = [
        *make_candidates("unnamed wins", "6.01.01", ("Depreciação", 1), ("Outros", 2)),
        *make_candidates(
            "tie to smaller text",
            "6.01.01",
            ("Depreciação", 3),
            ("Outros", 3),
            (None, 3),
        ),
        *make_candidates(
            "tie to unnamed text", "6.01.01", ("Depreciação", 3), ("Baixas", 3)
        ),
        *make_candidates(
            "INSURER", "3.07", ("Resultado antes das receitas", 4), ("Outros", 5)
        ),
    ]
    accounts_df = company_accounts(*make_statement_inputs(spark, rows, Rules()))
    assert collect_by_key(accounts_df, "company_id", "dep_amort") == {
        "tie to smaller text": 3
    }


def test_custom_rules_replace_defaults(spark):
    rules = Rules(
        chart={"INDUSTRIAL": {"9": "revenue"}},
        text_rules=(TextRule("ebit", (("l'ucro (op)",),)),),
    )
    rows = [
        line("9", 5),
        line("3.01", 7),
        line("8", 2, account_desc="O L'UCRO (OP)"),
        line("9", 1, "BANK"),
    ]
    assert collect_by_key(
        company_accounts(*make_statement_inputs(spark, rows, rules)),
        "company_id",
        "revenue",
        "ebit",
    ) == {"A": (5, 2)}


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_large_chart_maps_accounts_with_and_without_broadcast(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(
        "ledgerloom.operators.accounts._MAX_BROADCAST_CHART_BYTES", broadcast_bytes
    )
    extra_chart_rows = [
        {"category": "INDUSTRIAL", "account_code": f"9.{n}", "account_name": "cash"}
        for n in range(3_000)
    ]
    lines = [line(f"9.{n}", 1) for n in range(0, 4_000, 2)] + [line("1", 7)]
    folder = create_data_folder(
        tmp_path, filing_lines=lines, account_chart=CHART_ROWS + extra_chart_rows
    )
    assert collect_by_key(
        queries.company_accounts(spark, folder), "company_id", "cash", "total_assets"
    ) == {"A": (1_500, 7)}


def test_sector_and_text_rules_accept_regex_patterns(spark, tmp_path):
    ebit_rule = TextRule("ebit", needs=((r"re:lucro \w+ operacional",),))
    rules = Rules(bank_keywords=(r"re:^banc(o|aria)s?\b",), text_rules=(ebit_rule,))
    folder = create_data_folder(
        tmp_path,
        filing_lines=[
            line("9", 5, company, account_desc="Lucro Líquido Operacional")
            for company in "AB"
        ],
        company_registry=[
            {"company_id": "A", "sector": "Bancárias"},
            {"company_id": "B", "sector": "Tinta p/ bancos"},
        ],
    )
    accounts_df = queries.company_accounts(spark, folder, Settings(rules=rules))
    assert collect_by_key(accounts_df, "company_id", "category", "ebit") == {
        "A": ("BANK", 5),
        "B": ("INDUSTRIAL", 5),
    }
