"""Generate copies of the smallest sample tables with injected nulls, duplicates, conflicting rows and invalid values."""

import random

from tests.builders import read_sample_rows

NAN, INF = float("nan"), float("inf")

# Synthetic, deliberately corrupted test values.
_DIRTY_VALUES = {
    "filing_lines": {
        "source_file": [
            "notes.txt",
            "dfp_cia_aberta_DRE_con_20201.csv",
            "dfp_cia_aberta_DRE_ind_2015.csv",
        ],
        "company_id": [None, "", "\t\xa0", "\N{EM SPACE}LONER\n"],
        "filing_version": [None, "", "010", "9", "1234567890", "-1", " 2", "2\n"],
        "period_order": [None, "último", "PENÚLTIMO"],
        "account_code": [
            None,
            " ",
            "1.",
            ".1",
            "1..01",
            "1.011",
            "\xa03.01 ",
            "6.01",
            "2.03",
            "6.019",
        ],
        "account_desc": [
            None,
            "",
            "\xa0depreciação\t",
            "Juros s/ capital",
            "resultado antes do resultado financeiro",
            "x" * 3000 + " dividendo",
            'it\'s; a \\ "line"\nbreak',
        ],
        "amount": [
            None,
            "",
            "NaN",
            "Infinity",
            "1e999",
            "1d",
            " 5",
            "5\n",
            "+.5e3",
            "7.",
            "-0",
            "0x10",
            "1_000",
        ],
        "money_scale": [None, "", "em milhares", "UNIDADE"],
    },
    "share_forms": {
        "company_id": [None, " "],
        "form_version": [None, "x", "10"],
        "capital_type": [None, "capital emitido", "Capital Emitido"],
        "total_shares": [None, "0", "-5", "1e6", "many"],
        "common_shares": [None, "n/d"],
        "has_type_column": [False],
    },
    "company_registry": {
        "company_id": [None, ""],
        "legal_name": [None, " ", "Mesmo Nome S.A.", "MESMO NOME S.A."],
        "sector": [None, "\xa0", "agrobanco", "Acapitalização"],
    },
    "listings": {
        "company_id": [None, "", "LONER"],
        "ticker": [None, "", "11", "QQQQQ3B", ' Q;"Q"\n4'],
        "company_name": [None, "mesmo nome s.a.", 'Semi;colon "Quote"\r\nBreak'],
    },
    "daily_quotes": {
        "symbol": [".SA", "PLAIN3", "lower3.sa", "TWICE3.SA.SA"],
        "close_price": [None, NAN, INF, 0.0, -1.0, 9000.0],
        "adj_close": [None, NAN, -INF, 0.0],
        "high_price": [None, NAN],
        "volume": [None, INF],
    },
    "split_notices": {
        "company_id": [None],
        "effective_on": [None],
        "new_shares": [None, 7],
        "old_shares": [0, -2],
    },
}


def generate_dirty_tables(seed=7):
    rng = random.Random(seed)
    tables = {}
    for name, values_by_column in _DIRTY_VALUES.items():
        rows = read_sample_rows(name)
        for column, values in values_by_column.items():
            for value in values:
                rows += [
                    row | {column: value}
                    for row in rng.sample(rows, max(2, len(rows) // 200))
                ]
        rows += [rows[0]] * (len(rows) // 2)
        rng.shuffle(rows)
        tables[name] = rows
    return tables
