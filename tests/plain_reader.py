"""Pure-Python reference reader for landed files, used to verify the Spark ingestion."""

import csv
import io
import re
import zipfile

STATEMENT_COLUMNS = {
    "CNPJ_CIA": "company_id",
    "VERSAO": "filing_version",
    "ORDEM_EXERC": "period_order",
    "CD_CONTA": "account_code",
    "DS_CONTA": "account_desc",
    "VL_CONTA": "amount",
    "ESCALA_MOEDA": "money_scale",
}


def latest(files, dataset):
    ordered = sorted(files, key=lambda file: (file["landed_at"], file["file_id"]))
    return list(
        {
            file["file_path"]: file for file in ordered if file["dataset"] == dataset
        }.values()
    )


def members(file, pattern):
    """Return the text of each matching ZIP member by name, or None if the archive is unreadable."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(file["file_bytes"] or b""))
        texts = {
            name: archive.read(name).decode("latin-1") for name in archive.namelist()
        }
    except zipfile.BadZipFile:
        return None
    return {name: text for name, text in texts.items() if re.fullmatch(pattern, name)}


def read_statement_members(file):
    texts = members(file, r"dfp_cia_aberta_\w+_(con|ind)_\d{4}\.csv")
    return texts and {
        name: [row.split(";") for row in re.split("\r?\n", text) if row]
        for name, text in texts.items()
    }


def read_statement_lines(file):
    for name, (header, *rows) in (read_statement_members(file) or {}).items():
        if set(STATEMENT_COLUMNS) - set(header) <= {"VERSAO"}:
            for fields in (
                dict(zip(header, row)) for row in rows if len(row) <= len(header)
            ):
                values = {
                    column: fields.get(source_column, "")
                    for source_column, column in STATEMENT_COLUMNS.items()
                }
                values = {
                    column: None if value in ("", "NA") else value
                    for column, value in values.items()
                }
                keys = {
                    key: values[key] and values[key].strip()
                    for key in ("company_id", "account_code")
                }
                yield {"file_id": file["file_id"], "source_file": name} | values | keys


def check_headers(file):
    statement_members = read_statement_members(file)
    if statement_members is None:
        yield file["file_id"], "", "UNREADABLE", [], 0, 0
    for name, (header, *rows) in (statement_members or {}).items():
        missing = [
            x
            for x in "CD_CONTA CNPJ_CIA VL_CONTA ORDEM_EXERC DS_CONTA ESCALA_MOEDA".split()
            if x not in header
        ]
        ragged_count = sum(len(row) != len(header) for row in rows)
        yield file["file_id"], name, (
            "MISSING_COLUMNS" if missing else "OK"
        ), missing, len(rows), ragged_count


def parse_quoted_csv(text, *required_columns):
    reader = csv.DictReader(io.StringIO(text, newline=""), delimiter=";")
    if set(required_columns) <= set(reader.fieldnames or ()):
        yield from (
            {column: value or None for column, value in row.items()} for row in reader
        )


def share_forms(file):
    for name, text in (
        members(file, r"fre_cia_aberta_capital_social_\d{4}\.csv") or {}
    ).items():
        for row in parse_quoted_csv(
            text, "CNPJ_Companhia", "Versao", "Quantidade_Total_Acoes"
        ):
            yield {
                "source_file": name,
                "company_id": row["CNPJ_Companhia"],
                "form_version": row["Versao"],
                "capital_type": row.get("Tipo_Capital"),
                "total_shares": row["Quantidade_Total_Acoes"],
                "common_shares": row.get("Quantidade_Acoes_Ordinarias"),
                "preferred_shares": row.get("Quantidade_Acoes_Preferenciais"),
                "has_type_column": "Tipo_Capital" in row,
            }


def read_csv_rows(files, dataset, encoding, **columns):
    for file in latest(files, dataset):
        for row in parse_quoted_csv(
            (file["file_bytes"] or b"").decode(encoding, "replace"), *columns.values()
        ):
            yield {
                column: row[source_column] for column, source_column in columns.items()
            }


def extract_raw_tables(files, responses):
    """Build the five raw tables from the latest landed files and the quote responses."""
    listing_columns = {
        "company_id": "CNPJ_CIA",
        "ticker": "TICKER",
        "company_name": "RAZAO_CVM",
    }
    return {
        "filing_lines": [
            row
            for file in latest(files, "statements")
            for row in read_statement_lines(file)
        ],
        "share_forms": [
            row for file in latest(files, "shares") for row in share_forms(file)
        ],
        "company_registry": list(
            read_csv_rows(
                files, "registry", "latin-1", company_id="CNPJ_CIA", sector="SETOR_ATIV"
            )
        ),
        "listings": list(read_csv_rows(files, "tickers", "utf-8", **listing_columns)),
        "daily_quotes": [
            response | bar for response in responses for bar in response["bars"] if bar
        ],
    }
