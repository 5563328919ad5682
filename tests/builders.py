"""Builders for raw test rows and files. All companies, tickers and figures are synthetic."""

import io
import zipfile
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerloom.rules import STANDARD_CHART
from ledgerloom.sources.tables import SCHEMAS
from tests.helpers import data_dir

STATEMENT_HEADER = "CNPJ_CIA;VERSAO;ORDEM_EXERC;CD_CONTA;DS_CONTA;VL_CONTA;ESCALA_MOEDA"
SHARE_HEADER = "CNPJ_Companhia;Versao;Tipo_Capital;Quantidade_Total_Acoes"

CHART_ROWS = [
    {"category": category, "account_code": code, "account_name": account}
    for category, entries in STANDARD_CHART.items()
    for code, account in entries.items()
]

at = datetime.fromisoformat


def line(
    code="1", amount="100", company="A", year=2020, doc="BPA", scope="con", **overrides
):
    return {
        "source_file": f"dfp_cia_aberta_{doc}_{scope}_{year}.csv",
        "company_id": company,
        "filing_version": "1",
        "period_order": "ÚLTIMO",
        "account_code": code,
        "account_desc": "Conta",
        "amount": None if amount is None else str(amount),
        "money_scale": "UNIDADE",
        "received_at": datetime(year + 1, 3, 1),
    } | overrides


def form(total_shares="1000", company="A", year=2020, **overrides):
    return {
        "source_file": f"fre_cia_aberta_capital_social_{year}.csv",
        "company_id": company,
        "form_version": "1",
        "capital_type": "Capital Integralizado",
        "total_shares": None if total_shares is None else str(total_shares),
        "has_type_column": True,
        "received_at": datetime(year + 1, 5, 1),
    } | overrides


def bar(day="2020-12-30", close=10.0, symbol="AAAAA3.SA", **overrides):
    return {
        "symbol": symbol,
        "quote_time": at(day),
        "close_price": close,
        "fetched_at": at("2026-01-01"),
    } | overrides


def listing(ticker="AAAAA3", company="A", name="Alfa"):
    return {"company_id": company, "ticker": ticker, "company_name": name}


def make_zip(members, compression=zipfile.ZIP_DEFLATED):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, text in members.items():
            archive.writestr(name, text.encode("latin-1"))
    return buffer.getvalue()


def make_landed_file(file_id, path, content, landed_at="2026-01-01", modified_at=None):
    return {
        "file_id": file_id,
        "dataset": path.split("/")[0],
        "file_path": path,
        "modified_at": modified_at and at(modified_at),
        "landed_at": at(landed_at),
        "file_bytes": content,
    }


def make_statement_archive(
    file_id, year=2020, amount=100, company="A", folder="x", **timestamps
):
    text = f"{STATEMENT_HEADER}\n{company};1;ÚLTIMO;1;Ativo;{amount};UNIDADE\n"
    content = make_zip({f"dfp_cia_aberta_BPA_con_{year}.csv": text})
    return make_landed_file(
        file_id, f"statements/{folder}/dfp_cia_aberta_{year}.zip", content, **timestamps
    )


def read_sample_rows(name, scale="sf0.001"):
    return pq.read_table(f"{data_dir(scale)}/{name}.parquet").to_pylist()


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(
        list(rows), pq.read_schema(f"{data_dir('sf0.001')}/{name}.parquet")
    )


def table(spark, name, rows):
    """Create a DataFrame from rows, using the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def append_rows(folder, **tables):
    """Append one Parquet file to each given table in a data directory, and return the directory path."""
    for name, rows in tables.items():
        path = Path(folder) / f"{name}.parquet"
        path.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, rows),
            path / f"part-{len(list(path.iterdir()))}.parquet",
        )
    return str(folder)


def create_data_folder(folder, **tables):
    """Create a complete data directory with the standard chart of accounts. Other tables default to empty."""
    return append_rows(
        folder, **dict.fromkeys(SCHEMAS, ()) | {"account_chart": CHART_ROWS} | tables
    )
