"""Tests for ingesting landed files, using a reference reader on the sample data as well as synthetic archives."""

import unicodedata
import zipfile

import pytest

from ledgerloom import Settings
from ledgerloom.jobs import ingest
from ledgerloom.plans.ingestion import queries
from ledgerloom.plans.reports.queries import full_run_from_files
from ledgerloom.sources import landed as reader
from tests import plain_reader
from tests.builders import (
    SHARE_HEADER,
    STATEMENT_HEADER,
    at,
    create_data_folder,
    make_landed_file,
    read_sample_rows,
    make_statement_archive,
    table,
    make_zip,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    assert_same_rows,
    collect_by_key,
    get_expected_rows,
    crash_before_commit,
)

SHARE_MEMBER = "fre_cia_aberta_capital_social_2020.csv"

# Synthetic input files that are deliberately malformed or corrupt.
EDGE_CASE_MEMBERS = {
    "dfp_cia_aberta_BPA_con_2020.csv": "\r\n".join(
        [
            STATEMENT_HEADER,
            ' A\xa0;1;ÚLTIMO; 1 ;"Tubos de 2\x85\rpol;100;MIL',
            "",
            "A;1;ÚLTIMO;1.01;one;too;many;MIL",
            "A;NA;ÚLTIMO;1.02",
            ";1;ÚLTIMO;1.03;No company;5;MIL",
        ]
    ),
    "dfp_cia_aberta_DRE_con_2020.csv": (
        "X;VL_CONTA;CD_CONTA;DS_CONTA;CNPJ_CIA;ESCALA_MOEDA;ORDEM_EXERC\n;7;3.01;;A;;ÚLTIMO"
    ),
    "dfp_cia_aberta_BPP_con_2020.csv": "CNPJ_CIA;ORDEM_EXERC;CD_CONTA;DS_CONTA\nA;ÚLTIMO;2;Passivo\n",
    "dfp_cia_aberta_BPP_ind_2020.csv": STATEMENT_HEADER,
    "readme.txt": "ignored",
}
UNCOMPRESSED_ZIP = make_zip(
    {"dfp_cia_aberta_BPA_con_2020.csv": f"{STATEMENT_HEADER}\nC;1;ÚLTIMO;1;x;555;MIL"},
    zipfile.ZIP_STORED,
)
EDGE_CASE_FILES = [
    make_landed_file(
        -1, "statements/odd/dfp_cia_aberta_2020.zip", make_zip(EDGE_CASE_MEMBERS)
    ),
    make_statement_archive(-3, company="B", folder="superseded"),
    make_landed_file(
        -2, "statements/superseded/dfp_cia_aberta_2020.zip", UNCOMPRESSED_ZIP[:-30]
    ),
    make_landed_file(
        -4,
        "statements/flipped/dfp_cia_aberta_2020.zip",
        UNCOMPRESSED_ZIP.replace(b"555", b"556"),
    ),
    make_landed_file(-5, "statements/failed/dfp_cia_aberta_2020.zip", None),
    make_landed_file(
        -6,
        "shares/odd/fre_cia_aberta_2020.zip",
        make_zip(
            {SHARE_MEMBER: f'{SHARE_HEADER};Nota\n"A";1;Capital Emitido;9;"a;""b""\nc"'}
        ),
    ),
    make_landed_file(
        -7,
        "shares/untyped/fre_cia_aberta_2020.zip",
        make_zip(
            {SHARE_MEMBER: "Versao;CNPJ_Companhia;Quantidade_Total_Acoes\n1;B;8\nx;C;1"}
        ),
    ),
    make_landed_file(
        -8,
        "registry/odd/registry.csv",
        'SETOR_ATIV;CNPJ_CIA\r\n"Aço;\r\nligas";A\r\n\r\n;\r\n'.encode("latin-1"),
    ),
    make_landed_file(-9, "registry/bad/registry.csv", b"CNPJ_CIA\nZ\n"),
    make_landed_file(-10, "registry/empty/registry.csv", b""),
    make_landed_file(
        -11,
        "tickers/odd/tickers.csv",
        b"CNPJ_CIA;TICKER;RAZAO_CVM\nA;ODD3;a\xe7\xe3o \xf0\x9f\x98\nA;;\nA;;\nB",
    ),
]
EDGE_CASE_RESPONSES = [
    {
        "request_id": -1,
        "quote_time": at("2020-06-01"),
        "fetched_at": at("2021-01-01"),
        "bars": bars,
    }
    for bars in (
        [],
        [None, {"close_price": 1.0}, {"symbol": "ODD3.SA", "close_price": 2.0}],
    )
]


@pytest.fixture(scope="module")
def files():
    return read_sample_rows("landed_files", "sf0.01") + EDGE_CASE_FILES


@pytest.fixture(scope="module")
def responses():
    return read_sample_rows("quote_responses", "sf0.01") + EDGE_CASE_RESPONSES


@pytest.fixture(scope="module")
def delivered(tmp_path_factory, files, responses):
    return create_data_folder(
        tmp_path_factory.mktemp("delivered"),
        landed_files=files,
        quote_responses=responses,
    )


@pytest.fixture(scope="module")
def plain(files, responses):
    return plain_reader.extract_raw_tables(files, responses)


@pytest.fixture(scope="module")
def extracted(tmp_path_factory, plain):
    return create_data_folder(tmp_path_factory.mktemp("extracted"), **plain)


def test_scanned_lines_match_reference_reader(spark, delivered, plain):
    expected = [tuple(row.values()) for row in plain["filing_lines"]]
    assert_same_rows(
        queries.scan_statement_archives(spark, delivered).collect(), expected
    )


def test_scanned_forms_match_reference_reader(spark, delivered, plain):
    expected = [tuple(row.values()) for row in plain["share_forms"]]
    assert_same_rows(
        queries.scan_share_archives(spark, delivered).drop("file_id").collect(),
        expected,
    )


def test_header_checks_match_reference_reader(spark, delivered, files):
    expected = [
        row
        for file in files
        if file["dataset"] == "statements"
        for row in plain_reader.check_headers(file)
    ]
    assert_same_rows(queries.check_filing_headers(spark, delivered).collect(), expected)


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.ingest_statement_archives, "clean_filings"),
        (queries.ingest_share_archives, "share_counts"),
        (queries.ingest_quote_responses, "clean_quotes"),
    ],
)
def test_ingested_files_match_cleaned_extracted_rows(
    spark, delivered, extracted, query, statement
):
    assert_matches_sql(query(spark, delivered), extracted, statement)


def test_registry_pairs_match_reference_reader(spark, delivered, plain):
    expected = {tuple(row.values()) for row in plain["company_registry"]}
    assert {("A", "Aço;\r\nligas"), (None, None)} <= expected
    assert_same_rows(
        queries.ingest_sector_registry(spark, delivered).collect(), expected
    )


def test_ticker_map_keeps_rows_with_invalid_utf8(spark, delivered, plain):
    def normalise_name(name):
        decomposed = unicodedata.normalize("NFD", (name or "").upper().strip())
        return "".join(char for char in decomposed if not unicodedata.combining(char))

    expected = [
        (row["company_id"], row["ticker"], normalise_name(row["company_name"]))
        for row in plain["listings"]
    ]
    assert ("A", "ODD3", "A??O ?".replace("?", "\N{REPLACEMENT CHARACTER}")) in expected
    assert_same_rows(queries.ingest_ticker_map(spark, delivered).collect(), expected)


def test_full_run_from_files_matches_run_from_tables_and_is_idempotent(
    spark, delivered, extracted, tmp_path
):
    quality_by_ticker = {
        row["ticker"]: (row["severity"], row["flags"])
        for row in get_expected_rows(extracted, "quality_report")
    }
    expected = [
        (*row.values(), *quality_by_ticker[row["ticker"]])
        for row in get_expected_rows(extracted, "current_snapshot")
    ]
    for _ in range(2):
        assert_same_rows(
            full_run_from_files(spark, delivered, output_dir=str(tmp_path)).collect(),
            expected,
        )
    assert (
        len(list(tmp_path.glob("filings/revision=*")))
        == len(list(tmp_path.glob("shares/revision=*")))
        == 1
    )
    assert all(
        ".zstd." in path.name for path in tmp_path.glob("filings/*/year=*/*/part-*")
    )


def test_skipped_input_is_recorded_in_rejects_with_reason(spark, warehouse, caplog):
    edge_case_df = table(spark, "landed_files", EDGE_CASE_FILES)
    ingest.ingest_statements(edge_case_df, warehouse)
    ingest.ingest_shares(edge_case_df, warehouse)
    ingest.ingest_registry(edge_case_df, warehouse)
    assert_same_rows(
        warehouse.rejects("statements")
        .read()
        .select("file_id", "member", "reason")
        .collect(),
        [
            *((file_id, "", "UNREADABLE") for file_id in (-2, -4, -5)),
            (-1, "dfp_cia_aberta_BPP_con_2020.csv", "MISSING_COLUMNS"),
            (-1, "dfp_cia_aberta_BPA_con_2020.csv", "OVERLONG_LINE"),
            (-1, "dfp_cia_aberta_BPA_con_2020.csv", "LINE_WITHOUT_KEY"),
        ],
    )
    assert collect_by_key(
        warehouse.rejects("share_forms").read(), "company_id", "reason"
    ) == {"C": "INVALID_VERSION"}
    assert (
        collect_by_key(warehouse.rejects("registry").read(), "file_id", "detail")[-9]
        == "SETOR_ATIV"
    )
    assert "statements/failed/dfp_cia_aberta_2020.zip" in caplog.text


def test_dry_run_reports_findings_for_all_feeds(spark, tmp_path):
    findings = queries.delivery_findings(
        spark, create_data_folder(tmp_path, landed_files=EDGE_CASE_FILES)
    ).collect()
    assert sorted(row.file_id for row in findings) == [-10, -9, -5, -4, -2, -1, -1, -1]
    assert [row.detail for row in findings if row.reason == "OVERLONG_LINE"] == [
        "A;1;ÚLTIMO;1.01;one;too;many;MIL"
    ]


def test_skipped_members_are_reported_and_corrupt_last_member_rejects_whole_archive(
    spark, tmp_path
):
    def make_members(*years):
        return {
            f"dfp_cia_aberta_BPA_con_{y}.csv": f"{STATEMENT_HEADER}\nA;1;ÚLTIMO;1;x;{y};MIL"
            for y in years
        }

    corrupt_zip = make_zip(
        make_members(2020) | {"readme.txt": "sound"}, zipfile.ZIP_STORED
    ).replace(b"sound", b"wound")
    files = [
        make_landed_file(
            1,
            "statements/x/dfp_cia_aberta_2020.zip",
            make_zip(make_members(2019, 2020)),
        ),
        make_landed_file(
            2, "statements/x/backup_2018.zip", make_zip(make_members(2018))
        ),
        make_landed_file(3, "statements/y/dfp_cia_aberta_2020.zip", corrupt_zip),
    ]
    unpacked = reader.read_latest(
        table(spark, "landed_files", files), reader.STATEMENTS
    )
    assert collect_by_key(unpacked.lines(), "file_id", "amount") == {1: "2020"}
    assert sorted(
        unpacked.findings().select("file_id", "member", "reason").collect()
    ) == [
        (1, "dfp_cia_aberta_BPA_con_2019.csv", "UNEXPECTED_MEMBER"),
        (2, "", "UNEXPECTED_ARCHIVE"),
        (2, "dfp_cia_aberta_BPA_con_2018.csv", "UNEXPECTED_MEMBER"),
        (3, "", "UNREADABLE"),
    ]
    checks_df = queries.check_filing_headers(
        spark, create_data_folder(tmp_path, landed_files=files)
    )
    assert collect_by_key(checks_df, "file_id", "status") == {1: "OK", 3: "UNREADABLE"}


def test_rejects_persist_until_their_year_is_rebuilt_and_survive_a_crash(
    spark, warehouse
):
    def ingest_and_get_rejects(files):
        ingest.ingest_statements(table(spark, "landed_files", files), warehouse)
        return collect_by_key(warehouse.rejects("statements").read(), "file_id", "year")

    files = [
        make_statement_archive(1, 2019) | {"file_bytes": b"cut off"},
        make_landed_file(2, "statements/x/undated.zip", make_zip({})),
    ]
    with crash_before_commit("rejects/statements"), pytest.raises(SimulatedCrash):
        ingest_and_get_rejects(files)
    assert ingest_and_get_rejects(files) == {1: 2019, 2: 0}
    assert ingest_and_get_rejects([*files, make_statement_archive(3, 2021)]) == {
        1: 2019,
        2: 0,
    }
    assert ingest_and_get_rejects([*files, make_statement_archive(4, 2019)]) == {2: 0}


def test_only_years_with_changed_files_or_settings_are_rebuilt(spark, warehouse):
    def run_ingest(files, **options):
        rebuilt_years = ingest.ingest_statements(
            table(spark, "landed_files", files), warehouse, **options
        )
        return rebuilt_years, collect_by_key(warehouse.filings.read(), "year", "amount")

    files = [
        make_statement_archive(1, 2019),
        make_statement_archive(2, 2020),
        make_statement_archive(3, 2009),
    ]
    assert run_ingest(files) == ([2019, 2020], {2019: 100, 2020: 100})
    assert run_ingest(files) == ([], {2019: 100, 2020: 100})
    files.append(make_statement_archive(4, 2020, amount=7))
    assert run_ingest(files) == ([2020], {2019: 100, 2020: 7})
    assert run_ingest(files, force=True) == ([2019, 2020], {2019: 100, 2020: 7})
    assert run_ingest(files, settings=Settings(doc_types=("DRE",))) == (
        [2019, 2020],
        {},
    )


def test_members_spanning_multiple_blocks_keep_all_lines(spark):
    num_records = 60_000
    lines = "".join(f"A;1;ÚLTIMO;{n};Descrição;{n};MIL\r\n" for n in range(num_records))
    forms = "".join(f'{n};1;"two\nlines";{n}\n' for n in range(num_records))
    statements_zip = make_zip(
        {"dfp_cia_aberta_BPA_con_2020.csv": f"{STATEMENT_HEADER}\r\n{lines}"}
    )
    shares_zip = make_zip({SHARE_MEMBER: f"{SHARE_HEADER}\n{forms}"})
    for feed, content, column in (
        (reader.STATEMENTS, statements_zip, "amount"),
        (reader.SHARES, shares_zip, "total_shares"),
    ):
        path = f"{feed.dataset}/x/{feed.packaging.archive}_2020.zip"
        files = table(spark, "landed_files", [make_landed_file(1, path, content)])
        assert reader.read_blocks(files, feed).count() > 1
        lines = reader.read_latest(files, feed).lines()
        assert lines.selectExpr("count(*)", f"sum(bigint({column}))").first() == (
            num_records,
            sum(range(num_records)),
        )


def test_stored_quotes_are_overwritten_unless_response_has_no_valid_price(
    spark, warehouse
):
    def ingest_and_get_close_prices(quote_date, close_price):
        response = EDGE_CASE_RESPONSES[0] | {
            "quote_time": at(quote_date),
            "bars": [{"symbol": "X3.SA", "close_price": close_price}],
        }
        ingest.ingest_quotes(table(spark, "quote_responses", [response]), warehouse)
        return [row.close_price for row in warehouse.quotes.read().collect()]

    assert ingest_and_get_close_prices("2019-01-02", None) == []
    assert ingest_and_get_close_prices("2020-01-02", 1.0) == [1.0]
    assert ingest_and_get_close_prices("2021-01-04", 2.0) == [2.0]
    assert ingest_and_get_close_prices("2022-01-03", float("nan")) == [2.0]
