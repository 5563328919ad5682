"""Tests that compare each query with its reference SQL, where it has one, on sample, dirty and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from ledgerloom.jobs.ingest import MissingTickerMapError
from ledgerloom.plans.catalogue import discover_queries
from tests.builders import create_data_folder, make_landed_file
from tests.helpers import assert_matches_sql, data_dir, get_expected_rows
from tests.roughen import generate_dirty_tables

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
} | {"full_run_from_tables": "run_metrics", "export_csv_reports": "exported_rows"}
CASES = [
    (name, tables) for name in SQL_STATEMENTS for tables in ("sample", "rough")
] + [(n, "empty") for n in QUERIES]


def check(spark, name, folder):
    if name == "scheduled_run":
        with pytest.raises(MissingTickerMapError):
            QUERIES[name](spark, folder)
        return
    result_df = QUERIES[name](spark, folder)
    if name in SQL_STATEMENTS:
        assert_matches_sql(result_df, folder, SQL_STATEMENTS[name])
    else:
        assert result_df.count() == (1 if name == "approx_filing_profile" else 0)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future per selected case. Cases run concurrently because one small query cannot saturate the cores."""
    header_only_file = make_landed_file(
        1, "tickers/x/tickers.csv", b"CNPJ_CIA;TICKER;RAZAO_CVM\n"
    )
    folders = {
        "sample": data_dir("sf0.01"),
        "rough": create_data_folder(
            tmp_path_factory.mktemp("rough"), **generate_dirty_tables()
        ),
        "empty": create_data_folder(
            tmp_path_factory.mktemp("empty"), landed_files=[header_only_file]
        ),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            check, spark, case["name"], folders[case["tables"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_query_returns_expected_rows(outcomes, name, tables):
    outcomes[name, tables].result()


@pytest.mark.parametrize("name", ["valued_panel", "current_snapshot", "all_indicators"])
def test_sample_data_exercises_every_column(name):
    rows = get_expected_rows(data_dir("sf0.01"), name)
    assert [
        column for column in rows[0] if len({row[column] for row in rows} - {None}) < 2
    ] == []
