"""Test that reruns use no extra disk space and that retention deletes only superseded data."""

import shutil
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ledgerloom import Settings, SettingsError
from ledgerloom.jobs import retention, runs
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.plans.ingestion.queries import (
    ingest_quote_responses,
    refresh_stale_years,
)
from ledgerloom.plans.reports.queries import rerun_with_retention
from tests.builders import at, make_landed_file, make_statement_archive, table
from tests.helpers import (
    SimulatedCrash,
    data_dir,
    list_files,
    make_df,
    crash_before_commit,
)
from tests.test_scheduled_runs import LATER_TIMESTAMPS, MAP_HEADER, TODAY

FILES = [
    make_landed_file(
        1, "tickers/x/tickers.csv", MAP_HEADER + b"A;AAAAA3;Alfa\nA;AAAAA4;Alfa\n"
    ),
    make_statement_archive(2, 2019),
    make_statement_archive(3, 2020),
    make_statement_archive(4, 2020, company="UNLISTED", folder="y"),
    make_landed_file(5, "shares/x/fre_cia_aberta_2020.zip", None),
]


def make_quote_responses(spark, *days):
    response = {
        "request_id": 1,
        "fetched_at": at("2026-06-30"),
        "bars": [{"symbol": "AAAAA3.SA", "close_price": 3.0}],
    }
    return table(
        spark, "quote_responses", [response | {"quote_time": at(day)} for day in days]
    )


def publish(warehouse, price):
    warehouse.reports.publish(
        {
            "snapshot": make_df(
                warehouse.spark, "ticker string, price double", [("A", price)]
            )
        }
    )
    return warehouse.reports.paths()["snapshot"]


@pytest.mark.parametrize("scheduled", [True, False])
def test_independent_run_writes_only_changed_data(spark, tmp_path, scheduled):
    def run_and_list_new_files(*days, force=False):
        files_before = list_files(tmp_path)
        inputs = (
            table(spark, "landed_files", FILES),
            make_quote_responses(spark, *days),
        )
        if scheduled:
            runs.refresh_and_publish(
                *inputs, Warehouse(spark, tmp_path), TODAY, force=force
            )
        else:
            runs.run_from_files(*inputs, Warehouse(spark, tmp_path), force=force)
        assert files_before <= list_files(tmp_path)
        return list_files(tmp_path) - files_before

    assert run_and_list_new_files("2020-12-30")
    assert not run_and_list_new_files("2020-12-30", force=True)
    changed_dirs = {
        path.parent.name
        for path in run_and_list_new_files("2020-12-30", "2026-06-29")
        if path.name.startswith("part-")
    }
    assert changed_dirs == {"year=2026", "snapshot"}


def test_year_partition_is_rewritten_only_when_rows_differ(spark, warehouse):
    def replace_partitions(rows):
        files_before = list_files(warehouse.root)
        warehouse.shares.replace_years(
            make_df(spark, "company_id string, year int, a int, b int", rows),
            [2019, 2020],
        )
        assert Counter(map(tuple, warehouse.shares.read().collect())) == Counter(rows)
        return {
            path.parent.name
            for path in list_files(warehouse.root) - files_before
            if path.suffix == ".parquet"
        }

    row_2019 = ("A", 2019, 1, None)
    row_2020 = ("A", 2020, 1, None)
    assert replace_partitions([row_2019, row_2020]) == {"year=2019", "year=2020"}
    assert replace_partitions([row_2020, row_2019]) == set()
    assert replace_partitions([row_2019, row_2020, row_2020, row_2020]) == {"year=2020"}
    assert replace_partitions([("A", 2019, None, 1)]) == {"year=2019"}


def test_republishes_only_when_formatted_output_changes(warehouse):
    first_path, same_path, changed_path, null_path = (
        publish(warehouse, price) for price in (1.0, 1.001, 1.01, None)
    )
    assert first_path == same_path and len({first_path, changed_path, null_path}) == 3


def test_retention_keeps_latest_publications_without_counting_uncommitted_ones(
    warehouse,
):
    folders = [Path(publish(warehouse, price)) for price in (1.0, 2.0, 3.0)]
    with crash_before_commit("reports"), pytest.raises(SimulatedCrash):
        publish(warehouse, 4.0)
    assert retention.retire(warehouse, 2) == []
    assert [folder.parent.exists() for folder in folders] == [False, True, True]
    latest_path = publish(warehouse, 4.0)
    assert retention.retire(warehouse, 1) == []
    assert list(Path(warehouse.root).glob("reports/revision=*/*")) == [
        Path(latest_path)
    ]


def test_retention_reports_but_does_not_delete_superseded_files_from_other_processes(
    spark, tmp_path
):
    def run_and_summarise_storage(files):
        warehouse = Warehouse(spark, tmp_path)
        settings = Settings(market=False, keep_publications=1)
        runs.refresh_and_publish(
            table(spark, "landed_files", files), None, warehouse, TODAY, settings
        )
        return {
            row[:2]: row[2:] for row in retention.summarise_storage(warehouse).collect()
        }

    baseline = run_and_summarise_storage(FILES)
    assert baseline["statements", 2020] == (2, 1) and baseline["panel", 2020] == (
        2,
        None,
    )
    (tmp_path / "reports" / "notes.txt").write_text("the owner's")
    files_before = list_files(tmp_path)
    republished = [
        *FILES,
        make_statement_archive(6, 2020, amount=7, **LATER_TIMESTAMPS),
    ]
    assert run_and_summarise_storage(
        republished
    ) != baseline and files_before <= list_files(tmp_path)
    for folder, size in retention.retire(Warehouse(spark, tmp_path), 1):
        assert 0 < size <= sum(path.stat().st_size for path in list_files(folder))
        shutil.rmtree(folder)
    assert (
        run_and_summarise_storage(republished) == baseline
        and (tmp_path / "reports" / "notes.txt").exists()
    )


def test_three_runs_on_sample_store_each_current_row_once(spark, tmp_path):
    folder = data_dir("sf0.01")
    actual = {
        row[:2]: row[2:]
        for row in rerun_with_retention(
            spark, folder, output_dir=str(tmp_path)
        ).collect()
    }
    expected = Counter(
        ("quotes", row.trade_date.year)
        for row in ingest_quote_responses(spark, folder).collect()
    )
    for archive in refresh_stale_years(spark, folder).collect():
        expected[archive.dataset, archive.year] += archive.stored_rows
    for name, year_col in (
        ("panel", "year"),
        ("snapshot", "fiscal_year"),
        ("quality", "last_filing_year"),
    ):
        expected.update(
            (name, int(row[year_col]))
            for row in Warehouse(spark, tmp_path).reports.read(name).collect()
        )
    assert {key: row_count for key, (row_count, _) in actual.items()} == +expected

    def read_archive_rows(name):
        paths = tmp_path.glob(f"archives/{name}/*/*/*.parquet")
        return [
            (int(path.parent.name[5:]), row)
            for path in paths
            for row in pq.ParquetFile(path).read().to_pylist()
        ]

    listed_companies = {
        row["line"]["company_id"] for _, row in read_archive_rows("tickers")
    }
    stored = [
        (name, year, row["company_id"])
        for name in ("statements", "shares")
        for year, row in read_archive_rows(name)
    ]
    loaded = Counter(
        (name, year) for name, year, company in stored if company in listed_companies
    )
    assert {
        key: count for key, (_, count) in actual.items() if count
    } == loaded and loaded.total() < len(stored)


@pytest.mark.parametrize("count", [0, -1, 1.5, True])
def test_rejects_invalid_keep_publications(count):
    with pytest.raises(SettingsError, match="keep_publications"):
        Settings(keep_publications=count)
