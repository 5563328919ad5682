"""Tests for scheduled refresh-and-publish runs and historical backfills."""

from datetime import date

import pytest

from ledgerloom import Settings, SettingsError
from ledgerloom.jobs import runs
from ledgerloom.jobs.backfill import get_dated_report_store
from ledgerloom.jobs.ingest import MissingTickerMapError
from ledgerloom.plans.dataset import Dataset
from ledgerloom.plans.reports.queries import backfill_dated_runs, refresh_and_publish
from tests.builders import (
    SHARE_HEADER,
    STATEMENT_HEADER,
    at,
    bar,
    create_data_folder,
    make_landed_file,
    line,
    listing,
    make_statement_archive,
    table,
    make_zip,
)
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    list_files,
    crash_before_commit,
)
from tests.roughen import generate_dirty_tables

MAP_HEADER = b"CNPJ_CIA;TICKER;RAZAO_CVM\n"
LATER_TIMESTAMPS = {"landed_at": "2026-05-01", "modified_at": "2026-04-20"}
TODAY = date(2026, 6, 30)


def make_income_archive(
    file_id, revenue, year=2020, version=1, folder="x", **timestamps
):
    csv_text = f"{STATEMENT_HEADER}\nA;{version};ÚLTIMO;3.01;x;{revenue};\n"
    content = make_zip({f"dfp_cia_aberta_DRE_con_{year}.csv": csv_text})
    return make_landed_file(
        file_id, f"statements/{folder}/dfp_cia_aberta_{year}.zip", content, **timestamps
    )


def make_share_archive(file_id, version, total_shares, folder):
    content = make_zip(
        {
            "fre_cia_aberta_capital_social_2020.csv": f"{SHARE_HEADER}\nA;{version};Capital Emitido;{total_shares}"
        }
    )
    return make_landed_file(
        file_id, f"shares/{folder}/fre_cia_aberta_2020.zip", content
    )


def test_refresh_ignores_failed_and_skipped_files_and_deduplicates_across_folders(
    spark, warehouse, tmp_path
):
    files = [
        make_landed_file(1, "tickers/x/tickers.csv", MAP_HEADER + b"A;AAAAA3;Alfa\n"),
        make_landed_file(2, "tickers/x/tickers.csv", MAP_HEADER, **LATER_TIMESTAMPS),
        make_landed_file(
            3, "registry/x/registry.csv", b"CNPJ_CIA;SETOR_ATIV\nA;Bancos\n"
        ),
        make_landed_file(4, "registry/x/registry.csv", None, **LATER_TIMESTAMPS),
        make_income_archive(5, 18, 2018),
        make_income_archive(6, 99, 2018, **LATER_TIMESTAMPS)
        | {"file_bytes": b"cut off"},
        make_income_archive(7, 19, 2019),
        make_income_archive(8, 99, 2019, landed_at="2026-05-01"),
        make_income_archive(9, 20, version=2),
        make_income_archive(10, 99, folder="y"),
        make_income_archive(11, 2, version=3, folder="y", **LATER_TIMESTAMPS),
        make_income_archive(12, 21, 2021, **LATER_TIMESTAMPS),
        make_share_archive(13, 2, 10, "x"),
        make_share_archive(14, 1, 99, "y"),
    ]
    response = {
        "request_id": 1,
        "quote_time": at("2020-12-30"),
        "fetched_at": at("2026-05-01"),
    }
    quotes = [response | {"bars": [{"symbol": "AAAAA3.SA", "close_price": 3.0}]}]
    folder = create_data_folder(
        tmp_path / "data", landed_files=files, quote_responses=quotes
    )
    result_df = refresh_and_publish(spark, folder, output_dir=warehouse.root)
    assert collect_by_key(
        result_df,
        "year",
        "old_revenue",
        "revenue",
        "market_cap",
        "category",
        "price",
        "flags",
    ) == {
        2018: (18, 18, None, "BANK", 3, "LIKELY_DELISTED"),
        2019: (19, 19, None, "BANK", 3, "LIKELY_DELISTED"),
        2020: (20, 2, 30, "BANK", 3, "LIKELY_DELISTED"),
        2021: (None, 21, None, "BANK", 3, "LIKELY_DELISTED"),
    }
    assert collect_by_key(
        warehouse.rejects("failed_copies").read(), "file_id", "kept_file_id"
    ) == {2: 1, 4: 3, 6: 5}
    assert list(warehouse.reports.paths()) == ["panel", "snapshot", "quality"]


def test_scheduled_run_requires_ticker_map_and_tolerates_crash_and_source_file_loss(
    spark, warehouse
):
    def refresh_and_read_assets(files):
        runs.refresh_and_publish(
            table(spark, "landed_files", files),
            None,
            warehouse,
            TODAY,
            Settings(market=False),
        )
        return read_published_assets()

    def read_published_assets():
        return collect_by_key(warehouse.reports.read("panel"), "ticker", "total_assets")

    files = [
        make_statement_archive(1),
        make_landed_file(2, "tickers/x/tickers.csv", MAP_HEADER),
    ]
    with pytest.raises(MissingTickerMapError):
        refresh_and_read_assets(files)
    assert not list_files(warehouse.root)
    files.append(
        make_landed_file(3, "tickers/x/tickers.csv", MAP_HEADER + b"A;X3;Alfa\n")
    )
    assert refresh_and_read_assets(files) == {"X3": "100.00"}
    files.append(make_statement_archive(4, amount=7, **LATER_TIMESTAMPS))
    with crash_before_commit("reports"), pytest.raises(SimulatedCrash):
        refresh_and_read_assets(files)
    assert read_published_assets() == {"X3": "100.00"}
    archive_files = list_files(f"{warehouse.root}/archives")
    assert refresh_and_read_assets(files) == {"X3": "7.00"}
    assert list_files(f"{warehouse.root}/archives") == archive_files
    overwritten_files = [
        make_landed_file(
            10 + n, files[n]["file_path"], None, "2026-06-01", "2026-05-30"
        )
        for n in (0, 1)
    ]
    assert refresh_and_read_assets(overwritten_files) == {"X3": "7.00"}


def test_backfill_matches_point_in_time_run_for_each_date(spark, warehouse, tmp_path):
    tables = generate_dirty_tables()
    dates = [date(2014, 3, 20), date(2021, 6, 30), TODAY]
    arrival_columns = {
        "filing_lines": "received_at",
        "share_forms": "received_at",
        "daily_quotes": "fetched_at",
    }
    backfill_dated_runs(
        spark,
        create_data_folder(tmp_path / "all", **tables),
        output_dir=warehouse.root,
        run_dates=dates,
    )
    for run_date in dates:
        as_of_tables = {
            name: [row for row in tables[name] if row[column].date() <= run_date]
            for name, column in arrival_columns.items()
        }
        data = Dataset(
            spark,
            create_data_folder(tmp_path / str(run_date), **tables | as_of_tables),
            Settings(as_of=run_date),
        )
        for name, expected_df in (
            ("snapshot", data.snapshot()),
            ("quality", data.quality_report()),
        ):
            stored_df = (
                get_dated_report_store(warehouse, name)
                .read([run_date.year])
                .drop("run_date")
            )
            assert stored_df.dtypes == expected_df.dtypes and not stored_df.isEmpty()
            assert_same_rows(stored_df.collect(), expected_df.collect())


def test_backfill_tracks_flag_changes_and_rerun_overwrites_only_its_date(
    spark, warehouse, tmp_path
):
    def run_backfill(folder, *years):
        dates = [date(year, 6, 30) for year in years]
        return backfill_dated_runs(
            spark, folder, output_dir=warehouse.root, run_dates=dates
        )

    quotes = [
        bar("2020-01-02", 1.0, fetched_at=at("2021-06-30T23:59")),
        bar("2021-01-04", fetched_at=at("2021-07-01")),
    ]
    lines = [line(year=year) for year in (2018, 2019, 2020)]
    folder = create_data_folder(
        tmp_path / "first",
        filing_lines=lines,
        listings=[listing()],
        daily_quotes=quotes,
    )
    history_df = run_backfill(folder, 2018, 2019, 2021, 2022).selectExpr(
        "*", "year(run_date) AS run"
    )
    assert collect_by_key(
        history_df, "run", "fiscal_year", "quote_date", "raised", "cleared"
    ) == {
        2019: (2018, date(2019, 6, 30), ["NO_YAHOO_HISTORY", "RECENT_LISTING"], []),
        2021: (2020, date(2020, 1, 2), [], ["NO_YAHOO_HISTORY", "RECENT_LISTING"]),
        2022: (2020, date(2021, 1, 4), ["LIKELY_DELISTED"], []),
    }
    new_ticker_folder = create_data_folder(
        tmp_path / "second", filing_lines=lines, listings=[listing("NEW3")]
    )
    with crash_before_commit("history/quality"), pytest.raises(SimulatedCrash):
        run_backfill(new_ticker_folder, 2021)
    run_backfill(new_ticker_folder, 2021)
    for name in ("snapshot", "quality"):
        stored_df = (
            get_dated_report_store(warehouse, name)
            .read()
            .selectExpr("year(run_date) AS run", "ticker")
        )
        assert collect_by_key(stored_df, "run", "ticker") == {
            2019: "AAAAA3",
            2021: "NEW3",
            2022: "AAAAA3",
        }
    with pytest.raises(SettingsError, match="run date"):
        run_backfill(folder)
