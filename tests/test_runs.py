"""Test report publishing, pipeline entry points and the CLI."""

import csv
import random
from datetime import date
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest

from ledgerloom import Rules, Settings, SettingsError, cli
from ledgerloom.jobs.merges import upsert_quotes
from ledgerloom.plans import catalogue
from ledgerloom.plans.ingestion.queries import write_year_partitions
from ledgerloom.plans.reports.queries import full_run_from_files, full_run_from_tables
from ledgerloom.rules import STANDARD_CHART
from ledgerloom.session import materialise, get_shared_dir
from ledgerloom.sources.reports import ReportFolder
from tests.builders import (
    append_rows,
    at,
    bar,
    create_data_folder,
    make_landed_file,
    read_sample_rows,
    make_statement_archive,
    table,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    collect_by_key,
    data_dir,
    get_expected_rows,
    list_files,
    make_df,
    crash_before_commit,
)

TICKER_MAP = make_landed_file(
    9, "tickers/x/tickers.csv", b"CNPJ_CIA;TICKER;RAZAO_CVM\nA;AAAAA3;Alfa\n"
)


def published(warehouse, name):
    """Read a published report's CSV files in order and return the rows as dicts."""
    rows = []
    for path in sorted(Path(warehouse.reports.paths()[name]).glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as csv_file:
            rows += csv.DictReader(csv_file, delimiter=";")
    return rows


def test_fields_are_formatted_for_spreadsheets(spark, warehouse):
    values = [
        ("A", " ação ", 1.2e10, date(2020, 1, 2)),
        ("B", 'a;"b"\nc', -0.001, None),
        ("C", "back\\slash\rreturn", 0.125, None),
        ("D", "", None, None),
        ("E", None, 1e40, None),
        ("F", None, 1e13 + 0.125, None),
    ]
    warehouse.reports.publish(
        {
            "snapshot": make_df(
                spark, "ticker string, name string, cap double, day date", values
            )
        }
    )
    assert [list(row.values()) for row in published(warehouse, "snapshot")] == [
        ["A", " ação ", "12000000000.00", "2020-01-02"],
        ["B", 'a;"b"\nc', "0.00", ""],
        ["C", "back\\slash\rreturn", "0.12", ""],
        ["D", "", "", ""],
        ["E", "", "1" + "0" * 40 + ".00", ""],
        ["F", "", "10000000000000.12", ""],
    ]


@pytest.mark.parametrize("decimals", [0, 2, 6])
def test_wide_report_formats_all_values_without_codegen_fallback(
    spark, warehouse, configure, decimals
):
    configure(
        {
            "spark.sql.codegen.fallback": "false",
            "spark.sql.codegen.factoryMode": "CODEGEN_ONLY",
        }
    )
    rng, scale = random.Random(decimals), 10**decimals
    rows = [
        (f"T{n}", *(rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 9) for _ in range(82)))
        for n in range(9)
    ]
    schema = ", ".join(
        ["ticker string", *(f"figure_{number} double" for number in range(82))]
    )
    warehouse.reports.publish(
        {"snapshot": materialise(make_df(spark, schema, rows))}, decimals
    )
    expected = [
        [ticker, *(f"{round(value * scale) / scale:.{decimals}f}" for value in values)]
        for ticker, *values in rows
    ]
    assert [list(row.values()) for row in published(warehouse, "snapshot")] == expected


def test_full_run_succeeds_without_codegen_fallback(spark, warehouse, configure):
    configure({"spark.sql.codegen.fallback": "false"})
    full_run_from_tables(spark, data_dir("sf0.001"), output_dir=warehouse.root)
    assert len(published(warehouse, "panel")[0]) == 83


def test_sort_order_and_positions_are_preserved_across_files(
    spark, warehouse, cluster_plans
):
    tickers = [f"T{n:03d}" for n in range(200)]
    warehouse.reports.publish(
        {
            "snapshot": make_df(
                spark, "ticker string", [(ticker,) for ticker in reversed(tickers)]
            )
        }
    )
    assert len(list(Path(warehouse.reports.paths()["snapshot"]).glob("*.csv"))) > 1
    assert [row["ticker"] for row in published(warehouse, "snapshot")] == tickers
    assert collect_by_key(
        warehouse.reports.read("snapshot"), "position", "ticker"
    ) == dict(enumerate(tickers, 1))


def test_report_over_row_limit_is_split_into_files_with_headers(spark, tmp_path):
    reports = ReportFolder(spark, str(tmp_path), file_rows=4)
    tickers = [f"T{number:02}" for number in range(50)]
    reports.publish(
        {"snapshot": make_df(spark, "ticker string", zip(reversed(tickers)))}
    )
    files = [
        path.read_text().splitlines()
        for path in sorted(Path(reports.paths()["snapshot"]).glob("part-*"))
    ]
    assert all(header == "ticker" and len(rows) <= 4 for header, *rows in files)
    assert [row for _, *rows in files for row in rows] == tickers
    assert collect_by_key(reports.read("snapshot"), "position", "ticker") == dict(
        enumerate(tickers, 1)
    )


def test_rerun_replaces_reports_atomically(spark, warehouse, tmp_path):
    def get_column_counts():
        return {
            name: len(published(warehouse, name)[0])
            for name in warehouse.reports.paths()
        }

    metrics = full_run_from_tables(
        spark, data_dir("sf0.001"), output_dir=warehouse.root
    ).first()
    assert len(published(warehouse, "panel")) == metrics.panel_rows
    (audit,) = get_expected_rows(data_dir("sf0.001"), "panel_audit")
    assert warehouse.reports.summary() == {
        "panel audit": audit,
        "row counts": metrics.asDict(),
    }
    with crash_before_commit("reports"), pytest.raises(SimulatedCrash):
        full_run_from_tables(
            spark, data_dir("sf0.001"), Settings(market=False), warehouse.root
        )
    assert get_column_counts() == {"panel": 83, "snapshot": 26, "quality": 12}
    full_run_from_tables(
        spark, data_dir("sf0.001"), Settings(market=False), warehouse.root
    )
    assert get_column_counts() == {"panel": 73}
    assert len(warehouse.reports.superseded_folders()) == 4
    full_run_from_tables(
        spark, create_data_folder(tmp_path / "empty"), output_dir=warehouse.root
    )
    assert (
        list(warehouse.reports.paths()) == ["panel"]
        and published(warehouse, "panel") == []
    )


@pytest.mark.parametrize("run", [full_run_from_tables, full_run_from_files])
def test_missing_chart_category_fails_before_writing(spark, tmp_path, run):
    settings = Settings(rules=Rules(chart={"BANK": STANDARD_CHART["BANK"]}))
    with pytest.raises(SettingsError, match="INDUSTRIAL, INSURER"):
        run(spark, data_dir("sf0.001"), settings, str(tmp_path))
    assert not list_files(tmp_path)


def test_missing_ticker_map_fails_before_writing(spark, tmp_path):
    folder = create_data_folder(
        tmp_path / "data", landed_files=[make_statement_archive(1)]
    )
    with pytest.raises(FileNotFoundError, match="ticker map"):
        full_run_from_files(spark, folder, output_dir=str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_failed_ticker_map_download_preserves_existing_reports(
    spark, warehouse, tmp_path
):
    folder = create_data_folder(
        tmp_path / "data", landed_files=[make_statement_archive(1), TICKER_MAP]
    )
    full_run_from_files(spark, folder, output_dir=warehouse.root)
    files_before = list_files(warehouse.root)
    for file_id, content in ((10, None), (11, b"<html>Not found</html>")):
        append_rows(
            folder,
            landed_files=[TICKER_MAP | {"file_id": file_id, "file_bytes": content}],
        )
        with pytest.raises(FileNotFoundError, match="no ticker map is readable"):
            full_run_from_files(spark, folder, output_dir=warehouse.root)
    assert (
        list_files(warehouse.root) == files_before
        and len(published(warehouse, "snapshot")) == 1
    )


def test_run_succeeds_without_registry_shares_or_quotes(spark, tmp_path):
    snapshot_df = full_run_from_files(
        spark,
        create_data_folder(
            tmp_path, landed_files=[make_statement_archive(1), TICKER_MAP]
        ),
    )
    assert collect_by_key(
        snapshot_df, "ticker", "category", "price", "eps", "severity"
    ) == {"AAAAA3": ("INDUSTRIAL", None, None, "HIGH")}


def test_run_from_cleaned_tables_does_not_require_raw_filings_forms_or_quotes(
    spark, tmp_path
):
    cleaned_dir = str(tmp_path / "cleaned")
    write_year_partitions(
        spark, data_dir("sf0.001"), Settings(store_buckets=2), cleaned_dir
    )
    lookup_tables = {
        name: read_sample_rows(name)
        for name in ("company_registry", "listings", "account_chart")
    }
    metrics_df = full_run_from_tables(
        spark,
        append_rows(tmp_path / "data", **lookup_tables),
        Settings(cleaned_dir=cleaned_dir),
    )
    assert_matches_sql(metrics_df, data_dir("sf0.001"), "run_metrics")


def test_materialise_checkpoints_to_configured_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    files_before = list_files(checkpoint_dir)
    checkpointed_df = materialise(spark.range(5, numPartitions=3))
    assert (
        sum(
            path.name.startswith("part-")
            for path in list_files(checkpoint_dir) - files_before
        )
        == 3
    )
    assert checkpointed_df.count() == 5


def test_rejects_cluster_without_checkpoint_dir():
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(SettingsError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)


@pytest.mark.parametrize("mode", [[], ["--refresh"]])
def test_cli_publishes_from_landing_folder(spark, warehouse, tmp_path, mode):
    for file in (make_statement_archive(1), TICKER_MAP):
        path = tmp_path / "landing" / file["file_path"]
        path.parent.mkdir(parents=True)
        path.write_bytes(file["file_bytes"])
    command = [
        "from-folder",
        str(tmp_path / "landing"),
        "--out",
        warehouse.root,
        "--as-of",
        "2026-06-30",
        *mode,
    ]
    checkpoint_files_before = list_files(spark.conf.get("spark.checkpoint.dir"))
    assert cli.main(command) == 2
    assert cli.main([*command, "--no-market"]) == 0
    assert list_files(spark.conf.get("spark.checkpoint.dir")) <= checkpoint_files_before
    assert [
        (row["ticker"], row["total_assets"]) for row in published(warehouse, "panel")
    ] == [("AAAAA3", "100.00")]


def test_cli_lists_and_runs_queries(spark, tmp_path, capsys):
    assert cli.main(["list"]) == 0
    assert "valued_panel" in capsys.readouterr().out
    (tmp_path / "settings.toml").write_text("start_year = 2020\nend_year = 2021")
    options = [
        "--data",
        data_dir("sf0.001"),
        "--settings",
        str(tmp_path / "settings.toml"),
    ]
    assert (
        cli.main(["run", "clean_filings", *options, "--save", str(tmp_path / "result")])
        == 0
    )
    assert set(pq.read_table(tmp_path / "result")["year"].to_pylist()) == {2020}


@pytest.mark.parametrize(
    ("arguments", "complaint"),
    [
        (["quality_summary"], "needs --as-of"),
        (["full_run_from_tables", "--as-of", "2026-06-30"], "needs --out"),
        (["backfill_dated_runs", "--out", "x"], "needs --run-dates"),
        (["clean_filings", "--out", "x", "--force"], "no use for --out, --force"),
        (
            ["valued_panel", "--no-market", "--as-of", "2026-06-30"],
            "no use for --no-market, --as-of",
        ),
        (["restatement_history", "--cleaned", "x"], "no use for --cleaned"),
        (["listed_tickers", "--settings", "x"], "no use for --settings"),
        (["yearly_prices", "--quote-batch-size", "5"], "no use for --quote-batch-size"),
    ],
)
def test_cli_rejects_missing_and_unused_options(arguments, complaint, caplog):
    assert cli.main(["run", "--data", "nowhere", *arguments]) == 2
    assert complaint in caplog.text


def test_date_dependent_and_raw_data_queries_accept_settings():
    assert all(
        "settings" in catalogue.get_query_inputs(name)
        for name in catalogue._DATE_DEPENDENT_QUERIES | catalogue._RAW_DATA_QUERIES
    )


def test_cli_compacts_and_reads_upserted_quotes(spark, warehouse, tmp_path, capsys):
    for close, fetched_at in ((1.0, "2026-01-01"), (2.0, "2026-02-01")):
        upsert_quotes(
            warehouse.quotes,
            table(spark, "daily_quotes", [bar(close=close, fetched_at=at(fetched_at))]),
        )
    assert cli.main(["compact", warehouse.root]) == 0
    assert (
        capsys.readouterr().out.split() == warehouse.quotes.superseded_folders() != []
    )
    options = [
        "--data",
        "nowhere",
        "--cleaned",
        warehouse.root,
        "--save",
        str(tmp_path / "prices"),
    ]
    assert cli.main(["run", "yearly_prices", *options]) == 0
    assert pq.read_table(tmp_path / "prices")["year_end_price"].to_pylist() == [2.0]


def test_cli_reads_as_of_date_and_quote_limits_from_settings_file(spark, tmp_path):
    (tmp_path / "settings.toml").write_text(
        "as_of = 2030-01-01\nquote_max_age_days = 30"
    )
    options = [
        "--data",
        data_dir("sf0.001"),
        "--settings",
        str(tmp_path / "settings.toml"),
        "--quote-batch-size",
        "1",
    ]
    assert (
        cli.main(
            ["run", "quote_fetch_plan", *options, "--save", str(tmp_path / "plan")]
        )
        == 0
    )
    batches = pq.read_table(tmp_path / "plan")["batch"].to_pylist()
    assert sorted(batches) == list(
        range(1, len(get_expected_rows(data_dir("sf0.001"), "listed_tickers")) + 1)
    )
