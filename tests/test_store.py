"""Tests for versioned tables, merges and panel updates: incremental writes, crash recovery and idempotency."""

import pyarrow.parquet as pq
import pytest

from ledgerloom.jobs import merges
from ledgerloom.jobs.compaction import compact_and_summarise, compact_warehouse
from ledgerloom.jobs.panel_updates import StoredPanel
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.plans.dataset import Dataset
from ledgerloom.plans.updates.queries import compact_stores, merge_restated_filings
from ledgerloom.session import materialise
from ledgerloom.sources.commits import CommitLog, ConcurrentWriteError
from ledgerloom.sources.store import VersionedTable
from tests.builders import (
    at,
    bar,
    create_data_folder,
    line,
    listing,
    read_sample_rows,
    table,
)
from tests.helpers import (
    SimulatedCrash,
    assert_matches_sql,
    collect_by_key,
    data_dir,
    list_files,
    make_df,
    crash_before_commit,
)


def rows(spark, *values):
    return make_df(spark, "id string, year int, value int", values)


@pytest.fixture
def store(spark, tmp_path):
    return VersionedTable(spark, str(tmp_path), "id", buckets=4)


def test_unwritten_table_raises_and_empty_table_preserves_columns(spark, store):
    with pytest.raises(FileNotFoundError):
        store.read()
    store.replace(rows(spark))
    assert (store.read().columns, store.read().count()) == (["id", "year", "value"], 0)


def test_read_prunes_partitions_by_year(spark, store):
    store.replace(rows(spark, ("a", 2019, 1), ("a", 2020, 2)))
    assert collect_by_key(store.read(range(2020, 2030)), "year", "value") == {2020: 2}
    assert all("year=2020" in path for path in store.read([2020]).inputFiles())


def count_parquet_rows(files):
    return sum(
        pq.read_metadata(path).num_rows for path in files if path.suffix == ".parquet"
    )


def test_upsert_appends_only_changed_row_using_existing_bucket_layout(
    spark, store, tmp_path
):
    store.replace(
        rows(spark, *((str(n), year, 0) for n in range(40) for year in (2019, 2020)))
    )
    before_df = store.read()
    files_before = list_files(tmp_path)
    VersionedTable(spark, str(tmp_path), "id", buckets=7).upsert(
        rows(spark, ("5", 2020, 1), ("6", 2020, 0)), ["id", "year"]
    )
    assert store.read().selectExpr("count(*)", "sum(value)").first() == (80, 1)
    assert before_df.selectExpr("count(*)", "sum(value)").first() == (80, 0)
    assert (
        files_before < list_files(tmp_path)
        and count_parquet_rows(list_files(tmp_path) - files_before) == 1
    )


def test_small_batch_lookup_uses_predicate_pushdown_without_shuffle(
    spark, store, configure
):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    store.replace(
        rows(spark, *((str(n), year, n) for n in range(40) for year in (2019, 2020)))
    )
    overestimated_df = (
        spark.range(10**7)
        .filter("id = 5")
        .selectExpr("string(id) AS id", "2020 AS year")
    )
    matched_df = store.read_matching(materialise(overestimated_df))
    plan = matched_df._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning" not in plan and "GreaterThanOrEqual(id,5)" in plan
    assert len(matched_df.inputFiles()) == 1 and matched_df.collect() == [
        ("5", 2020, 5)
    ]


def test_rows_can_be_deleted_and_reinserted(spark, store):
    def upsert_and_read(*values):
        store.upsert(
            rows(spark, *values),
            ["id", "year"],
            replacing=rows(spark, *all_rows).drop("value"),
        )
        return collect_by_key(store.read(), "year", "value")

    all_rows = [("a", year, 1) for year in (2019, 2020, 2021)]
    assert upsert_and_read(*all_rows[:2]) == {2019: 1, 2020: 1}
    assert upsert_and_read(("a", 2020, None), ("a", 2021, 3)) == {2020: None, 2021: 3}
    assert upsert_and_read(("a", 2019, 4)) == {2019: 4}
    store.compact()
    assert store.held_rows().collect() == store.read().collect() == [("a", 2019, 4)]


def test_written_between_includes_uncompacted_upserts_and_deletes(spark, store):
    key = ["id", "year"]
    store.replace(rows(spark, ("a", 2019, 0), ("a", 2020, 1), ("b", 2020, 1)))
    store.upsert(rows(spark, ("a", 2020, 2)), key)
    before_df = store.read()
    assert all(df.isEmpty() for df in store.written_between(before_df, before_df, key))
    replaced_keys_df = rows(spark, ("a", 2020, 0), ("b", 2020, 0)).drop("value")
    store.upsert(
        rows(spark, ("a", 2020, None), ("c", 2021, 3)), key, replacing=replaced_keys_df
    )
    old_df, new_df = store.written_between(before_df, store.read(), key)
    assert collect_by_key(old_df, "id", "value") == {"a": 2, "b": 1}
    assert collect_by_key(new_df, "id", "value") == {"a": None, "c": 3}


@pytest.mark.parametrize("stored_lines", [300, 3_000])
def test_merge_writes_only_changed_rows_at_any_table_size_and_is_idempotent(
    spark, warehouse, stored_lines
):
    initial_lines = [line(str(n), 5, company=str(n % 30)) for n in range(stored_lines)]
    batch_df = table(
        spark,
        "filing_lines",
        [line("1", 6, "1"), line("2", 4, "2"), line("3", 5, "3"), line("new", 1, "4")],
    )
    merges.upsert_filings(
        warehouse.filings, table(spark, "filing_lines", initial_lines)
    )
    files_before = list_files(warehouse.root)
    merges.upsert_filings(warehouse.filings, batch_df)
    files_after = list_files(warehouse.root)
    assert count_parquet_rows(files_after - files_before) == 2
    merges.upsert_filings(warehouse.filings, batch_df)
    assert list_files(warehouse.root) == files_after
    assert (
        warehouse.filings.read().selectExpr("sum(amount)").first()[0]
        == 5 * stored_lines + 2
    )


@pytest.mark.parametrize(
    ("cutoff", "start"),
    [
        ("2000-01-01", {}),
        ("2024-01-01", {"a": 1, "b": 5}),
        ("2030-01-01", {"a": 2, "b": 5, "c": None}),
    ],
)
def test_load_in_batches_deduplicates_and_skips_null_arrival_times(
    spark, store, cutoff, start
):
    arrivals = [
        ("a", 1, "2021"),
        ("a", 2, "2024"),
        ("b", 5, "2021"),
        ("b", None, "2024"),
        ("c", None, "2024"),
    ]
    values = [
        (row_id, 2020, value, at(f"{year}-01-01")) for row_id, value, year in arrivals
    ] + [("d", 2020, 9, None)]
    candidates_df = make_df(
        spark, "id string, year int, value int, arrival timestamp_ntz", values * 3_000
    )
    before_df, after_df = merges.load_in_batches(
        store, candidates_df, ["id", "year"], "value DESC", at(cutoff)
    )
    assert collect_by_key(before_df, "id", "value") == start
    assert collect_by_key(after_df, "id", "value") == {"a": 2, "b": 5, "c": None}


def test_second_concurrent_commit_fails(spark, store, monkeypatch):
    store.replace(rows(spark, ("a", 2020, 0)))
    original_commit = CommitLog.commit

    def commit_after_concurrent_write(*args):
        monkeypatch.undo()
        store.upsert(rows(spark, ("b", 2020, 1)), ["id", "year"])
        original_commit(*args)

    monkeypatch.setattr(CommitLog, "commit", commit_after_concurrent_write)
    with pytest.raises(ConcurrentWriteError):
        store.upsert(rows(spark, ("c", 2020, 2)), ["id", "year"])
    assert collect_by_key(store.read(), "id", "value") == {"a": 0, "b": 1}


def test_compaction_recovers_from_crash_and_deletes_only_current_run_files(
    spark, warehouse
):
    def merge(target, amount, version):
        merges.upsert_filings(
            target.filings,
            table(spark, "filing_lines", [line("1", amount, filing_version=version)]),
        )

    merge(Warehouse(spark, warehouse.root), 9, "1")
    previous_run_files = list_files(warehouse.root)
    merge(warehouse, 2, "2")
    with crash_before_commit("filings"), pytest.raises(SimulatedCrash):
        compact_warehouse(warehouse)
    assert collect_by_key(warehouse.filings.read(), "account_code", "amount") == {
        "1": 2
    }
    (stale_path,) = compact_warehouse(warehouse)
    files_after = list_files(warehouse.root)
    assert (
        list_files(stale_path) < previous_run_files < files_after
        and count_parquet_rows(files_after - previous_run_files) == 1
    )
    compact_warehouse(warehouse)
    merge(warehouse, 9, "1")
    assert list_files(warehouse.root) == files_after
    assert collect_by_key(warehouse.filings.read(), "account_code", "amount") == {
        "1": 2
    }


def test_merge_is_atomic_and_idempotent_and_does_not_rewrite_other_years(
    spark, warehouse
):
    store = warehouse.filings
    initial_lines = [
        line("old", 1, year=2019),
        line("kept", 2, doc="DFC_MI"),
        line("refiled", 3),
    ]
    merges.upsert_filings(store, table(spark, "filing_lines", initial_lines))
    files_2019 = store.read([2019]).inputFiles()
    late_lines = [
        line("kept", 9, doc="DFC_MD", filing_version="2"),
        line("refiled", 1, filing_version="2"),
        line("new", 4),
    ]
    with crash_before_commit("filings"), pytest.raises(SimulatedCrash):
        merges.upsert_filings(store, table(spark, "filing_lines", late_lines))
    assert collect_by_key(store.read(), "account_code", "amount") == {
        "old": 1,
        "kept": 2,
        "refiled": 3,
    }
    for _ in range(2):
        merges.upsert_filings(store, table(spark, "filing_lines", late_lines))
        assert collect_by_key(store.read(), "account_code", "amount") == {
            "old": 1,
            "kept": 2,
            "refiled": 1,
            "new": 4,
        }
    assert store.read([2019]).inputFiles() == files_2019


def test_merge_reports_net_changes_with_nulls_and_duplicates(run):
    first_batch, second_batch = (
        {"received_at": at(f"{year}-06-01")} for year in (2024, 2025)
    )
    lines = [
        line("twice", 1),
        line("twice", 2, **first_batch),
        line("twice", 3, **second_batch),
    ]
    lines += [
        line("reworded", None),
        line("reworded", None, account_desc="Ativo", **first_batch),
    ]
    lines += [
        line("filled", None),
        line("filled", 4, **second_batch),
        line("lower", 5),
        line("lower", 4, **first_batch),
    ]
    lines += [
        line("new", amount, year=2021, **batch)
        for amount, batch in ((None, first_batch), (6, second_batch))
    ]
    lines += [line(None, **first_batch), line(company=None, **first_batch)]
    changes_df = run(merge_restated_filings, filing_lines=lines * 2)
    assert collect_by_key(
        changes_df, "account_code", "change_type", "old_amount", "amount"
    ) == {
        "twice": ("UPDATE", 1, 3),
        "filled": ("UPDATE", None, 4),
        "new": ("INSERT", None, 6),
    }


def test_compacted_sample_contains_each_clean_row_once(spark, tmp_path):
    summary_df = compact_stores(spark, data_dir("sf0.01"), output_dir=str(tmp_path))
    assert_matches_sql(
        summary_df.drop("removed_rows"), data_dir("sf0.01"), "store_contents"
    )
    stored_count, removed_count = summary_df.selectExpr(
        "sum(held_rows)", "sum(removed_rows)"
    ).first()
    assert (
        stored_count == count_parquet_rows(list_files(tmp_path)) and removed_count > 0
    )


def test_summary_counts_rows_from_previous_runs_and_omits_undated_quotes(
    spark, tmp_path
):
    def merge(target, *bars):
        merges.upsert_quotes(target.quotes, table(spark, "daily_quotes", bars))

    previous_warehouse, warehouse = (
        Warehouse(spark, str(tmp_path), buckets=4) for _ in range(2)
    )
    merge(previous_warehouse)
    assert compact_and_summarise(previous_warehouse).isEmpty()
    merge(
        previous_warehouse,
        bar("2019-01-02"),
        bar(quote_time=None),
        *(bar(symbol=f"T{n % 8}.SA") for n in range(16)),
    )
    for close in (11.0, 12.0):
        merge(warehouse, bar(close=close, symbol="T0.SA"))
    for _ in range(2):
        count_before = count_parquet_rows(list_files(tmp_path))
        summary = collect_by_key(
            compact_and_summarise(warehouse),
            "year",
            "held_rows",
            "total_size",
            "removed_rows",
        )
        count_after = count_parquet_rows(list_files(tmp_path))
        assert summary == {
            2019: (1, 10, 0),
            2020: (count_after - 2, 82, max(count_before - count_after, 0)),
        }
        assert count_after - 2 > 8


def test_upsert_quotes_handles_out_of_order_batches(spark, warehouse):
    for close, fetch_date in (
        (2.0, "2026-02-01"),
        (1.0, "2026-01-01"),
        (None, "2026-03-01"),
        (2.0, "2026-02-01"),
    ):
        merges.upsert_quotes(
            warehouse.quotes,
            table(spark, "daily_quotes", [bar(close=close, fetched_at=at(fetch_date))]),
        )
        assert collect_by_key(warehouse.quotes.read(), "ticker", "close_price") == {
            "AAAAA3": 2.0
        }


def test_incremental_panel_update_matches_full_rebuild_when_year_is_removed(
    spark, warehouse, tmp_path
):
    restated_lines = [
        line("6.01.01", account_desc="Depreciação", year=2012),
        line(
            "6.01.01",
            account_desc="Outros",
            year=2012,
            filing_version="2",
            received_at=at("2025-01-01"),
        ),
    ]
    tables = {
        name: read_sample_rows(name)
        for name in ("filing_lines", "share_forms", "company_registry", "listings")
    }
    tables["filing_lines"] += restated_lines
    tables["listings"].append(listing())
    data = Dataset(spark, create_data_folder(tmp_path / "data", **tables))
    lines_df = data.table("filing_lines")
    panel = StoredPanel(
        warehouse, data.shares, data.sectors, data.tickers, data.settings
    )
    panel.build(lines_df.filter("received_at < '2020-01-01'"))
    assert warehouse.panel.read().filter("company_id = 'A'").count() == 1
    for _ in range(2):
        panel.update(lines_df, lines_df.filter("received_at >= '2020-01-01'"))
        assert_matches_sql(warehouse.panel.read(), data.data_dir, "fundamentals_panel")
