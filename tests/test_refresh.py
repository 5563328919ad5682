import random
import re
from itertools import groupby

import pytest

from ledgerloom.jobs import refresh
from ledgerloom.jobs.refresh import get_archive_row_store, refresh_archives
from ledgerloom.plans.ingestion.queries import refresh_stale_years
from ledgerloom.settings import DEFAULTS
from ledgerloom.sources.landed import STATEMENTS
from tests import plain_reader
from tests.builders import read_sample_rows, make_statement_archive, table
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    collect_by_key,
    data_dir,
    list_files,
    crash_before_commit,
)


def cleaned_rows(file):
    if file["dataset"] == "statements":
        keys = {
            (row["company_id"], row["account_code"])
            for row in plain_reader.read_statement_lines(file)
            if row["period_order"] == "ÚLTIMO" and "_DVA_" not in row["source_file"]
        }
        return sum(all(key) for key in keys)
    companies = {
        (row["company_id"] or "").strip()
        for row in plain_reader.share_forms(file)
        if (
            not row["has_type_column"]
            or row["capital_type"] in ("Capital Integralizado", "Capital Emitido")
        )
        and re.fullmatch(r"\d{1,9}", row["form_version"] or "0")
        and re.fullmatch(r"[+-]?\d+\.?\d*", row["total_shares"] or "0")
    }
    return len(companies - {""})


def test_sample_refresh_matches_sequential_processing(spark):
    files = [
        f
        for f in read_sample_rows("landed_files", "sf0.01")
        if re.search(r"_20(1\d|2[0-5])\.zip$", f["file_path"])
    ]
    files.sort(key=lambda file: (file["file_path"], file["landed_at"], file["file_id"]))
    expected = []
    for (dataset, path), copies in groupby(
        files, lambda file: (file["dataset"], file["file_path"])
    ):
        stored = None
        row_count = 0
        loaded = 0
        skipped = 0
        failed = 0
        for copy in copies:
            if stored and not (
                copy["modified_at"] and copy["modified_at"] > stored["landed_at"]
            ):
                skipped += 1
            elif cleaned_rows(copy):
                stored = copy
                row_count = cleaned_rows(copy)
                loaded = loaded + 1
            else:
                failed += 1
        expected.append(
            (
                dataset,
                path,
                int(path[-8:-4]),
                stored and stored["file_id"],
                row_count,
                loaded,
                skipped,
                failed,
            )
        )
    assert_same_rows(refresh_stale_years(spark, data_dir("sf0.01")).collect(), expected)


COPIES = [
    make_statement_archive(0, amount=9, company="B", folder="other"),
    make_statement_archive(1, landed_at="2026-01-01") | {"file_bytes": None},
    make_statement_archive(2, amount=2, landed_at="2026-01-02"),
    make_statement_archive(3, amount=3, landed_at="2026-01-03"),
    make_statement_archive(
        4, amount=4, landed_at="2026-01-04", modified_at="2026-01-02"
    ),
    make_statement_archive(
        5, amount=5, landed_at="2026-01-05", modified_at="2026-01-03"
    ),
    make_statement_archive(
        6, amount=6, landed_at="2026-01-06", modified_at="2026-01-04"
    ),
    make_statement_archive(7, landed_at="2026-01-07", modified_at="2026-01-06")
    | {"file_bytes": b"cut off"},
]
EXPECTED_FINAL_STATE = ((5, 2, 3, 2), {"A": 5, "B": 9})


def run_refresh(spark, warehouse, copies, **options):
    """Run a refresh and return the outcome for the path with multiple copies, and the stored amounts by company."""
    summary_df = refresh_archives(
        table(spark, "landed_files", copies), warehouse, **options
    )
    outcomes = collect_by_key(
        summary_df, "file_path", "stored_file_id", "loaded", "skipped", "failed"
    )
    return outcomes[COPIES[1]["file_path"]], collect_by_key(
        get_archive_row_store(warehouse, STATEMENTS).read(), "company_id", "amount"
    )


def test_refresh_is_idempotent_and_force_loads_latest_valid_copy(spark, warehouse):
    assert run_refresh(spark, warehouse, COPIES) == EXPECTED_FINAL_STATE
    files_before = list_files(warehouse.root)
    assert run_refresh(spark, warehouse, COPIES) == EXPECTED_FINAL_STATE
    assert list_files(warehouse.root) == files_before
    assert run_refresh(spark, warehouse, COPIES, force=True) == (
        (6, 5, 0, 2),
        {"A": 6, "B": 9},
    )


def test_incremental_refresh_recovers_from_crash(spark, warehouse):
    assert run_refresh(spark, warehouse, COPIES[:4]) == ((2, 1, 1, 1), {"A": 2, "B": 9})
    with crash_before_commit("ledger"), pytest.raises(SimulatedCrash):
        run_refresh(spark, warehouse, COPIES)
    assert run_refresh(spark, warehouse, COPIES) == EXPECTED_FINAL_STATE


@pytest.fixture
def handled(monkeypatch):
    """Record the IDs of the statement archives opened in each pass, and of those whose lines were ranked."""
    opened_ids = []
    ranked_ids = []
    unpack = refresh.Unpacked
    rank = refresh.winning_lines

    def record_file_ids(calls, df):
        calls.append({row.file_id for row in df.select("file_id").collect()})
        return df

    monkeypatch.setattr(
        refresh,
        "Unpacked",
        lambda files, feed, chosen: unpack(
            files, feed, record_file_ids(opened_ids, chosen)
        ),
    )
    monkeypatch.setattr(
        refresh,
        "winning_lines",
        lambda lines, within: rank(record_file_ids(ranked_ids, lines), within),
    )
    return opened_ids, ranked_ids


def refresh_ledger(spark, warehouse, copies):
    return refresh.FeedRefresh(
        table(spark, "landed_files", copies), warehouse, STATEMENTS, DEFAULTS, False
    ).apply()


def test_skips_opening_redelivered_copies_and_ranks_only_latest_republished_copy(
    spark, warehouse, handled
):
    days = {number: f"2026-01-{number:02d}" for number in range(1, 12)}
    redelivered = [
        make_statement_archive(
            n, folder="same", landed_at=day, modified_at="2025-12-01"
        )
        for n, day in days.items()
    ]
    republished = [
        make_statement_archive(20 + n, folder="changed", landed_at=day, modified_at=day)
        for n, day in days.items()
    ]
    ledger_df = refresh_ledger(spark, warehouse, redelivered + republished)
    assert collect_by_key(ledger_df.groupBy("outcome").count(), "outcome", "count") == {
        "loaded": 12,
        "skipped": 10,
    }
    assert handled == ([{1, *range(21, 32)}], [{1, 31}])


def test_random_histories_match_sequential_processing_in_two_passes_per_run(
    spark, warehouse, handled
):
    rng, copies = random.Random(7), []
    for file_id in range(600):
        day = rng.randint(10, 22)
        modified_at = rng.choice(
            [None, *(f"2026-01-{day - days_ago:02d}" for days_ago in range(6))]
        )
        timestamps = {"landed_at": f"2026-01-{day}", "modified_at": modified_at}
        copy = make_statement_archive(
            file_id, amount=file_id, folder=str(file_id % 60), **timestamps
        )
        copies.append(
            copy | {"file_bytes": b"cut off"} if rng.random() < 0.35 else copy
        )
    copies.sort(key=lambda copy: (copy["landed_at"], copy["file_id"]))
    stored, expected = {}, {}
    for copy in copies:
        last_loaded = stored.get(copy["file_path"])
        if last_loaded and not (
            copy["modified_at"] and copy["modified_at"] > last_loaded["landed_at"]
        ):
            expected[copy["file_id"]] = "skipped"
        elif copy["file_bytes"] == b"cut off":
            expected[copy["file_id"]] = "failed"
        else:
            expected[copy["file_id"]], stored[copy["file_path"]] = "loaded", copy
    refresh_ledger(spark, warehouse, copies[:300])
    assert (
        collect_by_key(refresh_ledger(spark, warehouse, copies), "file_id", "outcome")
        == expected
    )
    amounts = collect_by_key(
        get_archive_row_store(warehouse, STATEMENTS).read(), "file_path", "amount"
    )
    assert amounts == {path: copy["file_id"] for path, copy in stored.items()}
    opened_ids, _ = handled
    assert (
        len(opened_ids) == 4
        and sum(map(len, opened_ids)) == len(set().union(*opened_ids)) < 450
    )
