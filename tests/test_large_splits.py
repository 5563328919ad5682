"""Tests for deduplication when one task scans a whole table, e.g. a single Parquet row group. All data is synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerloom.algorithms import winners
from ledgerloom.operators import filings, shares
from ledgerloom.plans.catalogue import discover_queries
from ledgerloom.plans.dataset import Dataset
from tests.builders import create_data_folder, form, line, listing

SCAN_ROWS = 100
NUM_COMPANIES = 60


@pytest.fixture(autouse=True)
def small_bounds(monkeypatch):
    for name, value in {
        "TASK_BYTES": 0,
        "SCAN_ROWS": SCAN_ROWS,
        "_STREAMED_PARTITIONS": 16,
    }.items():
        monkeypatch.setattr(winners, name, value, raising=False)


@pytest.fixture
def ranked_per_task(monkeypatch):
    """Record the per-partition row counts of the filing lines and share forms passed to `best_per_key`."""
    partition_sizes = []

    def spy_best_per_key(df, key, order):
        partition_sizes.extend(
            size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
        )
        return winners.best_per_key(df, key, order)

    for operator in (filings, shares):
        monkeypatch.setattr(operator, "best_per_key", spy_best_per_key)
    return partition_sizes


@pytest.fixture
def refiled(tmp_path):
    """Create a data folder with three filing versions of each company's assets, revenue and shares."""
    submissions = [
        (str(n), str(version), (n + 1) * version)
        for n in range(NUM_COMPANIES)
        for version in (1, 3, 2)
    ]
    lines = [
        line(code, amount, company_id, filing_version=v)
        for company_id, v, amount in submissions
        for code in ("1", "3.01")
    ]
    forms = [
        form(amount, company_id, form_version=v)
        for company_id, v, amount in submissions
    ]
    listings = [listing(f"T{n}3", str(n)) for n in range(NUM_COMPANIES)]
    return create_data_folder(
        tmp_path, filing_lines=lines, share_forms=forms, listings=listings
    )


@pytest.mark.parametrize(
    "name",
    [
        "fundamentals_panel",
        "altman_z_score",
        "cash_flow_indicators",
        "debt_and_liquidity",
        "profitability_ratios",
        "company_accounts",
        "company_style_clusters",
        "operating_efficiency",
    ],
)
def test_large_row_group_is_repartitioned_before_ranking(
    spark, refiled, ranked_per_task, name
):
    assert len(discover_queries()[name](spark, refiled).collect()) == NUM_COMPANIES
    assert max(ranked_per_task) <= SCAN_ROWS < sum(ranked_per_task)


def test_keeps_latest_version_with_one_shuffle_and_no_map_side_sort(spark, refiled):
    dataset = Dataset(spark, refiled)
    actual = dataset.accounts_with_shares.select(
        "company_id", "total_assets", "revenue", "shares"
    ).collect()
    assert sorted(actual) == sorted(
        (str(n), *[3 * (n + 1)] * 3) for n in range(NUM_COMPANIES)
    )
    for df in (dataset.filings, dataset.shares):
        _, pre_shuffle_plan = (
            df._jdf.queryExecution().executedPlan().toString().split("Exchange ")
        )
        assert not re.search(r"\bSort ", pre_shuffle_plan)


def test_skewed_key_is_ranked_across_multiple_tasks(
    spark, tmp_path, ranked_per_task, monkeypatch
):
    monkeypatch.setattr(winners, "CELL_ROWS", SCAN_ROWS)
    monkeypatch.setattr(winners, "_SAMPLED", 0.5)
    folder = create_data_folder(
        tmp_path, filing_lines=[line(amount=n) for n in range(400)] * 2 + [line("2", 7)]
    )
    assert sorted(
        Dataset(spark, folder).filings.select("account_code", "amount").collect()
    ) == [("1", 399), ("2", 7)]
    assert max(ranked_per_task) <= SCAN_ROWS and sum(ranked_per_task) == 801


@pytest.mark.parametrize("count", [0, SCAN_ROWS])
def test_small_split_is_deduplicated_map_side(spark, tmp_path, ranked_per_task, count):
    folder = create_data_folder(
        tmp_path, filing_lines=[line(str(n % 10), n) for n in range(count)]
    )
    assert Dataset(spark, folder).filings.count() == min(count, 10)
    assert ranked_per_task == ([count] if count else [])
