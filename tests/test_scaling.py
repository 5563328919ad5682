"""Tests for how shuffle volume, scan volume and task size scale with input size."""

import re
import uuid
from datetime import date, datetime

import pytest

from ledgerloom import session
from ledgerloom.algorithms import winners
from ledgerloom.algorithms.joins import estimate_size_bytes
from ledgerloom.jobs import backfill
from ledgerloom.jobs.compaction import compact_and_summarise
from ledgerloom.jobs.merges import diff_filings, load_in_batches, upsert_filings
from ledgerloom.operators.quotes import get_latest_closes_from_bars
from ledgerloom.plans.catalogue import discover_queries
from ledgerloom.plans.dataset import Dataset
from ledgerloom.rules import BANK, Rules, TextRule
from ledgerloom.settings import Settings
from ledgerloom.sources import store as stores
from ledgerloom.sources.tables import read_table
from tests.builders import bar, create_data_folder, line, listing, table
from tests.helpers import collect_by_key, data_dir

SMALL_TASK_BYTES = 32 << 10


def collect_stage_metrics(spark, action):
    """Run the action and return the metrics for each stage of its Spark jobs."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return [
        status_store.lastStageAttempt(stage)
        for stage in stage_ids
        if tracker.getStageInfo(stage)
    ]


def count_shuffled_rows(spark, action):
    """Run the action and return the number of shuffle records it writes."""
    return sum(
        stage.shuffleWriteRecords() for stage in collect_stage_metrics(spark, action)
    )


def count_scanned_rows(spark, action):
    """Run the action and return the number of rows it reads from Parquet files."""
    return sum(stage.inputRecords() for stage in collect_stage_metrics(spark, action))


def figures(spark, count, version):
    return spark.range(count).selectExpr(
        "id", "int(2020 + id % 2) AS year", f"{version} AS version"
    )


def test_stored_rows_are_shuffled_once_from_initial_load_to_compaction(
    spark, warehouse, cluster_plans, monkeypatch
):
    monkeypatch.setattr(stores, "SMALL_FOLD_BYTES", 0)
    store = warehouse.table("figures", "id")
    key = ["id", "year"]
    order = "version DESC"
    assert (
        count_shuffled_rows(
            spark,
            lambda: store.replace_with_best(figures(spark, 20_000, 1), key, order),
        )
        < 21_000
    )
    for count, version in [(100, 3), (200, 2), (300, 0)]:
        assert (
            count_shuffled_rows(
                spark,
                lambda: store.keep_best(figures(spark, count, version), key, order),
            )
            < 3_000
        )
    expected = [
        (n, 2020 + n % 2, 3 if n < 100 else 2 if n < 200 else 1) for n in range(20_000)
    ]
    assert sorted(store.read().collect()) == expected
    assert 0 < count_shuffled_rows(spark, store.compact) < 3_000
    assert sorted(store.held_rows().collect()) == expected


def test_compact_and_summarise_scans_unchanged_year_once(spark, warehouse):
    initial_lines = [*(line(str(n), 1, year=2019) for n in range(1_000)), line("1", 1)]
    for batch in (initial_lines, [line("1", 2, filing_version="2")]):
        upsert_filings(warehouse.filings, table(spark, "filing_lines", batch))
    actual = []
    assert (
        1_000
        < count_scanned_rows(
            spark, lambda: actual.extend(compact_and_summarise(warehouse).collect())
        )
        < 1_100
    )
    assert sorted(actual) == [
        ("filings", 2019, 1_000, 1, 1_000, 0),
        ("filings", 2020, 1, 1, 2, 1),
    ]


def test_deduplication_splits_large_partitions_and_preaggregates_skewed_keys(
    spark, cluster_plans, monkeypatch
):
    monkeypatch.setattr(winners, "CELL_ROWS", 10_000)
    skewed_df = spark.range(100_000).selectExpr(
        "0L AS id", "2020 AS year", "int(id) AS version"
    )
    deduped_df = winners.best_per_key_clustered(
        figures(spark, 100_000, 1).union(skewed_df),
        ["id", "year"],
        "version DESC",
        ["year"],
    )
    task_sums_df = (
        deduped_df.selectExpr("spark_partition_id() AS task", "version")
        .groupBy("task")
        .agg({"version": "sum"})
    )
    assert count_shuffled_rows(spark, task_sums_df.collect) < 201_000
    assert (
        len(sums := [total for _, total in task_sums_df.collect()]) > 2
        and sum(sums) == 99_999 + 99_999
    )
    assert "Partial" in deduped_df._jdf.queryExecution().executedPlan().toString()


def test_load_in_batches_scans_input_at_most_twice(spark, warehouse):
    # Every file contains late-arriving rows, which prevents file skipping. They use a separate year, so no stored rows are read.
    df = spark.range(20_000).selectExpr(
        "id", "IF(id % 500 = 0, 2025, 2020) AS year", "1 AS version"
    )
    source_df = session.written(
        df.selectExpr("*", "make_timestamp_ntz(year, 6, 1, 0, 0, 0) AS arrival"),
        "arrivals",
    )
    store = warehouse.table("figures", "id")
    key = ["id", "year"]
    cutoff = datetime(2024, 1, 1)
    assert (
        count_scanned_rows(
            spark,
            lambda: load_in_batches(store, source_df, key, "version DESC", cutoff),
        )
        < 41_000
    )
    assert store.read().count() == 20_000


def test_sample_from_separate_scan_detects_skewed_key(spark, monkeypatch):
    monkeypatch.setattr(winners, "CELL_ROWS", 10_000)
    skewed_df = spark.range(100_000).selectExpr(
        "0L AS id", "2020 AS year", "int(id) AS version"
    )
    sample_df = winners.sample_unless(skewed_df, "version < 500")
    assert sample_df.filter("version < 500").count() == 500 and sample_df.count() < 700
    dedup_args = (
        skewed_df.filter("version >= 500"),
        ["id", "year"],
        "version DESC",
        ["year"],
    )
    deduped_df = winners.best_per_key_clustered(
        *dedup_args, sample=sample_df.filter("version >= 500")
    )
    assert deduped_df.collect() == [(2020, 0, 99_999)]
    assert "Partial" in deduped_df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def small_tasks(spark, monkeypatch):
    """Lower TASK_BYTES and yield an isolated session that defaults to one scan task and two shuffle partitions."""
    monkeypatch.setattr(session, "TASK_BYTES", SMALL_TASK_BYTES, raising=False)
    isolated_spark = spark.newSession()
    isolated_spark.conf.set("spark.sql.files.minPartitionNum", 1)
    isolated_spark.conf.set("spark.sql.shuffle.partitions", 2)
    yield isolated_spark
    spark._jvm.SparkSession.setActiveSession(spark._jsparkSession)


def test_shuffle_partitions_scale_with_input_size(small_tasks):
    def count_partitions(scale_factor):
        plan = (
            Dataset(small_tasks, data_dir(scale_factor))
            .filings._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
        return int(re.search(r"Exchange hashpartitioning\(.*, (\d+)\)", plan)[1])

    assert 4 * count_partitions("sf0.001") < count_partitions("sf0.01")


def test_diff_filings_does_not_broadcast_initial_snapshot(spark, warehouse):
    warehouse.filings.replace(Dataset(spark, data_dir("sf0.001")).filings)
    changes_df = diff_filings(warehouse.filings.read(), warehouse.filings.read())
    assert "Broadcast" not in changes_df._jdf.queryExecution().executedPlan().toString()
    assert changes_df.isEmpty()


def test_diff_prunes_unchanged_years_and_does_not_shuffle_unchanged_lines(
    spark, tmp_path
):
    lines = [line(str(n), 1, year=year) for n in range(1_000) for year in (2019, 2020)]
    lines.append(line("7", 2, filing_version="2", received_at=datetime(2025, 1, 1)))
    changes_df = discover_queries()["merge_restated_filings"](
        spark, create_data_folder(tmp_path, filing_lines=lines)
    )
    actual = []
    stages = collect_stage_metrics(spark, lambda: actual.extend(changes_df.collect()))
    assert actual == [("A", 2020, "7", "UPDATE", 1, 2, 2, "con")]
    assert sum(stage.inputRecords() for stage in stages) < 1_100
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 100


def test_user_configured_partition_size_is_preserved(small_tasks):
    small_tasks.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert (
        Dataset(small_tasks, data_dir("sf0.01"))
        .table("filing_lines")
        .rdd.getNumPartitions()
        == 1
    )


@pytest.mark.parametrize(
    "name",
    [
        "merge_restated_filings",
        "growth_rates",
        "incremental_panel_update",
        "altman_z_score",
        "cash_flow_indicators",
        "debt_and_liquidity",
        "profitability_ratios",
        "balance_sheet_check",
        "category_imputation",
        "company_accounts",
        "company_style_clusters",
        "operating_efficiency",
        "write_year_partitions",
    ],
)
def test_filing_lines_scan_partition_size_is_bounded(small_tasks, name):
    discover_queries()[name](small_tasks, data_dir("sf0.001"))
    lines_df = read_table(small_tasks, data_dir("sf0.001"), "filing_lines")
    assert (
        lines_df.rdd.getNumPartitions()
        >= estimate_size_bytes(lines_df) / SMALL_TASK_BYTES
        > 1
    )


def test_comparative_mismatches_prunes_description_column(spark):
    mismatches_df = discover_queries()["comparative_mismatches"](
        spark, data_dir("sf0.001")
    )
    (scanned_columns,) = re.findall(
        r"FileScan parquet \[([^]]*)",
        mismatches_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert "amount" in scanned_columns and "account_desc" not in scanned_columns


@pytest.mark.parametrize(
    ("keys", "rivals", "most_shuffled"), [(1_000, 12, 12_100), (1, 300_000, 1_000)]
)
def test_validity_intervals_shuffle_at_most_once_and_preaggregate_skewed_keys(
    spark, keys, rivals, most_shuffled
):
    df = spark.range(keys * rivals).selectExpr(
        f"id DIV {rivals} AS k", "id % 3 AS known_on", f"id % {rivals} AS v"
    )
    actual = []
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: actual.extend(
            winners.build_validity_intervals(df, ["k"], "v DESC").collect()
        ),
    )
    intervals = [(0, rivals - 3, 1), (1, rivals - 2, 2), (2, rivals - 1, None)]
    assert sorted(actual) == [
        (k, *interval) for k in range(keys) for interval in intervals
    ]
    assert shuffled_rows < most_shuffled


def test_lines_are_expanded_per_run_date_after_last_shuffle(spark):
    data = Dataset(spark, data_dir("sf0.001"))
    raw_tables = map(data.table, ("filing_lines", "share_forms", "daily_quotes"))
    inputs = backfill.BackfillInputs(*raw_tables, data.sectors, data.tickers)

    def measure_shuffle(num_runs):
        dates = [date(2026, month, 1) for month in range(1, num_runs + 1)]
        return count_shuffled_rows(
            spark,
            backfill._compute_company_figures(
                inputs, dates, data.charted_settings
            ).collect,
        )

    assert measure_shuffle(12) < 1.5 * measure_shuffle(1)


def compute_point_in_time_metrics(spark, folder, *years):
    data = Dataset(spark, folder)
    raw_tables = map(data.table, ("filing_lines", "share_forms", "daily_quotes"))
    inputs = backfill.BackfillInputs(*raw_tables, data.sectors, data.tickers)
    return backfill._compute_company_figures(
        inputs, [date(year, 6, 30) for year in years], data.charted_settings
    )


def test_backfill_shuffles_large_account_tree_once_and_skips_unmapped_lines(
    spark, tmp_path, cluster_plans
):
    lines = [
        line(code, 1, str(n))
        for n in range(500)
        for code in ("1", "3.01", "9.1", "9.2")
    ]
    lines += [
        line(f"6.01.{n}", 1, "0", account_desc="Depreciação") for n in range(1_000)
    ]
    metrics_df = compute_point_in_time_metrics(
        spark, create_data_folder(tmp_path, filing_lines=lines), 2021
    )
    actual = []
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(metrics_df.collect()))
        < 3 * 1_000 + 1_000 + 100
    )
    assert sorted((row.revenue, row.ebitda) for row in actual) == [(1, 0)] * 499 + [
        (1, 1_000)
    ]


def test_backfill_applies_description_changes_with_nulls_and_duplicates(
    spark, tmp_path, cluster_plans
):
    restatement = {
        "filing_version": "2",
        "received_at": datetime(2022, 1, 1),
        "account_desc": None,
    }
    ebit_description = "Resultado antes das receitas"
    lines = [
        line("9", 5, company, account_desc=ebit_description)
        for company in (" insurer ", "other", None)
    ]
    lines += [
        line("9", 5, "insurer", **restatement),
        line(None),
        line("3.01", None),
        line("3.01", 7, **restatement),
    ]
    lines += [
        line("6.01.1", 3, account_desc=description)
        for description in ("Depreciação", "Outros", None)
    ]
    lines.append(line("6.01.1", 3, **restatement))
    registry = [
        {"company_id": company, "sector": "Seguros"}
        for company in ("insurer", "insurer", None)
    ]
    metrics_df = compute_point_in_time_metrics(
        spark,
        create_data_folder(tmp_path, filing_lines=lines * 2, company_registry=registry),
        2021,
        2022,
    )
    actual = metrics_df.selectExpr(
        "company_id", "year(run_date)", "revenue", "IF(company_id = 'A', ebitda, 0)"
    ).collect()
    assert sorted(actual) == [
        ("A", 2021, 0, 3),
        ("A", 2022, 7, 0),
        ("insurer", 2021, 0, 0),
    ]


def test_backfill_aggregates_replicated_yearly_quotes_before_shuffle(
    spark, cluster_plans
):
    years = range(2010, 2020)
    dates = [date(2026, month, 1) for month in range(1, 13)]
    bars_df = table(
        spark,
        "daily_quotes",
        [bar(f"{year}-01-02", year, f"T{n}.SA") for year in years for n in range(10)],
    )
    yearly_df = session.materialise(backfill._aggregate_yearly_quotes(bars_df, dates))
    actual = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(
                get_latest_closes_from_bars(yearly_df, ["run_date"]).collect()
            ),
        )
        <= 120
    )
    assert [row.price for row in actual] == [2019] * 120


def test_skewed_key_group_is_preaggregated_when_no_single_key_is_skewed(spark):
    df = spark.range(300_000).selectExpr(
        "0 AS owner", "id % 30 AS k", "0 AS known_on", "id AS v"
    )
    intervals_df = winners.build_validity_intervals(
        df, ["owner", "k"], "v", bundle=["owner"]
    )
    actual = []
    assert (
        count_shuffled_rows(spark, lambda: actual.extend(intervals_df.collect()))
        < 3_000
    )
    assert sorted(row.v for row in actual) == list(range(30))


@pytest.mark.parametrize(
    "name",
    [
        "growth_rates",
        "fundamentals_panel",
        "incremental_panel_update",
    ],
)
def test_unmapped_lines_are_not_shuffled(spark, tmp_path, name):
    lines = [
        line(code, year=year)
        for year in (2020, 2024)
        for code in ("3.01", *(f"9.{n}" for n in range(1_000)))
    ]
    folder = create_data_folder(tmp_path, filing_lines=lines, listings=[listing()])
    actual = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: actual.extend(discover_queries()[name](spark, folder).collect()),
        )
        < 200
    )
    assert ("A", 2024) in {(row.company_id, row.year) for row in actual}


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_category_specific_rule_considers_all_codes_and_duplicate_lines(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    bank_rule = TextRule("ebit", (("LUCRO",),), categories=(BANK,))
    general_rule = TextRule("opex", (("CUSTO",),), code_prefix="8.")
    lines = [
        line("9", 5, company, account_desc="Lucro")
        for company in (" bank ", "outranked", "unregistered")
    ]
    lines += [
        line("9", 6, "outranked"),
        line("8.1", 7, "unregistered", account_desc="Custo"),
    ]
    registry = [
        {"company_id": company, "sector": "Bancos"}
        for company in ("bank", "bank", "outranked")
    ]
    folder = create_data_folder(tmp_path, filing_lines=lines, company_registry=registry)
    accounts_df = Dataset(
        spark, folder, Settings(rules=Rules(text_rules=(bank_rule, general_rule)))
    ).accounts
    assert collect_by_key(accounts_df, "company_id", "ebit", "opex") == {
        "bank": (5, 0),
        "unregistered": (0, 7),
    }
