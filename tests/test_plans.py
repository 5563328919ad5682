"""Tests for the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from ledgerloom.plans.catalogue import discover_queries
from ledgerloom.sources.landed import (
    STATEMENTS,
    get_files_to_read,
    get_latest_deliveries,
    read_latest,
)
from ledgerloom.sources.tables import read_table
from tests.builders import create_data_folder, line, listing
from tests.helpers import data_dir


def get_executed_plan(spark, query_name):
    df = discover_queries()[query_name](spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


def get_distinct_shuffles(df):
    """Return the columns of each distinct shuffle. AQE is disabled so exchange reuse is visible before execution."""
    df.sparkSession.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        nodes = [df._jdf.queryExecution().executedPlan()]
        shuffled_columns = []
    finally:
        df.sparkSession.conf.unset("spark.sql.adaptive.enabled")
    for node in nodes:
        nodes.extend(node.children().apply(n) for n in range(node.children().size()))
        if node.nodeName() == "Exchange":
            shuffled_columns.append(list(node.schema().fieldNames()))
    return shuffled_columns


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("clean_filings", 1),
        ("clean_quotes", 1),
        ("yearly_prices", 2),
        ("account_tree_rollup", 3),
        ("comparative_mismatches", 2),
        ("cash_flow_indicators", 4),
        ("beneish_m_score", 4),
        ("dividend_record", 4),
        ("fundamentals_panel", 8),
        ("valued_panel", 13),
    ],
)
def test_shuffle_count_is_within_budget_without_broadcast_joins(
    spark, cluster_plans, name, shuffles
):
    assert (
        len(get_distinct_shuffles(discover_queries()[name](spark, data_dir("sf0.001"))))
        <= shuffles
    )


def test_valuation_scans_each_table_once_and_shuffles_wide_rows_once(
    spark, cluster_plans
):
    df = discover_queries()["valued_panel"](spark, data_dir("sf0.001"))
    assert sum(len(columns) > 20 for columns in get_distinct_shuffles(df)) == 1
    assert df._jdf.queryExecution().executedPlan().toString().count("FileScan") == 5


def test_small_archives_are_read_and_parsed_without_a_shuffle(spark, cluster_plans):
    files_df = read_table(spark, data_dir("sf0.001"), "landed_files")
    unpacked = read_latest(files_df, STATEMENTS)
    selected_df = get_files_to_read(
        files_df, STATEMENTS, get_latest_deliveries(files_df, STATEMENTS)
    )
    assert [
        get_distinct_shuffles(df)
        for df in (selected_df, unpacked.lines(), unpacked.findings())
    ] == [[], [], []]


def test_broadcast_semi_join_filters_unlisted_companies_before_shuffle(spark):
    pre_shuffle_plan = re.split(
        r"WindowGroupLimit \[company_id.*account_code.*Partial",
        get_executed_plan(spark, "valued_panel"),
    )[1]
    assert re.search(
        "BroadcastHashJoin .*LeftSemi", pre_shuffle_plan.split("FileScan")[0]
    )


@pytest.mark.parametrize(
    "name",
    [
        "valued_panel",
        "point_in_time_multiples",
        "split_adjusted_history",
        "evidenced_split_history",
    ],
)
def test_large_plans_scan_filing_lines_once_and_use_only_parallel_jvm_operators(
    spark, cluster_plans, name
):
    plan = get_executed_plan(spark, name)
    assert len(re.findall(r"FileScan parquet \[[^]]*account_code", plan)) == 1
    assert not re.search(
        "Python|InArrow|InPandas|Cartesian|NestedLoop|SinglePartition", plan
    )
    (broadcast_input,) = re.findall(r"BroadcastExchange .*\n(.*)", plan)
    assert re.search(r"LocalTableScan .*charted", broadcast_input)


def test_filing_lines_are_partially_deduplicated_before_shuffle(spark):
    pre_shuffle_plan = get_executed_plan(spark, "clean_filings").split("Exchange ")[1]
    assert re.search("WindowGroupLimit .*Partial", pre_shuffle_plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    scan = get_executed_plan(spark, "clean_filings").split("PushedFilters:")[1]
    assert (
        "EqualTo(period_order,ÚLTIMO)" in scan
        and "source_file," in scan.split("ReadSchema")[0]
    )
    assert "received_at" not in scan


@pytest.mark.parametrize("name", ["labelled_filings", "listed_filing_history"])
def test_skewed_company_triggers_aqe_skew_join(
    spark, cluster_plans, configure, tmp_path, name
):
    size_options = (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    )
    configure({f"spark.sql.adaptive.{option}": "8k" for option in size_options})
    lines = [line(f"9.{n}", n, year=2010 + n % 8) for n in range(5000)] + [
        line(company=str(n)) for n in range(100)
    ]
    folder = create_data_folder(
        tmp_path,
        filing_lines=lines,
        company_registry=[{"company_id": "A"}],
        listings=[listing()],
    )
    df = discover_queries()[name](spark, folder)
    assert len(df.collect()) >= 5000
    assert "skew=true" in df._jdf.queryExecution().executedPlan().toString()
