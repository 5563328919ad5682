"""Streaming results must match batch results when input arrives out of order and the query restarts between batches."""

from dataclasses import replace

import pytest
from pyspark.errors import StreamingQueryException

from ledgerloom.plans.streams import queries
from ledgerloom.sources.tables import stream_table
from ledgerloom.streaming.quotes import live_trading_periods, live_yearly_prices
from tests.builders import append_rows, bar, create_data_folder, form, line, listing
from tests.helpers import (
    assert_matches_sql,
    collect_by_key,
    list_files,
    crash_before_commit,
)
from tests.roughen import generate_dirty_tables


@pytest.mark.parametrize(
    ("query", "feeds", "result_table"),
    [
        (queries.stream_company_accounts, ["filing_lines"], "accounts"),
        (queries.stream_filing_arrivals, ["filing_lines"], "arrivals"),
        (
            queries.stream_company_year_readiness,
            ["filing_lines", "share_forms"],
            "readiness",
        ),
        (queries.stream_yearly_prices, ["daily_quotes"], "yearly_prices"),
        (queries.stream_current_multiples, ["daily_quotes"], "snapshot"),
        (queries.stream_trading_spells, ["daily_quotes"], "trading_spells"),
    ],
)
def test_stream_matches_batch_result_before_and_after_restart(
    spark, tmp_path, query, feeds, result_table
):
    tables = generate_dirty_tables()
    output_dir = str(tmp_path / "out")
    data_dir = create_data_folder(
        tmp_path / "data", **tables | {name: tables[name][::2] for name in feeds}
    )
    assert_matches_sql(
        query(spark, data_dir, output_dir=output_dir), data_dir, query.__name__
    )
    append_rows(data_dir, **{name: tables[name][1::2] for name in feeds})
    with crash_before_commit(result_table), pytest.raises(StreamingQueryException):
        query(spark, data_dir, output_dir=output_dir)
    assert_matches_sql(
        query(spark, data_dir, output_dir=output_dir), data_dir, query.__name__
    )


def test_company_year_is_deleted_when_its_only_mapped_line_is_superseded(
    spark, tmp_path
):
    data_dir = create_data_folder(
        tmp_path / "data", filing_lines=[line("6.01.01", account_desc="Depreciação")]
    )
    assert (
        queries.stream_company_accounts(
            spark, data_dir, output_dir=str(tmp_path / "out")
        ).count()
        == 1
    )
    append_rows(
        data_dir,
        filing_lines=[line("6.01.01", account_desc="Outros", filing_version="2")],
    )
    assert (
        queries.stream_company_accounts(
            spark, data_dir, output_dir=str(tmp_path / "out")
        ).count()
        == 0
    )


def test_batches_leak_no_checkpoints_and_duplicate_rows_write_no_data(spark, tmp_path):
    initial_checkpoints = list_files(spark.conf.get("spark.checkpoint.dir"))
    data_dir = create_data_folder(tmp_path / "data", daily_quotes=[bar()])
    output_dir = tmp_path / "out"
    queries.stream_yearly_prices(spark, data_dir, output_dir=str(output_dir))
    initial_files = list_files(output_dir / "live")
    append_rows(data_dir, daily_quotes=[bar()])
    assert (
        queries.stream_yearly_prices(
            spark, data_dir, output_dir=str(output_dir)
        ).count()
        == 1
    )
    assert list_files(output_dir / "live") == initial_files
    assert list_files(spark.conf.get("spark.checkpoint.dir")) <= initial_checkpoints


def test_stream_compacts_changes_without_breaking_open_readers(
    spark, warehouse, tmp_path
):
    data_dir = append_rows(tmp_path / "data", daily_quotes=[bar("2021-03-01")])
    prices = replace(
        live_yearly_prices(stream_table(spark, data_dir, "daily_quotes"), warehouse),
        compact_every=2,
    )
    previous_df = prices.catch_up()
    stored_row_counts = []
    for day in range(2, 7):
        append_rows(data_dir, daily_quotes=[bar(f"2021-03-0{day}")])
        current_df = prices.catch_up()
        assert collect_by_key(previous_df, "ticker", "sessions") == {"AAAAA3": day - 1}
        assert collect_by_key(current_df, "ticker", "sessions") == {"AAAAA3": day}
        previous_df = current_df
        stored_row_counts.append(prices.result.held_rows().count())
    assert stored_row_counts == [3, 4, 4, 5, 4]
    assert [
        len(table.read().inputFiles()) for table in (*prices.state, prices.result)
    ] == [1, 1]


def test_new_price_updates_market_cap_of_other_share_class(spark, tmp_path):
    data_dir = create_data_folder(
        tmp_path / "data",
        filing_lines=[line()],
        share_forms=[form(11, common_shares="10", preferred_shares="1")],
        listings=[listing("X3"), listing("X4")],
    )

    def ingest_and_get_market_caps(*bars):
        append_rows(data_dir, daily_quotes=bars)
        snapshot_df = queries.stream_current_multiples(
            spark, data_dir, output_dir=str(tmp_path / "out")
        )
        return collect_by_key(snapshot_df, "ticker", "market_cap")

    assert ingest_and_get_market_caps(bar("2021-06-01", 2.0, "X4.SA")) == {"X4": 2}
    assert ingest_and_get_market_caps(
        bar("2021-06-01", 3.0, "X3.SA"), bar("2021-01-04", 9.0, "X4.SA")
    ) == {"X3": 32, "X4": 32}


def test_late_quote_merges_two_trading_periods_in_running_stream(
    spark, warehouse, tmp_path
):
    data_dir = append_rows(
        tmp_path / "data", daily_quotes=[bar("2021-01-01"), bar("2021-03-02")]
    )
    trading_periods = live_trading_periods(
        stream_table(spark, data_dir, "daily_quotes"), warehouse
    )
    streaming_query = trading_periods.follow("100 milliseconds")
    try:
        streaming_query.processAllAvailable()
        assert trading_periods.result.read().count() == 2
        append_rows(data_dir, daily_quotes=[bar("2021-01-31")])
        streaming_query.processAllAvailable()
        assert collect_by_key(trading_periods.result.read(), "ticker", "sessions") == {
            "AAAAA3": 3
        }
    finally:
        streaming_query.stop()


def test_stream_can_start_with_empty_source_directory(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = str(tmp_path / "out")
    (data_dir / "daily_quotes.parquet").mkdir(parents=True)
    assert (
        queries.stream_yearly_prices(
            spark, str(data_dir), output_dir=output_dir
        ).count()
        == 0
    )
    append_rows(data_dir, daily_quotes=[bar()])
    assert (
        queries.stream_yearly_prices(
            spark, str(data_dir), output_dir=output_dir
        ).count()
        == 1
    )
