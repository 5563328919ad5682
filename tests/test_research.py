"""Test research queries that SQL cannot express against brute-force results or synthetic ground truth."""

import math
import statistics
from collections import defaultdict

import pytest

from ledgerloom import Rules, Settings, SettingsError, TextRule
from ledgerloom.analysis import outliers, peers, profiles, screens, splits
from ledgerloom.plans.audits import queries as audits
from ledgerloom.plans.dataset import Dataset
from ledgerloom.plans.research import queries
from tests.builders import at, bar, create_data_folder, form, line, listing, table
from tests.helpers import (
    assert_same_rows,
    collect_by_key,
    data_dir,
    get_expected_rows,
    make_df,
)


def reference_sigma_clip(rows):
    groups = defaultdict(list)
    for row in rows:
        if row[3] is not None:
            groups[row[1:3]].append(row)
    for remaining in groups.values():
        removed, iteration = [], 0
        while len(remaining) > 1:
            mean, stddev = statistics.mean(
                row[3] for row in remaining
            ), statistics.stdev(row[3] for row in remaining)
            outlier_rows, iteration = [
                row for row in remaining if abs(row[3] - mean) > 3 * stddev
            ], iteration + 1
            if not outlier_rows:
                break
            removed += [(*row, iteration) for row in outlier_rows]
            remaining = [row for row in remaining if row not in outlier_rows]
        yield from ((*row, mean, stddev) for row in removed)


def test_sigma_clipping_matches_reference_on_sample(spark):
    ratios = [
        tuple(row.values())[:4]
        for row in get_expected_rows(data_dir("sf0.01"), "profitability_ratios")
    ]
    assert_same_rows(
        queries.clipped_roe_outliers(spark, data_dir("sf0.01")).collect(),
        reference_sigma_clip(ratios),
    )


def test_sigma_clipping_iterates_until_only_equal_values_remain(spark):
    groups = {
        2020: [0.1] * 60 + [5.0**n for n in range(8)] + [5.0, None],
        2021: [1.0],
        2022: [1.0, 1e9],
    }
    rows = [
        (str(n), year, "BANK", roe)
        for year, values in groups.items()
        for n, roe in enumerate(values)
    ]
    ratios_df = make_df(
        spark, "company_id string, year int, category string, roe double", rows
    )
    outliers_df = outliers.clipped_roe_outliers(ratios_df)
    assert_same_rows(outliers_df.collect(), reference_sigma_clip(rows))
    assert max(row.removed_in for row in outliers_df.collect()) == 8


def present_value(cash_flow, growth, rate):
    discounted_flows = [
        cash_flow * ((1 + growth) / (1 + rate)) ** year for year in range(1, 6)
    ]
    return sum(discounted_flows) + discounted_flows[-1] / rate


def test_implied_rates_reproduce_sample_market_caps(spark):
    rates = {
        row[:2]: row
        for row in queries.implied_discount_rate(spark, data_dir("sf0.01")).collect()
    }
    panel = get_expected_rows(data_dir("sf0.01"), "valued_panel")
    eligible_rows = [
        row
        for row in panel
        if (row["market_cap"] or 0) > 0 and row["free_cash_flow"] > 0
    ]
    assert len(eligible_rows) == len(rates)
    for row in eligible_rows:
        _, _, growth, rate = rates[row["ticker"], row["year"]]
        assert growth == min(max(row["sustainable_growth"] or 0, 0), 0.2)
        assert present_value(row["free_cash_flow"], growth, rate) == pytest.approx(
            row["market_cap"], rel=1e-12
        )


def test_implied_rates_converge_at_extreme_yields(spark):
    cases = [
        ("T", power, 10.0**power, 1.0, growth)
        for power in range(-12, 13)
        for growth in (None, -1.0, 0.07, 9.0)
    ]
    schema = "ticker string, year int, market_cap double, free_cash_flow double, sustainable_growth double"
    for _, power, growth, rate in screens.implied_discount_rate(
        make_df(spark, schema, cases)
    ).collect():
        assert present_value(1.0, growth, rate) / 10.0**power == pytest.approx(
            1, rel=1e-12
        )


def test_approx_quantiles_are_within_one_percent_rank_error(spark):
    values = defaultdict(list)
    for row in get_expected_rows(data_dir("sf0.01"), "valued_panel"):
        for metric in ("roe", "net_margin", "pe", "pb", "ev_to_ebitda"):
            if row[metric] is not None:
                values[row["category"], row["year"], metric].append(row[metric])
    actual = queries.approx_ratio_quantiles(spark, data_dir("sf0.01")).collect()
    assert {row[:3]: row.observations for row in actual} == {
        key: len(members) for key, members in values.items()
    }
    for row in actual:
        sorted_values = sorted(values[row[:3]])
        n = row.observations
        for quantile, estimate in zip(
            (0.05, 0.25, 0.5, 0.75, 0.95), row[4:], strict=True
        ):
            min_rank = max(math.floor((quantile - 0.01) * n), 1)
            max_rank = min(math.ceil((quantile + 0.01) * n) + 1, n)
            assert (
                sorted_values[min_rank - 1] <= estimate <= sorted_values[max_rank - 1]
            )


def test_approx_distinct_counts_are_within_tolerance(spark):
    exact_by_file = {
        row["source_file"]: row
        for row in get_expected_rows(data_dir("sf0.1"), "exact_filing_profile")
    }
    actual = audits.approx_filing_profile(spark, data_dir("sf0.1")).collect()
    assert len(actual) == len(exact_by_file)
    for row in actual:
        expected = exact_by_file[row.source_file]
        assert (row.overall, row.line_count) == (
            expected["overall"],
            expected["line_count"],
        )
        for name in ("companies", "codes", "descriptions"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=2)


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark):
    rows = [
        line(str(n), company=str(n % 7000), account_desc=str(n % 2000))
        for n in range(20_000)
    ]
    unique_df, duplicated_df = (
        table(spark, "filing_lines", lines)
        for lines in (rows, rows[::-1] + rows[:5000])
    )
    estimates = [
        profiles.filing_profile(df).drop("line_count").collect()
        for df in (unique_df.coalesce(1), duplicated_df)
    ]
    assert_same_rows(*estimates)


def test_nearest_peers_match_brute_force_on_sample(spark):
    groups = defaultdict(dict)
    for row in get_expected_rows(data_dir("sf0.01"), "style_profiles"):
        groups[row["year"], row["category"]][row["company_id"]] = [
            row[feature] for feature in peers.PEER_FEATURES
        ]
    expected = [
        (company, year, rank, distance)
        for (year, _), members in groups.items()
        for company, vector in members.items()
        for rank, distance in enumerate(
            sorted(math.dist(vector, other) for other in members.values())[1:6], 1
        )
    ]
    assert_same_rows(
        queries.nearest_peers(spark, data_dir("sf0.01")).drop("peer_id").collect(),
        expected,
    )
    small_cells_df = peers.find_nearest_peers(
        peers.style_profiles(Dataset(spark, data_dir("sf0.01")).accounts), cell_size=8
    )
    assert_same_rows(small_cells_df.drop("peer_id").collect(), expected)


def test_point_in_time_multiples_change_only_the_day_after_filing_is_received(
    spark, tmp_path
):
    def make_filing_line(day, code, amount, year=2020, **fields):
        return line(code, amount, year=year, received_at=at(f"2022-01-{day}"), **fields)

    folder = create_data_folder(
        tmp_path,
        filing_lines=[
            make_filing_line("02T00:00", "3.11", 50),
            make_filing_line("03T23:59", "3.11.01", 0.1 + 0.2),
            make_filing_line("04", "3.11", 999, scope="ind"),
            make_filing_line("05", "3.11.01", 0, filing_version="2"),
            make_filing_line("06", "6.01.01", 1, 2021, account_desc="Depreciação"),
            make_filing_line(
                "07", "6.01.01", 1, 2021, account_desc="Outros", filing_version="2"
            ),
        ],
        share_forms=[
            form(100, year=2021, received_at=at("2022-01-03")),
            form(7, received_at=at("2022-01-05")),
        ],
        listings=[listing()],
        daily_quotes=[bar(f"2022-01-0{day}") for day in range(1, 9)],
    )
    actual = collect_by_key(
        queries.point_in_time_multiples(spark, folder),
        "trade_date",
        "fiscal_year",
        "net_income",
        "shares",
    )
    assert {trade_date.day: values for trade_date, values in actual.items()} == {
        3: (2020, 50, None),
        4: (2020, 0.1 + 0.2, 100),
        5: (2020, 0.1 + 0.2, 100),
        6: (2020, 50, 100),
        7: (2021, 0, 100),
        8: (2020, 50, 100),
    }
    equity_text_rules = Rules(text_rules=(TextRule("equity", (("X",),)),))
    with pytest.raises(SettingsError):
        queries.point_in_time_multiples(
            spark, folder, Settings(rules=equity_text_rules)
        )


def test_distinguishes_splits_from_share_issuance(spark, tmp_path):
    shares_equity_and_prices = {
        "SPLIT": [
            (100, 1000, 40.0),
            (200, 1050, 21.0),
            (None, 1100, None),
            (600, 1150, 7.5),
        ],
        "REVERSE": [(1000, 1000, 1.0), (100, 900, 9.0)],
        "MIXED": [(100, 1000, 40.0), (220, 1100, 20.0)],
        "SALE": [(100, 1000, 40.0), (200, 2100, 39.0)],
        "FRACTIONS": [(100_000, 1000, 40.0), (200_001, 1000, 20.0)],
        "SMALL": [(100, 1000, 40.0), (125, 1000, 32.0)],
        "THIRD": [(1000, 1000, 40.0), (1333, 1020, 31.0)],
        "TENTH": [(1000, 1000, 44.0), (1100, 1010, 40.0)],
        "PAID": [
            (1200, 1200, 40.0),
            (1500, 1500, 40.0),
            (2000, 2000, 40.0),
            (2200, 2200, 40.0),
        ],
        "NEARLY": [(100_000, 1000, 40.0), (125_100, 1000, 32.0)],
    }
    records = [
        (name, 2015 + n, *values)
        for name, rows in shares_equity_and_prices.items()
        for n, values in enumerate(rows)
    ]
    folder = create_data_folder(
        tmp_path,
        filing_lines=[
            line(code, amount, name, year)
            for name, year, _, equity, _ in records
            for code, amount in (("1", 5000), ("2.03", equity), ("3.11", 600))
        ],
        share_forms=[form(count, name, year) for name, year, count, _, _ in records],
        listings=[listing(f"{name}3", name) for name in shares_equity_and_prices],
        daily_quotes=[
            bar(f"{year}-12-30", price, f"{name}3.SA")
            for name, year, _, _, price in records
        ],
    )
    history = defaultdict(list)
    for row in queries.evidenced_split_history(spark, folder).orderBy("year").collect():
        history[row.company_id].append(row)
    assert {
        name: [row.split_ratio for row in rows] for name, rows in history.items()
    } == {
        "SPLIT": [None, 2, None, 3],
        "REVERSE": [None, 0.1],
        "MIXED": [None, 2],
        "SALE": [None, None],
        "FRACTIONS": [None, 2],
        "SMALL": [None, 5 / 4],
        "THIRD": [None, 4 / 3],
        "TENTH": [None, 11 / 10],
        "PAID": [None] * 4,
        "NEARLY": [None, None],
    }
    first, second, _, last = history["SPLIT"]
    assert (
        first.adjusted_shares,
        first.adjusted_eps,
        first.adjusted_price,
    ) == pytest.approx((600, 1, 40 / 6))
    assert (last.adjustment, second.adjusted_f_score) == (1, second.f_score + 1)
    dilution = {name: rows[-1].dilution for name, rows in history.items()}
    expected_dilution = {"MIXED": 0.1, "SALE": 1, "PAID": 0.1, "NEARLY": 0.251}
    assert dilution == pytest.approx(dict.fromkeys(history, 0) | expected_dilution)
    assert [row.dilution for row in history["PAID"][1:]] == pytest.approx(
        [1 / 4, 1 / 3, 1 / 10]
    )


def test_notices_separate_split_from_same_year_share_issuance(spark, tmp_path):
    shares_by_year = {2015: 1000, 2016: 1210, 2017: 1210, 2019: 7260, 2020: 7260}
    notice_values = [
        *[("2016-03-01", 11, 10), ("2016-03-01", 22, 20)],
        *[("2017-02-01", 1, 100), ("2017-09-01", 100, 1)],
        ("2018-05-01", 3, 1),
        *[
            ("2010-01-01", 2, 1),
            ("2030-01-01", 2, 1),
            ("2020-01-01", 0, 1),
            ("2020-01-01", 2, None),
            (None, 2, 1),
        ],
    ]
    notices = [
        {
            "notice_id": n,
            "company_id": "A",
            "effective_on": day and at(day).date(),
            "new_shares": new,
            "old_shares": old,
        }
        for n, (day, new, old) in enumerate(notice_values)
    ]
    folder = create_data_folder(
        tmp_path,
        filing_lines=[line("2.03", 500, year=year) for year in shares_by_year],
        share_forms=[form(count, year=year) for year, count in shares_by_year.items()],
        listings=[listing()],
        split_notices=notices,
    )
    history_df = queries.evidenced_split_history(spark, folder)
    assert collect_by_key(
        history_df,
        "year",
        "split_ratio",
        "split_evidence",
        "dilution",
        "adjusted_shares",
    ) == {
        2015: (None, None, None, pytest.approx(6600)),
        2016: (1.1, "NOTICE", 0.1, 7260),
        2017: (None, None, 0, 7260),
        2019: (6, "NOTICE,ROUND_RATIO", 0, 7260),
        2020: (None, None, 0, 7260),
    }


def test_sample_share_issuances_are_not_misclassified_as_small_splits(spark):
    data = Dataset(spark, data_dir("sf0.1"))
    history_df = splits.evidenced_split_history(
        data.accounts_with_shares, data.tickers, data.quote_years, data.rules
    )
    issuances, small_splits = history_df.selectExpr(
        "count_if(dilution > 0.04)", "count_if(split_evidence = 'SMALL_RATIO')"
    ).first()
    assert issuances > 1_000 and small_splits <= issuances / 1_000


def test_aligns_shifted_layout_and_ignores_description_match_with_wrong_magnitude(
    spark, tmp_path
):
    standard = {
        "1": ("Ativo", 1000),
        "2.02": ("Provisões", 50),
        "2.03": ("Patrimônio", 400),
        "3.01": ("Vendas", 800),
    }
    layouts = {f"usual {n}": standard for n in range(12)} | {
        "shifted": {
            "1": standard["1"],
            "2.03": standard["2.02"],
            "2.05": standard["2.03"],
            "3.03": standard["3.01"],
        },
        "detailed": standard | {"3.01.07": standard["3.01"]},
    }
    rows = [
        line(code, amount, company, year, account_desc=description)
        for company, layout in layouts.items()
        for code, (description, amount) in layout.items()
        for year in (2019, 2020)
    ]
    rows += [
        line("1", 1e9, "namesake", account_desc="Ativo"),
        line("3.99", 1, "namesake", account_desc="Vendas"),
    ]
    proposals_df = audits.chart_layout_alignment(
        spark, create_data_folder(tmp_path, filing_lines=rows)
    )
    assert collect_by_key(
        proposals_df,
        "account_code",
        "company_id",
        "action",
        "proposed_account",
        "years",
    ) == {
        "2.05": ("shifted", "ADD", "equity", 2),
        "2.03": ("shifted", "DROP", None, 2),
        "3.03": ("shifted", "REMAP", "revenue", 2),
    }


def test_proposes_equity_mapping_for_unregistered_banks_in_sample(spark):
    labelled = get_expected_rows(data_dir("sf0.01"), "labelled_filings")
    unregistered_banks = {
        row["company_id"]
        for row in labelled
        if row["account_code"] == "2.07" and row["category"] != "BANK"
    }
    unclassified = {
        row["company_id"] for row in labelled if row["sector"] in ("", "NAO INFORMADO")
    }
    proposals = audits.chart_layout_alignment(spark, data_dir("sf0.01")).collect()
    assert (
        unregistered_banks
        and {row.company_id for row in proposals if row.proposed_account == "equity"}
        == unregistered_banks
    )
    assert {row.company_id for row in proposals} <= unclassified
