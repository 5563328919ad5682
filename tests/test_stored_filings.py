"""Tests for reading filing lines across all stored archives."""

from ledgerloom.jobs import refresh
from ledgerloom.operators.filings import select_candidate_lines
from ledgerloom.sources.landed import STATEMENTS
from tests.builders import line, listing, table
from tests.test_scaling import count_shuffled_rows


def test_read_deduplicates_only_company_years_present_in_multiple_archives(
    spark, warehouse
):
    def make_archive_df(path, lines):
        return select_candidate_lines(table(spark, "filing_lines", lines)).selectExpr(
            "*", f"'{path}' AS file_path"
        )

    single_archive_lines = [line(f"9.{n}", n) for n in range(1_000)]
    first_df = make_archive_df(
        "x",
        [
            *single_archive_lines,
            line("1", 1, "B"),
            line("2", 4, "B"),
            line("1", 6, "B", 2019),
            line(company="C"),
        ],
    )
    second_df = make_archive_df(
        "y", [line("1", 2, "B"), line("2", 9, "B", scope="ind"), line("3", 5, "B")]
    )
    refresh.get_archive_row_store(warehouse, STATEMENTS).replace(
        first_df.union(second_df)
    )
    listed_companies = refresh.ListedCompanies(
        table(spark, "listings", [listing(), listing("BBBBB3", "B")])
    )
    actual = []

    def collect_filings():
        filings_df = refresh.read_stored_filings(
            warehouse, [2019, 2020], listed_companies
        )
        actual.extend(
            filings_df.select("company_id", "year", "account_code", "amount").collect()
        )

    shuffled_rows = count_shuffled_rows(spark, collect_filings)
    expected_deduped = [
        ("B", 2019, "1", 6),
        ("B", 2020, "1", 2),
        ("B", 2020, "2", 4),
        ("B", 2020, "3", 5),
    ]
    assert sorted(actual) == sorted(
        [*(("A", 2020, f"9.{n}", n) for n in range(1_000)), *expected_deduped]
    )
    assert shuffled_rows < 100
