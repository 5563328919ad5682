"""Live views of the statement and share-form feeds."""

from pyspark.sql import DataFrame

from ledgerloom.functions.numbers import parse_double, finite_or_null, parse_int
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.functions.text import is_blank
from ledgerloom.jobs.warehouse import Warehouse
from ledgerloom.operators.accounts import COMPANY_YEAR, company_accounts
from ledgerloom.operators.filings import (
    LINE_KEY,
    LINE_PRECEDENCE,
    select_candidate_lines,
)
from ledgerloom.operators.shares import select_candidate_forms
from ledgerloom.settings import DEFAULTS, Settings
from ledgerloom.streaming.live_table import (
    LiveTable,
    make_recompute_handler,
    make_upsert_handler,
)

# Documents a company-year needs for a complete panel row: four statements and a share form.
REQUIRED_DOC_TYPES = ("BPA", "BPP", "DFC", "DRE", "SHARES")


def live_accounts(
    lines: DataFrame,
    sectors: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Maintain wide-format accounts per company-year. A superseded line's amount is retracted from all totals."""
    winners = warehouse.table("live/filings", "company_id")
    result = warehouse.table("live/accounts", "company_id")
    process_batch = make_recompute_handler(
        winners=winners,
        key=LINE_KEY,
        precedence=LINE_PRECEDENCE,
        result=result,
        group=COMPANY_YEAR,
        summarise=lambda filings: company_accounts(filings, sectors, settings.rules),
    )
    return LiveTable(
        warehouse,
        "accounts",
        select_candidate_lines(lines, settings),
        process_batch,
        result,
        [winners],
    )


def live_arrivals(lines: DataFrame, warehouse: Warehouse) -> LiveTable:
    """Maintain counts of total, refiled and malformed lines per arrival date. The state is one row per day."""
    lines_by_day = lines.selectExpr("*", "date(received_at) AS received_on").groupBy(
        "received_on"
    )
    counts = lines_by_day.agg(
        *to_named_columns(
            line_count="count(*)",
            refiled_lines=f"count_if({parse_int('filing_version')} > 1)",
            bad_key_lines=f"count_if({is_blank('company_id')} OR {is_blank('account_code')})",
            bad_amount_lines=f"count(amount) - count({finite_or_null(parse_double('amount'))})",
        )
    )
    result = warehouse.table("live/arrivals", "received_on", year=None)
    return LiveTable(
        warehouse,
        "arrivals",
        counts,
        make_upsert_handler(result, ["received_on"]),
        result,
    )


def live_readiness(
    lines: DataFrame,
    forms: DataFrame,
    warehouse: Warehouse,
    settings: Settings = DEFAULTS,
) -> LiveTable:
    """Track each company-year's missing ``REQUIRED_DOC_TYPES`` and the date on which it became complete.

    The two feeds are unioned and aggregated rather than joined, so the state is five timestamps per
    company-year instead of every row of both streams.
    """
    arrival_cols = (*COMPANY_YEAR, "received_at")
    statements = select_candidate_lines(
        lines, settings, keep=["received_at"]
    ).selectExpr(*arrival_cols, "statement AS piece")
    shares = select_candidate_forms(forms, settings, keep=["received_at"]).selectExpr(
        *arrival_cols, "'SHARES' AS piece"
    )
    first_arrival_exprs = {
        doc_type: f"min(IF(piece = '{doc_type}', received_at, NULL))"
        for doc_type in REQUIRED_DOC_TYPES
    }
    first_arrivals = (
        statements.unionByName(shares)
        .groupBy(*COMPANY_YEAR)
        .agg(*to_named_columns(**first_arrival_exprs))
    )
    missing_expr = (
        "array_compact(array("
        + ", ".join(
            f"IF({doc_type} IS NULL, '{doc_type}', NULL)"
            for doc_type in REQUIRED_DOC_TYPES
        )
        + "))"
    )
    readiness = first_arrivals.selectExpr(
        *COMPANY_YEAR,
        f"{missing_expr} AS missing",
        f"IF(size({missing_expr}) = 0, date(greatest({', '.join(REQUIRED_DOC_TYPES)})), NULL) AS ready_on",
    )
    result = warehouse.table("live/readiness", "company_id")
    return LiveTable(
        warehouse,
        "readiness",
        readiness,
        make_upsert_handler(result, COMPANY_YEAR),
        result,
    )
