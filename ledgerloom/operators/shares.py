"""Validate and deduplicate versioned share forms into one set of share counts per company and year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.winners import best_per_key, repartition_for_ranking
from ledgerloom.functions.numbers import parse_double, finite_or_null, parse_int
from ledgerloom.functions.sql import is_in
from ledgerloom.functions.text import is_blank, strip_whitespace
from ledgerloom.settings import DEFAULTS, Settings

# Capital types that cover shares actually issued, as opposed to only authorised.
PAID_IN = "Capital Integralizado"
ISSUED = "Capital Emitido"

SHARE_COUNTS = ("shares", "common_shares", "preferred_shares")
FORM_RANK_COLUMNS = ("version", "paid_in", *SHARE_COUNTS)
FORM_PRECEDENCE = ", ".join(f"{column} DESC NULLS LAST" for column in FORM_RANK_COLUMNS)

_YEAR = "try_cast(left(substring_index(source_file, '_', -1), 4) AS INT)"
_VERSION = parse_int("form_version")
_TOTAL = finite_or_null(parse_double("total_shares"))
_REJECTION_REASON = f"""CASE WHEN form_version IS NOT NULL AND {_VERSION} IS NULL THEN 'INVALID_VERSION'
                  WHEN total_shares IS NOT NULL AND {_TOTAL} IS NULL THEN 'INVALID_TOTAL' END"""


def _filter_in_scope(forms: DataFrame, settings: Settings) -> DataFrame:
    files = [f"fre_cia_aberta_capital_social_{year}.csv" for year in settings.years]
    return forms.filter(
        f"{is_in('source_file', files)} AND NOT {is_blank('company_id')}"
    )


def select_rejected_forms(forms: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the raw forms with an invalid version or total, adding the rejection ``reason`` and ``year``."""
    with_reason = _filter_in_scope(forms, settings).selectExpr(
        "*", f"{_REJECTION_REASON} AS reason", f"{_YEAR} AS year"
    )
    return with_reason.filter("reason IS NOT NULL")


def select_candidate_forms(
    forms: DataFrame, settings: Settings = DEFAULTS, keep: Sequence[str] = ()
) -> DataFrame:
    """Select and parse valid forms for paid-in or issued capital. Files without a type column skip the type filter."""
    capital_type_filter = (
        f"NOT has_type_column OR {is_in('capital_type', (PAID_IN, ISSUED))}"
    )
    valid_forms = _filter_in_scope(forms, settings).filter(
        f"({capital_type_filter}) AND {_REJECTION_REASON} IS NULL"
    )
    return valid_forms.selectExpr(
        f"{strip_whitespace('company_id')} AS company_id",
        f"{_YEAR} AS year",
        f"{_VERSION} AS version",
        f"capital_type <=> '{PAID_IN}' AS paid_in",
        f"{_TOTAL} AS shares",
        f"{finite_or_null(parse_double('common_shares'))} AS common_shares",
        f"{finite_or_null(parse_double('preferred_shares'))} AS preferred_shares",
        *keep,
    )


def deduplicate_forms(
    candidates: DataFrame, within: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Keep the highest-ranked form by ``FORM_RANK_COLUMNS`` per company, year and ``within`` columns.

    Pass the candidates' raw ``source`` table to avoid sorting a large input split in a single task.
    """
    keys = ["company_id", "year", *within]
    return best_per_key(
        repartition_for_ranking(candidates, keys, source), keys, FORM_PRECEDENCE
    )


def share_counts(
    forms: DataFrame, settings: Settings = DEFAULTS, is_scan: bool = False
) -> DataFrame:
    """Return deduplicated share counts per company and year. Set ``is_scan`` if ``forms`` is a direct table scan."""
    deduplicated = deduplicate_forms(
        select_candidate_forms(forms, settings), source=forms if is_scan else None
    )
    return deduplicated.select("company_id", "year", *SHARE_COUNTS)
