"""From raw statement lines to one scaled amount per company, year and account code."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.winners import best_per_key, repartition_for_ranking
from ledgerloom.functions.numbers import parse_double, finite_or_null, parse_int
from ledgerloom.functions.sql import is_in
from ledgerloom.functions.text import is_blank, strip_whitespace
from ledgerloom.settings import DEFAULTS, Settings

# Period markers for the file's reporting year and for the prior year, which is repeated for comparison.
CURRENT_PERIOD = "ÚLTIMO"
COMPARATIVE_PERIOD = "PENÚLTIMO"

LINE_KEY = ("company_id", "year", "account_code")
FILING_COLUMNS = (*LINE_KEY, "account_desc", "amount", "statement", "scope", "version")

# Prefer consolidated ('con') over standalone ('ind') figures, the indirect over the direct cash-flow
# method, and the latest filing version. The remaining columns are deterministic tie-breakers.
LINE_PRECEDENCE = """
    scope, CASE doc_type WHEN 'DFC_MI' THEN 1 WHEN 'DFC_MD' THEN 2 ELSE 0 END,
    version DESC NULLS LAST, amount DESC NULLS LAST, account_desc ASC NULLS LAST, doc_type"""

_FILE_PREFIX = "dfp_cia_aberta_"
_FILE_FRAME = len(f"{_FILE_PREFIX}_con_2000.csv")


def select_candidate_lines(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    periods: Sequence[str] = (CURRENT_PERIOD,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select the raw lines eligible for deduplication, parse their types and scale amounts to currency units.

    The result has ``FILING_COLUMNS``, ``doc_type`` and the raw columns in ``keep``. Malformed amounts
    and versions become null rather than failing the job.
    """
    # An explicit list of file names lets the scan skip row groups, which a pattern match would not.
    file_names = [
        f"{_FILE_PREFIX}{doc_type}_{scope}_{year}.csv"
        for doc_type in settings.doc_types
        for scope in ("con", "ind")
        for year in settings.years
    ]
    has_key = f"NOT {is_blank('company_id')} AND NOT {is_blank('account_code')}"
    filtered = lines.filter(
        f"{is_in('period_order', periods)} AND {is_in('source_file', file_names)} AND {has_key}"
    )
    # Only the statement type varies in length, so its length determines every offset in the file name.
    type_start = len(_FILE_PREFIX) + 1
    type_length = f"octet_length(source_file) - {_FILE_FRAME}"
    parsed = filtered.selectExpr(
        f"{strip_whitespace('company_id')} AS company_id",
        f"try_cast(substring(source_file, {type_length} + {type_start + len('_con_')}, 4) AS INT) AS year",
        f"{strip_whitespace('account_code')} AS account_code",
        "account_desc",
        f"{parse_double('amount')} * IF(money_scale = 'MIL' OR money_scale RLIKE '(?i)MIL', 1000D, 1D) AS amount",
        f"substring(source_file, {type_length} + {type_start + 1}, 3) AS scope",
        f"{parse_int('filing_version')} AS version",
        f"substring(source_file, {type_start}, {type_length}) AS doc_type",
        *keep,
    )
    return parsed.selectExpr(
        *LINE_KEY,
        "account_desc",
        f"{finite_or_null('amount')} AS amount",
        "IF(contains(doc_type, 'DFC'), 'DFC', doc_type) AS statement",
        "scope",
        "version",
        "doc_type",
        *keep,
    )


def winning_lines(
    candidates: DataFrame, within: Sequence[str] = (), source: DataFrame | None = None
) -> DataFrame:
    """Deduplicate candidates by company, year, code and any ``within`` columns, keeping the top-ranked line.

    Pass the candidates' raw ``source`` table to avoid sorting a large input split in a single task.
    """
    dedup_keys = [*LINE_KEY, *within]
    return best_per_key(
        repartition_for_ranking(candidates, dedup_keys, source),
        dedup_keys,
        LINE_PRECEDENCE,
    )


def clean_filings(
    lines: DataFrame,
    settings: Settings = DEFAULTS,
    narrow: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Reconcile overlapping and refiled statements.

    Each code is deduplicated independently, so a line found only in the standalone statement fills
    the gap in the consolidated figures. ``narrow`` can filter out unneeded keys before deduplication.
    """
    return winning_lines(
        narrow(select_candidate_lines(lines, settings)), source=lines
    ).select(*FILING_COLUMNS)


def filter_by_companies(df: DataFrame, companies: DataFrame | None) -> DataFrame:
    """Keep rows whose ``company_id`` is in ``companies``, or all rows if ``companies`` is None."""
    if companies is None:
        return df
    return skew_join(
        df, companies.select("company_id").distinct(), ["company_id"], "semi"
    )
