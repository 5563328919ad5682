"""Company reference data: sector and category from the registry, and tickers from the ticker map."""

from pyspark.sql import DataFrame

from ledgerloom.algorithms.joins import skew_join
from ledgerloom.algorithms.winners import best_per_key
from ledgerloom.functions.sql import to_named_columns
from ledgerloom.functions.text import contains_any_phrase, normalise_text
from ledgerloom.rules import BANK, INDUSTRIAL, INSURER, UNKNOWN_SECTOR, Rules

# Tickers end in 3 for common shares and 11 for units. Any other suffix is treated as preferred.
SHARE_CLASS = "CASE WHEN endswith(ticker, '3') THEN 'ON' WHEN endswith(ticker, '11') THEN 'UNIT' ELSE 'PN' END"


def company_sectors(registry: DataFrame, rules: Rules) -> DataFrame:
    """Return one sector and category per registered company.

    A company registered under several sectors gets the alphabetically first one, because duplicate
    rows would repeat its years in every lag window.
    """
    normalised = registry.filter("company_id IS NOT NULL").selectExpr(
        "company_id", f"{normalise_text('sector')} AS sector"
    )
    deduplicated = normalised.groupBy("company_id").agg(
        *to_named_columns(sector="coalesce(min(nullif(sector, '')), '')")
    )
    return deduplicated.selectExpr(
        "*",
        f"""CASE WHEN {contains_any_phrase("sector", rules.bank_keywords)} THEN '{BANK}'
                 WHEN {contains_any_phrase("sector", rules.insurer_keywords)} THEN '{INSURER}'
                 ELSE '{INDUSTRIAL}' END AS category""",
    )


def with_sector(
    df: DataFrame, sectors: DataFrame, few_per_company: bool = False
) -> DataFrame:
    """Add ``sector`` and ``category``. Companies missing from the registry default to industrial.

    Set ``few_per_company`` for unskewed input to use a plain join, which preserves its partitioning.
    """
    join_keys = ["company_id"]
    joined = (
        df.join(sectors, join_keys, "left")
        if few_per_company
        else skew_join(df, sectors, join_keys, "left")
    )
    return joined.fillna({"sector": UNKNOWN_SECTOR, "category": INDUSTRIAL})


def listed_tickers(listings: DataFrame) -> DataFrame:
    """Return the ticker universe: one row per ticker with its company ID, company name and share class."""
    valid_listings = listings.filter("ticker != '' AND company_id != ''").selectExpr(
        "ticker", "company_id", f"{normalise_text('company_name')} AS company_name"
    )
    deduplicated = best_per_key(valid_listings, ["ticker"], "company_id, company_name")
    return deduplicated.selectExpr("*", f"{SHARE_CLASS} AS share_class")
