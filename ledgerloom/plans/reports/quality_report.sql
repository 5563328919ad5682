-- needs: ticker_history_stats
WITH findings (ticker, place, flag, level, detail) AS (
    SELECT ticker, 1, 'NO_YAHOO_HISTORY', 3, 'No filed year has a quote'
    FROM ticker_history_stats WHERE priced_years = 0
    UNION ALL
    SELECT ticker, 2, 'YAHOO_STALE', 2,
           format('Quotes end in {} but filings go on to {}', last_price_year, last_filing_year)
    FROM ticker_history_stats WHERE last_filing_year - last_price_year > 1
    UNION ALL
    SELECT ticker, 3, 'LIKELY_DELISTED', 3,
           format('The last filing is for {}, {} years ago', last_filing_year, 2026 - last_filing_year)
    FROM ticker_history_stats WHERE last_filing_year <= 2024
    UNION ALL
    SELECT ticker, 4, 'TICKER_MAY_BE_WRONG', 2, 'The issuer may trade under another share class'
    FROM ticker_history_stats WHERE priced_years = 0 AND regexp_matches(ticker, '([4-8]|11)$')
    UNION ALL
    SELECT ticker, 5, 'TEMPORAL_GAP', 1, 'Nothing was filed for ' || gap_years::TEXT
    FROM ticker_history_stats WHERE len(gap_years) > 0
    UNION ALL
    SELECT ticker, 6, 'RECENT_LISTING', 1, 'Too few filed years for trends: ' || filing_years
    FROM ticker_history_stats WHERE filing_years < 3
),
verdicts AS (
    SELECT ticker, max(level) AS level, string_agg(flag, ',' ORDER BY place) AS flags,
           string_agg(detail, ' | ' ORDER BY place) AS details
    FROM findings
    GROUP BY ticker
)
SELECT ticker, coalesce(category, 'INDUSTRIAL') AS category, company_name,
       coalesce(['LOW', 'MEDIUM', 'HIGH'][level], 'OK') AS severity, coalesce(flags, '') AS flags,
       ticker IN (SELECT ticker FROM clean_quotes) AS has_current_price,
       last_filing_year, last_price_year, last_filing_year - last_price_year AS price_lag_years,
       filing_years, priced_years, coalesce(details, '') AS details
FROM ticker_history_stats
JOIN listed_tickers USING (ticker)
LEFT JOIN company_sectors USING (company_id)
LEFT JOIN verdicts USING (ticker)
