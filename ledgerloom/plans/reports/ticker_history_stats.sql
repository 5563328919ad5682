-- needs: company_accounts listed_tickers yearly_prices
SELECT * EXCLUDE (years),
       list_filter(range(first_filing_year, last_filing_year), lambda y: NOT list_contains(years, y))::INT[]
           AS gap_years
FROM (
    SELECT ticker, min(year) AS first_filing_year, max(year) AS last_filing_year, count(*)::INT AS filing_years,
           count(year_end_price)::INT AS priced_years,
           max(year) FILTER (year_end_price IS NOT NULL) AS last_price_year, list(year) AS years
    FROM company_accounts JOIN listed_tickers USING (company_id) LEFT JOIN yearly_prices USING (ticker, year)
    GROUP BY ticker
)
