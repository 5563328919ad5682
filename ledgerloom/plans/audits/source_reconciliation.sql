-- needs: clean_filings share_counts company_sectors listed_tickers clean_quotes
WITH filed AS (SELECT DISTINCT company_id, year FROM clean_filings),
counted AS (SELECT company_id, year FROM share_counts WHERE shares IS NOT NULL),
uncounted AS (SELECT * FROM filed EXCEPT SELECT * FROM counted),
quoted AS (SELECT * FROM listed_tickers WHERE ticker IN (SELECT ticker FROM clean_quotes))
SELECT company_id,
       (SELECT count(*) FROM filed x WHERE x.company_id = c.company_id) AS filing_years,
       (SELECT count(*) FROM counted x WHERE x.company_id = c.company_id) AS share_years,
       (SELECT count(*) FROM uncounted x WHERE x.company_id = c.company_id) AS years_without_shares,
       company_id IN (SELECT company_id FROM company_sectors) AS in_registry,
       (SELECT count(*) FROM listed_tickers x WHERE x.company_id = c.company_id) AS tickers,
       (SELECT count(*) FROM quoted x WHERE x.company_id = c.company_id) AS quoted_tickers
FROM (
    SELECT company_id FROM filed UNION SELECT company_id FROM share_counts
    UNION SELECT company_id FROM company_sectors UNION SELECT company_id FROM listed_tickers
) c
