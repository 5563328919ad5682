-- needs: quote_coverage
WITH rooted AS (SELECT *, nullif(regexp_split_to_array(ticker, '[0-9]')[1], '') AS root FROM quote_coverage)
SELECT m.ticker, l.company_id, c.ticker AS suggestion, coalesce(c.sessions, 0) AS sessions,
       coalesce(c.status = 'COVERED', false) AS already_listed
FROM rooted m
JOIN listed_tickers l ON l.ticker = m.ticker
LEFT JOIN rooted c ON c.root = m.root AND c.sessions > 0
WHERE m.status = 'MISSING'
QUALIFY row_number() OVER (PARTITION BY m.ticker ORDER BY c.sessions DESC, c.ticker) = 1
