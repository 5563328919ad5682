-- needs: clean_quotes listed_tickers
SELECT ticker,
       CASE WHEN count(trade_date) = 0 THEN 'MISSING' WHEN count(company_id) = 0 THEN 'UNREQUESTED'
            ELSE 'COVERED' END AS status,
       count(trade_date) AS sessions, min(trade_date) AS first_date, max(trade_date) AS last_date,
       last(close_price ORDER BY trade_date) AS last_close
FROM listed_tickers FULL JOIN clean_quotes USING (ticker)
GROUP BY ticker
