-- needs: clean_filings clean_quotes
SELECT 'filings' AS store, year, count(*) AS held_rows, count(DISTINCT company_id) AS entities,
       coalesce(sum(abs(amount)), 0) AS total_size
FROM clean_filings
GROUP BY year
UNION ALL
SELECT 'quotes', year(trade_date)::INT, count(*), count(DISTINCT ticker), sum(abs(close_price))
FROM clean_quotes
GROUP BY ALL
