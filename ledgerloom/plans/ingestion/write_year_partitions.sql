-- needs: clean_filings share_counts clean_quotes
SELECT 'filings' AS stored_table, year, count(*) AS stored_rows FROM clean_filings GROUP BY ALL
UNION ALL
SELECT 'shares', year, count(*) FROM share_counts GROUP BY ALL
UNION ALL
SELECT 'quotes', year(trade_date)::INT, count(*) FROM clean_quotes GROUP BY ALL
