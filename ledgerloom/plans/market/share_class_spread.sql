-- needs: clean_quotes listed_tickers
WITH prices AS (
    SELECT company_id, trade_date, share_class, max(close_price) AS price
    FROM clean_quotes JOIN listed_tickers USING (ticker)
    WHERE close_price > 0
    GROUP BY ALL
)
SELECT company_id, year(trade_date)::INT AS year, count(*) AS sessions,
       avg(c.price / p.price) AS mean_ratio, min(c.price / p.price) AS min_ratio, max(c.price / p.price) AS max_ratio,
       last(c.price / p.price ORDER BY trade_date) AS last_ratio
FROM prices c JOIN prices p USING (company_id, trade_date)
WHERE c.share_class = 'ON' AND p.share_class = 'PN'
GROUP BY ALL
