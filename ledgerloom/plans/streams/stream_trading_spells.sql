-- needs: clean_quotes
WITH starts AS (
    SELECT ticker, trade_date AS first_date
    FROM clean_quotes
    QUALIFY coalesce(trade_date - lag(trade_date) OVER (PARTITION BY ticker ORDER BY trade_date) > 30, true)
)
SELECT q.ticker, first_date, max(trade_date) AS last_date, count(*) AS sessions
FROM clean_quotes q ASOF JOIN starts s ON s.ticker = q.ticker AND s.first_date <= q.trade_date
GROUP BY ALL
