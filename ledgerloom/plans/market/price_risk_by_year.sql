-- needs: clean_quotes
SELECT ticker, year(trade_date)::INT AS year, count(*) AS sessions,
       stddev_samp(ln(adj_close / previous)) AS volatility, max(1 - adj_close / peak) AS max_drawdown
FROM (
    SELECT *, lag(adj_close) OVER w AS previous, max(adj_close) OVER w AS peak
    FROM clean_quotes
    WHERE adj_close > 0
    WINDOW w AS (PARTITION BY ticker, year(trade_date) ORDER BY trade_date)
)
GROUP BY ALL
