-- needs: clean_quotes
WITH mid_year AS (
    SELECT ticker, year(trade_date)::INT AS year, last(adj_close ORDER BY trade_date) AS price
    FROM clean_quotes
    WHERE month(trade_date) BETWEEN 4 AND 6 AND adj_close > 0
    GROUP BY ALL
)
SELECT a.ticker, a.year - 1 AS year, b.price / a.price - 1 AS forward_return
FROM mid_year a JOIN mid_year b ON b.ticker = a.ticker AND b.year = a.year + 1
