-- needs: clean_quotes
SELECT ticker, year(trade_date)::INT AS year,
       round_even(last(close_price ORDER BY trade_date) * 1e2, 0) / 1e2 + 0e0 AS year_end_price,
       round_even(avg(close_price) * 1e2, 0) / 1e2 + 0e0 AS avg_price,
       round_even(avg(volume), 0) AS avg_volume
FROM clean_quotes
GROUP BY ALL
