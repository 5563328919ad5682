-- needs: clean_quotes
SELECT ticker, trade_date, close_price,
       close_price <= 0 AS nonpositive,
       coalesce(close_price > high_price + 0.005e0, false) OR coalesce(close_price < low_price - 0.005e0, false)
           AS out_of_range,
       coalesce(close_price > 0 AND a > 0 AND b > 0 AND (
           (close_price > 10 * a AND close_price > 10 * b) OR (a > 10 * close_price AND b > 10 * close_price)
       ), false) AS spike
FROM (
    SELECT *, lag(close_price) OVER w AS a, lead(close_price) OVER w AS b
    FROM clean_quotes
    WINDOW w AS (PARTITION BY ticker ORDER BY trade_date)
)
WHERE nonpositive OR out_of_range OR spike
