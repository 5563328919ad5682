-- needs: quote_coverage
SELECT *, (row_number() OVER (ORDER BY start_date, ticker) + 99) // 100 AS batch
FROM (
    SELECT ticker, ticker || '.SA' AS symbol, if(status = 'MISSING', 'MISSING', 'STALE') AS reason,
           (SELECT max(fetched_at)::DATE FROM daily_quotes q WHERE q.symbol = ticker || '.SA' AND isfinite(close_price))
               AS fetched_on,
           coalesce(last_date, DATE '2010-01-01') AS start_date
    FROM quote_coverage
    WHERE status <> 'UNREQUESTED'
)
WHERE fetched_on IS NULL OR fetched_on < DATE '2026-06-23'
