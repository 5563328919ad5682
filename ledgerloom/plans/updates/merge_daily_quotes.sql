-- needs: clean_quotes
WITH starting AS (
    SELECT symbol[:-4] AS ticker, quote_time::DATE AS trade_date,
           [close_price, if(isfinite(adj_close), adj_close, close_price), if(isfinite(volume), volume, 0)]
               || [if(isfinite(x), x, '-inf'::DOUBLE) FOR x IN [open_price, high_price, low_price]] AS before
    FROM daily_quotes
    WHERE symbol LIKE '_%.SA' AND isfinite(close_price) AND fetched_at < TIMESTAMP '2025-07-01'
    QUALIFY row_number() OVER (PARTITION BY ticker, trade_date ORDER BY fetched_at DESC, quote_time DESC, before DESC) = 1
),
ending AS (
    SELECT *, [close_price, adj_close, volume]
               || [coalesce(x, '-inf'::DOUBLE) FOR x IN [open_price, high_price, low_price]] AS after
    FROM clean_quotes
)
SELECT ticker, count(*) FILTER (before IS NULL) AS inserted, count(*) FILTER (before <> after) AS updated,
       count(*) FILTER (before = after) AS unchanged, max(trade_date) AS last_date,
       last(close_price ORDER BY trade_date) AS last_close
FROM ending LEFT JOIN starting USING (ticker, trade_date)
GROUP BY ticker
