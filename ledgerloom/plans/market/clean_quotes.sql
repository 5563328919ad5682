SELECT ticker, trade_date, open_price, high_price, low_price, close_price, adj_close, volume
FROM (
    SELECT symbol[:-4] AS ticker, quote_time::DATE AS trade_date, quote_time, fetched_at, close_price,
           if(isfinite(open_price), open_price, NULL) AS open_price,
           if(isfinite(high_price), high_price, NULL) AS high_price,
           if(isfinite(low_price), low_price, NULL) AS low_price,
           if(isfinite(adj_close), adj_close, close_price) AS adj_close,
           if(isfinite(volume), volume, 0) AS volume
    FROM daily_quotes
    WHERE symbol LIKE '_%.SA' AND isfinite(close_price)
)
QUALIFY row_number() OVER (
    PARTITION BY ticker, trade_date
    ORDER BY fetched_at DESC, quote_time DESC, close_price DESC, adj_close DESC, volume DESC,
             open_price DESC NULLS LAST, high_price DESC NULLS LAST, low_price DESC NULLS LAST
) = 1
