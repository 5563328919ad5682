-- needs: valued_panel current_snapshot quality_report
SELECT *
FROM (
    SELECT count(*) AS panel_rows, count(DISTINCT ticker) AS panel_tickers, count(year_end_price) AS priced_rows,
           coalesce(round_even(100e0 * priced_rows / nullif(panel_rows, 0) * 1e1, 0) / 1e1, 0) AS priced_pct,
           coalesce(round_even(100e0 * count(market_cap) / nullif(panel_rows, 0) * 1e1, 0) / 1e1, 0) AS market_cap_pct
    FROM valued_panel
)
POSITIONAL JOIN (
    SELECT count(*) AS snapshot_tickers, count(price) AS snapshot_priced,
           coalesce(round_even(100e0 * count(price) / nullif(count(*), 0) * 1e1, 0) / 1e1, 0) AS snapshot_priced_pct
    FROM current_snapshot
)
POSITIONAL JOIN (
    SELECT count(*) AS quote_rows, count(DISTINCT ticker) AS quote_tickers,
           quote_rows // greatest(quote_tickers, 1) AS sessions_per_ticker
    FROM clean_quotes JOIN listed_tickers USING (ticker)
)
POSITIONAL JOIN (
    SELECT count(*) FILTER (severity = 'OK') AS ok_tickers, count(*) FILTER (severity = 'LOW') AS low_tickers,
           count(*) FILTER (severity = 'MEDIUM') AS medium_tickers, count(*) FILTER (severity = 'HIGH') AS high_tickers
    FROM quality_report
)
