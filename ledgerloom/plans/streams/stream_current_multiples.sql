-- needs: current_snapshot
SELECT ticker, fiscal_year, quote_date, price, market_cap, pe, pb, ev_to_ebitda
FROM current_snapshot
WHERE price IS NOT NULL
