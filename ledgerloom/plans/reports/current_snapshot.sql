-- needs: fundamentals_panel quote_coverage
WITH latest AS (
    SELECT *, last_close AS quote
    FROM fundamentals_panel
    JOIN (SELECT ticker, share_class FROM listed_tickers) USING (ticker)
    JOIN quote_coverage USING (ticker)
    QUALIFY year = max(year) OVER (PARTITION BY ticker)
),
valued AS (
    SELECT *,
           coalesce(common_shares, 0) * coalesce(max(quote) FILTER (share_class = 'ON') OVER w, 0)
               + coalesce(preferred_shares, 0) * coalesce(max(quote) FILTER (share_class = 'PN') OVER w, 0) AS m,
           CASE WHEN m > 0 THEN m WHEN shares * quote > 0 THEN shares * quote END AS cap,
           if(shares > 0 AND quote > 0, net_income / shares, NULL) AS earnings,
           if(shares > 0 AND quote > 0, equity / shares, NULL) AS book,
           if(category = 'INDUSTRIAL', cap + coalesce(net_debt, 0), NULL) AS ev
    FROM latest
    WINDOW w AS (PARTITION BY company_id, year)
)
SELECT ticker, company_id, company_name, category, year AS fiscal_year,
       coalesce(last_date, DATE '2026-06-30') AS quote_date,
       round_even(quote * 1e2, 0) / 1e2 + 0e0 AS price,
       round_even(cap, 0) AS market_cap,
       if(earnings > 0, round_even(quote / earnings * 1e2, 0) / 1e2 + 0e0, NULL) AS pe,
       if(book > 0, round_even(quote / book * 1e2, 0) / 1e2 + 0e0, NULL) AS pb,
       if(revenue > 0, round_even(cap / revenue * 1e2, 0) / 1e2 + 0e0, NULL) AS price_to_sales,
       if(earnings > 0, round_even(earnings / quote * 1e4, 0) / 1e4 + 0e0, NULL) AS earnings_yield,
       if(ebitda > 0, round_even(ev / ebitda * 1e2, 0) / 1e2 + 0e0, NULL) AS ev_to_ebitda,
       if(revenue > 0, round_even(ev / revenue * 1e2, 0) / 1e2 + 0e0, NULL) AS ev_to_sales,
       eps, bvps, roe, roa, roic, net_margin, ebitda_margin, net_debt, equity, revenue, net_income, ebitda
FROM valued
