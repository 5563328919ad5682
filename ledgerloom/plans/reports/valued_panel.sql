-- needs: fundamentals_panel consolidated_market_cap
SELECT * EXCLUDE (cap, price, earnings, book, ev),
       round_even(cap, 0) AS market_cap,
       if(earnings > 0, round_even(price / earnings * 1e2, 0) / 1e2 + 0e0, NULL) AS pe,
       if(earnings > 0, round_even(earnings / price * 1e4, 0) / 1e4 + 0e0, NULL) AS earnings_yield,
       if(book > 0, round_even(price / book * 1e2, 0) / 1e2 + 0e0, NULL) AS pb,
       if(revenue > 0, round_even(cap / revenue * 1e2, 0) / 1e2 + 0e0, NULL) AS price_to_sales,
       if(ebitda > 0, round_even(ev / ebitda * 1e2, 0) / 1e2 + 0e0, NULL) AS ev_to_ebitda,
       if(revenue > 0, round_even(ev / revenue * 1e2, 0) / 1e2 + 0e0, NULL) AS ev_to_sales
FROM (
    SELECT p.*, year_end_price, avg_price, avg_volume, market_cap AS cap,
           if(year_end_price > 0, year_end_price, NULL) AS price,
           if(shares > 0, net_income / shares, NULL) AS earnings,
           if(shares > 0, equity / shares, NULL) AS book,
           if(category = 'INDUSTRIAL', market_cap + coalesce(net_debt, 0), NULL) AS ev
    FROM fundamentals_panel p
    JOIN consolidated_market_cap USING (ticker, year)
    LEFT JOIN yearly_prices USING (ticker, year)
)
