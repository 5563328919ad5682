-- needs: consolidated_market_cap
SELECT ticker, year, if(shares > 0 AND year_end_price > 0, shares * year_end_price, NULL) AS simple_cap,
       simple_cap / market_cap - 1 AS misstatement
FROM consolidated_market_cap
LEFT JOIN share_counts USING (company_id, year)
LEFT JOIN yearly_prices USING (ticker, year)
