-- needs: company_accounts listed_tickers yearly_prices
SELECT ticker, year, company_id, on_price, pn_price, unit_price,
       CASE WHEN m > 0 THEN m WHEN shares * year_end_price > 0 THEN shares * year_end_price END AS market_cap
FROM (
    SELECT *,
           max(year_end_price) FILTER (share_class = 'ON') OVER w AS on_price,
           max(year_end_price) FILTER (share_class = 'PN') OVER w AS pn_price,
           max(year_end_price) FILTER (share_class = 'UNIT') OVER w AS unit_price,
           coalesce(common_shares, 0) * coalesce(on_price, 0)
               + coalesce(preferred_shares, 0) * coalesce(pn_price, 0) AS m
    FROM company_accounts JOIN listed_tickers USING (company_id) LEFT JOIN yearly_prices USING (ticker, year)
    WINDOW w AS (PARTITION BY company_id, year)
)
