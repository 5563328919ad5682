-- needs: yearly_prices
SELECT *
FROM yearly_prices
JOIN (SELECT ticker, year(trade_date)::INT AS year, count(*) AS sessions FROM clean_quotes GROUP BY ALL)
    USING (ticker, year)
