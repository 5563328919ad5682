-- needs: consolidated_market_cap
SELECT CASE grouping(a.category, a.sector) WHEN 0 THEN 'SECTOR' WHEN 1 THEN 'CATEGORY' ELSE 'MARKET' END AS level,
       year, coalesce(a.category, '*') AS category, coalesce(a.sector, '*') AS sector, count(*) AS companies,
       sum(a.revenue) AS revenue, sum(a.net_income) AS net_income, sum(a.equity) AS equity, sum(cap) AS market_cap,
       sum(a.net_income) / nullif(sum(a.equity), 0) AS pooled_roe,
       median(a.net_income / nullif(a.equity, 0)) AS median_roe
FROM company_accounts a
JOIN (SELECT company_id, year, max(market_cap) AS cap FROM consolidated_market_cap GROUP BY ALL) USING (company_id, year)
GROUP BY year, ROLLUP (a.category, a.sector)
