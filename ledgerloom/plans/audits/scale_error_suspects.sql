-- needs: company_accounts
SELECT company_id, year, lag(year) OVER w AS prior_year, total_assets, lag(total_assets) OVER w AS prior_assets,
       total_assets / prior_assets AS factor,
       CASE WHEN factor > 100 THEN 'UP' WHEN factor < 0.01e0 THEN 'DOWN' END AS direction
FROM company_accounts
WHERE total_assets > 0
WINDOW w AS (PARTITION BY company_id ORDER BY year)
QUALIFY direction IS NOT NULL
