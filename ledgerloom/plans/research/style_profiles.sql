-- needs: company_accounts
SELECT company_id, year, category,
       (rank() OVER (w ORDER BY total_assets) - 1) / count(*) OVER w AS size,
       (rank() OVER (w ORDER BY net_income / total_assets) - 1) / count(*) OVER w AS profitability,
       (rank() OVER (w ORDER BY revenue / total_assets) - 1) / count(*) OVER w AS turnover,
       (rank() OVER (w ORDER BY equity / total_assets) - 1) / count(*) OVER w AS strength
FROM company_accounts
WHERE total_assets > 0 AND revenue > 0
WINDOW w AS (PARTITION BY year)
