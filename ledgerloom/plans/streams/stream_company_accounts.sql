-- needs: company_accounts
SELECT company_id, year, category, total_assets, equity, revenue, net_income, cfo, dep_amort,
       net_income / nullif(equity, 0) AS roe
FROM company_accounts
