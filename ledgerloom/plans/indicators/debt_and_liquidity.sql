-- needs: company_accounts
SELECT company_id, year, category,
       CASE WHEN category = 'INDUSTRIAL' THEN st_debt + lt_debt END AS gross_debt,
       gross_debt - cash AS net_debt,
       gross_debt / nullif(equity, 0) AS debt_to_equity,
       net_debt / nullif(ebit + abs(dep_amort), 0) AS net_debt_to_ebitda,
       CASE WHEN category = 'INDUSTRIAL' THEN current_assets / nullif(current_liabilities, 0) END AS current_ratio,
       ebit * (1 - 0.34e0) / nullif(equity + gross_debt, 0) AS roic
FROM company_accounts
