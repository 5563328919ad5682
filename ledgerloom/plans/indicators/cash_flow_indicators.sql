-- needs: company_accounts
SELECT company_id, year, category,
       CASE WHEN category <> 'BANK' THEN capex_raw END AS capex,
       abs(dividends_raw) AS dividends,
       CASE WHEN category = 'BANK' THEN cfo + cfi ELSE cfo + capex_raw END AS free_cash_flow,
       dividends / nullif(net_income, 0) AS payout,
       CASE WHEN category <> 'BANK' THEN ebit + abs(dep_amort) END AS ebitda,
       ebitda / nullif(revenue, 0) AS ebitda_margin,
       net_income - cfo AS accruals,
       CASE WHEN category = 'INDUSTRIAL' THEN accruals / nullif(total_assets, 0) END AS accrual_ratio,
       CASE WHEN category <> 'BANK' AND net_income > 0 THEN cfo / net_income END AS cash_conversion
FROM company_accounts
