-- needs: company_accounts
SELECT company_id, year, category,
       net_income / nullif(equity, 0) AS roe,
       net_income / nullif(total_assets, 0) AS roa,
       net_income / nullif(shares, 0) AS eps,
       equity / nullif(shares, 0) AS bvps,
       revenue / nullif(total_assets, 0) AS asset_turnover,
       net_income / nullif(revenue, 0) AS net_margin,
       CASE WHEN category <> 'BANK' THEN ebit / nullif(revenue, 0) END AS ebit_margin,
       CASE WHEN category = 'INDUSTRIAL' THEN gross_profit / nullif(revenue, 0) END AS gross_margin,
       CASE WHEN category = 'INDUSTRIAL' THEN gross_profit / nullif(total_assets, 0) END AS gross_profitability
FROM company_accounts
