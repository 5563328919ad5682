-- needs: cash_flow_indicators profitability_ratios
SELECT company_id, year, category,
       CASE WHEN revenue > 0 THEN cfo / revenue END AS cfo_margin,
       CASE WHEN revenue > 0 THEN free_cash_flow / revenue END AS fcf_margin,
       CASE WHEN total_assets > 0 THEN cfo / total_assets END AS cash_roa,
       CASE WHEN revenue > 0 THEN receivables / revenue * 365 END AS receivable_days,
       current_assets - current_liabilities AS working_capital,
       CASE WHEN total_assets > current_liabilities THEN ebit / (total_assets - current_liabilities) END AS roce,
       ebit * (1 - 0.34e0) AS nopat,
       CASE WHEN dep_amort <> 0 THEN abs(capex_raw) / abs(dep_amort) END AS reinvestment_rate,
       roe * (1 - CASE WHEN payout < 0 THEN 0 WHEN payout > 1 THEN 1 ELSE payout END) AS sustainable_growth,
       CASE WHEN current_liabilities > 0 THEN cash / current_liabilities END AS cash_ratio
FROM profitability_ratios
JOIN cash_flow_indicators USING (company_id, year, category)
LEFT JOIN (SELECT * FROM company_accounts WHERE category <> 'BANK') USING (company_id, year, category)
