-- needs: profitability_ratios cash_flow_indicators debt_and_liquidity operating_efficiency altman_z_score
-- needs: piotroski_f_score beneish_m_score growth_rates earnings_factors
SELECT * EXCLUDE (zone, suspect) RENAME (tests AS f_score_tests)
FROM profitability_ratios
JOIN cash_flow_indicators USING (company_id, year, category)
JOIN debt_and_liquidity USING (company_id, year, category)
JOIN operating_efficiency USING (company_id, year, category)
JOIN altman_z_score USING (company_id, year, category)
JOIN piotroski_f_score USING (company_id, year, category)
JOIN beneish_m_score USING (company_id, year, category)
JOIN growth_rates USING (company_id, year, category)
JOIN earnings_factors USING (company_id, year, category)
JOIN (SELECT company_id, year, lt_debt / nullif(total_assets, 0) AS lt_leverage FROM company_accounts)
    USING (company_id, year)
