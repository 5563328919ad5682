-- needs: all_indicators listed_tickers
SELECT ticker, year, category, sector, company_name, company_id,
       shares,
       common_shares,
       preferred_shares,
       round_even(revenue * 1e2, 0) / 1e2 + 0e0 AS revenue,
       round_even(gross_profit * 1e2, 0) / 1e2 + 0e0 AS gross_profit,
       ebit,
       round_even(ebitda * 1e2, 0) / 1e2 + 0e0 AS ebitda,
       round_even(dep_amort * 1e2, 0) / 1e2 + 0e0 AS dep_amort,
       round_even(net_income * 1e2, 0) / 1e2 + 0e0 AS net_income,
       round_even(cfo * 1e2, 0) / 1e2 + 0e0 AS cfo,
       cfi,
       cff,
       round_even(capex * 1e2, 0) / 1e2 + 0e0 AS capex,
       round_even(free_cash_flow * 1e2, 0) / 1e2 + 0e0 AS free_cash_flow,
       dividends,
       round_even(payout * 1e4, 0) / 1e4 + 0e0 AS payout,
       total_assets,
       current_assets,
       current_liabilities,
       equity,
       cash,
       round_even(gross_debt * 1e2, 0) / 1e2 + 0e0 AS gross_debt,
       round_even(net_debt * 1e2, 0) / 1e2 + 0e0 AS net_debt,
       round_even(net_debt_to_ebitda * 1e4, 0) / 1e4 + 0e0 AS net_debt_to_ebitda,
       round_even(debt_to_equity * 1e4, 0) / 1e4 + 0e0 AS debt_to_equity,
       receivables,
       noncurrent_assets,
       ppe,
       opex,
       round_even(roe * 1e4, 0) / 1e4 + 0e0 AS roe,
       round_even(roa * 1e4, 0) / 1e4 + 0e0 AS roa,
       round_even(roic * 1e4, 0) / 1e4 + 0e0 AS roic,
       round_even(gross_profitability * 1e4, 0) / 1e4 + 0e0 AS gross_profitability,
       round_even(gross_margin * 1e4, 0) / 1e4 + 0e0 AS gross_margin,
       round_even(ebit_margin * 1e4, 0) / 1e4 + 0e0 AS ebit_margin,
       round_even(ebitda_margin * 1e4, 0) / 1e4 + 0e0 AS ebitda_margin,
       round_even(net_margin * 1e4, 0) / 1e4 + 0e0 AS net_margin,
       round_even(current_ratio * 1e4, 0) / 1e4 + 0e0 AS current_ratio,
       accruals,
       round_even(accrual_ratio * 1e4, 0) / 1e4 + 0e0 AS accrual_ratio,
       round_even(eps * 1e4, 0) / 1e4 + 0e0 AS eps,
       round_even(bvps * 1e4, 0) / 1e4 + 0e0 AS bvps,
       asset_turnover,
       round_even(altman_z * 1e4, 0) / 1e4 + 0e0 AS altman_z,
       f_score,
       round_even(beneish_m * 1e4, 0) / 1e4 + 0e0 AS beneish_m,
       round_even(revenue_yoy * 1e4, 0) / 1e4 + 0e0 AS revenue_yoy,
       round_even(income_yoy * 1e4, 0) / 1e4 + 0e0 AS income_yoy,
       round_even(revenue_cagr_3y * 1e4, 0) / 1e4 + 0e0 AS revenue_cagr_3y,
       round_even(revenue_cagr_5y * 1e4, 0) / 1e4 + 0e0 AS revenue_cagr_5y,
       round_even(income_cagr_3y * 1e4, 0) / 1e4 + 0e0 AS income_cagr_3y,
       round_even(income_cagr_5y * 1e4, 0) / 1e4 + 0e0 AS income_cagr_5y,
       round_even(cash_conversion * 1e4, 0) / 1e4 + 0e0 AS cash_conversion,
       round_even(earnings_stability * 1e4, 0) / 1e4 + 0e0 AS earnings_stability,
       round_even(earnings_volatility * 1e4, 0) / 1e4 + 0e0 AS earnings_volatility,
       round_even(delta_roe * 1e4, 0) / 1e4 + 0e0 AS delta_roe,
       round_even(delta_margin * 1e4, 0) / 1e4 + 0e0 AS delta_margin,
       round_even(cfo_margin * 1e4, 0) / 1e4 + 0e0 AS cfo_margin,
       round_even(fcf_margin * 1e4, 0) / 1e4 + 0e0 AS fcf_margin,
       round_even(cash_roa * 1e4, 0) / 1e4 + 0e0 AS cash_roa,
       round_even(receivable_days * 1e2, 0) / 1e2 + 0e0 AS receivable_days,
       round_even(working_capital * 1e2, 0) / 1e2 + 0e0 AS working_capital,
       round_even(roce * 1e4, 0) / 1e4 + 0e0 AS roce,
       round_even(nopat * 1e2, 0) / 1e2 + 0e0 AS nopat,
       round_even(reinvestment_rate * 1e4, 0) / 1e4 + 0e0 AS reinvestment_rate,
       round_even(sustainable_growth * 1e4, 0) / 1e4 + 0e0 AS sustainable_growth,
       round_even(cash_ratio * 1e4, 0) / 1e4 + 0e0 AS cash_ratio
FROM (
    SELECT * REPLACE (if(category = 'BANK', NULL, dep_amort) AS dep_amort,
                      if(category = 'BANK', NULL, current_assets) AS current_assets,
                      if(category = 'BANK', NULL, noncurrent_assets) AS noncurrent_assets,
                      if(category = 'BANK', NULL, receivables) AS receivables)
    FROM company_accounts
)
JOIN all_indicators USING (company_id, year, category)
JOIN listed_tickers USING (company_id)
