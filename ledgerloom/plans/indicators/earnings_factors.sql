-- needs: profitability_ratios
SELECT company_id, year, category,
       CASE WHEN count(roe) OVER frame = 5 THEN stddev_samp(roe) OVER frame END AS earnings_stability,
       CASE WHEN count(*) OVER frame = 5 AND avg(net_income) OVER frame > 0
            THEN stddev_samp(net_income) OVER frame / avg(net_income) OVER frame END AS earnings_volatility,
       roe - lag(roe) OVER w AS delta_roe,
       net_margin - lag(net_margin) OVER w AS delta_margin
FROM profitability_ratios JOIN company_accounts USING (company_id, year, category)
WINDOW w AS (PARTITION BY company_id ORDER BY year),
       frame AS (PARTITION BY company_id ORDER BY year ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
