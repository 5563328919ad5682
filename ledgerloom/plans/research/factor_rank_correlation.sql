-- needs: forward_returns cash_flow_indicators earnings_factors listed_tickers
WITH observations AS (
    SELECT year, forward_return,
           unnest(['gross_profitability', 'accrual_ratio', 'cash_conversion', 'earnings_stability', 'delta_roe'])
               AS factor,
           unnest([gross_profitability, accrual_ratio, cash_conversion, earnings_stability, delta_roe]) AS exposure
    FROM profitability_ratios
    JOIN cash_flow_indicators USING (company_id, year)
    JOIN earnings_factors USING (company_id, year)
    JOIN listed_tickers USING (company_id)
    JOIN forward_returns USING (ticker, year)
)
SELECT year, factor, count(*) AS tickers,
       if(count(*) >= 3 AND count(DISTINCT x) > 1 AND count(DISTINCT y) > 1, corr(x, y), NULL) AS correlation
FROM (
    SELECT year, factor,
           (rank() OVER by_exposure + count(*) OVER by_exposure) / 2 AS x,
           (rank() OVER by_return + count(*) OVER by_return) / 2 AS y
    FROM observations
    WHERE exposure IS NOT NULL
    WINDOW by_exposure AS (PARTITION BY year, factor ORDER BY exposure),
           by_return AS (PARTITION BY year, factor ORDER BY forward_return)
)
GROUP BY year, factor
