-- needs: profitability_ratios growth_rates debt_and_liquidity
SELECT *, count(*) OVER w AS peers,
       if(peers > 1, percent_rank() OVER (w ORDER BY metric_value), NULL) AS percentile,
       median(metric_value) OVER w AS peer_median
FROM (
    SELECT company_id, year, unnest(['roe', 'net_margin', 'revenue_yoy', 'debt_to_equity']) AS metric, sector,
           unnest([roe, net_margin, revenue_yoy, debt_to_equity]) AS metric_value
    FROM company_accounts
    JOIN profitability_ratios USING (company_id, year)
    JOIN growth_rates USING (company_id, year)
    JOIN debt_and_liquidity USING (company_id, year)
)
WHERE metric_value IS NOT NULL
WINDOW w AS (PARTITION BY sector, year, metric)
