-- needs: growth_rates
SELECT company_id, year, revenue_cagr_3y, revenue_cagr_5y,
       ['STAGNATION', 'TURNAROUND', 'DECELERATION', 'CONSISTENT'][
           1 + (revenue_cagr_3y > median(revenue_cagr_3y) OVER w)::INT
           + 2 * (revenue_cagr_5y > median(revenue_cagr_5y) OVER w)::INT
       ] AS diagnosis
FROM growth_rates
WHERE revenue_cagr_3y IS NOT NULL AND revenue_cagr_5y IS NOT NULL
WINDOW w AS (PARTITION BY year)
