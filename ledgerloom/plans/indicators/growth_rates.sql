-- needs: company_accounts
SELECT company_id, year, category,
       CASE WHEN r1 > 0 THEN revenue / r1 - 1 END AS revenue_yoy,
       CASE WHEN n1 > 0 THEN net_income / n1 - 1 END AS income_yoy,
       CASE WHEN revenue > 0 AND r3 > 0 THEN pow(revenue / r3, 1e0 / 3) - 1 END AS revenue_cagr_3y,
       CASE WHEN revenue > 0 AND r5 > 0 THEN pow(revenue / r5, 1e0 / 5) - 1 END AS revenue_cagr_5y,
       CASE WHEN net_income > 0 AND n3 > 0 THEN pow(net_income / n3, 1e0 / 3) - 1 END AS income_cagr_3y,
       CASE WHEN net_income > 0 AND n5 > 0 THEN pow(net_income / n5, 1e0 / 5) - 1 END AS income_cagr_5y
FROM (
    SELECT *, lag(revenue) OVER w AS r1, lag(revenue, 3) OVER w AS r3, lag(revenue, 5) OVER w AS r5,
           lag(net_income) OVER w AS n1, lag(net_income, 3) OVER w AS n3, lag(net_income, 5) OVER w AS n5
    FROM company_accounts
    WINDOW w AS (PARTITION BY company_id ORDER BY year)
)
