-- needs: company_accounts
SELECT company_id, year, category, length(replace(tests, '0', ''))::INT AS f_score, tests
FROM (
    SELECT company_id, year, category,
           CASE WHEN category = 'INDUSTRIAL' AND lag(roa) OVER w IS NOT NULL THEN
               if(roa > 0, '1', '0') || if(cfo > 0, '1', '0') || if(roa > lag(roa) OVER w, '1', '0')
               || if(cfo > net_income, '1', '0') || if(leverage < lag(leverage) OVER w, '1', '0')
               || if(liquidity > lag(liquidity) OVER w, '1', '0') || if(shares <= lag(shares) OVER w, '1', '0')
               || if(margin > lag(margin) OVER w, '1', '0') || if(turnover > lag(turnover) OVER w, '1', '0')
           END AS tests
    FROM (
        SELECT *, net_income / nullif(total_assets, 0) AS roa, lt_debt / nullif(total_assets, 0) AS leverage,
               current_assets / nullif(current_liabilities, 0) AS liquidity,
               gross_profit / nullif(revenue, 0) AS margin, revenue / nullif(total_assets, 0) AS turnover
        FROM company_accounts
    )
    WINDOW w AS (PARTITION BY company_id ORDER BY year)
)
