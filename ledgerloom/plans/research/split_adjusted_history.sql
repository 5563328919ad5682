-- needs: listed_tickers profitability_ratios piotroski_f_score yearly_prices
WITH notices AS (
    SELECT DISTINCT company_id, effective_on, year(effective_on) AS year, new_shares / old_shares AS ratio
    FROM split_notices
    WHERE new_shares > 0 AND old_shares > 0 AND effective_on <= DATE '2026-06-30'
),
steps AS (
    SELECT company_id, year, lag(year) OVER w AS since, shares / lag(shares) OVER w AS growth
    FROM company_accounts
    WHERE shares > 0
    WINDOW w AS (PARTITION BY company_id ORDER BY year)
    QUALIFY since IS NOT NULL
),
judged AS (
    SELECT *,
           (SELECT product(ratio) FROM notices n
            WHERE n.company_id = s.company_id AND n.year > s.since AND n.year <= s.year) AS noticed,
           if(growth >= 1, round(growth), 1 / round(1 / growth)) AS whole,
           coalesce(list_filter([1.05e0, 1.1e0, 1.2e0, 1.25e0, 1.5e0], lambda r: abs(growth / r - 1) <= 1e-4)[1],
                    if(abs(growth / whole - 1) <= 0.025e0, whole, 1)) AS inferred
    FROM steps s
),
ratios AS (
    SELECT company_id, year, ratio FROM notices
    UNION ALL
    SELECT company_id, year, inferred FROM judged WHERE noticed IS NULL
),
factors AS (
    SELECT company_id, year, shares,
           coalesce((SELECT product(ratio) FROM ratios r WHERE r.company_id = a.company_id AND r.year > a.year), 1)
               AS factor
    FROM company_accounts a
)
SELECT ticker, year, company_id, shares,
       coalesce(noticed, inferred) AS split_ratio, growth / split_ratio AS dilution, factor,
       shares * factor AS adj_shares, eps / factor AS adj_eps, bvps / factor AS adj_bvps,
       year_end_price / factor AS adj_price,
       (f_score - tests[7]::INT
        + if(adj_shares <= lag(adj_shares) OVER (PARTITION BY ticker ORDER BY year) * 1.0001e0, 1, 0))::INT AS adj_f_score
FROM listed_tickers
JOIN factors USING (company_id)
JOIN profitability_ratios USING (company_id, year)
JOIN piotroski_f_score USING (company_id, year)
LEFT JOIN judged USING (company_id, year)
LEFT JOIN yearly_prices USING (ticker, year)
