-- needs: profitability_ratios cash_flow_indicators
WITH relabelled AS (
    SELECT company_id, year, amount,
           CASE WHEN account_code LIKE '6.03%' AND regexp_matches(description, 'JUROS (S/|SOBRE O) CAPITAL')
                     THEN 'dividends_raw'
                WHEN category = 'INSURER' AND account_code = '3.01.01' AND account <> 'ebit' THEN NULL
                ELSE account END AS account
    FROM labelled_filings
),
edited AS (
    SELECT company_id, year, coalesce(sum(amount) FILTER (account = 'revenue'), 0) AS revenue,
           abs(coalesce(sum(amount) FILTER (account = 'dividends_raw'), 0)) AS dividends
    FROM relabelled
    WHERE account IS NOT NULL
    GROUP BY ALL
)
SELECT *
FROM (
    SELECT company_id, year, unnest(['revenue', 'net_margin', 'dividends', 'payout']) AS metric,
           unnest([a.revenue, p.net_margin, c.dividends, c.payout]) AS old_value,
           unnest([e.revenue, net_income / nullif(e.revenue, 0), e.dividends, e.dividends / nullif(net_income, 0)])
               AS new_value
    FROM company_accounts a
    JOIN profitability_ratios p USING (company_id, year)
    JOIN cash_flow_indicators c USING (company_id, year)
    LEFT JOIN edited e USING (company_id, year)
)
WHERE (old_value IS NULL) <> (new_value IS NULL)
   OR abs(old_value - new_value) > 1e-6 * greatest(abs(old_value), abs(new_value))
