-- needs: cash_flow_indicators
WITH streaks AS (
    SELECT company_id, count(*)::INT AS length, max(year) AS last_paid
    FROM (
        SELECT *, year - row_number() OVER (PARTITION BY company_id ORDER BY year) AS run
        FROM cash_flow_indicators
        WHERE dividends > 0
    )
    GROUP BY company_id, run
),
totals AS (
    SELECT company_id, count(*)::INT AS filing_years, (count(*) FILTER (dividends_raw <> 0))::INT AS paid_years,
           max(year) AS last_year, sum(abs(dividends_raw)) AS total_dividends, sum(net_income) AS income
    FROM company_accounts
    GROUP BY company_id
)
SELECT company_id, filing_years, paid_years, coalesce(max(length), 0) AS longest_streak,
       coalesce(max(length) FILTER (last_paid = last_year), 0) AS current_streak,
       total_dividends, if(income > 0, total_dividends / income, NULL) AS lifetime_payout
FROM totals LEFT JOIN streaks USING (company_id)
GROUP BY ALL
