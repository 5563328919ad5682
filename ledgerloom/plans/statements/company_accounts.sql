-- needs: labelled_filings share_counts
SELECT a.* REPLACE (CASE WHEN category = 'INSURER' THEN cash + st_investments + lt_investments ELSE cash END AS cash),
       CASE WHEN parent_income <> 0 THEN parent_income WHEN parent_income_alt <> 0 THEN parent_income_alt
            WHEN group_income <> 0 THEN group_income ELSE group_income_alt END AS net_income,
       shares, common_shares, preferred_shares
FROM (
    SELECT company_id, year, category, sector,
           coalesce(sum(amount) FILTER (account = 'total_assets'), 0) AS total_assets,
           coalesce(sum(amount) FILTER (account = 'current_assets'), 0) AS current_assets,
           coalesce(sum(amount) FILTER (account = 'cash'), 0) AS cash,
           coalesce(sum(amount) FILTER (account = 'st_investments'), 0) AS st_investments,
           coalesce(sum(amount) FILTER (account = 'lt_investments'), 0) AS lt_investments,
           coalesce(sum(amount) FILTER (account = 'receivables'), 0) AS receivables,
           coalesce(sum(amount) FILTER (account = 'noncurrent_assets'), 0) AS noncurrent_assets,
           coalesce(sum(amount) FILTER (account = 'ppe'), 0) AS ppe,
           coalesce(sum(amount) FILTER (account = 'current_liabilities'), 0) AS current_liabilities,
           coalesce(sum(amount) FILTER (account = 'st_debt'), 0) AS st_debt,
           coalesce(sum(amount) FILTER (account = 'lt_debt'), 0) AS lt_debt,
           coalesce(sum(amount) FILTER (account = 'equity'), 0) AS equity,
           coalesce(sum(amount) FILTER (account = 'revenue'), 0) AS revenue,
           coalesce(sum(amount) FILTER (account = 'gross_profit'), 0) AS gross_profit,
           coalesce(sum(amount) FILTER (account = 'opex'), 0) AS opex,
           coalesce(sum(amount) FILTER (account = 'ebit'), 0) AS ebit,
           coalesce(sum(amount) FILTER (account = 'parent_income'), 0) AS parent_income,
           coalesce(sum(amount) FILTER (account = 'parent_income_alt'), 0) AS parent_income_alt,
           coalesce(sum(amount) FILTER (account = 'group_income'), 0) AS group_income,
           coalesce(sum(amount) FILTER (account = 'group_income_alt'), 0) AS group_income_alt,
           coalesce(sum(amount) FILTER (account = 'cfo'), 0) AS cfo,
           coalesce(sum(amount) FILTER (account = 'cfi'), 0) AS cfi,
           coalesce(sum(amount) FILTER (account = 'cff'), 0) AS cff,
           coalesce(sum(amount) FILTER (account = 'dep_amort'), 0) AS dep_amort,
           coalesce(sum(amount) FILTER (account = 'capex_raw'), 0) AS capex_raw,
           coalesce(sum(amount) FILTER (account = 'dividends_raw'), 0) AS dividends_raw
    FROM labelled_filings
    WHERE account IS NOT NULL
    GROUP BY ALL
) a
LEFT JOIN share_counts USING (company_id, year)
