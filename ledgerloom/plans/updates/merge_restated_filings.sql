-- needs: clean_filings
SELECT company_id, year, account_code, if(s.scope IS NULL, 'INSERT', 'UPDATE') AS change_type,
       s.amount AS old_amount, f.amount, f.version, f.scope
FROM clean_filings f
LEFT JOIN (
    SELECT *
    FROM candidate_lines
    WHERE period_order = 'ÚLTIMO' AND received_at < TIMESTAMP '2024-04-01'
    QUALIFY row_number() OVER (
        PARTITION BY company_id, year, account_code
        ORDER BY scope = 'ind', method, version DESC NULLS LAST, amount DESC NULLS LAST
    ) = 1
) s USING (company_id, year, account_code)
WHERE f.amount IS DISTINCT FROM s.amount OR f.version IS DISTINCT FROM s.version OR f.scope IS DISTINCT FROM s.scope
