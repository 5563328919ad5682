-- needs: clean_filings
SELECT company_id, year,
       any_value(amount) FILTER (account_code = '1') AS assets,
       any_value(amount) FILTER (account_code = '2') AS funding,
       CASE abs(assets - funding) > 0.005e0 WHEN true THEN 'BROKEN' WHEN false THEN 'OK' ELSE 'MISSING' END AS status,
       count(*) FILTER (scope = 'con') AS con_lines, count(*) FILTER (scope = 'ind') AS ind_lines,
       count(DISTINCT scope) = 2 AS mixed_scope
FROM clean_filings
GROUP BY company_id, year
