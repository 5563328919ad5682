-- needs: winning_lines
SELECT company_id, year, account_code, account_desc, amount, statement, scope, version
FROM winning_lines
WHERE period_order = 'ÚLTIMO'
