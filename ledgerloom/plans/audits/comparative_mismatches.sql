-- needs: clean_filings
SELECT f.company_id, f.year, f.account_code, f.scope, f.amount AS reported_amount, c.amount AS comparative_amount
FROM clean_filings f
JOIN winning_lines c
  ON c.company_id = f.company_id AND c.year = f.year + 1 AND c.account_code = f.account_code AND c.scope = f.scope
WHERE c.period_order = 'PENÚLTIMO' AND abs(f.amount - c.amount) > 0.005e0
