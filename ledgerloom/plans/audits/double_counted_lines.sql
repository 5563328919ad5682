-- needs: labelled_filings
SELECT company_id, year, d.account_code, account, d.amount, a.account_code AS ancestor_code, a.amount AS ancestor_amount
FROM labelled_filings d JOIN labelled_filings a USING (company_id, year, account)
WHERE starts_with(d.account_code, a.account_code || '.')
QUALIFY row_number() OVER (PARTITION BY company_id, year, d.account_code ORDER BY length(a.account_code) DESC) = 1
