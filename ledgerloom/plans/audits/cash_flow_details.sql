-- needs: labelled_filings
SELECT *, account_code[:4] AS section
FROM labelled_filings
WHERE description <> '' AND account_code[:5] IN ('6.01.', '6.02.', '6.03.')
