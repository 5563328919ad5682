-- needs: clean_filings
WITH descent AS (
    SELECT company_id, year, a.account_code, a.amount, d.account_code AS below, d.amount AS below_amount
    FROM clean_filings a JOIN clean_filings d USING (company_id, year)
    WHERE starts_with(d.account_code, a.account_code || '.')
),
parents AS (SELECT DISTINCT company_id, year, account_code AS below, true AS is_parent FROM descent)
SELECT company_id, year, account_code, amount,
       coalesce(sum(below_amount) FILTER (is_parent IS NULL), 0) AS leaf_sum,
       count(*) FILTER (is_parent IS NULL) AS leaves,
       (max(len(string_split(below, '.'))) - len(string_split(account_code, '.')))::INT AS levels_below,
       abs(amount - leaf_sum) <= 0.005e0 AS balanced
FROM descent LEFT JOIN parents USING (company_id, year, below)
GROUP BY company_id, year, account_code, amount
