-- needs: candidate_lines
SELECT company_id, year, doc_type, scope, account_code, count(DISTINCT version)::INT AS versions,
       min(version) AS first_version, max(version) AS last_version,
       first(amount ORDER BY version, amount DESC) AS first_amount,
       first(amount ORDER BY version DESC, amount DESC) AS last_amount
FROM candidate_lines
WHERE period_order = 'ÚLTIMO' AND version IS NOT NULL AND amount IS NOT NULL
GROUP BY ALL
HAVING abs(last_amount - first_amount) > 0.005e0
