-- needs: candidate_lines
SELECT *
FROM candidate_lines
QUALIFY row_number() OVER (
    PARTITION BY period_order, company_id, year, account_code
    ORDER BY scope = 'ind', method, version DESC NULLS LAST, amount DESC NULLS LAST, account_desc NULLS LAST, doc_type
) = 1
