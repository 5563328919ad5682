-- needs: candidate_forms
SELECT company_id, year, shares, common AS common_shares, preferred AS preferred_shares
FROM candidate_forms
QUALIFY row_number() OVER (
    PARTITION BY company_id, year
    ORDER BY version DESC NULLS LAST, paid_in DESC, shares DESC NULLS LAST, common DESC NULLS LAST,
             preferred DESC NULLS LAST
) = 1
