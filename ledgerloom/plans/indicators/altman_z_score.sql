-- needs: company_accounts
SELECT company_id, year, category,
       CASE WHEN category = 'INDUSTRIAL' THEN
           6.56e0 * ((current_assets - current_liabilities) / nullif(total_assets, 0))
           + 3.26e0 * (equity / nullif(total_assets, 0))
           + 6.72e0 * (ebit / nullif(total_assets, 0))
           + 1.05e0 * (equity / nullif(total_assets - equity, 0))
       END AS altman_z,
       CASE WHEN altman_z <= 1.1e0 THEN 'DISTRESS' WHEN altman_z <= 2.6e0 THEN 'GREY'
            WHEN altman_z > 2.6e0 THEN 'SAFE' END AS zone
FROM company_accounts
