-- needs: company_accounts
SELECT company_id, year, category, dsri, gmi, aqi, sgi, depi, sgai, tata, lvgi,
       -4.84e0 + 0.92e0 * dsri + 0.528e0 * gmi + 0.404e0 * aqi + 0.892e0 * sgi + 0.115e0 * depi
           - 0.172e0 * sgai + 4.679e0 * tata - 0.327e0 * lvgi AS beneish_m,
       beneish_m > -2.22e0 AS suspect
FROM company_accounts
LEFT JOIN (
    SELECT company_id, year, tata,
           r / nullif(lag(r) OVER w, 0) AS dsri,
           lag(g) OVER w / nullif(g, 0) AS gmi,
           q / nullif(lag(q) OVER w, 0) AS aqi,
           revenue / nullif(lag(revenue) OVER w, 0) AS sgi,
           lag(d) OVER w / nullif(d, 0) AS depi,
           s / nullif(lag(s) OVER w, 0) AS sgai,
           l / nullif(lag(l) OVER w, 0) AS lvgi
    FROM (
        SELECT company_id, year, revenue,
               receivables / nullif(revenue, 0) AS r,
               gross_profit / nullif(revenue, 0) AS g,
               1 - (current_assets + ppe) / nullif(total_assets, 0) AS q,
               abs(dep_amort) / nullif(abs(dep_amort) + ppe, 0) AS d,
               abs(opex) / nullif(revenue, 0) AS s,
               (st_debt + lt_debt) / nullif(total_assets, 0) AS l,
               (net_income - cfo) / nullif(total_assets, 0) AS tata
        FROM company_accounts
        WHERE category = 'INDUSTRIAL'
    )
    WINDOW w AS (PARTITION BY company_id ORDER BY year)
) USING (company_id, year)
