SELECT *, CASE WHEN ticker LIKE '%3' THEN 'ON' WHEN ticker LIKE '%11' THEN 'UNIT' ELSE 'PN' END AS share_class
FROM (
    SELECT ticker, company_id,
           translate(upper(regexp_replace(coalesce(company_name, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS company_name
    FROM listings
    WHERE ticker <> '' AND company_id <> ''
)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY company_id, company_name) = 1
