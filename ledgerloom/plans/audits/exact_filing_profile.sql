-- The true numbers that approx_filing_profile estimates.
SELECT grouping(source_file) = 1 AS overall, coalesce(source_file, '*') AS source_file, count(*) AS line_count,
       count(DISTINCT nullif(company, '')) AS companies, count(DISTINCT nullif(code, '')) AS codes,
       count(DISTINCT nullif(description, '')) AS descriptions
FROM (
    SELECT source_file,
           regexp_replace(company_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS company,
           regexp_replace(account_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS code,
           translate(upper(regexp_replace(coalesce(account_desc, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS description
    FROM filing_lines
)
GROUP BY ROLLUP (source_file)
