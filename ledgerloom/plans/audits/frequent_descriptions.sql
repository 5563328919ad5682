SELECT description, count(*) AS line_count
FROM (
    SELECT translate(upper(regexp_replace(coalesce(account_desc, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS description
    FROM filing_lines
)
WHERE description <> ''
GROUP BY description
QUALIFY 200 * count(*) >= sum(count(*)) OVER ()
