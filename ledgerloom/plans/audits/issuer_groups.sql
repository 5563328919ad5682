WITH RECURSIVE traits AS (
    SELECT company_id, 'name' AS kind,
           translate(upper(regexp_replace(coalesce(name, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS trait
    FROM (SELECT company_id, legal_name AS name FROM company_registry UNION SELECT company_id, company_name FROM listings)
    WHERE company_id <> ''
    UNION
    SELECT company_id, 'ticker', ticker FROM listings WHERE company_id <> ''
),
links AS (
    SELECT DISTINCT a.company_id AS here, b.company_id AS there
    FROM traits a JOIN traits b USING (kind, trait)
    WHERE trait <> ''
),
reached (company_id, other) AS (
    SELECT DISTINCT company_id, company_id FROM traits
    UNION
    SELECT company_id, there FROM reached JOIN links ON here = other
)
SELECT company_id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY company_id
