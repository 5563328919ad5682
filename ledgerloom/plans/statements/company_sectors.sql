SELECT company_id, sector,
       CASE WHEN regexp_matches(sector, 'BANCO|ARRENDAMENTO|FACTORING|CREDITO|SECURITIZACAO') THEN 'BANK'
            WHEN regexp_matches(sector, 'SEGURO|SEGURADORA|PREVIDENCIA|CAPITALIZACAO') THEN 'INSURER'
            ELSE 'INDUSTRIAL' END AS category
FROM (
    SELECT company_id,
           translate(upper(regexp_replace(coalesce(sector, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS sector
    FROM company_registry
    WHERE company_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY company_id ORDER BY sector = '', sector) = 1
