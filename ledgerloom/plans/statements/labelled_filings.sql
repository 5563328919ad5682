-- needs: clean_filings company_sectors
SELECT company_id, year, account_code, description, amount, scope, sector, category,
       CASE WHEN account_code LIKE '6.01%' AND regexp_matches(description, 'DEPRECIA|AMORTIZA')
                 AND NOT regexp_matches(description, 'AJUSTE|JUROS') THEN 'dep_amort'
            WHEN account_code LIKE '6.02%' AND regexp_matches(description, 'AQUISIC|ADIC|COMPRA')
                 AND regexp_matches(description, 'IMOBILIZADO|INTANGIVEL') THEN 'capex_raw'
            WHEN account_code LIKE '6.03%' AND regexp_matches(description, 'DIVIDENDO|JCP|JUROS? (SOBRE|S) CAPITAL')
                 THEN 'dividends_raw'
            WHEN category = 'INSURER'
                 AND regexp_matches(description, 'RESULTADO ANTES (DO RESULTADO FINANCEIRO|DAS RECEITAS)') THEN 'ebit'
            ELSE account_name END AS account
FROM (
    SELECT f.*, coalesce(s.sector, 'NAO INFORMADO') AS sector, coalesce(s.category, 'INDUSTRIAL') AS category,
           translate(upper(regexp_replace(coalesce(account_desc, ''), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')),
                 'ÁÀÂÃÄÉÈÊËÍÌÎÏÓÒÔÕÖÚÙÛÜÇÑ', 'AAAAAEEEEIIIIOOOOOUUUUCN') AS description
    FROM clean_filings f LEFT JOIN company_sectors s USING (company_id)
)
LEFT JOIN account_chart USING (category, account_code)
