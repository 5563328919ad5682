-- The typed statement lines of both periods that may compete for a figure.
SELECT *, CASE WHEN doc_type LIKE 'DFC%' THEN 'DFC' ELSE doc_type END AS statement,
       CASE doc_type WHEN 'DFC_MD' THEN 2 WHEN 'DFC_MI' THEN 1 ELSE 0 END AS method
FROM (
    SELECT regexp_replace(company_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS company_id,
           try_cast(name.year AS INT) AS year,
           regexp_replace(account_code, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS account_code,
           account_desc,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END
               * CASE WHEN money_scale ILIKE '%mil%' THEN 1000 ELSE 1 END AS amount,
           name.doc_type, name.scope,
           CASE WHEN regexp_full_match(filing_version, '[0-9]{1,9}') THEN try_cast(filing_version AS INT) END AS version,
           period_order, received_at
    FROM (
        SELECT *, regexp_extract(source_file, '^dfp_cia_aberta_(DRE|BPA|BPP|DFC_MI|DFC_MD)_(con|ind)_([0-9]{4})[.]csv$',
                                 ['doc_type', 'scope', 'year']) AS name
        FROM filing_lines
    )
)
WHERE year BETWEEN 2010 AND 2025 AND company_id <> '' AND account_code <> ''
  AND period_order IN ('ÚLTIMO', 'PENÚLTIMO')
