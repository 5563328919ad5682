SELECT received_at::DATE AS received_on, count(*) AS line_count,
       count(*) FILTER (version > 1) AS refiled_lines,
       count(*) FILTER (regexp_full_match(coalesce(company_id, ''), '[\t-\r\x85\pZ]*')
                        OR regexp_full_match(coalesce(account_code, ''), '[\t-\r\x85\pZ]*')) AS bad_key_lines,
       count(*) FILTER (amount IS NOT NULL AND parsed IS NULL) AS bad_amount_lines
FROM (
    SELECT *, CASE WHEN regexp_full_match(filing_version, '[0-9]{1,9}') THEN try_cast(filing_version AS INT) END AS version,
           CASE WHEN regexp_full_match(amount, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(amount AS DOUBLE)) THEN try_cast(amount AS DOUBLE) END AS parsed
    FROM filing_lines
)
GROUP BY ALL
