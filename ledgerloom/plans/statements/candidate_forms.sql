-- The sound share forms about existing shares.
SELECT *
FROM (
    SELECT regexp_replace(company_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS company_id,
           try_cast(regexp_extract(source_file, '^fre_cia_aberta_capital_social_([0-9]{4})[.]csv$', 1) AS INT) AS year,
           CASE WHEN regexp_full_match(form_version, '[0-9]{1,9}') THEN try_cast(form_version AS INT) END AS version,
           coalesce(capital_type = 'Capital Integralizado', false) AS paid_in,
           CASE WHEN regexp_full_match(total_shares, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(total_shares AS DOUBLE)) THEN try_cast(total_shares AS DOUBLE) END AS shares,
           CASE WHEN regexp_full_match(common_shares, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(common_shares AS DOUBLE)) THEN try_cast(common_shares AS DOUBLE) END AS common,
           CASE WHEN regexp_full_match(preferred_shares, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(preferred_shares AS DOUBLE)) THEN try_cast(preferred_shares AS DOUBLE) END AS preferred,
           form_version, total_shares, received_at
    FROM share_forms
    WHERE NOT has_type_column OR capital_type IN ('Capital Integralizado', 'Capital Emitido')
)
WHERE year BETWEEN 2010 AND 2025 AND company_id <> ''
  AND (form_version IS NULL) = (version IS NULL) AND (total_shares IS NULL) = (shares IS NULL)
