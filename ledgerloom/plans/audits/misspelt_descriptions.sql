-- needs: cash_flow_details
WITH wordings AS (SELECT DISTINCT section, description, account FROM cash_flow_details),
-- DuckDB measures distance in bytes, so the few characters beyond ASCII are first given one byte each.
alphabet AS (
    SELECT coalesce(string_agg(letter, '' ORDER BY code), '') AS wide,
           coalesce(string_agg(chr(code), '' ORDER BY code), '') AS narrow
    FROM (
        SELECT letter, (96 + row_number() OVER (ORDER BY letter))::INT AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(description, '[^\x00-\x7f]')) AS letter FROM wordings)
    )
),
spelt AS (
    SELECT *, translate(description, (SELECT wide FROM alphabet), (SELECT narrow FROM alphabet)) AS letters
    FROM wordings
)
SELECT section, u.description, k.description AS known_description, k.account,
       levenshtein(u.letters, k.letters)::INT AS distance
FROM spelt u JOIN spelt k USING (section)
WHERE u.account IS NULL AND k.account IN ('dep_amort', 'capex_raw', 'dividends_raw')
  AND CASE WHEN abs(length(u.letters) - length(k.letters)) <= 2 THEN levenshtein(u.letters, k.letters) END IN (1, 2)
