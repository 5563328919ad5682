-- needs: candidate_lines candidate_forms
WITH arrivals AS (
    SELECT company_id, year, statement AS piece, min(received_at) AS arrived_at
    FROM candidate_lines WHERE period_order = 'ÚLTIMO' GROUP BY ALL
    UNION ALL
    SELECT company_id, year, 'SHARES', min(received_at) FROM candidate_forms GROUP BY ALL
)
SELECT company_id, year,
       [piece FOR piece IN ['BPA', 'BPP', 'DFC', 'DRE', 'SHARES'] IF NOT list_contains(pieces, piece)] AS missing,
       if(len(pieces) = 5, last_arrival::DATE, NULL) AS ready_on
FROM (SELECT company_id, year, list(piece) AS pieces, max(arrived_at) AS last_arrival FROM arrivals GROUP BY ALL)
