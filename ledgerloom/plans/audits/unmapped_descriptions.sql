-- needs: cash_flow_details
SELECT *, row_number() OVER (PARTITION BY section ORDER BY companies DESC, line_count DESC, description)::INT AS position
FROM (
    SELECT section, description, count(DISTINCT company_id) AS companies, count(*) AS line_count,
           sum(abs(coalesce(amount, 0))) AS total_size
    FROM cash_flow_details
    WHERE account IS NULL
    GROUP BY ALL
)
QUALIFY position <= 50
