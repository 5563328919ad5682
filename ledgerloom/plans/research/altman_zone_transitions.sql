-- needs: altman_z_score
SELECT *, companies / sum(companies) OVER (PARTITION BY year, from_zone) AS share
FROM (
    SELECT a.year, a.zone AS from_zone,
           CASE WHEN b.year IS NULL THEN 'ABSENT' WHEN b.zone IS NULL THEN 'UNSCORED' ELSE b.zone END AS to_zone,
           count(*) AS companies
    FROM altman_z_score a LEFT JOIN altman_z_score b ON b.company_id = a.company_id AND b.year = a.year + 1
    WHERE a.year <= 2024 AND a.zone IS NOT NULL
    GROUP BY ALL
)
