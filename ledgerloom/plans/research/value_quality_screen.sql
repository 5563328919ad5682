-- needs: current_snapshot quality_report
SELECT ticker, row_number() OVER (ORDER BY tests_passed DESC, pe, ticker)::INT AS position, * EXCLUDE (ticker)
FROM (
    SELECT ticker, fiscal_year,
           if(f_score >= 8, 1, 0) + if(zone = 'SAFE', 1, 0) + if(beneish_m <= -2.22e0, 1, 0) AS tests_passed,
           f_score, zone, beneish_m, pe
    FROM (SELECT *, fiscal_year AS year FROM current_snapshot WHERE category = 'INDUSTRIAL' AND pe IS NOT NULL)
    JOIN piotroski_f_score USING (company_id, year)
    JOIN altman_z_score USING (company_id, year)
    JOIN beneish_m_score USING (company_id, year)
    WHERE ticker NOT IN (SELECT ticker FROM quality_report WHERE severity = 'HIGH')
)
QUALIFY position <= 100
