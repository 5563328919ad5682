-- needs: fundamentals_panel
SELECT ticker, year, company_id, from_year, revenue, net_income, roe, f_score, beneish_m, revenue_cagr_5y,
       earnings_stability
FROM fundamentals_panel
JOIN (
    SELECT company_id, min(year) AS from_year
    FROM candidate_lines
    WHERE period_order = 'ÚLTIMO' AND received_at >= TIMESTAMP '2024-04-01'
    GROUP BY company_id
) USING (company_id)
WHERE year >= from_year
