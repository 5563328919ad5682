-- needs: altman_z_score piotroski_f_score beneish_m_score operating_efficiency
SELECT company_id, year, category, zone AS distress,
       CASE WHEN f_score < 3 THEN 'LOW' WHEN f_score < 8 THEN 'MIDDLE' WHEN f_score >= 8 THEN 'HIGH' END AS strength,
       suspect AS suspect_earnings,
       CASE WHEN cfo_margin <= 0.15e0 THEN 'ORDINARY' WHEN cfo_margin > 0.15e0 THEN 'STRONG' END AS cash_generation,
       CASE WHEN receivable_days < 30 THEN 'FAST' WHEN receivable_days <= 90 THEN 'ORDINARY'
            WHEN receivable_days > 90 THEN 'SLOW' END AS collection,
       CASE WHEN reinvestment_rate < 1 THEN 'SHRINKING' WHEN reinvestment_rate = 1 THEN 'STEADY'
            WHEN reinvestment_rate > 1 THEN 'EXPANDING' END AS capacity,
       CASE WHEN cash_ratio < 0.2e0 THEN 'TIGHT' WHEN cash_ratio <= 0.5e0 THEN 'ORDINARY'
            WHEN cash_ratio > 0.5e0 THEN 'COMFORTABLE' END AS liquidity
FROM altman_z_score
JOIN piotroski_f_score USING (company_id, year, category)
JOIN beneish_m_score USING (company_id, year, category)
JOIN operating_efficiency USING (company_id, year, category)
