-- needs: fundamentals_panel
SELECT count(*) FILTER (year > previous + 1) AS gaps_count,
       count(DISTINCT ticker) FILTER (year > previous + 1) AS tickers_with_gaps,
       count(*) FILTER (roe NOT BETWEEN -5 AND 5) AS roe_outliers,
       coalesce(round_even(100e0 * count(*) FILTER (revenue = 0 OR revenue IS NULL) / nullif(count(*), 0) * 1e1, 0) / 1e1, 0)
           AS zero_revenue_pct
FROM (SELECT *, lag(year) OVER (PARTITION BY ticker ORDER BY year) AS previous FROM fundamentals_panel)
