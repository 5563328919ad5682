-- needs: forward_returns piotroski_f_score listed_tickers
WITH bands AS (
    SELECT year, CASE WHEN f_score > 7 THEN 'HIGH' WHEN f_score < 3 THEN 'LOW' ELSE 'MIDDLE' END AS band,
           count(*) AS tickers, avg(forward_return) AS mean_return, median(forward_return) AS median_return
    FROM piotroski_f_score JOIN listed_tickers USING (company_id) JOIN forward_returns USING (ticker, year)
    WHERE f_score IS NOT NULL
    GROUP BY ALL
)
SELECT b.*, high.mean_return - low.mean_return AS long_short
FROM bands b
LEFT JOIN bands high ON high.year = b.year AND high.band = 'HIGH'
LEFT JOIN bands low ON low.year = b.year AND low.band = 'LOW'
