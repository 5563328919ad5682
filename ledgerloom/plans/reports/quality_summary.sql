-- needs: quality_report
SELECT kind, label, tickers,
       coalesce(round_even(100e0 * tickers / nullif((SELECT count(*) FROM quality_report), 0) * 1e1, 0) / 1e1, 0) AS pct,
       if(label = 'HIGH', coalesce(names[:10], []), []) AS first_tickers
FROM (
    SELECT 'severity' AS kind, severity AS label, count(ticker) AS tickers,
           list(ticker ORDER BY ticker) FILTER (ticker IS NOT NULL) AS names
    FROM (SELECT unnest(['OK', 'LOW', 'MEDIUM', 'HIGH']) AS severity) LEFT JOIN quality_report USING (severity)
    GROUP BY severity
    UNION ALL
    SELECT 'flag', flag, count(*), NULL
    FROM (SELECT unnest(string_split(flags, ',')) AS flag FROM quality_report WHERE flags <> '')
    GROUP BY flag
)
