-- needs: fundamentals_panel current_snapshot quality_report
SELECT 'panel' AS report, row_number() OVER (ORDER BY category, ticker, year) AS position, ticker, year,
       printf('%.2f', revenue) AS printed
FROM fundamentals_panel
UNION ALL
SELECT 'snapshot', row_number() OVER (ORDER BY ticker), ticker, fiscal_year, coalesce(printf('%.2f', market_cap), '')
FROM current_snapshot
UNION ALL
SELECT 'quality', row_number() OVER (ORDER BY list_position(['HIGH', 'MEDIUM', 'LOW', 'OK'], severity), ticker),
       ticker, last_filing_year, severity
FROM quality_report
