-- needs: candidate_lines candidate_forms company_sectors listed_tickers clean_quotes
-- Brute force: a company's accounts are rebuilt from scratch for every day on which it filed anything.
WITH lines AS (SELECT * FROM candidate_lines WHERE period_order = 'ÚLTIMO'),
days AS (SELECT DISTINCT company_id, received_at::DATE AS day FROM lines),
winners AS (
    SELECT company_id, day, year, account_code, amount, coalesce(category, 'INDUSTRIAL') AS category,
           strip_accents(upper(coalesce(account_desc, ''))) AS description
    FROM days JOIN lines USING (company_id) LEFT JOIN company_sectors USING (company_id)
    WHERE received_at::DATE <= day
    QUALIFY row_number() OVER (
        PARTITION BY company_id, day, year, account_code
        ORDER BY scope, method, version DESC NULLS LAST, amount DESC NULLS LAST, account_desc NULLS LAST, doc_type
    ) = 1
),
named AS (
    SELECT company_id, day, year, amount,
           CASE WHEN account_code LIKE '6.01%' AND regexp_matches(description, 'DEPRECIA|AMORTIZA')
                     AND NOT regexp_matches(description, 'AJUSTE|JUROS')
                  OR account_code LIKE '6.02%' AND regexp_matches(description, 'AQUISIC|ADIC|COMPRA')
                     AND regexp_matches(description, 'IMOBILIZADO|INTANGIVEL')
                  OR account_code LIKE '6.03%' AND regexp_matches(description, 'DIVIDENDO|JCP|JUROS? (SOBRE|S) CAPITAL')
                  OR category = 'INSURER'
                     AND regexp_matches(description, 'RESULTADO ANTES (DO RESULTADO FINANCEIRO|DAS RECEITAS)')
                THEN 'free text' ELSE account_name END AS account
    FROM winners LEFT JOIN account_chart USING (category, account_code)
),
latest AS (
    SELECT company_id, day, year, coalesce(sum(amount) FILTER (account = 'equity'), 0) AS equity,
           coalesce(nullif(sum(amount) FILTER (account = 'parent_income'), 0),
                    nullif(sum(amount) FILTER (account = 'parent_income_alt'), 0),
                    nullif(sum(amount) FILTER (account = 'group_income'), 0),
                    sum(amount) FILTER (account = 'group_income_alt'), 0) AS net_income
    FROM named
    WHERE account IS NOT NULL
    GROUP BY company_id, day, year
    QUALIFY year = max(year) OVER (PARTITION BY company_id, day)
),
quoted AS (
    SELECT q.ticker, q.trade_date, q.close_price, l.company_id, f.shares
    FROM clean_quotes q
    JOIN listed_tickers l ON l.ticker = q.ticker
    LEFT JOIN candidate_forms f ON f.company_id = l.company_id AND f.received_at < q.trade_date::TIMESTAMP
    QUALIFY row_number() OVER (
        PARTITION BY q.ticker, q.trade_date
        ORDER BY f.year DESC, f.version DESC NULLS LAST, f.paid_in DESC, f.shares DESC NULLS LAST
    ) = 1
)
SELECT ticker, trade_date, year AS fiscal_year, close_price, net_income, equity, shares,
       if(close_price > 0 AND shares > 0 AND net_income > 0, close_price * shares / net_income, NULL) AS pe,
       if(close_price > 0 AND shares > 0 AND equity > 0, close_price * shares / equity, NULL) AS pb
FROM quoted q
ASOF JOIN days d ON d.company_id = q.company_id AND d.day < q.trade_date
JOIN latest a ON a.company_id = d.company_id AND a.day = d.day
