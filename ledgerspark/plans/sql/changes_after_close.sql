one_rate AS (
    SELECT from_currency, rate_date,
           arg_min_null(exchange_rate, (rate_type, exchange_rate IS NULL, exchange_rate)) AS exchange_rate
    FROM rates GROUP BY from_currency, rate_date
),
lines AS (
    SELECT concat_ws('|', coalesce(g.journal_number, '?'), coalesce(CAST(g.line_number AS VARCHAR), '?'), coalesce(g.company_code, '?')) AS line,
           g.company_code, g.account_number, g.posting_date, g.currency_code, g.extracted_at,
           CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) AS net_amount,
           CAST(CAST(g.debit_amount - g.credit_amount AS DECIMAL(19,2)) * coalesce(r.exchange_rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS reporting_amount
    FROM stg_gl g
    LEFT JOIN one_rate r ON g.currency_code = r.from_currency AND CAST(date_trunc('month', g.posting_date) AS DATE) = r.rate_date
),
months AS (
    SELECT DISTINCT CAST(date_trunc('month', posting_date) AS DATE) AS month FROM lines WHERE posting_date IS NOT NULL
),
at_close AS (
    SELECT m.month, l.*
    FROM months m JOIN lines l ON l.extracted_at < m.month + INTERVAL 1 MONTH + INTERVAL 5 DAY
    QUALIFY row_number() OVER (PARTITION BY m.month, line ORDER BY extracted_at DESC NULLS LAST, posting_date DESC NULLS LAST,
        account_number DESC NULLS LAST, currency_code DESC NULLS LAST, net_amount DESC NULLS LAST) = 1
),
at_end AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS month, *
    FROM lines
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY extracted_at DESC NULLS LAST, posting_date DESC NULLS LAST,
        account_number DESC NULLS LAST, currency_code DESC NULLS LAST, net_amount DESC NULLS LAST) = 1
),
both_sides AS (
    SELECT month, company_code, account_number, reporting_amount AS closed, 0 AS now FROM at_close
    WHERE CAST(date_trunc('month', posting_date) AS DATE) = month
    UNION ALL
    SELECT month, company_code, account_number, 0, reporting_amount FROM at_end WHERE month IS NOT NULL
)
SELECT month, company_code, account_number, sum(closed) AS closed_amount, sum(now) AS current_amount, sum(now) - sum(closed) AS change
FROM both_sides GROUP BY ALL HAVING sum(now) <> sum(closed)
