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
ledger AS (
    SELECT * FROM lines
    QUALIFY row_number() OVER (PARTITION BY line ORDER BY extracted_at DESC NULLS LAST, posting_date DESC NULLS LAST,
        account_number DESC NULLS LAST, currency_code DESC NULLS LAST, net_amount DESC NULLS LAST) = 1
),
claims AS (
    SELECT company_code, posting_date, line, reporting_amount AS amount,
           sum(reporting_amount) OVER (PARTITION BY company_code ORDER BY posting_date, line ROWS UNBOUNDED PRECEDING) AS claimed
    FROM ledger WHERE account_number LIKE '1200%' AND posting_date <= DATE '2025-12-31' AND reporting_amount > 0
),
totals AS (
    SELECT company_code, sum(reporting_amount) AS balance, -coalesce(sum(reporting_amount) FILTER (reporting_amount < 0), 0) AS paid
    FROM ledger WHERE account_number LIKE '1200%' AND posting_date <= DATE '2025-12-31' GROUP BY ALL
),
open_claims AS (
    SELECT t.company_code, t.balance, DATE '2025-12-31' - c.posting_date AS days,
           CASE WHEN c.claimed <= t.paid THEN 0 WHEN c.claimed - c.amount >= t.paid THEN c.amount ELSE c.claimed - t.paid END AS unpaid
    FROM totals t LEFT JOIN claims c ON t.company_code IS NOT DISTINCT FROM c.company_code
)
SELECT company_code, any_value(balance) AS balance,
       coalesce(sum(unpaid) FILTER (days <= 30), 0) AS days_0_30,
       coalesce(sum(unpaid) FILTER (days BETWEEN 31 AND 60), 0) AS days_31_60,
       coalesce(sum(unpaid) FILTER (days BETWEEN 61 AND 90), 0) AS days_61_90,
       coalesce(sum(unpaid) FILTER (days > 90), 0) AS over_90
FROM open_claims GROUP BY company_code
