u AS (
    SELECT currency_code, CAST(date_trunc('month', posting_date) AS DATE) AS month, 1 AS l, 0 AS i FROM stg_gl
    WHERE currency_code IS NOT NULL AND posting_date IS NOT NULL AND currency_code <> 'USD'
    UNION ALL
    SELECT currency_code, CAST(date_trunc('month', invoice_date) AS DATE), 0, 1 FROM stg_inv
    WHERE currency_code IS NOT NULL AND invoice_date IS NOT NULL AND currency_code <> 'USD'
),
p AS (SELECT currency_code, month, CAST(sum(l) AS BIGINT) AS ledger_lines, CAST(sum(i) AS BIGINT) AS invoice_rows FROM u GROUP BY 1, 2),
r AS (
    SELECT from_currency, rate_date, count(*) AS n, count(exchange_rate) AS usable FROM stg_fx
    WHERE to_currency = 'USD' GROUP BY 1, 2
)
SELECT p.currency_code, p.month, p.ledger_lines, p.invoice_rows, CAST(coalesce(r.n, 0) AS BIGINT) AS rate_rows,
       CASE WHEN coalesce(r.usable, 0) = 0 THEN 'missing' WHEN coalesce(r.n, 0) > 1 THEN 'duplicated' ELSE 'ok' END AS status
FROM p LEFT JOIN r ON p.currency_code = r.from_currency AND p.month = r.rate_date
