usable AS (
    SELECT DISTINCT from_currency, rate_date FROM stg_fx
    WHERE to_currency = 'USD' AND day(rate_date) = 1 AND exchange_rate IS NOT NULL
),
l AS (
    SELECT currency_code, CAST(date_trunc('month', posting_date) AS DATE) AS month,
           count(*) AS n, sum(debit_amount - credit_amount) AS amt
    FROM stg_gl g
    WHERE currency_code IS NOT NULL AND posting_date IS NOT NULL AND currency_code <> 'USD'
      AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.from_currency = g.currency_code
                      AND u.rate_date = CAST(date_trunc('month', g.posting_date) AS DATE))
    GROUP BY 1, 2
),
i AS (
    SELECT currency_code, CAST(date_trunc('month', invoice_date) AS DATE) AS month,
           count(*) AS n, sum(invoice_amount - discount_amount - return_amount) AS amt
    FROM stg_inv v
    WHERE currency_code IS NOT NULL AND invoice_date IS NOT NULL AND currency_code <> 'USD'
      AND NOT EXISTS (SELECT 1 FROM usable u WHERE u.from_currency = v.currency_code
                      AND u.rate_date = CAST(date_trunc('month', v.invoice_date) AS DATE))
    GROUP BY 1, 2
)
SELECT coalesce(l.currency_code, i.currency_code) AS currency_code, coalesce(l.month, i.month) AS month,
       CAST(coalesce(l.n, 0) AS BIGINT) AS ledger_lines, CAST(coalesce(l.amt, 0) AS DECIMAL(38,2)) AS ledger_net_amount,
       CAST(coalesce(i.n, 0) AS BIGINT) AS invoice_rows, CAST(coalesce(i.amt, 0) AS DECIMAL(38,2)) AS invoice_net_amount
FROM l FULL OUTER JOIN i ON l.currency_code = i.currency_code AND l.month = i.month
