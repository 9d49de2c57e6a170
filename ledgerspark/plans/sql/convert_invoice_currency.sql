one_rate AS (
    SELECT from_currency, rate_date,
           arg_min_null(exchange_rate, (rate_type, exchange_rate IS NULL, exchange_rate)) AS exchange_rate
    FROM rates GROUP BY from_currency, rate_date
),
q AS (
    SELECT i.invoice_number, i.invoice_date, i.currency_code,
           CAST(i.invoice_amount - i.discount_amount - i.return_amount AS DECIMAL(20,2)) AS net_amount,
           r.exchange_rate,
           CAST(CAST(i.invoice_amount - i.discount_amount - i.return_amount AS DECIMAL(19,2)) * coalesce(r.exchange_rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS net_amount_usd
    FROM stg_inv i
    LEFT JOIN one_rate r ON i.currency_code = r.from_currency AND CAST(date_trunc('month', i.invoice_date) AS DATE) = r.rate_date
)
SELECT * FROM q
