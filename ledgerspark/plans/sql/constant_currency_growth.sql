one_rate AS (
    SELECT from_currency, rate_date,
           arg_min_null(exchange_rate, (rate_type, exchange_rate IS NULL, exchange_rate)) AS exchange_rate
    FROM rates GROUP BY from_currency, rate_date
),
sold AS (
    SELECT CAST(date_trunc('month', i.invoice_date) AS DATE) AS month, i.currency_code,
           CAST(i.invoice_amount - i.discount_amount - i.return_amount AS DECIMAL(19,2)) AS net, r.exchange_rate AS rate, p.exchange_rate AS earlier_rate
    FROM stg_inv i
    LEFT JOIN one_rate r ON i.currency_code = r.from_currency AND r.rate_date = date_trunc('month', i.invoice_date)
    LEFT JOIN one_rate p ON i.currency_code = p.from_currency AND p.rate_date = date_trunc('month', i.invoice_date) - INTERVAL 1 YEAR
    WHERE i.invoice_date IS NOT NULL
),
valued AS (
    SELECT month, currency_code, CAST(net * coalesce(rate, CAST(1 AS DECIMAL(18,8))) AS DECIMAL(38,10)) AS revenue,
           CAST(net * CASE WHEN rate IS NULL OR earlier_rate IS NULL THEN coalesce(rate, CAST(1 AS DECIMAL(18,8))) ELSE earlier_rate END AS DECIMAL(38,10)) AS constant
    FROM sold
),
years AS (
    SELECT month, currency_code, revenue, constant, 0 AS prior FROM valued
    UNION ALL
    SELECT CAST(month + INTERVAL 1 YEAR AS DATE), currency_code, 0, 0, revenue FROM valued
)
SELECT month, currency_code, sum(revenue) AS revenue, sum(prior) AS prior_revenue, sum(constant) AS constant_revenue,
       sum(constant) - sum(prior) AS real_growth, sum(revenue) - sum(constant) AS currency_effect
FROM years WHERE month <= DATE '2025-12-01' GROUP BY ALL
