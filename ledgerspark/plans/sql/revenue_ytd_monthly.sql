daily AS (
    SELECT invoice_date AS ds, sum(net_amount_usd) AS amount FROM invoice_fact
    WHERE invoice_date IS NOT NULL GROUP BY 1
),
ytd AS (
    SELECT c.calendar_date AS d, sum(a.amount) AS v
    FROM cal c JOIN daily a ON year(a.ds) = year(c.calendar_date) AND a.ds <= c.calendar_date
    GROUP BY 1
)
SELECT CAST(date_trunc('month', d) AS DATE) AS metric_time__month, CAST(arg_min_null(v, d) AS DECIMAL(38,10)) AS revenue_ytd
FROM ytd GROUP BY 1
