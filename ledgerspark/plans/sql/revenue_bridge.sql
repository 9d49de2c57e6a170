spent AS (
    SELECT coalesce('=' || customer_id, '') AS customer, CAST(date_trunc('month', invoice_date) AS DATE) AS month, sum(net_amount_usd) AS revenue
    FROM invoice_fact WHERE invoice_date IS NOT NULL GROUP BY ALL
),
months AS (
    SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM spent
),
customers AS (
    SELECT customer, min(month) AS since FROM spent GROUP BY ALL
),
every_pair AS (
    SELECT m.month, c.since, s.revenue AS this, p.revenue AS last, coalesce(s.revenue, 0) - coalesce(p.revenue, 0) AS change
    FROM months m CROSS JOIN customers c
    LEFT JOIN spent s ON s.customer = c.customer AND s.month = m.month
    LEFT JOIN spent p ON p.customer = c.customer AND p.month + INTERVAL 1 MONTH = m.month
)
SELECT month, coalesce(sum(last), 0) AS opening_revenue,
       coalesce(sum(change) FILTER (month = since), 0) AS new_revenue,
       coalesce(sum(change) FILTER (this IS NOT NULL AND last IS NULL AND month > since), 0) AS returning_revenue,
       coalesce(sum(change) FILTER (this IS NOT NULL AND last IS NOT NULL AND change > 0), 0) AS expansion,
       coalesce(sum(change) FILTER (this IS NOT NULL AND last IS NOT NULL AND change < 0), 0) AS contraction,
       coalesce(sum(change) FILTER (this IS NULL AND last IS NOT NULL), 0) AS lost_revenue,
       coalesce(sum(this), 0) AS closing_revenue,
       count(*) FILTER (month = since) AS new_customers,
       count(*) FILTER (this IS NULL AND last IS NOT NULL) AS lost_customers
FROM every_pair GROUP BY month
