q AS (
    SELECT CAST(date_trunc('week', invoice_date) AS DATE) AS metric_time__week,
           CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS net_revenue,
           CAST(count(DISTINCT invoice_id) AS BIGINT) AS invoice_count,
           CAST(count(DISTINCT customer_id) AS BIGINT) AS active_customers
    FROM invoice_fact GROUP BY 1
)
SELECT * FROM q
