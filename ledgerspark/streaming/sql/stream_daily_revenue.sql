q AS (
    SELECT invoice_date, CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS net_revenue, CAST(count(*) AS BIGINT) AS fact_rows
    FROM invoice_fact GROUP BY 1
)
SELECT * FROM q
