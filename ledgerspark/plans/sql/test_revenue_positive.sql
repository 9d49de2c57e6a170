q AS (
    SELECT fiscal_period_name, CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS period_revenue
    FROM invoice_fact GROUP BY 1 HAVING sum(net_amount_usd) < 0
)
SELECT * FROM q
