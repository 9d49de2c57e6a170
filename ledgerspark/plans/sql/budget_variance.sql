q AS (
    SELECT CAST(date_trunc('month', budget_date) AS DATE) AS metric_time__month, cost_center_name, division, account_category,
           CAST(sum(budget_amount) AS DECIMAL(38,2)) AS budget_total,
           CAST(sum(forecast_amount) AS DECIMAL(38,2)) AS forecast_total
    FROM budget_fact GROUP BY 1, 2, 3, 4
)
SELECT * FROM q
