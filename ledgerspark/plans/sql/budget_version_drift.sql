t AS (
    SELECT CAST(date_trunc('month', budget_date) AS DATE) AS metric_time__month, account_id AS account, budget_version,
           CAST(sum(budget_amount) AS DECIMAL(38,2)) AS budget_total, CAST(sum(forecast_amount) AS DECIMAL(38,2)) AS forecast_total
    FROM budget_fact GROUP BY 1, 2, 3
)
SELECT metric_time__month, account, budget_version, budget_total, forecast_total,
       lag(budget_version) OVER w AS previous_version,
       lag(budget_total) OVER w AS previous_budget_total,
       CAST(budget_total - lag(budget_total) OVER w AS DECIMAL(38,2)) AS budget_change
FROM t
WINDOW w AS (PARTITION BY metric_time__month, account ORDER BY budget_version ASC NULLS FIRST)
