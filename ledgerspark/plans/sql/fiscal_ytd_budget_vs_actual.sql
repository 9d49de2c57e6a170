a AS (
    SELECT account_id AS k, CAST(sum(reporting_amount) AS DECIMAL(38,10)) AS actual_ytd
    FROM journal_fact WHERE posting_date BETWEEN DATE '2025-04-01' AND DATE '2025-12-31' GROUP BY 1
),
b AS (
    SELECT account_id AS k, CAST(sum(budget_amount) AS DECIMAL(38,2)) AS budget_ytd, CAST(sum(forecast_amount) AS DECIMAL(38,2)) AS forecast_ytd
    FROM budget_fact WHERE budget_date BETWEEN DATE '2025-04-01' AND DATE '2025-12-31' GROUP BY 1
)
SELECT coalesce(a.k, b.k) AS account, a.actual_ytd, b.budget_ytd, b.forecast_ytd,
       CAST(a.actual_ytd - b.budget_ytd AS DECIMAL(38,10)) AS variance,
       CASE WHEN CAST(b.budget_ytd AS DOUBLE) <> 0 THEN CAST(a.actual_ytd - b.budget_ytd AS DOUBLE) * 100.0 / CAST(b.budget_ytd AS DOUBLE) END AS variance_pct
FROM a FULL OUTER JOIN b ON a.k IS NOT DISTINCT FROM b.k
