a AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS t, account_id AS k, CAST(sum(reporting_amount) AS DECIMAL(38,10)) AS actual_gl
    FROM journal_fact GROUP BY 1, 2
),
b AS (
    SELECT CAST(date_trunc('month', budget_date) AS DATE) AS t, account_id AS k, CAST(sum(budget_amount) AS DECIMAL(38,2)) AS budget_total
    FROM budget_fact GROUP BY 1, 2
)
SELECT coalesce(a.t, b.t) AS metric_time__month, coalesce(a.k, b.k) AS account, a.actual_gl, b.budget_total,
       CAST(a.actual_gl - b.budget_total AS DECIMAL(38,10)) AS budget_variance,
       CASE WHEN CAST(b.budget_total AS DOUBLE) <> 0 THEN CAST(a.actual_gl - b.budget_total AS DOUBLE) * 100.0 / CAST(b.budget_total AS DOUBLE) END AS budget_variance_pct
FROM a FULL OUTER JOIN b ON a.t IS NOT DISTINCT FROM b.t AND a.k IS NOT DISTINCT FROM b.k
