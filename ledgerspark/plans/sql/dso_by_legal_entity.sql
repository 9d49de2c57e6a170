j AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS t, entity_id AS k,
           CAST(sum(CASE WHEN account_number LIKE '1200%' THEN net_amount ELSE 0 END) AS DECIMAL(38,2)) AS ar
    FROM journal_fact GROUP BY 1, 2
),
i AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS t, entity_id AS k, CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS net_revenue
    FROM invoice_fact GROUP BY 1, 2
)
SELECT coalesce(i.t, j.t) AS metric_time__month, coalesce(i.k, j.k) AS legal_entity, j.ar AS accounts_receivable, i.net_revenue,
       CASE WHEN CAST(i.net_revenue AS DOUBLE) <> 0 THEN CAST(j.ar AS DOUBLE) * 365.0 / CAST(i.net_revenue AS DOUBLE) END AS dso
FROM i FULL OUTER JOIN j ON i.t IS NOT DISTINCT FROM j.t AND i.k IS NOT DISTINCT FROM j.k
