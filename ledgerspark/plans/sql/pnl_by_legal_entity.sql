j AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS t, entity_id AS k,
           CAST(sum(CASE WHEN account_category = 'COGS' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS cogs,
           CAST(sum(CASE WHEN account_category = 'OPERATING EXPENSE' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS opex
    FROM journal_fact GROUP BY 1, 2
),
i AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS t, entity_id AS k, CAST(sum(net_amount_usd) AS DECIMAL(38,10)) AS net_revenue
    FROM invoice_fact GROUP BY 1, 2
)
SELECT coalesce(i.t, j.t) AS metric_time__month, coalesce(i.k, j.k) AS legal_entity, i.net_revenue, j.cogs,
       CAST(i.net_revenue - j.cogs AS DECIMAL(38,10)) AS gross_profit, j.opex AS operating_expenses,
       CAST(i.net_revenue - j.cogs - j.opex AS DECIMAL(38,10)) AS operating_income
FROM i FULL OUTER JOIN j ON i.t IS NOT DISTINCT FROM j.t AND i.k IS NOT DISTINCT FROM j.k
