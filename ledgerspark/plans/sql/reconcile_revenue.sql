entries AS (
    SELECT CAST(date_trunc('month', invoice_date) AS DATE) AS month, entity_id, net_amount_usd AS invoiced, 0 AS posted FROM invoice_fact
    UNION ALL
    SELECT CAST(date_trunc('month', posting_date) AS DATE), entity_id, 0, -reporting_amount FROM journal_fact WHERE account_category = 'REVENUE'
)
SELECT month AS metric_time__month, entity_id AS legal_entity, sum(invoiced) AS invoiced_revenue, sum(posted) AS ledger_revenue,
       sum(invoiced) - sum(posted) AS difference
FROM entries GROUP BY ALL
