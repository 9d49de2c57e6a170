m AS (
    SELECT account_id AS account, CAST(date_trunc('month', posting_date) AS DATE) AS metric_time__month,
           sum(reporting_amount) AS movement
    FROM journal_fact WHERE posting_date IS NOT NULL GROUP BY 1, 2
)
SELECT a.account, a.metric_time__month, CAST(a.movement AS DECIMAL(38,10)) AS movement,
       CAST((SELECT sum(b.movement) FROM m b
             WHERE b.account IS NOT DISTINCT FROM a.account AND b.metric_time__month <= a.metric_time__month) AS DECIMAL(38,10)) AS closing_balance
FROM m a
