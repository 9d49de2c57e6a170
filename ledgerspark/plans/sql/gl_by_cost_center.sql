q AS (
    SELECT CAST(date_trunc('month', posting_date) AS DATE) AS metric_time__month, cost_center_id AS cost_center,
           CAST(sum(reporting_amount) AS DECIMAL(38,10)) AS actual_gl,
           CAST(sum(CASE WHEN account_category = 'OPERATING EXPENSE' THEN reporting_amount ELSE 0 END) AS DECIMAL(38,10)) AS operating_expenses,
           CAST(count(DISTINCT journal_entry_id) AS BIGINT) AS entry_count
    FROM journal_fact GROUP BY 1, 2
)
SELECT * FROM q
